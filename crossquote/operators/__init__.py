"""Reusable DataFrame operators. Those that use no window functions or actions also support streaming."""
