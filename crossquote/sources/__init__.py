"""Data sources and sinks: input tables, topics, keyed tables and quarantine datasets."""
