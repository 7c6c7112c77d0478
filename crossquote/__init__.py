"""Cross-venue price analytics on Spark: from raw trade feeds to averages, spreads and charts."""

__version__ = "0.1.0"
