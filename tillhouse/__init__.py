"""Governed retail analytics on Spark: from raw shop feeds to masked, validated and aggregated tables."""

__version__ = "0.1.0"
