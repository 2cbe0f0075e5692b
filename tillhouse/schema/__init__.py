"""Table schemas and data quality rules."""
