"""Data quality validation, quarantine and diagnostic reports."""
