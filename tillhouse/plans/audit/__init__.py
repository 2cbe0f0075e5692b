"""Audit jobs for run history, stage metrics and dataset lineage."""
