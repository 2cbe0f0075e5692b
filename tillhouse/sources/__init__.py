"""Readers and writers for files, lake zones, the catalog and relational databases."""
