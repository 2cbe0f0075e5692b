"""Data lake ingestion jobs: landing, bronze, compliance, schema drift and database extracts."""
