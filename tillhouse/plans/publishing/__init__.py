"""Publish data to downstream consumers through catalog tables, SQL queries and masked exports."""
