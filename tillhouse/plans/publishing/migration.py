"""Migrate published tables to another table format, preserving their names."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import ReportedFailure
from tillhouse.operators.comparison import (
    fingerprint,
    null_cells,
    require_same_rows,
    surplus_copies,
    text_bytes,
)
from tillhouse.schema.feeds import FEEDS
from tillhouse.schema.platform import FAILED
from tillhouse.schema.table import TableSchema
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.tables import create_report_df

log = logging.getLogger(__name__)

PROFILE_SCHEMA = "table_name string, table_format string, row_count long, distinct_rows long, null_cells long, text_bytes long"


def _migrate_table(catalog: Catalog, feed: TableSchema) -> dict:
    try:
        if catalog.format_of(feed.name) == catalog.table_format:
            return {"table_name": feed.name, "status": "unchanged"}
        source_df = catalog.read(feed.name)
        catalog.load(feed, source_df, verify=partial(require_same_rows, source_df))
    except Exception as error:
        log.error("could not move %s: %s", feed.name, str(error).partition("\n")[0])
        return {"table_name": feed.name, "status": FAILED, "error": str(error)}
    return {"table_name": feed.name, "status": "moved"}


def migrate(catalog: Catalog, feeds: Sequence[TableSchema] = FEEDS) -> DataFrame:
    """Migrate tables that are not yet in the catalog's format, then write and return a report.

    Each original table stays readable until its new copy is verified. All tables are attempted before raising.
    """
    spark = catalog.lake.spark
    results = run_concurrently(
        spark, *(partial(_migrate_table, catalog, feed) for feed in feeds)
    )
    report = create_report_df(
        spark, results, "table_name string, status string, error string"
    )
    report = catalog.lake.write_report("migration", report)
    if failed_tables := [
        result["table_name"] for result in results if result["status"] == FAILED
    ]:
        raise ReportedFailure(
            f"could not move {failed_tables}; the migration report says why", report
        )
    return report


def profile_tables(
    catalog: Catalog,
    feeds: Sequence[TableSchema] = FEEDS,
    distinct_counts: dict[tuple, int] | None = None,
) -> list[dict]:
    """Return each published table's format and reconciliation metrics that detect lost rows, nulls or text.

    Every table is fully scanned. Counting distinct rows takes two more passes and a shuffle, so calls that
    share a `distinct_counts` cache recompute it only when a table's row count or fingerprint has changed.
    """
    distinct_counts = {} if distinct_counts is None else distinct_counts

    def profile_table(table_name: str) -> dict:
        df = catalog.read(table_name)
        null_count, text_byte_count, row_count, *hashes = df.agg(
            null_cells(df.columns), text_bytes(df), *fingerprint(df.columns)
        ).first()
        cache_key = (table_name, row_count, *hashes)
        if cache_key not in distinct_counts:
            distinct_counts[cache_key] = row_count - surplus_copies(df)
        return {
            "table_name": table_name,
            "table_format": catalog.format_of(table_name),
            "row_count": row_count,
            "distinct_rows": distinct_counts[cache_key],
            "null_cells": null_count,
            "text_bytes": text_byte_count,
        }

    return run_concurrently(
        catalog.lake.spark, *(partial(profile_table, feed.name) for feed in feeds)
    )
