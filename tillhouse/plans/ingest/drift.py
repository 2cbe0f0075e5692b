"""Check deliveries against the declared schemas for header drift and cast failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.cells import split_fields
from tillhouse.operators.conform import is_missing, unreadable_text
from tillhouse.operators.frames import union_all
from tillhouse.schema.feeds import FEEDS
from tillhouse.schema.platform import LANDING_LINES
from tillhouse.schema.table import TableSchema
from tillhouse.sources.deliveries import parse_feed_raw_fields, read_deliveries
from tillhouse.sources.tables import read_table, create_report_df


def detect_header_drift(
    lines: DataFrame, feeds: Sequence[TableSchema] = FEEDS
) -> DataFrame:
    """Return each delivered feed file's `records` count, `missing` and `extra` columns, and `reordered` flag."""
    expected_columns = F.coalesce(
        *(
            F.when(F.col("source_file") == feed.source_file, F.lit(feed.column_names))
            for feed in feeds
        )
    )
    files = (
        lines.where(F.col("source_file").isin([feed.source_file for feed in feeds]))
        .groupBy("delivery_id", "source_file", "header_line")
        .agg(F.count("*").alias("records"))
    )
    return files.withColumns(
        {"declared": expected_columns, "found": split_fields(F.col("header_line"))}
    ).select(
        *files.columns,
        F.array_except("declared", "found").alias("missing"),
        F.array_except("found", "declared").alias("extra"),
        (
            F.array_intersect("found", "declared")
            != F.array_intersect("declared", "found")
        ).alias("reordered"),
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered header columns for each delivered file."""
    return detect_header_drift(read_table(spark, data_dir, LANDING_LINES)).select(
        "delivery_id",
        "source_file",
        "header_line",
        "records",
        F.array_join("missing", ",").alias("missing_columns"),
        F.array_join("extra", ",").alias("extra_columns"),
        "reordered",
        ((F.size("missing") + F.size("extra") == 0) & ~F.col("reordered")).alias(
            "conforms"
        ),
    )


def _count_cast_outcomes(lines: DataFrame, feed: TableSchema) -> DataFrame:
    """Count a feed's values by column, missing flag and, for failed casts, raw text.

    Most records share the same cast outcomes, so they are aggregated before unpivoting.
    """
    outcomes = parse_feed_raw_fields(lines, feed, keep=()).select(
        F.array(*map(is_missing, feed.columns)).alias("is_missing"),
        F.array(*map(unreadable_text, feed.columns)).alias("unreadable_text"),
    )
    column_outcomes = F.arrays_zip(
        F.lit(feed.column_names).alias("column_name"), "is_missing", "unreadable_text"
    )
    outcome_counts = outcomes.groupBy(*outcomes.columns).agg(
        F.count("*").alias("cells")
    )
    return outcome_counts.select(
        F.lit(feed.name).alias("table_name"), F.inline(column_outcomes), "cells"
    )


def cast_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, cast failures and the most frequent unparseable value for each schema column."""
    lines = read_deliveries(spark, data_dir)
    schema_columns = create_report_df(
        spark,
        (
            {"table_name": feed.name, "column_name": name}
            for feed in FEEDS
            for name in feed.column_names
        ),
        "table_name string, column_name string",
    )
    outcome_counts = (
        union_all(
            [schema_columns, *(_count_cast_outcomes(lines, feed) for feed in FEEDS)]
        )
        .groupBy("table_name", "column_name", "is_missing", "unreadable_text")
        .agg(F.zeroifnull(F.sum("cells")).alias("cells"))
    )
    value_count = F.col("cells")
    is_cast_failure = F.isnotnull("unreadable_text")
    most_frequent = F.min(
        F.when(is_cast_failure, F.struct(-value_count, "unreadable_text"))
    )
    return outcome_counts.groupBy("table_name", "column_name").agg(
        F.sum(value_count).alias("records"),
        F.sum(F.when(F.col("is_missing"), value_count).otherwise(0)).alias(
            "missing_cells"
        ),
        F.sum(F.when(is_cast_failure, value_count).otherwise(0)).alias(
            "unreadable_cells"
        ),
        F.sum(
            F.when(F.col("is_missing") | is_cast_failure, 0).otherwise(value_count)
        ).alias("readable_cells"),
        most_frequent["unreadable_text"].alias("commonest_unreadable"),
    )
