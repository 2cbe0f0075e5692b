"""Build typed, PII-masked bronze tables from the nightly deliveries without filtering or validating rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.conform import mask_columns
from tillhouse.schema.feeds import CUSTOMERS, FEEDBACK, FEEDS, ORDERS, PRODUCTS
from tillhouse.schema.table import TableSchema
from tillhouse.sources.deliveries import parse_feed_rows, read_deliveries
from tillhouse.sources.lake import BRONZE, Lake
from tillhouse.sources.tables import read_table


def parse_bronze_rows(lines: DataFrame, schema: TableSchema) -> DataFrame:
    """Parse a feed's records into `delivery_id`, `line_no` and its schema columns, with PII masked."""
    return mask_columns(parse_feed_rows(lines, schema), schema.pii_policy)


def masked_table(spark: SparkSession, data_dir: str, feed: TableSchema) -> DataFrame:
    """Read a feed's table from `data_dir` and mask its PII columns."""
    return mask_columns(read_table(spark, data_dir, feed), feed.pii_policy)


def replace_bronze_from_tables(lake: Lake, data_dir: str) -> dict[str, DataFrame]:
    """Overwrite the four bronze tables with the feeds in `data_dir` and return the stored tables by name."""
    return lake.replace_all(
        BRONZE,
        {
            feed.name: partial(masked_table, lake.spark, data_dir, feed)
            for feed in FEEDS
        },
    )


def _replace_bronze(
    spark: SparkSession, data_dir: str, lake_root: str | None, feed: TableSchema
) -> DataFrame:
    bronze_df = parse_bronze_rows(read_deliveries(spark, data_dir), feed)
    return Lake.open(spark, lake_root).replace(BRONZE, feed.name, bronze_df)


def bronze_orders(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild bronze orders from the delivered records, regardless of each file's column order."""
    return _replace_bronze(spark, data_dir, lake_root, ORDERS)


def bronze_customers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild bronze customers from the delivered records, with names, emails and phone numbers masked."""
    return _replace_bronze(spark, data_dir, lake_root, CUSTOMERS)


def bronze_products(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild bronze products from the delivered records."""
    return _replace_bronze(spark, data_dir, lake_root, PRODUCTS)


def bronze_feedback(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild bronze feedback from the delivered records, preserving the full review text."""
    return _replace_bronze(spark, data_dir, lake_root, FEEDBACK)
