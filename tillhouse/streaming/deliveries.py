"""Streaming jobs for delivered CSV records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.frames import union_all
from tillhouse.plans.ingest.bronze import parse_bronze_rows
from tillhouse.schema.feeds import FEEDS, ORDERS
from tillhouse.schema.table import TableSchema
from tillhouse.session import run_concurrently
from tillhouse.sources.deliveries import ARRIVAL_ORDER_COLUMNS, parse_feed_rows
from tillhouse.sources.increments import AppendTable, UpsertTable
from tillhouse.sources.lake import BRONZE, SILVER, Lake
from tillhouse.streaming.runtime import start_stream

_ORDER_STATE = """
    order_id string, order_status string, final_amount double,
    first_delivered_at timestamp_ntz, last_delivered_at timestamp_ntz, records bigint
"""


def streaming_bronze_table(lake: Lake, feed: TableSchema) -> AppendTable:
    """Return the bronze table that a feed's streamed records are appended to."""
    ddl = f"delivery_id bigint, line_no bigint, {feed.ddl}"
    return AppendTable(lake.spark, lake.path(BRONZE, "live", feed.name), ddl)


def start_landing_to_bronze(
    lines: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Conform and mask incoming records from the four feeds, and append them to bronze exactly once."""

    def append_feed(batch_df: DataFrame, batch_id: int, feed: TableSchema) -> None:
        streaming_bronze_table(lake, feed).write(
            parse_bronze_rows(batch_df, feed), batch_id
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            *(partial(append_feed, batch_df, batch_id, feed) for feed in FEEDS),
        )

    return start_stream(lines, lake, "landing_to_bronze", write_batch, every)


def summarize_bronze_deliveries(lake: Lake) -> DataFrame:
    """Count rows, distinct keys and null values per delivery in each streaming bronze table."""

    def summarize_feed(feed: TableSchema) -> DataFrame:
        null_count = sum(F.isnull(name).cast("int") for name in feed.column_names)
        by_delivery = (
            streaming_bronze_table(lake, feed)
            .read()
            .groupBy(F.lit(feed.name).alias("table_name"), "delivery_id")
        )
        return by_delivery.agg(
            F.count("*").alias("row_count"),
            F.count_distinct(feed.key).alias("distinct_keys"),
            F.sum(null_count).alias("null_cells"),
        )

    return union_all(map(summarize_feed, FEEDS))


def order_state_table(lake: Lake) -> UpsertTable:
    """Return the table of each order's latest status and amount, first and last arrival times, and record count."""
    return UpsertTable(
        lake.spark, lake.path(SILVER, "order_state"), _ORDER_STATE, [ORDERS.key]
    )


def start_latest_order_state(
    lines: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each order. A late-arriving older record never overwrites a newer one."""
    orders_df = parse_feed_rows(lines, ORDERS, keep=ARRIVAL_ORDER_COLUMNS).where(
        F.isnotnull(ORDERS.key)
    )
    latest_record = F.max(
        F.struct(*ARRIVAL_ORDER_COLUMNS, "order_status", "final_amount")
    )
    state_df = orders_df.groupBy(ORDERS.key).agg(
        latest_record["order_status"].alias("order_status"),
        latest_record["final_amount"].alias("final_amount"),
        F.min("delivered_at").alias("first_delivered_at"),
        latest_record["delivered_at"].alias("last_delivered_at"),
        F.count("*").alias("records"),
    )
    return start_stream(
        state_df,
        lake,
        "latest_order_state",
        order_state_table(lake).upsert,
        every,
        "update",
    )
