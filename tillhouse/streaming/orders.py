"""Streaming jobs for orders: data quality validation, running revenue totals and sliding-window metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import retail
from tillhouse.functions.dates import month_label, month_start
from tillhouse.functions.numeric import exact_sum, from_hundredths, hundredths, outsize
from tillhouse.operators.quality import validate_rows
from tillhouse.plans.orders.membership import build_membership_calendar, with_membership
from tillhouse.schema.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.schema.rules import UniqueKey
from tillhouse.session import run_concurrently
from tillhouse.sources.increments import AppendTable, UpsertTable
from tillhouse.sources.lake import GOLD, QUARANTINE, SILVER, Lake
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.runtime import start_stream

_SEGMENT_KEYS = ("month", "product_category", "segment")
_SEGMENT_TOTALS = """
    month date, product_category string, segment string,
    order_rows bigint, revenue_hundredths decimal(38,0), outsize_revenue double
"""
_WINDOW_FIGURES = """
    window_start timestamp_ntz, window_end timestamp_ntz,
    total_orders bigint, cancelled_orders bigint, returned_orders bigint, gmv_inr decimal(22,2)
"""


def accepted_orders_table(lake: Lake) -> AppendTable:
    """Return the table of streamed orders that passed validation."""
    return AppendTable(lake.spark, lake.path(SILVER, "accepted_orders"), ORDERS.ddl)


def quarantined_orders_table(lake: Lake) -> AppendTable:
    """Return the table of streamed orders that failed validation, with their `failed_checks`."""
    return AppendTable(
        lake.spark,
        lake.path(QUARANTINE, "streamed_orders"),
        f"{ORDERS.ddl}, failed_checks string",
    )


def start_order_quality_gate(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    lake: Lake,
    every: str | None = None,
) -> StreamingQuery:
    """Validate each incoming order and route it to the accepted table or to quarantine.

    Key uniqueness is left to the batch checks, since a later duplicate would invalidate an already accepted row.
    Dimension keys are materialized once. Each micro-batch's keys are also materialized, so Spark knows their size
    and can broadcast them, which avoids shuffling the dimension keys.
    """
    rules = [
        rule
        for rule in ORDERS.checks
        if rule.quarantines and not isinstance(rule, UniqueKey)
    ]
    dimensions = ((CUSTOMERS, customers), (PRODUCTS, products))
    dim_keys = {
        schema.name: materialize(df.select(schema.key).distinct())
        for schema, df in dimensions
    }

    def match_keys(batch_df: DataFrame, keys: DataFrame) -> DataFrame:
        return materialize(
            keys.join(
                materialize(batch_df.select(keys.columns).distinct()),
                keys.columns,
                "left_semi",
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        result = validate_rows(
            batch_df,
            rules,
            {name: match_keys(batch_df, keys) for name, keys in dim_keys.items()},
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: accepted_orders_table(lake).write(result.valid_rows(), batch_id),
            lambda: quarantined_orders_table(lake).write(result.bad_rows(), batch_id),
        )

    return start_stream(orders, lake, "order_quality_gate", write_batch, every)


def read_order_validation_results(lake: Lake) -> DataFrame:
    """Read the `route` and `failed_checks` of every order processed by the quality gate."""
    accepted_df = (
        accepted_orders_table(lake).read().withColumn("failed_checks", F.lit(""))
    )
    route = F.when(F.col("failed_checks") == "", "accepted").otherwise("quarantined")
    results_df = accepted_df.unionByName(quarantined_orders_table(lake).read())
    return results_df.select("order_id", route.alias("route"), "failed_checks")


def _segment_totals_table(lake: Lake) -> UpsertTable:
    return UpsertTable(
        lake.spark, lake.path(GOLD, "segment_revenue"), _SEGMENT_TOTALS, _SEGMENT_KEYS
    )


def start_segment_revenue(
    orders: DataFrame, customers: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Incrementally update monthly Prime and Non-Prime revenue per category as orders arrive.

    Each micro-batch is joined as a static DataFrame so that skewed customer keys can be salted. It is then added
    to the totals as of the previous batch, which makes retries idempotent.
    """
    calendar_df = materialize(build_membership_calendar(customers))
    totals_table = _segment_totals_table(lake)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = with_membership(batch_df, calendar_df).select(
            month_start(F.col("order_date")).alias("month"),
            "product_category",
            retail.segment(F.col("is_prime_active")).alias("segment"),
            F.lit(1).alias("order_rows"),
            hundredths(F.col("final_amount")).alias("revenue_hundredths"),
            outsize(F.col("final_amount")).alias("outsize_revenue"),
            F.lit(True).alias("is_changed"),
        )
        previous_totals_df = totals_table.read(before=batch_id).withColumn(
            "is_changed", F.lit(False)
        )
        totals_df = (
            increments_df.unionByName(previous_totals_df)
            .groupBy(*_SEGMENT_KEYS)
            .agg(
                F.sum("order_rows").alias("order_rows"),
                exact_sum(F.col("revenue_hundredths")).alias("revenue_hundredths"),
                F.sum("outsize_revenue").alias("outsize_revenue"),
                F.bool_or("is_changed").alias("is_changed"),
            )
        )
        totals_table.upsert(totals_df.where("is_changed").drop("is_changed"), batch_id)

    sales_df = orders.where(retail.has_status(retail.DELIVERED)).dropna(
        subset=["order_date", "product_category"]
    )
    sales_df = sales_df.select(
        "customer_id", "order_date", "product_category", "final_amount"
    )
    return start_stream(sales_df, lake, "segment_revenue", write_batch, every)


def segment_revenue(lake: Lake) -> DataFrame:
    """Return the current order count and revenue per month, category and segment."""
    return (
        _segment_totals_table(lake)
        .read()
        .select(
            month_label(F.col("month")).alias("month"),
            "product_category",
            "segment",
            "order_rows",
            (
                from_hundredths(F.col("revenue_hundredths"))
                + F.zeroifnull("outsize_revenue")
            ).alias("revenue"),
        )
    )


def order_rates_table(lake: Lake) -> UpsertTable:
    """Return the table of the latest order metrics for each sliding window."""
    return UpsertTable(
        lake.spark, lake.path(GOLD, "order_rates"), _WINDOW_FIGURES, ["window_start"]
    )


def start_order_rate_windows(
    source_orders: DataFrame,
    lake: Lake,
    every: str | None = None,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Aggregate order count, GMV, cancellations and returns over sliding windows of the source insert time."""
    windowed_df = source_orders.groupBy(F.window("created_at", length, slide)).agg(
        F.count("*").alias("total_orders"),
        F.count_if(retail.has_status(retail.CANCELLED)).alias("cancelled_orders"),
        F.count_if(retail.has_status(retail.RETURNED)).alias("returned_orders"),
        F.zeroifnull(F.sum("final_amount")).alias("gmv_inr"),
    )
    window_bounds = F.col("window.start").alias("window_start"), F.col(
        "window.end"
    ).alias("window_end")
    metrics_df = windowed_df.select(*window_bounds, "*").drop("window")
    return start_stream(
        metrics_df,
        lake,
        "order_rate_windows",
        order_rates_table(lake).upsert,
        every,
        "update",
    )
