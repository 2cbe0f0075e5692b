"""Stream-stream join of reviews and orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.retail import sentiment
from tillhouse.operators.joins import find_hot_keys
from tillhouse.sources.increments import AppendTable, SnapshotTable
from tillhouse.sources.lake import PROGRESS, SILVER, Lake
from tillhouse.sources.tables import create_report_df
from tillhouse.streaming.runtime import distinct_rows, start_stream

REVIEW_WITHIN_DAYS = 45
# Number of salt buckets. The salt is part of the state key, so this must not change while a checkpoint is in use.
HOT_ID_SLICES = 64
# Time bucket size. An existing stream keeps the value it was first started with.
PERIOD_DAYS = 16 * REVIEW_WITHIN_DAYS
_PAIR = """
    feedback_id string, order_id string, review_date date, order_date date, product_id string, customer_id string,
    days_to_review int, sentiment string
"""


def matched_reviews_table(lake: Lake) -> AppendTable:
    """Return the table of matched review-order pairs."""
    return AppendTable(lake.spark, lake.path(SILVER, "matched_reviews"), _PAIR)


def _get_or_create_state_layout(
    lake: Lake, reviews_df: DataFrame
) -> tuple[list[str], int]:
    """Return the hot order ids and period length in days, persisted on first start as state keys depend on them."""
    hot_ids_table = SnapshotTable(
        lake.spark, lake.path(PROGRESS, "hot_order_ids"), "order_id string"
    )
    period_table = SnapshotTable(
        lake.spark, lake.path(PROGRESS, "review_period"), "days int"
    )
    if not hot_ids_table.steps():
        period_table.publish(
            create_report_df(lake.spark, [{"days": PERIOD_DAYS}], period_table.ddl)
        )
        hot_id_records = (
            {"order_id": order_id} for order_id in find_hot_keys(reviews_df, "order_id")
        )
        hot_ids_table.publish(
            create_report_df(lake.spark, hot_id_records, hot_ids_table.ddl)
        )
    # State saved without a period length uses the minimum length.
    period_days = (
        period_table.read().first().days if period_table.steps() else REVIEW_WITHIN_DAYS
    )
    return [
        row.order_id for row in hot_ids_table.read().dropna().collect()
    ], period_days


def prepare_join_inputs(
    feedback: DataFrame,
    orders: DataFrame,
    hot_ids: list[str],
    period_days: int = PERIOD_DAYS,
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate both inputs and add the extra join keys `period` (time bucket) and `slice` (salt).

    Periods spread an order id that is reused over time across many state keys. A review is emitted twice only if its
    order could fall in the previous period. Hot ids use shorter periods and are also salted: their reviews are hashed
    into salt buckets, and their orders are replicated to every bucket.
    """

    def get_period(date_col: str, lookback_days: int = 0) -> Column:
        period_length = F.when(
            F.col("order_id").isin(hot_ids), REVIEW_WITHIN_DAYS
        ).otherwise(period_days)
        return F.floor((F.unix_date(date_col) - lookback_days) / period_length)

    num_salts = F.when(F.col("order_id").isin(hot_ids), HOT_ID_SLICES).otherwise(1)
    reviews_df = distinct_rows(
        feedback.dropna(subset=["order_id", "review_date"]),
        keep=["feedback_id", "order_id", "review_date", "review_score"],
    ).withColumn(
        "period",
        F.explode(
            F.sequence(
                get_period("review_date", REVIEW_WITHIN_DAYS), get_period("review_date")
            )
        ),
    )
    orders_df = distinct_rows(
        orders.dropna(subset=["order_id", "order_date"]),
        keep=["order_id", "order_date", "product_id", "customer_id"],
    ).withColumn("period", get_period("order_date"))
    return (
        reviews_df.withColumn(
            "slice",
            F.pmod(F.xxhash64("feedback_id", "review_date"), num_salts).cast("int"),
        ),
        orders_df.withColumn("slice", F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def start_review_order_match(
    feedback: DataFrame,
    orders: DataFrame,
    reviews_so_far: DataFrame,
    lake: Lake,
    every: str | None = None,
) -> StreamingQuery:
    """Join each review to its order if written within 45 days after it, regardless of which arrives first.

    Both inputs are deduplicated. `reviews_so_far` is used only on the first start, to detect hot order ids.
    """
    reviews_df, orders_df = prepare_join_inputs(
        feedback, orders, *_get_or_create_state_layout(lake, reviews_so_far)
    )
    joined_df = reviews_df.join(orders_df, ["order_id", "period", "slice"]).select(
        "feedback_id",
        "order_id",
        "review_date",
        "order_date",
        "product_id",
        "customer_id",
        F.datediff("review_date", "order_date").alias("days_to_review"),
        sentiment(F.col("review_score")).alias("sentiment"),
    )
    matched_df = joined_df.where(F.col("days_to_review").between(0, REVIEW_WITHIN_DAYS))
    return start_stream(
        matched_df, lake, "review_order_match", matched_reviews_table(lake).write, every
    )
