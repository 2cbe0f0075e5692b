"""Membership analytics: daily active members and spend uplift."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, month_start
from tillhouse.functions.numeric import money_sum
from tillhouse.operators.frames import union_all
from tillhouse.operators.intervals import merge_intervals
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.orders.membership import get_membership_terms
from tillhouse.schema.feeds import CUSTOMERS, PERIOD_END, PERIOD_START
from tillhouse.sources.tables import read_delivered_orders, read_table


def active_members_by_day(
    spark: SparkSession,
    data_dir: str,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END,
) -> DataFrame:
    """Count active, newly joined and newly lapsed members for each day of the period.

    Each continuous membership interval emits a start event and a lapse event, and the active count is their running
    total. Intervals are never exploded into days, and the final window processes only one row per date.
    """
    intervals = merge_intervals(
        get_membership_terms(read_table(spark, data_dir, CUSTOMERS)), "customer_id"
    )
    events = F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("change")),
    )
    calendar = spark.range((last_day - first_day).days + 1, numPartitions=1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"),
        F.lit(0).alias("change"),
    )
    clamped_date = F.greatest("day", F.lit(first_day - timedelta(days=1))).alias(
        "calendar_date"
    )
    daily_changes = (
        calendar.unionByName(intervals.select(F.inline(events)))
        .where(F.col("day") <= last_day)
        .groupBy(clamped_date)
        .agg(
            F.count_if(F.col("change") > 0).alias("joined"),
            F.count_if(F.col("change") < 0).alias("lapsed"),
        )
    )
    active_count = F.sum(F.col("joined") - F.col("lapsed")).over(
        Window.orderBy("calendar_date")
    )
    daily_counts = daily_changes.select(
        "calendar_date", active_count.alias("active_members"), "joined", "lapsed"
    )
    return daily_counts.where(F.col("calendar_date") >= first_day)


def prime_spend_uplift(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Compare orders, spend and discounts in the `days` days before and after members first join, by start month.

    The start date belongs to the "after" period.
    """
    members = (
        get_membership_terms(read_table(spark, data_dir, CUSTOMERS))
        .dropna(subset=["customer_id", "start"])
        .groupBy("customer_id")
        .agg(F.min("start").alias("start"))
    )
    offset = F.col("offset")
    orders_in_range = (
        lookup_join(read_delivered_orders(spark, data_dir), members, "customer_id")
        .select(
            "start",
            F.datediff("order_date", "start").alias("offset"),
            "final_amount",
            "total_discount",
        )
        .where(offset.between(-days, days - 1))
    )
    periods = {"before": offset < 0, "after": offset >= 0}
    amounts = {"revenue": F.col("final_amount"), "discount": F.col("total_discount")}
    by_month = union_all([members, orders_in_range]).groupBy(
        month_start(F.col("start")).alias("start_month")
    )
    return by_month.agg(
        F.count("customer_id").alias("members"),
        *(
            F.count_if(in_period).alias(f"orders_{period}")
            for period, in_period in periods.items()
        ),
        *(
            money_sum(F.when(in_period, amount)).alias(f"{name}_{period}")
            for name, amount in amounts.items()
            for period, in_period in periods.items()
        ),
    ).withColumn("start_month", month_label(F.col("start_month")))
