"""Point-in-time membership lookups, and validation of membership terms and discounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import retail
from tillhouse.operators.intervals import contains_day, collect_merged_intervals
from tillhouse.operators.joins import lookup_join
from tillhouse.schema.feeds import CUSTOMERS, ORDERS
from tillhouse.sources.tables import read_table


def get_membership_terms(customers: DataFrame) -> DataFrame:
    """Return the membership `start` and `end` dates for each row where `is_prime_customer` is true."""
    start = F.col("prime_start_date").alias("start")
    end = F.col("prime_end_date").alias("end")
    return customers.where("is_prime_customer").select("customer_id", start, end)


def build_membership_calendar(customers: DataFrame) -> DataFrame:
    """Return one row per member, with all of their membership terms merged into `intervals`."""
    return collect_merged_intervals(get_membership_terms(customers), "customer_id")


def with_membership(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `is_prime_active` from `build_membership_calendar` output. Duplicate customers never cause join fan-out."""
    is_active = contains_day(F.col("intervals"), F.col("order_date"))
    return lookup_join(orders, calendar, "customer_id").select(
        *orders.columns, is_active.alias("is_prime_active")
    )


def membership_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each customer's expected one-year membership term and check whether the stored dates match."""
    start = F.when(F.col("is_prime_customer"), F.col("prime_start_date"))
    end = retail.membership_end(start)
    dates_match = start.eqNullSafe(F.col("prime_start_date")) & end.eqNullSafe(
        F.col("prime_end_date")
    )
    return read_table(spark, data_dir, CUSTOMERS).select(
        "customer_id",
        start.alias("term_start"),
        end.alias("term_end"),
        dates_match.alias("stored_agrees"),
    )


def discount_band_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each order's discount against the band allowed for the customer's membership status at order time."""
    calendar = build_membership_calendar(read_table(spark, data_dir, CUSTOMERS))
    min_discount, max_discount = retail.discount_band(F.col("is_prime_active"))
    return with_membership(read_table(spark, data_dir, ORDERS), calendar).select(
        "order_id",
        "customer_id",
        "discount_pct",
        "is_prime_active",
        min_discount.alias("band_low"),
        max_discount.alias("band_high"),
        F.col("discount_pct").between(min_discount, max_discount).alias("in_band"),
    )
