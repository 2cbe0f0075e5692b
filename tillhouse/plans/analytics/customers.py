"""Customer analytics: cohort retention, value ranking and identity resolution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, month_start, calendar_months_between
from tillhouse.functions.numeric import (
    from_hundredths,
    percent,
    sum_hundredths,
    sum_out_of_range,
)
from tillhouse.functions.text import extract_digits, normalize_text
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import rank_descending
from tillhouse.operators.sizing import measured
from tillhouse.schema.feeds import CUSTOMERS, PERIOD_END
from tillhouse.sources.tables import read_delivered_orders, read_table

PHONE_DIGITS = 10


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each customer cohort, defined by month of first purchase."""
    amount = F.col("final_amount")
    revenue = from_hundredths(F.sum("exact")) + F.sum("outsize")
    active_months = (
        read_delivered_orders(spark, data_dir)
        .dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", month_start(F.col("order_date")).alias("month"))
        .agg(
            sum_hundredths(amount).alias("exact"),
            sum_out_of_range(amount).alias("outsize"),
        )
    )
    cohorts = (
        active_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort",
            calendar_months_between(F.col("month"), F.col("cohort")).alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("active_customers"), revenue.alias("revenue"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return cohorts.select(
        month_label(F.col("cohort")).alias("cohort_month"),
        "months_since",
        "active_customers",
        "cohort_size",
        percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
        "revenue",
    )


def customer_value_ranking(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Rank customers by revenue, with recency, frequency, cumulative revenue share and value decile."""
    customers = (
        read_delivered_orders(spark, data_dir)
        .where(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_rows"),
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            (
                sum_hundredths(F.col("final_amount"))
                + 100 * sum_out_of_range(F.col("final_amount"))
            ).alias("revenue"),
        )
    )
    return rank_descending(customers, "revenue").select(
        "customer_id",
        "order_rows",
        "recency_days",
        from_hundredths(F.col("revenue")).alias("revenue"),
        F.col("dense_rank").alias("revenue_rank"),
        percent(F.col("value_down_to"), F.col("value_total")).alias(
            "cumulative_share_pct"
        ),
        F.expr("CAST(10 * rows_above div row_total + 1 AS int)").alias("value_decile"),
    )


def build_account_edges(customers: DataFrame) -> DataFrame:
    """Build edges between accounts that share an email address or the last ten digits of a phone number.

    Each account is linked to the lowest account ID with the same contact rather than pairwise, so the edge
    count grows linearly with the number of accounts sharing a contact.
    """
    email = normalize_text(F.col("customer_email"))
    digits = extract_digits(F.col("customer_contact_no"))
    valid_contacts = F.array(
        F.when(email.rlike(r"(?s)\A[^@]+@."), email),
        F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))),
    )
    contacts = customers.select(
        "customer_id", F.explode(valid_contacts).alias("contact")
    ).dropna()
    # Contacts are only compared for equality, so hash them to keep PII out of scratch storage and query plans.
    contacts = contacts.withColumn("contact", F.sha2("contact", 256))
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("dst"), F.count("*").alias("uses"))
        .where(F.col("uses") > 1)
    )
    edges = lookup_join(contacts, measured(shared_contacts), "contact").where(
        F.isnotnull("dst")
    )
    return edges.select(F.col("customer_id").alias("src"), "dst")


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts connected by shared emails or phone numbers to find duplicates with different IDs."""
    customers = read_table(spark, data_dir, CUSTOMERS).where(F.isnotnull("customer_id"))
    clusters = connected_components(build_account_edges(customers)).withColumnRenamed(
        "node", "customer_id"
    )
    return (
        customers.select("customer_id")
        .distinct()
        .join(clusters, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("component", "customer_id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )
