"""Weighted equivalents of silver orders and reviews, for reports that read directly from the feeds.

They produce the same metrics as the stored silver tables. Where duplicate join keys fan out rows in silver,
these keep a single weighted row, and they join only the columns that the report requests.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.retail import DELIVERED, has_status, is_member_on
from tillhouse.operators.joins import KeySample
from tillhouse.operators.weighted import weighted_join
from tillhouse.plans.marts.silver import MEMBERSHIP_COLUMNS
from tillhouse.schema.feeds import CUSTOMERS, FEEDBACK, ORDERS, PRODUCTS
from tillhouse.sources.tables import read_table


def order_facts(
    spark: SparkSession,
    data_dir: str,
    status: str | None = DELIVERED,
    customer_columns: Sequence[str] = (),
    product_columns: Sequence[str] = (),
) -> DataFrame:
    """Return weighted silver orders filtered by `status`, or all orders if `status` is None."""
    orders, customers, products = (
        read_table(spark, data_dir, feed) for feed in (ORDERS, CUSTOMERS, PRODUCTS)
    )
    if status is not None:
        orders = orders.where(has_status(status))
    sample = KeySample(orders, "product_id", "customer_id")
    with_products = weighted_join(
        orders, products, "product_id", product_columns, sample
    )
    return weighted_join(
        with_products, customers, "customer_id", customer_columns, sample
    )


def segmented_order_facts(
    spark: SparkSession, data_dir: str, customer_columns: Sequence[str] = ()
) -> DataFrame:
    """Return weighted delivered orders with `is_prime_active`, the customer's membership status at order time."""
    facts = order_facts(
        spark, data_dir, customer_columns=(*customer_columns, *MEMBERSHIP_COLUMNS)
    )
    return facts.withColumn("is_prime_active", is_member_on(F.col("order_date")))


def review_facts(
    spark: SparkSession, data_dir: str, order_columns: Sequence[str] = ()
) -> DataFrame:
    """Return weighted silver reviews."""
    feedback, orders = (
        read_table(spark, data_dir, feed) for feed in (FEEDBACK, ORDERS)
    )
    return weighted_join(feedback, orders, "order_id", order_columns)
