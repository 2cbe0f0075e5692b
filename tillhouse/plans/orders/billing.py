"""Order pricing, billing audits and payment rule validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import retail
from tillhouse.functions.conditions import any_of
from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.frames import get_consistent_values
from tillhouse.operators.joins import KeySample, lookup_join
from tillhouse.schema.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.sources.tables import read_table

BILLING_TOLERANCE = 0.005
_DUE_COLUMN_NAMES = {
    "unit_price_tax": "due_tax",
    "total_amount": "due_total",
    "total_discount": "due_discount",
    "final_amount": "due_final",
}
_CUSTOMER_COLUMNS = ("customer_location", "customer_region")
_PRODUCT_COLUMNS = ("product_name", "product_category", "unit_price")


def _amounts_due() -> dict[str, Column]:
    return retail.calculate_order_amounts(
        F.col("unit_price"), F.col("order_qty"), F.col("discount_pct")
    )


def price_orders(orders: DataFrame) -> DataFrame:
    """Calculate tax, total, discount and final amount from the unit price, quantity and discount rate."""
    return orders.withColumns(_amounts_due())


def apply_master_data(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Overwrite each order's location, region, product name, category and unit price with master data.

    `customer_match` and `product_match` are "found", "ambiguous" (conflicting master rows for the key) or "missing".
    Values are populated only for "found" matches and are null otherwise. The joins never duplicate an order.
    """
    prices = products.withColumnRenamed("retail_price_per_unit", "unit_price")
    lookups = (
        ("customer_id", "customer_match", customers, _CUSTOMER_COLUMNS),
        ("product_id", "product_match", prices, _PRODUCT_COLUMNS),
    )
    match_status = (
        F.when(F.col("agreed"), "found")
        .when(~F.col("agreed"), "ambiguous")
        .otherwise("missing")
    )
    enriched = orders.drop(*_CUSTOMER_COLUMNS, *_PRODUCT_COLUMNS)
    key_sample = KeySample(orders, "customer_id", "product_id")
    for join_key, match_column, master_df, columns in lookups:
        enriched = lookup_join(
            enriched,
            get_consistent_values(master_df, join_key, columns),
            join_key,
            key_sample,
        )
        enriched = enriched.withColumn(match_column, match_status).drop("agreed")
    return enriched


def restamp_and_reprice_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every order with current master data and recalculate its amounts at the current retail price."""
    tables = (
        read_table(spark, data_dir, feed) for feed in (ORDERS, CUSTOMERS, PRODUCTS)
    )
    return price_orders(apply_master_data(*tables)).select(
        "order_id",
        "customer_id",
        "product_id",
        "customer_match",
        "product_match",
        *_CUSTOMER_COLUMNS,
        *_PRODUCT_COLUMNS,
        *_DUE_COLUMN_NAMES,
    )


def order_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose billed amounts differ from those recalculated from price, quantity and discount."""
    expected_amounts = _amounts_due()
    mismatches = {
        name: F.abs(F.col(name) - amount) > BILLING_TOLERANCE
        for name, amount in expected_amounts.items()
    }
    mismatched_orders = read_table(spark, data_dir, ORDERS).where(
        any_of(mismatches.values())
    )
    return mismatched_orders.select(
        "order_id",
        *(
            amount.alias(_DUE_COLUMN_NAMES[name])
            for name, amount in expected_amounts.items()
        ),
        concat_matching_names(mismatches).alias("wrong_columns"),
    )


def payment_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each order's payment method against its amount, and its payment status against its order status."""
    allowed_methods = retail.allowed_payment_methods(F.col("final_amount"))
    expected_status = retail.expected_payment_status(F.col("order_status"))
    return read_table(spark, data_dir, ORDERS).select(
        "order_id",
        F.array_join(allowed_methods, ",").alias("allowed_methods"),
        F.array_contains(allowed_methods, F.col("payment_method")).alias("method_ok"),
        expected_status.alias("expected_payment_status"),
        (F.col("payment_status") == expected_status).alias("status_ok"),
    )
