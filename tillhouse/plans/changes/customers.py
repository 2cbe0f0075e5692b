"""SCD Type 2 history of customer location and membership."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import get_consistent_values, latest_per_key, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merge import build_scd2_history
from tillhouse.plans.marts.silver import MEMBERSHIP_COLUMNS
from tillhouse.schema.feeds import CUSTOMERS, ORDERS
from tillhouse.sources.deliveries import (
    ARRIVAL_ORDER_COLUMNS,
    RECORD_ID_COLUMNS,
    arrival_order,
    parse_feed_rows,
    read_deliveries,
)
from tillhouse.sources.lake import SILVER, Lake
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table

HISTORY = "customer_history"
TRACKED_COLUMNS = ("customer_location", "customer_region", *MEMBERSHIP_COLUMNS)


def customer_history(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 customer table, which excludes names, emails and phone numbers.

    The initial version comes from the master table, provided its rows for that customer are consistent. Each
    delivered change starts a new version. Rebuilding from all deliveries orders late-arriving files correctly
    and makes reprocessing a file idempotent.
    """
    key = CUSTOMERS.key
    master = get_consistent_values(
        read_table(spark, data_dir, CUSTOMERS), key, TRACKED_COLUMNS
    ).where("agreed")
    records = parse_feed_rows(
        read_deliveries(spark, data_dir), CUSTOMERS, keep=ARRIVAL_ORDER_COLUMNS
    )
    records = records.where(F.isnotnull(key)).select(
        key, *TRACKED_COLUMNS, *ARRIVAL_ORDER_COLUMNS
    )
    updates = latest_per_key(records, [key, "delivered_at"], arrival_order())
    states = union_all(
        [master, updates.withColumnRenamed("delivered_at", "valid_from")]
    )
    history = build_scd2_history(states, key, TRACKED_COLUMNS)
    return Lake.open(spark, lake_root).replace(SILVER, HISTORY, history)


def orders_with_customer_as_of(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Join each delivered order record to the customer version valid as of its `delivered_at`.

    Each customer's versions are collected into one array to avoid join fan-out. The array holds at most one
    version per delivery timestamp.
    """
    version_columns = ("version_no", "valid_from", "valid_to", *TRACKED_COLUMNS)
    history = customer_history(spark, data_dir, lake_root).groupBy(CUSTOMERS.key)
    history = history.agg(
        F.sort_array(F.collect_list(F.struct(*version_columns))).alias("versions")
    )
    order_columns = (
        *RECORD_ID_COLUMNS,
        "delivered_at",
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "final_amount",
    )
    orders = materialize(
        parse_feed_rows(
            read_deliveries(spark, data_dir), ORDERS, keep=ARRIVAL_ORDER_COLUMNS
        ).select(*order_columns)
    )
    candidates = F.filter(
        "versions",
        lambda v: v.valid_from.isNull() | (v.valid_from <= F.col("delivered_at")),
    )
    joined = lookup_join(orders, history, CUSTOMERS.key).withColumn(
        "version", F.try_element_at(candidates, F.lit(-1))
    )
    match_status = (
        F.when(F.isnotnull("version"), "found")
        .when(F.isnotnull("versions"), "not_yet_known")
        .otherwise("missing")
    )
    return joined.select(
        *order_columns, match_status.alias("customer_match"), "version.*"
    )
