"""Approximate aggregates from mergeable sketches, computed in a single pass with bounded memory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, month_start
from tillhouse.operators.frames import union_all
from tillhouse.schema.feeds import FEEDS, ORDERS
from tillhouse.sources.lake import GOLD, Lake
from tillhouse.sources.tables import read_delivered_orders, read_table

# 2^14 HyperLogLog registers take 16 KB and give a standard error of 0.8%.
HLL_BITS = 14
# A percentile's rank error is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 5000
PERCENTILES = (10, 25, 50, 75, 90, 99)
# With this many counters, the error in a value's count is below 0.05% of the row count.
FREQUENT_ITEM_COUNTERS = 8192
# Per-task sketches are first merged into this many buckets, so that no single task merges them all.
MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % MERGE_BUCKETS).alias("lane")


def _sketch_input(col_name: str) -> Column:
    """Hash non-null values so that the sketch accepts any type and does not skip empty strings."""
    return F.when(F.isnotnull(col_name), F.xxhash64(col_name))


def _merged_estimate(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def approx_unique_customers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per region and month, including totals where rolled-up dimensions are null.

    One small sketch is persisted per region and month, and every total is a union of those sketches.
    """
    customer_sketch = F.hll_sketch_agg(_sketch_input("customer_id"), HLL_BITS)
    sketches = (
        read_delivered_orders(spark, data_dir)
        .dropna(subset=["customer_id", "customer_region", "order_date"])
        .groupBy("customer_region", month_start(F.col("order_date")).alias("month"))
        .agg(F.count("*").alias("order_rows"), customer_sketch.alias("customers"))
        .withColumn("month", month_label(F.col("month")))
    )
    stored_sketches = Lake.open(spark, lake_root).replace(
        GOLD, "customer_sketches", sketches
    )
    return stored_sketches.cube("customer_region", "month").agg(
        F.sum("order_rows").alias("order_rows"),
        _merged_estimate("customers").alias("approx_customers"),
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of delivered order value per category, using actual amounts without interpolation."""
    values = F.percentile_approx(
        "final_amount",
        [percentile / 100 for percentile in PERCENTILES],
        QUANTILE_ACCURACY,
    )
    return (
        read_delivered_orders(spark, data_dir)
        .dropna(subset=["product_category", "final_amount"])
        .groupBy("product_category")
        .agg(
            F.count("*").alias("order_rows"),
            F.map_from_arrays(F.lit(list(PERCENTILES)), values).alias("values"),
        )
        .select(
            "product_category",
            "order_rows",
            F.explode("values").alias("percentile_no", "order_value"),
        )
        .select("product_category", "percentile_no", "order_rows", "order_value")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers, products and cities that account for at least 1% of all orders.

    The reporting threshold is an estimated 0.9%, to allow for sketch error.
    """
    columns = ["customer_id", "product_id", "customer_location"]
    partial_sketches = (
        read_table(spark, data_dir, ORDERS)
        .select(_merge_bucket(), *columns)
        .groupBy("lane")
        .agg(
            F.count("*").alias("rows"),
            *(
                F.expr(f"approx_top_k_accumulate({c}, {FREQUENT_ITEM_COUNTERS})").alias(
                    c
                )
                for c in columns
            ),
        )
    )
    merged_sketches = (
        partial_sketches.unpivot("rows", columns, "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {FREQUENT_ITEM_COUNTERS})").alias(
                "sketch"
            ),
        )
    )
    # At most 111 values can each account for 0.9% of the rows, so the top 200 include them all.
    frequent_items = merged_sketches.select(
        "*", F.inline(F.expr("approx_top_k_estimate(sketch, 200)"))
    )
    return frequent_items.where(
        F.isnotnull("item") & (F.col("count") >= 0.009 * F.col("total_rows"))
    ).select(
        "column_name",
        F.col("item").alias("key_value"),
        F.col("count").alias("approx_rows"),
        "total_rows",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, maximum string length and approximate distinct count."""
    inputs = [_merge_bucket()]
    partial_aggs = [F.count("*").alias("rows")]
    profiles = []
    row_count = F.zeroifnull(F.sum("rows"))
    for index, (name, dtype) in enumerate(df.dtypes):
        hash_col, length_col, non_null_col = (
            f"{prefix}_{index}" for prefix in ("hashes", "lengths", "filled")
        )
        length = F.length(name) if dtype == "string" else F.lit(None).cast("int")
        inputs += [_sketch_input(name).alias(hash_col), length.alias(length_col)]
        partial_aggs += [
            F.count(hash_col).alias(non_null_col),
            F.max(length_col).alias(length_col),
            F.hll_sketch_agg(hash_col, HLL_BITS).alias(hash_col),
        ]
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                row_count.alias("row_count"),
                (row_count - F.zeroifnull(F.sum(non_null_col))).alias("null_count"),
                F.max(length_col).alias("max_length"),
                _merged_estimate(hash_col).alias("approx_distinct"),
            )
        )
    partial_stats = df.select(inputs).groupBy("lane").agg(*partial_aggs)
    return partial_stats.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four feeds without exposing any raw values."""
    return union_all(
        profile_columns(read_table(spark, data_dir, feed)).select(
            F.lit(feed.name).alias("table_name"), "*"
        )
        for feed in FEEDS
    )
