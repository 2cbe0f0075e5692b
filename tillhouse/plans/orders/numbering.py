"""Generate sequential business IDs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.ordering import number_rows
from tillhouse.schema.feeds import ORDERS
from tillhouse.sources.tables import read_table


def format_id(number: Column, prefix: str, width: int) -> Column:
    """Return `prefix` followed by `number`, zero-padded to at least `width` digits without truncation."""
    digits = number.cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    )


def assign_order_numbers(
    spark: SparkSession, data_dir: str, prefix: str = "ORD-", width: int = 5
) -> DataFrame:
    """Assign new consecutive IDs by order date. The result is deterministic regardless of input partitioning."""
    columns = ("order_date", "order_id", "customer_id", "product_id")
    orders = read_table(spark, data_dir, ORDERS).select(*columns)
    numbered = number_rows(orders, [F.asc_nulls_last(name) for name in columns])
    return numbered.select(
        format_id(F.col("position"), prefix, width).alias("new_order_id"), *columns
    )
