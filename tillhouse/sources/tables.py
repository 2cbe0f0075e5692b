"""Readers for input tables. A data folder holds one `<name>.parquet` file or folder per table."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.retail import DELIVERED, has_status
from tillhouse.operators.conform import replace_nan_with_null
from tillhouse.schema.feeds import ORDERS
from tillhouse.schema.platform import TableLayout
from tillhouse.schema.table import TableSchema
from tillhouse.sources.filesystem import join_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder or lake zone."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, table: TableSchema | TableLayout
) -> DataFrame:
    """Read a table with its declared schema. In feed tables, NaN means missing and is replaced with null."""
    df = spark.read.schema(table.struct).parquet(table_path(data_dir, table.name))
    return replace_nan_with_null(df) if isinstance(table, TableSchema) else df


def read_raw_table(spark: SparkSession, data_dir: str, table: TableSchema) -> DataFrame:
    """Read a table with the schema inferred from its files, for validation jobs."""
    return spark.read.parquet(table_path(data_dir, table.name))


def read_delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered orders, which are the orders that count as revenue."""
    return read_table(spark, data_dir, ORDERS).where(has_status(DELIVERED))


def create_report_df(
    spark: SparkSession, records: Iterable[dict], ddl: str
) -> DataFrame:
    """Create a small DataFrame of report or log records. Uses Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)
