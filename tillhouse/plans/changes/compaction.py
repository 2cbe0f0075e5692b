"""Compact the small files left by nightly appends into a few large files per month partition."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_or_unknown
from tillhouse.operators.comparison import null_cells, require_same_rows
from tillhouse.plans.ingest.bronze import parse_bronze_rows
from tillhouse.schema.feeds import ORDERS
from tillhouse.sources.deliveries import read_deliveries
from tillhouse.sources.filesystem import join_path, create_folder
from tillhouse.sources.lake import BRONZE, Lake
from tillhouse.sources.rewrite import StagedRewrite
from tillhouse.sources.tables import create_report_df

TARGET_FILE_BYTES = 128 << 20


def _month_of_file(path_column: str) -> Column:
    return F.regexp_extract(path_column, r".*/month=([^/]+)/", 1).alias("month")


@dataclass(frozen=True)
class MonthlyTable:
    """A bronze table partitioned by month, where each delivery is appended as separate files."""

    lake: Lake
    name: str
    ddl: str
    date_column: str

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self.lake.table_path(BRONZE, self.name)

    def read(self, *months: str) -> DataFrame:
        """Read the given month partitions (all by default), deriving `month` from each row's file path."""
        create_folder(self.lake.spark, self.path)
        paths = [join_path(self.path, f"month={month}") for month in months] or [
            self.path
        ]
        df = self.lake.spark.read.schema(self.ddl).parquet(
            *paths, recursiveFileLookup=True
        )
        return df.select("*", _month_of_file("_metadata.file_path"))

    def file_sizes(self) -> dict[str, tuple[int, int]]:
        """Return the data file count and total bytes of each month partition."""
        files = self.lake.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        partition_stats = files.groupBy(_month_of_file("path")).agg(
            F.count("*"), F.sum("length")
        )
        return {
            month: (count, size) for month, count, size in partition_stats.collect()
        }

    def append_deliveries(self, df: DataFrame) -> None:
        """Append the deliveries that are not already in the table."""
        self._rewrite.finish()
        new_rows = df.join(
            self.read().select("delivery_id").distinct(), "delivery_id", "left_anti"
        )
        output_df = new_rows.withColumns(
            {
                "month": month_or_unknown(F.col(self.date_column)),
                "batch": F.col("delivery_id"),
            }
        )
        output_df.write.parquet(
            self.path, mode="append", partitionBy=["month", "batch"]
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Rewrite only the partitions that have more files than needed at `target_bytes` per file."""
        self._rewrite.finish()
        file_counts = {
            month: (count, math.ceil(size / target_bytes))
            for month, (count, size) in self.file_sizes().items()
        }
        if target_counts := {
            month: target
            for month, (count, target) in file_counts.items()
            if count > target
        }:
            df = self.read(*target_counts)
            self._rewrite.run(
                _with_file_numbers(df, target_counts),
                lambda staged: require_same_rows(df, staged),
            )

    @property
    def _rewrite(self) -> StagedRewrite:
        return StagedRewrite(self.lake, f"{BRONZE}-{self.name}", self._replace_months)

    def _replace_months(self, df: DataFrame) -> None:
        repartitioned = df.repartitionById(
            df.agg(F.max("file_no")).first()[0] + 1, "file_no"
        ).drop("file_no")
        writer = repartitioned.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy="month")


def _with_file_numbers(df: DataFrame, file_counts: Mapping[str, int]) -> DataFrame:
    """Add `file_no` by hashing each month's rows into a separate range of file numbers."""
    month_index = (
        F.array_position(F.lit(list(file_counts)), F.col("month")).cast("int") - 1
    )
    offset, count = (
        F.get(F.lit(list(values)), month_index)
        for values in (
            accumulate(file_counts.values(), initial=0),
            file_counts.values(),
        )
    )
    return df.withColumn("file_no", offset + F.pmod(F.hash(*df.columns), count))


def order_records_table(lake: Lake) -> MonthlyTable:
    """Return the table of all delivered order records, partitioned by order month."""
    return MonthlyTable(
        lake,
        "order_records",
        f"delivery_id bigint, line_no bigint, {ORDERS.ddl}",
        "order_date",
    )


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append delivered orders to bronze, compact small files, and report file and row statistics per month."""
    table = order_records_table(Lake.open(spark, lake_root))
    table.append_deliveries(parse_bronze_rows(read_deliveries(spark, data_dir), ORDERS))
    before = table.file_sizes()
    table.compact(target_bytes)
    file_stats = (
        {
            "month": month,
            "files_before": before[month][0],
            "bytes_before": before[month][1],
            "files_after": count,
        }
        for month, (count, _) in table.file_sizes().items()
    )
    row_stats = (
        table.read()
        .groupBy("month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("delivery_id").alias("deliveries"),
            F.count_distinct("order_id").alias("distinct_orders"),
            null_cells(ORDERS.column_names).alias("null_cells"),
        )
    )
    schema = (
        "month string, files_before bigint, bytes_before bigint, files_after bigint"
    )
    return row_stats.join(create_report_df(spark, file_stats, schema), "month")
