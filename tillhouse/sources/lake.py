"""Data lake access. Datasets are organized into zones under one root, which can be any URI Spark can write to."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.dates import timestamp_ntz_lit
from tillhouse.session import run_concurrently
from tillhouse.sources.filesystem import join_path, exists, qualify_path
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import create_report_df, table_path

LANDING = "landing"
BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"
REJECTED = "rejected"
CATALOG = "catalog"
EXTRACTS = "extracts"
EXPORTS = "exports"
MODELS = "models"
REPORTS = "reports"
AUDIT = "audit"
PROGRESS = "progress"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the lake stores timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def with_generated_at(df: DataFrame) -> DataFrame:
    """Add the current time as `generated_at`."""
    return df.withColumn("generated_at", timestamp_ntz_lit(utc_now()))


def compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses the session's Parquet codec if set, otherwise Zstandard for much smaller files."""
    return df.write.option(
        "compression",
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )


@dataclass(frozen=True)
class Lake:
    """Reads and writes datasets by zone and name. A Parquet zone can serve as any job's data folder."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Lake":
        """Open the lake at `root`. If omitted, create a temporary lake that is deleted on application exit."""
        return cls(
            spark, qualify_path(spark, root or create_scratch_folder(spark, "lake"))
        )

    def path(self, zone: str, *parts: str) -> str:
        """Return the path of a zone, or of a location within it."""
        return join_path(self.root, zone, *parts)

    def table_path(self, zone: str, name: str) -> str:
        """Return the path of a Parquet table."""
        return table_path(self.path(zone), name)

    def has(self, zone: str, name: str) -> bool:
        """Return whether a Parquet table exists."""
        return exists(self.spark, self.table_path(zone, name))

    def read(
        self, zone: str, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a Parquet table. Passing `schema` avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.table_path(zone, name))

    def replace(
        self, zone: str, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        compressed_writer(df).parquet(
            self.table_path(zone, name), mode="overwrite", partitionBy=partition_by
        )
        return self.read(zone, name, df.schema)

    def replace_all(
        self, zone: str, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and overwrite independent tables concurrently, and return the written tables by name."""

        def build_table(name: str) -> DataFrame:
            return self.replace(zone, name, builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, *(partial(build_table, name) for name in builders)
                ),
            )
        )

    def replace_partitions(
        self, zone: str, name: str, df: DataFrame, partition_by: str
    ) -> DataFrame:
        """Overwrite only the partitions present in `df`, and read back the full table."""
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.table_path(zone, name), mode="overwrite", partitionBy=partition_by
        )
        return self.read(zone, name, df.schema)

    def append(self, zone: str, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a Parquet table and read back the full table."""
        df.write.parquet(self.table_path(zone, name), mode="append")
        return self.read(zone, name, df.schema)

    def write_report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Overwrite a report with one JSON document per row, and read it back."""
        path = self.path(REPORTS, f"{name}.json")
        options = {
            "ignoreNullFields": False,
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        }
        report_df.write.mode("overwrite").options(**options).json(path)
        return self.spark.read.options(**options).schema(report_df.schema).json(path)

    def read_report(self, name: str, ddl: str) -> DataFrame:
        """Read the fields in `ddl` from a report. Return an empty DataFrame if the report does not exist."""
        path = self.path(REPORTS, f"{name}.json")
        return (
            self.spark.read.schema(ddl).json(path)
            if exists(self.spark, path)
            else create_report_df(self.spark, [], ddl)
        )
