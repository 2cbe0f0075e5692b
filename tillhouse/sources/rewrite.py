"""Crash-safe overwrite of a dataset with rows derived from that same dataset."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.sources.filesystem import (
    COMPLETE_MARKER,
    join_path,
    create_managed_folder,
    exists,
    touch,
)
from tillhouse.sources.lake import PROGRESS, Lake, compressed_writer

_APPLIED = "_APPLIED"


@dataclass(frozen=True)
class StagedRewrite:
    """Stages and verifies new rows before calling `write` to overwrite the dataset.

    If the write is interrupted, the staged copy is the source of truth, so call `finish` before reading or changing
    the dataset. A run deletes the staging folder it created; a copy left by an interrupted run stays until overwritten.
    """

    lake: Lake
    name: str
    write: Callable[[DataFrame], object]

    @property
    def _staging(self) -> str:
        return self.lake.path(PROGRESS, "rewrites", self.name)

    def finish(self) -> None:
        """Apply a pending rewrite that was staged and verified, if there is one."""
        spark = self.lake.spark
        staging_path = self._staging
        if exists(spark, join_path(staging_path, COMPLETE_MARKER)) and not exists(
            spark, join_path(staging_path, _APPLIED)
        ):
            self._apply(spark.read.parquet(staging_path))

    def run(self, df: DataFrame, verify: Callable[[DataFrame], None]) -> None:
        """Stage, verify and write `df`. `verify` should raise if the staged data is invalid."""
        spark = self.lake.spark
        staging_path = self._staging
        managed_folder = (
            None
            if exists(spark, staging_path)
            else create_managed_folder(spark, staging_path)
        )
        compressed_writer(df).mode("overwrite").parquet(staging_path)
        staged_df = spark.read.schema(df.schema).parquet(staging_path)
        verify(staged_df)
        touch(spark, join_path(staging_path, COMPLETE_MARKER))
        self._apply(staged_df)
        if managed_folder:
            managed_folder.remove()

    def _apply(self, staged_df: DataFrame) -> None:
        self.write(staged_df)
        touch(self.lake.spark, join_path(self._staging, _APPLIED))
