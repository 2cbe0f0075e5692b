"""Incremental Parquet tables written in numbered steps, for jobs that must be safe to restart.

Each step is written to its own folder and committed by a marker file, so readers never see a partial write.
Writes are idempotent: rewriting a step overwrites it instead of duplicating its rows. A table supports
only one writer at a time. Cleanup of superseded folders is left to the storage retention policy.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import latest_per_key
from tillhouse.sources.filesystem import (
    COMPLETE_MARKER,
    join_path,
    create_folder,
    glob_paths,
    touch,
)
from tillhouse.sources.tables import create_report_df

STEP_COLUMN = "step"


def _parse_parent_step(path: str) -> int:
    return int(path.split("/")[-2].removeprefix(f"{STEP_COLUMN}="))


@dataclass(frozen=True)
class _StepPartitionedTable:
    """A table partitioned by step, defined by its path and DDL schema. It is empty until a step is committed."""

    spark: SparkSession
    path: str
    ddl: str

    def steps(self) -> list[int]:
        """Return the committed step numbers in ascending order."""
        markers = glob_paths(
            self.spark, join_path(self.path, f"{STEP_COLUMN}=*", COMPLETE_MARKER)
        )
        return sorted(map(_parse_parent_step, markers))

    def write(self, df: DataFrame, step: int) -> None:
        """Write and commit `df` as the given step."""
        folder = self._folder(step)
        df.write.mode("overwrite").parquet(folder)
        touch(self.spark, join_path(folder, COMPLETE_MARKER))

    def read_steps(self, steps: Sequence[int]) -> DataFrame:
        """Read the given steps, including the `step` partition column."""
        ddl = f"{self.ddl}, {STEP_COLUMN} int"
        if not steps:
            return create_report_df(self.spark, [], ddl)
        return (
            self.spark.read.schema(ddl)
            .option("basePath", self.path)
            .parquet(*map(self._folder, steps))
        )

    def _folder(self, step: int) -> str:
        return join_path(self.path, f"{STEP_COLUMN}={step}")


class AppendTable(_StepPartitionedTable):
    """A table where each step appends rows."""

    def read(self) -> DataFrame:
        """Read all committed steps."""
        return self.read_steps(self.steps()).drop(STEP_COLUMN)


class SnapshotTable(_StepPartitionedTable):
    """A table where each step is a full snapshot. The previous snapshot stays readable as input to the next."""

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self.read_steps(self.steps()[-1:]).drop(STEP_COLUMN)

    def publish(self, df: DataFrame) -> DataFrame:
        """Write `df` as the next snapshot and read it back."""
        self.write(df, max(self.steps(), default=0) + 1)
        return self.read()


class MonthlySnapshotTable(_StepPartitionedTable):
    """A table where each step replaces only the affected month partitions. Earlier versions stay readable."""

    def read(self, before: float = float("inf")) -> DataFrame:
        """Read the latest version of each month, optionally before a given step, with `step` and `month` columns."""
        committed = {step for step in self.steps() if step < before}
        paths = glob_paths(
            self.spark, join_path(self.path, f"{STEP_COLUMN}=*", "month=*")
        )
        sorted_paths = sorted(
            (path for path in paths if _parse_parent_step(path) in committed),
            key=_parse_parent_step,
        )
        latest = {path.split("/")[-1]: path for path in sorted_paths}
        ddl = f"{self.ddl}, {STEP_COLUMN} int, month string"
        if not latest:
            return create_report_df(self.spark, [], ddl)
        return (
            self.spark.read.schema(ddl)
            .option("basePath", self.path)
            .parquet(*latest.values())
        )

    def replace_months(self, df: DataFrame, emptied: Sequence[str] = ()) -> int:
        """Write the `month` partitions of `df` as a new step and return its number. `emptied` months may be empty."""
        step = max(self.steps(), default=0) + 1
        df.write.parquet(self._folder(step), mode="overwrite", partitionBy="month")
        for month in emptied:
            create_folder(self.spark, join_path(self._folder(step), f"month={month}"))
        touch(self.spark, join_path(self._folder(step), COMPLETE_MARKER))
        return step


class UpsertTable:
    """A merge-on-read table: each step stores only changed rows, and reads return the latest row per key.

    Write cost scales with the changes rather than the table size. Every `compact_every` steps the
    table is compacted into a snapshot, which bounds the number of steps that a reader must merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        keys: Sequence[str],
        compact_every: int = 20,
    ):
        self._changes = AppendTable(spark, join_path(path, "changes"), ddl)
        self._snapshots = SnapshotTable(spark, join_path(path, "snapshots"), ddl)
        self._keys = list(keys)
        self._compact_every = compact_every

    def upsert(self, changes_df: DataFrame, step: int) -> None:
        """Upsert `changes_df` as the given step. Its rows must be unique by key."""
        self._changes.write(changes_df, step)
        if (
            step + 1
        ) % self._compact_every == 0 and step not in self._snapshots.steps():
            self._snapshots.write(self.read(), step)

    def read(self, before: float = float("inf")) -> DataFrame:
        """Read the latest row per key, optionally using only the steps earlier than `before`."""
        snapshot_steps = [step for step in self._snapshots.steps() if step < before][
            -1:
        ]
        change_steps = [
            step
            for step in self._changes.steps()
            if max(snapshot_steps, default=-1) < step < before
        ]
        versions_df = self._snapshots.read_steps(snapshot_steps).unionByName(
            self._changes.read_steps(change_steps)
        )
        return latest_per_key(versions_df, self._keys, F.col(STEP_COLUMN)).drop(
            STEP_COLUMN
        )
