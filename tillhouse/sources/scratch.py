"""Scratch tables for intermediate results, written to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.filesystem import (
    ManagedFolder,
    join_path,
    create_temporary_folder,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCRATCH_FOLDER_BY_TABLE: WeakKeyDictionary[DataFrame, ManagedFolder] = (
    WeakKeyDictionary()
)
_SCRATCH_SCOPE: ContextVar[list[DataFrame]] = ContextVar("scratch tables to release")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local master may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _create_managed_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    return create_temporary_folder(
        spark,
        join_path(
            get_checkpoint_folder(spark), f"tillhouse-{purpose}-{uuid.uuid4().hex}"
        ),
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage that is deleted on application exit."""
    return _create_managed_scratch_folder(spark, purpose).path


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage like a checkpoint, while also giving the optimizer accurate size statistics
    and allowing column pruning. The table is kept until it is released or the application exits.
    """
    spark = frame.sparkSession
    folder = _create_managed_scratch_folder(spark, "step")
    frame.write.mode("append").parquet(folder.path)
    table = spark.read.schema(frame.schema).parquet(folder.path)
    _SCRATCH_FOLDER_BY_TABLE[table] = folder
    _SCRATCH_SCOPE.get([]).append(table)
    return table


def release_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. DataFrames not returned by `materialize` are ignored."""
    for table in tables:
        if folder := _SCRATCH_FOLDER_BY_TABLE.pop(table, None):
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release all tables materialized in the block when it exits.

    Yields a function that retains a table by moving it to the parent scope.
    """
    parent_tables = _SCRATCH_SCOPE.get([])
    scope_tables = []

    def retain(table: DataFrame) -> DataFrame:
        scope_tables.remove(table)
        parent_tables.append(table)
        return table

    token = _SCRATCH_SCOPE.set(scope_tables)
    try:
        yield retain
    finally:
        release_scratch_tables(*scope_tables)
        _SCRATCH_SCOPE.reset(token)
