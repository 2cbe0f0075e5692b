"""Size-based performance tuning. These helpers affect how a job runs, never its results."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

# Below this size, the cost of a shuffle outweighs the gain in parallelism.
MIN_REPARTITION_BYTES = 256 * 1024
# Compressed input bytes per task under `small_tasks`, for file scans and shuffle reads.
SMALL_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate for a table. For a plain scan, this is the total file size."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a session config value such as `10MB` into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast join threshold."""
    return estimate_size_bytes(table) <= get_conf_bytes(
        table.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def measured(table: DataFrame) -> DataFrame:
    """Materialize a table to get accurate size statistics, unless it is already small enough to broadcast.

    Spark estimates a filtered aggregate's size from its input, often far too high. Materializing it first can avoid
    shuffling the other side of a join.
    """
    return table if fits_broadcast(table) else materialize(table)


def spread(scan: DataFrame, min_bytes: int = MIN_REPARTITION_BYTES) -> DataFrame:
    """Repartition a scan that has too few files and bytes to use every core. Call before expensive per-row work."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    max_bytes = cores * get_conf_bytes(
        scan.sparkSession, "spark.sql.files.maxPartitionBytes"
    )
    needs_repartition = (
        min_bytes < estimate_size_bytes(scan) < max_bytes
        and len(scan.inputFiles()) < cores
    )
    return scan.repartition(cores) if needs_repartition else scan


@contextmanager
def small_tasks(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily limit the input size per task and use at least `partitions` shuffle partitions.

    Spark sizes tasks by compressed bytes. Narrow rows of IDs take many times that space once sorted or hashed.
    """
    overrides = {
        key: min(get_conf_bytes(spark, key), max_bytes)
        for key, max_bytes in SMALL_TASK_CONF.items()
    }
    overrides["spark.sql.shuffle.partitions"] = max(
        get_shuffle_partitions(spark), partitions
    )
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
