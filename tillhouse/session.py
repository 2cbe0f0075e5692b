"""Spark session configuration and a helper for running independent actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above this size, so Spark is faster without whole-stage codegen there.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Multi-stage and iterative jobs generate the same classes repeatedly; these two settings keep them cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Without `local_cores`, the master is set by `spark-submit`."""
    builder = SparkSession.builder.appName("tillhouse").config(map=SESSION_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.config(map=settings or {}).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Apply `defaults` for config keys that are not already set, and unset them on exit."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first error is raised. The threads inherit the caller's
    job group, tags and scratch scope, so cancelling the caller's jobs cancels theirs too.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
