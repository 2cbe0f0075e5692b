"""Operators for date intervals with inclusive `start` and `end` columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import is_true


def merge_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Merge each key's overlapping and adjacent intervals. Intervals with reversed or null bounds are dropped.

    Intervals with the same start are aggregated first, so a key's window partition holds at most one row
    per calendar day, however skewed the key is.
    """
    longest_per_start = (
        intervals.where(F.isnotnull(key) & (F.col("start") <= F.col("end")))
        .groupBy(key, "start")
        .agg(F.max("end").alias("end"))
    )
    window = Window.partitionBy(key).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_contiguous = is_true(F.datediff("start", previous_max_end) <= 1)
    return (
        longest_per_start.withColumn("opening", F.when(~is_contiguous, F.col("start")))
        .select(key, F.max("opening").over(window).alias("start"), "end")
        .groupBy(key, "start")
        .agg(F.max("end").alias("end"))
    )


def collect_merged_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Return one row per key with an array of its merged `intervals`, which can be joined without fan-out.

    Merged intervals never overlap or adjoin, so the array size is bounded by the date range, not the row count.
    """
    merged = merge_intervals(intervals, key)
    return merged.groupBy(key).agg(
        F.collect_list(F.struct("start", "end")).alias("intervals")
    )


def contains_day(intervals: Column, day: Column) -> Column:
    """Return whether any interval in the array contains `day`. The result is never null."""
    return is_true(
        F.exists(
            intervals, lambda interval: day.between(interval["start"], interval["end"])
        )
    )
