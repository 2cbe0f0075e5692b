"""Common helpers for combining and aggregating DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_of


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row, without a join."""
    unioned = union_all(single_row_dfs)
    return unioned.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Return the row with the greatest `order_by` value for each key. Each task shuffles at most one row per key."""
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*df.columns), order_by).alias("latest")
    )
    return latest.select("latest.*")


def has_several_values(column: str) -> Column:
    """Return an aggregate that checks whether a group has multiple distinct values, counting null as a value."""
    non_null_count = F.count(column)
    return (non_null_count > 0) & (
        (non_null_count < F.count("*")) | (F.min(column) != F.max(column))
    )


def get_consistent_values(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per non-null key with an `agreed` flag and the values of `columns`.

    If a key's rows conflict on any of the columns, `agreed` is false and all the values are null.
    """
    summary = (
        df.where(F.isnotnull(key))
        .groupBy(key)
        .agg(
            (~any_of(map(has_several_values, columns))).alias("agreed"),
            *(F.min(column).alias(column) for column in columns),
        )
    )
    return summary.withColumns(
        {column: F.when(F.col("agreed"), F.col(column)) for column in columns}
    )
