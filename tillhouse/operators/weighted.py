"""Weighted joins and aggregates that avoid join fan-out.

A key that occurs m times on one side of a join and n times on the other produces m * n rows. Instead, each row
stores the number of joined rows it represents in `copies`, and the aggregates use that as a weight.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numeric import (
    INTEGER_DECIMAL_TYPE,
    exact_sum,
    from_hundredths,
    hundredths,
    nan_to_null,
    outsize,
    rounded_quotient,
)
from tillhouse.operators.joins import KeySample, lookup_join, skew_join
from tillhouse.operators.sizing import measured

WEIGHT_COLUMN = "copies"


def with_default_weight(df: DataFrame) -> DataFrame:
    """Add the weight column with a value of 1 if it is missing."""
    return (
        df
        if WEIGHT_COLUMN in df.columns
        else df.withColumn(WEIGHT_COLUMN, F.lit(1).cast("bigint"))
    )


def weighted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    columns: Sequence[str] = (),
    sample: KeySample | None = None,
) -> DataFrame:
    """Left join `columns` from `right`, collapsing matches with the same values into one weighted row."""
    matches = (
        right.where(F.isnotnull(key))
        .groupBy(key, *columns)
        .agg(F.count("*").alias("matches"))
    )
    if columns:
        joined = skew_join(
            with_default_weight(left), measured(matches), key, sample=sample
        )
    else:
        # Zero or one match leaves the weight unchanged, so only duplicate keys need to be joined.
        joined = lookup_join(
            with_default_weight(left),
            measured(matches.where(F.col("matches") > 1)),
            key,
            sample,
        )
    return joined.withColumn(
        WEIGHT_COLUMN, F.col(WEIGHT_COLUMN) * F.coalesce("matches", F.lit(1))
    ).drop("matches")


def count_rows(condition: Column | None = None) -> Column:
    """Return the weighted row count, optionally filtered by `condition`."""
    weight = (
        F.col(WEIGHT_COLUMN)
        if condition is None
        else F.when(condition, F.col(WEIGHT_COLUMN))
    )
    return F.coalesce(F.sum(weight), F.lit(0))


def count_non_null(value: Column) -> Column:
    """Return the weighted count of non-null values."""
    return count_rows(F.isnotnull(value))


def sum_integers(value: Column) -> Column:
    """Return the exact weighted sum of integers, or 0 if there are none."""
    return exact_sum(value.cast(INTEGER_DECIMAL_TYPE) * F.col(WEIGHT_COLUMN))


def sum_doubles(value: Column) -> Column:
    """Return the weighted floating-point sum of values too large to sum exactly, or 0 if there are none."""
    return F.zeroifnull(F.sum(value * F.col(WEIGHT_COLUMN)))


def sum_amounts(amount: Column) -> Column:
    """Return the exact weighted sum of amounts with two decimal places, or 0 if there are none."""
    return from_hundredths(sum_integers(hundredths(amount))) + sum_doubles(
        outsize(amount)
    )


def mean(value: Column) -> Column:
    """Return the exact weighted mean of two-decimal values, rounded half to even to two decimal places."""
    amount = nan_to_null(value.cast("double"))
    exact = from_hundredths(
        rounded_quotient(sum_integers(hundredths(amount)), count_non_null(amount))
    )
    return exact + F.zeroifnull(
        F.try_divide(
            F.sum(outsize(amount) * F.col(WEIGHT_COLUMN)), count_non_null(amount)
        )
    )
