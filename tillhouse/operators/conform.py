"""Conform raw string data to a declared schema by casting columns to their types and masking personal data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.cells import CELL_READERS, has_value
from tillhouse.functions.conditions import is_true
from tillhouse.functions.masking import Mask, standard_masks
from tillhouse.functions.numeric import nan_to_null
from tillhouse.schema.table import ColumnSpec, TableSchema


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return (
        df.withColumns({name: nan_to_null(F.col(name)) for name in float_columns})
        if float_columns
        else df
    )


def cast_cell(column: ColumnSpec) -> Column:
    """Cast a string column to its declared type. Missing or unparseable values become null."""
    return CELL_READERS[column.dtype](F.col(column.name))


def is_missing(column: ColumnSpec) -> Column:
    """Return whether a raw value is null or a missing-value marker."""
    return ~is_true(has_value(F.col(column.name)))


def unreadable_text(column: ColumnSpec) -> Column:
    """Return the raw value if it is present but cannot be parsed as its declared type, and null otherwise."""
    raw_value = F.col(column.name)
    return F.when(has_value(raw_value) & cast_cell(column).isNull(), raw_value)


def cast_to_schema(raw_df: DataFrame, schema: TableSchema) -> DataFrame:
    """Cast each declared column to its type. An invalid value becomes null without affecting other values or rows."""
    return raw_df.withColumns(
        {column.name: cast_cell(column) for column in schema.columns}
    )


def mask_columns(
    df: DataFrame, policy: Mapping[str, str], masks: Mapping[str, Mask] | None = None
) -> DataFrame:
    """Replace each column in `policy` with its masked value, using the mask for its kind of personal data.

    Raises ValueError if the policy has an unknown kind or column, since applying it would leave data exposed.
    """
    masks = standard_masks() if masks is None else masks
    if unknown_kinds := sorted(set(policy.values()) - set(masks)):
        raise ValueError(f"there is no mask for personal data of kind {unknown_kinds}")
    if unknown_columns := sorted(set(policy) - set(df.columns)):
        raise ValueError(
            f"the policy names columns that the table lacks: {unknown_columns}"
        )
    masked_columns = {
        column: masks[kind](F.col(column)) for column, kind in policy.items()
    }
    return df.withColumns(masked_columns) if masked_columns else df


def describe_policy(policy: Mapping[str, str]) -> list[str]:
    """Format each masked column as `column(kind)` for reports."""
    return [f"{column}({kind})" for column, kind in policy.items()]
