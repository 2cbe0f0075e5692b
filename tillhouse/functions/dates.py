"""Date and timestamp expressions."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a `timestamp_ntz` literal. `F.lit` would interpret the datetime in the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first of its month. Group by this and format afterwards, as formatting is expensive."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date_col, "yyyy-MM")


def month_or_unknown(date_col: Column) -> Column:
    """Format a date as yyyy-MM, or return `unknown` if it is null."""
    return F.coalesce(month_label(date_col), F.lit("unknown"))


def calendar_months_between(end_date: Column, start_date: Column) -> Column:
    """Count calendar months from `start_date` to `end_date`, ignoring the day of the month."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )
