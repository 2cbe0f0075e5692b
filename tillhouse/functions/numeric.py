"""Rounding and exact money arithmetic.

A sum of doubles depends on the order in which partitions are combined. Amounts are therefore summed as
integer hundredths, and means and ratios are rounded from the exact quotient, so results do not depend
on partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_DECIMAL_TYPE = "decimal(38,0)"
# Below this limit, 100 billion amounts can be summed and scaled to a percentage without overflowing 38 digits.
EXACT_AMOUNT_LIMIT = 1e20


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark otherwise orders NaN above every number."""
    return F.nanvl(value, F.lit(None))


def round2(value: Column) -> Column:
    """Round to two decimal places using the billing rule: scale by 100, round half to even, and scale back."""
    return F.rint(value * 100) / 100


def hundredths(amount: Column) -> Column:
    """Round an amount to integer hundredths. Return null for NaN and out-of-range amounts (see `outsize`)."""
    scaled = F.rint(amount * 100)
    # Casting via bigint is much faster and covers all realistic amounts, so the direct cast is only a fallback.
    decimal_fallback = F.when(
        F.abs(amount) < EXACT_AMOUNT_LIMIT, scaled.try_cast(INTEGER_DECIMAL_TYPE)
    )
    return F.when(
        F.abs(scaled) < 2.0**62, scaled.cast("bigint").cast(INTEGER_DECIMAL_TYPE)
    ).otherwise(decimal_fallback)


def outsize(amount: Column) -> Column:
    """Return the amount if infinite or too large for exact arithmetic, else null. These are summed as doubles."""
    return F.when(F.abs(amount) >= EXACT_AMOUNT_LIMIT, nan_to_null(amount))


def from_hundredths(scaled_amount: Column) -> Column:
    """Convert integer hundredths back to a double amount."""
    return scaled_amount.cast("double") / 100


def exact_sum(value: Column) -> Column:
    """Sum integers as a 38-digit decimal to avoid overflow. Return 0 if there are none."""
    return F.coalesce(F.sum(value.cast(INTEGER_DECIMAL_TYPE)), F.lit(0))


def sum_hundredths(amount: Column) -> Column:
    """Sum amounts exactly, keeping the result in hundredths for further arithmetic."""
    return exact_sum(hundredths(amount))


def sum_out_of_range(amount: Column) -> Column:
    """Sum the out-of-range amounts that `sum_hundredths` excludes, as a double. Return 0 if there are none."""
    return F.zeroifnull(F.sum(outsize(amount)))


def money_sum(amount: Column) -> Column:
    """Return the exact sum of amounts as a double, ignoring null and NaN, or 0 if no values remain."""
    return from_hundredths(sum_hundredths(amount)) + sum_out_of_range(amount)


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide two integers and round half to even. Return a double, or null for a zero denominator.

    Plain division would round twice and could turn a near-tie into a tie. Instead, truncate the quotient to
    a multiple of 0.5 and count any remainder as a signed 0.25, which rounds the same way as the exact quotient.
    """
    doubled_numerator = numerator.cast(INTEGER_DECIMAL_TYPE) * 2
    divisor = F.nullifzero(denominator)
    half_units = F.call_function("div", doubled_numerator, divisor)
    remainder_sign = F.signum(doubled_numerator % divisor) * F.signum(divisor)
    approx_quotient = numerator.cast("double") / divisor
    return (
        F.rint(
            F.when(
                F.abs(approx_quotient) < 2.0**50, half_units / 2 + remainder_sign / 4
            ).otherwise(approx_quotient)
        )
        + 0.0
    )


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return the exact ratio of two integers, rounded half to even to `places` decimal places."""
    scale = 10**places
    return (
        rounded_quotient(numerator.cast(INTEGER_DECIMAL_TYPE) * scale, denominator)
        / scale
    )


def rounded_percent(part: Column, total: Column, places: int = 2) -> Column:
    """Return one integer as an exact percentage of another, rounded half to even to `places` decimal places."""
    return rounded_ratio(part.cast(INTEGER_DECIMAL_TYPE) * 100, total, places)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is zero."""
    return F.try_divide(part.cast("double") * 100, total.cast("double"))
