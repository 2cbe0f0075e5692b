import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.builders import NAN, column, evaluate_column_function, create_df
from tillhouse.functions.numeric import (
    hundredths,
    money_sum,
    round2,
    rounded_percent,
    rounded_quotient,
)
from tillhouse.operators.weighted import mean, sum_amounts, with_default_weight


def test_round2_scales_before_rounding_half_to_even(spark):
    assert evaluate_column_function(
        spark, round2, "double", [0.125, 1.015, 2.665, 2.675, None]
    ) == [0.12, 1.01, 2.66, 2.68, None]


def test_hundredths_returns_null_for_non_finite_values(spark):
    amounts = [0.29, -1.1, NAN, float("inf"), None]
    assert evaluate_column_function(spark, hundredths, "double", amounts) == [
        29,
        -110,
        None,
        None,
        None,
    ]


def test_rounded_quotient_matches_exact_fraction_rounding(spark):
    rng = random.Random(1)
    pairs = [
        (numerator, denominator)
        for numerator in range(-12, 13)
        for denominator in range(-4, 5)
    ]
    pairs += [
        (rng.randrange(10**24), rng.randrange(10**12, 10**20)) for _ in range(200)
    ]
    pairs += [(5 * 10**24 + offset, 2 * 10**24) for offset in (-1, 0, 1)]
    pairs_df = create_df(
        spark,
        "top decimal(38,0), bottom decimal(38,0)",
        [map(Decimal, pair) for pair in pairs],
    )
    quotients_df = pairs_df.select(
        rounded_quotient(F.col("top"), F.col("bottom")).alias("quotient")
    )
    assert column(quotients_df, "quotient") == [
        round(Fraction(*pair)) if pair[1] else None for pair in pairs
    ]


def test_rounded_percent_rounds_half_to_even(spark):
    def percent_of_800(numerator):
        return rounded_percent(numerator, F.lit(800))

    assert evaluate_column_function(spark, percent_of_800, "bigint", [1, 3, 800]) == [
        0.12,
        0.38,
        100.0,
    ]


def test_money_sum_avoids_floating_point_error(spark):
    assert spark.range(100_000).agg(money_sum(F.lit(0.1))).first()[0] == 10_000.0


def test_money_sum_avoids_int64_overflow(spark):
    assert spark.range(1000).agg(money_sum(F.lit(1e15))).first()[0] == 1e18


@pytest.mark.parametrize("huge", [1e17, 1e25, float("inf")])
def test_aggregates_include_very_large_amounts(spark, huge):
    amounts_df = with_default_weight(
        create_df(spark, "amount double", [(huge,), (64.0,), (NAN,)])
    )
    amount = F.col("amount")
    aggregates = amounts_df.agg(
        money_sum(amount), sum_amounts(amount), 2 * mean(amount)
    ).first()
    assert list(aggregates) == pytest.approx([huge + 64] * 3, rel=2e-16)
