from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import NAN, column, evaluate_column_function, create_df
from tillhouse.functions import retail
from tillhouse.functions.conditions import bin_label


def test_price_tier_upper_bounds_are_inclusive(spark):
    amounts = [0, 500, 500.01, 2000, 10000, 10000.01, -1, NAN, None]
    expected = [
        None,
        "Budget",
        "Mid-Range",
        "Mid-Range",
        "Premium",
        "Luxury",
        None,
        None,
        None,
    ]
    assert (
        evaluate_column_function(spark, retail.price_tier, "double", amounts)
        == expected
    )


def test_age_groups(spark):
    expected = [None, "18-25", "18-25", "26-35", "46-65", None]
    assert (
        evaluate_column_function(
            spark, retail.age_group, "bigint", [0, 17, 25, 26, 65, 66]
        )
        == expected
    )


def test_sentiment_labels(spark):
    expected = [None, "Negative", "Neutral", "Positive", None]
    assert (
        evaluate_column_function(spark, retail.sentiment, "bigint", [0, 2, 3, 4, 6])
        == expected
    )


def test_bin_label_rejects_unsorted_edges(spark):
    with pytest.raises(ValueError):
        bin_label(F.lit(1), [0, 2, 1], ["a", "b"])


def test_margin_is_null_for_zero_price(spark):
    assert evaluate_column_function(
        spark, lambda price: retail.margin_pct(price, F.lit(16.0)), "double", [24, 0]
    ) == [33.33, None]


def test_membership_includes_start_and_end_dates(spark):
    start, end = date(2025, 1, 1), date(2026, 1, 1)
    rows = [(True, start, end, day) for day in (start, end, date(2026, 1, 2), None)]
    rows += [(False, start, end, start), (None, None, None, start)]
    memberships_df = create_df(
        spark,
        "is_prime_customer boolean, prime_start_date date, prime_end_date date, day date",
        rows,
    )
    result_df = memberships_df.select(retail.is_member_on(F.col("day")).alias("active"))
    assert column(result_df, "active") == [True, True, False, False, False, False]


def test_membership_starting_on_leap_day_ends_on_february_28(spark):
    start_dates = [date(2024, 2, 29), date(2023, 2, 28)]
    assert evaluate_column_function(
        spark, retail.membership_end, "date", start_dates
    ) == [date(2025, 2, 28), date(2024, 2, 28)]


def test_final_amount_excludes_tax(spark):
    amounts = retail.calculate_order_amounts(F.lit(1299.0), F.lit(3), F.lit(0.07))
    assert tuple(spark.range(1).select(*amounts.values()).first()) == (
        233.82,
        3897.0,
        272.79,
        3624.21,
    )
