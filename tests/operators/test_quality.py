from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import NAN, column, create_df
from tests.reads import count_input_rows
from tillhouse.operators.quality import (
    validate_rows,
    count_failures,
    quality_score_aggregates,
    with_check_results,
)
from tillhouse.schema.rules import DateOrder, ForeignKey, NotNull, Range, UniqueKey
from tillhouse.sources.lake import BRONZE


def _count_failures(df, rule, parents=None) -> int:
    """Return the rule's failure count, asserting that count_failures and validate_rows agree."""
    failure_count = count_failures(df, [rule], parents or {}).first().rows_failed
    validation = validate_rows(df, [rule], parents or {})
    assert validation.rows.agg(
        F.count("*"), F.count_if(validation.fails(rule))
    ).first() == (df.count(), failure_count)
    return failure_count


@pytest.mark.parametrize(
    ("keys", "failing"), [(["a", "a", "b", None, None], 4), (["a", "A", None], 0)]
)
def test_unique_key_fails_all_rows_with_duplicate_keys(spark, keys, failing):
    assert (
        _count_failures(create_df(spark, "id string", zip(keys)), UniqueKey("id"))
        == failing
    )


def test_duplicate_null_keys_need_no_extra_scan(spark, lake, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    row_count = 50_000
    df = lake.replace(
        BRONZE,
        "keys",
        spark.range(row_count).select(F.when(F.col("id") > 1, F.col("id")).alias("id")),
    )

    def run_validation():
        assert column(validate_rows(df, [UniqueKey("id")], {}).bad_rows(), "id") == [
            None,
            None,
        ]

    assert count_input_rows(spark, tmp_path, run_validation) < 2 * row_count + 10


def test_foreign_key_ignores_duplicate_and_null_parent_keys(spark):
    child_df, parent_df = (
        create_df(spark, "id string", zip(ids))
        for ids in (["a", "z", None], ["a", "a", None])
    )
    assert (
        _count_failures(
            child_df, ForeignKey("id", "parent", "child→parent"), {"parent": parent_df}
        )
        == 1
    )


def test_nan_fails_not_null_but_passes_range_check(spark):
    amounts_df = create_df(spark, "amount double", zip([NAN, None, 0.0, 1.0, 1.5]))
    assert _count_failures(amounts_df, NotNull("amount")) == 2
    assert _count_failures(amounts_df, Range("amount", 0, 1, open_low=True)) == 2


def test_non_numeric_strings_pass_range_check(spark):
    assert (
        _count_failures(
            create_df(spark, "age string", zip(["abc", "NaN", "17", "18"])),
            Range("age", 18, 65),
        )
        == 1
    )


def test_date_order_is_scored_but_not_quarantined(spark):
    dates_df = create_df(
        spark, "start date, end date", [(date(2025, 1, 1), date(2025, 1, 1))]
    )
    rule = DateOrder("end", "start", "end>start", strict=True)
    assert _count_failures(dates_df, rule) == 1
    assert validate_rows(dates_df, [rule], {}).bad_rows().isEmpty()


@pytest.mark.parametrize(
    "rules", [[Range("id", 0), Range("id", 1)], [DateOrder("id", "id", "a,b")]]
)
def test_ambiguous_rule_names_are_rejected(spark, rules):
    with pytest.raises(ValueError):
        validate_rows(spark.range(1), rules, {})


def test_rules_with_missing_columns_or_parent_tables_are_skipped(spark):
    rules = [
        NotNull("gone"),
        NotNull("id"),
        ForeignKey("id", "absent", "a→b"),
        DateOrder("id", "gone", "a>b"),
    ]
    assert column(count_failures(spark.range(3), rules, {}), "check_name") == [
        "null_check::id"
    ]
    assert count_failures(spark.range(3), rules[:1], {}).isEmpty()


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([(25, 100), (5, 100)] + [(0, 100)] * 8, (97.0, 10, 2)),
        ([(1, 60_000)], (100.0, 1, 1)),
        ([(0, 0)], (100.0, 1, 0)),
        ([], (100.0, 0, 0)),
    ],
)
def test_quality_score_uses_rounded_rates(spark, counts, expected):
    checks_df = with_check_results(
        create_df(spark, "rows_failed bigint, total_rows bigint", counts)
    )
    assert checks_df.agg(*quality_score_aggregates()).first() == expected
