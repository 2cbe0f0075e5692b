from datetime import date

from tests.builders import create_df
from tests.comparison import assert_same_rows
from tillhouse.operators.intervals import merge_intervals


def _to_may_intervals(day_ranges):
    return [
        (key, *(day and date(2025, 5, day) for day in days))
        for key, *days in day_ranges
    ]


def test_merges_overlapping_nested_and_adjacent_intervals(spark):
    valid_ranges = [
        ("a", 1, 10),
        ("a", 1, 2),
        ("a", 3, 4),
        ("a", 8, 12),
        ("a", 13, 13),
        ("a", 15, 16),
        ("b", 14, 14),
    ]
    invalid_ranges = [("a", 14, 13), ("a", 14, None), (None, 1, 2)]
    intervals_df = create_df(
        spark,
        "key string, start date, end date",
        _to_may_intervals(valid_ranges + invalid_ranges),
    )
    assert_same_rows(
        merge_intervals(intervals_df, "key").collect(),
        _to_may_intervals([("a", 1, 13), ("a", 15, 16), ("b", 14, 14)]),
    )
