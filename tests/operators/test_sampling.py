from collections import Counter

import pytest

from tests.builders import create_df
from tests.comparison import assert_same_rows
from tillhouse.operators.sampling import exact_sample, repeat_rows

POPULATION = [(i, None) for i in range(5000)] + [(None, 1)] * 3000 + [(None, None)] * 36


def _collect_sample(spark, rows, fraction=0.7, seed=42, **options) -> Counter:
    return Counter(
        map(
            tuple,
            exact_sample(
                create_df(spark, "a int, b int", rows), fraction, seed, **options
            ).collect(),
        )
    )


def test_duplicate_rows_are_sampled_individually(spark):
    sample = _collect_sample(spark, POPULATION)
    assert sample.total() == 5625
    assert sample <= Counter(POPULATION)
    assert abs(sample[None, 1] - 2100) < 3 * 3000**0.5


def test_sample_depends_on_seed_but_not_row_order_or_sort_limit(spark):
    sample = _collect_sample(spark, POPULATION)
    assert _collect_sample(spark, POPULATION[::-1], max_sorted=1) == sample
    assert _collect_sample(spark, POPULATION, seed=43) != sample


@pytest.mark.parametrize(
    ("rows", "fraction", "size"),
    [(5, 0.7, 4), (15, 0.7, 10), (9, 0, 0), (9, 1, 9), (0, 0.7, 0)],
)
def test_sample_size_is_rounded_half_to_even(spark, rows, fraction, size):
    assert _collect_sample(spark, POPULATION[:rows], fraction).total() == size


def test_fraction_above_one_is_rejected(spark):
    with pytest.raises(ValueError):
        _collect_sample(spark, POPULATION, 1.5)


def test_repeat_rows_handles_counts_above_chunk_size(spark):
    counts = [0, 1, 4, 5, 11]
    repeated_df = repeat_rows(
        create_df(spark, "times int", zip(counts)), "times", "copy", chunk=4
    )
    assert_same_rows(
        repeated_df.collect(),
        [(count, i + 1) for count in counts for i in range(count)],
    )
