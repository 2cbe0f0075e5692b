import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
)
from tillhouse.llm import substring_dedup
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.fragments import minimizer_runs
from tillhouse.llm.substring_dedup import remove_duplicate_substrings
from tillhouse.llm.suffix_array import suffix_array

PASSAGE = generate_text(1, 40)
ROWS = [
    *EDGE_CASE_ROWS,
    *((10 + i, replace_words(generate_text(2), i, 3 * i)) for i in range(30)),
    *(
        (50 + i, f"{generate_text(i, 10)} {PASSAGE} {generate_text(-i, 10, 'east')}")
        for i in range(20)
    ),
    (1, "<" + PASSAGE[:49]),
    (2, PASSAGE[49:98] + ">"),
    (80, f"({PASSAGE[:50]})({PASSAGE[100:149]})"),
    (81, PASSAGE[:50] + PASSAGE[100:150]),
    (82, "z" * 49 + "-" + "z" * 70),
    (83, "ab" * 300),
    (84, "ba" * 40),
    (999, LONG_TEXT[30_000:90_000]),
]


def _collect_dedup_results(docs_df, **options) -> list[tuple]:
    rows = remove_duplicate_substrings(docs_df, **options).collect()
    return [(*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in rows]


@trials(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([1, 1, 2, 2**31 - 1]), max_size=60)
    | st.lists(st.integers(1, 2), max_size=60)
)
def test_suffixes_are_in_sorted_order(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@trials(deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=20, max_size=90), min_size=1, max_size=5),
    st.integers(8, 20),
)
def test_minimizer_runs_cover_each_window_once_with_consistent_keys(texts, window_size):
    data = "".join(texts).encode()
    offsets = lengths_to_offsets([len(text) for text in texts])
    runs = minimizer_runs(np.frombuffer(data, np.uint8), offsets, window_size)
    keyed_windows = [
        (start + step, key)
        for start, num_windows, key in zip(*runs)
        for step in range(num_windows)
    ]
    assert [pos for pos, _ in keyed_windows] == [
        pos
        for lo, hi in zip(offsets, offsets[1:])
        for pos in range(lo, hi - window_size + 1)
    ]
    key_by_window = {}
    assert all(
        key_by_window.setdefault(data[pos : pos + window_size], key) == key
        for pos, key in keyed_windows
    )


def test_deduplication_matches_brute_force(spark):
    assert_same_rows(
        _collect_dedup_results(documents(spark, ROWS, "rank", "digest", "bounds")),
        remove_repeated_substrings(ROWS),
    )


def test_hot_keys_and_small_blocks_and_batches_do_not_affect_results(
    spark, monkeypatch, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 2000)
    assert_same_rows(
        _collect_dedup_results(documents(spark, ROWS), min_length=21, hot_fragments=4),
        remove_repeated_substrings(ROWS, 21),
    )


def test_empty_input_returns_no_rows(spark):
    assert _collect_dedup_results(documents(spark, [])) == []


def test_rejects_too_small_min_length(spark):
    with pytest.raises(ValueError):
        remove_duplicate_substrings(documents(spark, []), min_length=7)
