"""Tests for benchmark decontamination. All benchmark items and their modified copies are synthetic."""

import re
from itertools import combinations

import pytest

from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_words, generate_text
from tillhouse.llm.decontamination import (
    CHUNK_TOKENS,
    OverlapConfig,
    decontaminate,
    find_contamination,
)

LONG, EXACT, SHORT, TINY = (
    generate_text(seed, n_words, "south") for seed, n_words in enumerate((40, 13, 9, 7))
)
BENCHMARK_ITEMS = [
    (1, LONG),
    (2, EXACT),
    (3, SHORT),
    (4, TINY),
    (5, None),
    (6, ""),
    (1, LONG),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (
        1,
        f"{generate_text(1)} {LONG.upper().replace(' ', ' ,  ')} {generate_text(2)} {EXACT}",
    ),
    (2, replace_words(LONG, *range(4, 40, 5))),
    (3, replace_words(LONG, *range(0, 40, 3))),
    (4, " ".join(LONG.split()[:12])),
    (5, f"{SHORT} {generate_text(3)}"),
    (6, TINY),
    (None, EXACT),
    *(
        (
            10 + offset,
            f"{generate_text(4, CHUNK_TOKENS - offset)} {replace_words(EXACT, 3, 9)}",
        )
        for offset in range(-1, 14)
    ),
    *(
        (100 + n, f"a {replace_words(EXACT, *positions)} b")
        for n, positions in enumerate(combinations(range(13), 2))
    ),
    *(
        (200 + n, f"a {replace_words(EXACT, *positions)} b")
        for n, positions in enumerate(combinations(range(0, 13, 3), 3))
    ),
]


def _brute_force_contamination(doc_id: int | None, text: str | None) -> tuple:
    doc_tokens = re.findall(r"[^\W_]+", (text or "").lower())
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_tokens = re.findall(r"[^\W_]+", (item_text or "").lower())
        window_size = min(len(item_tokens), 13)
        max_mismatches = (
            max(OverlapConfig().tolerance(window_size), 0)
            if set(doc_tokens) & set(item_tokens)
            else -1
        )
        for doc_start in range(
            len(doc_tokens) - window_size + 1 if max_mismatches >= 0 else 0
        ):
            for item_start in range(len(item_tokens) - window_size + 1):
                if (
                    sum(
                        map(
                            str.__ne__,
                            doc_tokens[doc_start : doc_start + window_size],
                            item_tokens[item_start:],
                        )
                    )
                    <= max_mismatches
                ):
                    matched_positions.update(range(doc_start, doc_start + window_size))
                    item_ids.add(item_id)
    return doc_id, bool(matched_positions), len(matched_positions), sorted(item_ids)


@pytest.fixture
def benchmark(spark):
    return create_df(spark, "item_id long, text string", BENCHMARK_ITEMS).coalesce(1)


@pytest.mark.parametrize("seeds_per_block", [1000, 40])
def test_contamination_matches_brute_force(spark, benchmark, seeds_per_block):
    result = find_contamination(
        documents(spark, ROWS, "key", "seed"),
        benchmark,
        seeds_per_block=seeds_per_block,
    )
    result = result.collect()
    assert_same_rows(result, [_brute_force_contamination(*row) for row in ROWS])
    assert {row.doc_id for row in result if row.contaminated} == {
        1,
        2,
        5,
        6,
        None,
        *range(9, 24),
        *range(100, 178),
    }


def test_items_shorter_than_masks_require_exact_match(spark):
    items = create_df(
        spark, "item_id long, text string", [(1, TINY), (2, "Zebra"), (3, "?!")]
    ).coalesce(1)
    texts = [
        TINY,
        f"{generate_text(4, CHUNK_TOKENS - 3)} {TINY} {generate_text(5)} zebra",
        replace_words(TINY, 3),
        TINY.rsplit(" ", 1)[0],
        "",
    ]
    docs = documents(spark, enumerate(texts))
    expected = [
        (0, True, 7, [1]),
        (1, True, 8, [1, 2]),
        *((doc_id, False, 0, []) for doc_id in (2, 3, 4)),
    ]
    assert_same_rows(find_contamination(docs, items).collect(), expected)
    assert {row.doc_id for row in decontaminate(docs, items).collect()} == {2, 3, 4}


def test_reports_all_items_sharing_a_leaked_passage(spark):
    items = [
        (1, LONG),
        (2, LONG),
        (3, f"{LONG} {generate_text(7)}"),
        (4, generate_text(7)),
        (None, LONG),
        (None, EXACT),
    ]
    items = create_df(spark, "item_id long, text string", items).coalesce(1)
    result_df = find_contamination(documents(spark, [(1, LONG), (2, EXACT)]), items)
    assert_same_rows(result_df.collect(), [(1, True, 40, [1, 2, 3]), (2, True, 13, [])])


def test_preserves_clean_rows_sharing_an_id_with_contaminated_rows(spark, benchmark):
    clean_df = decontaminate(
        documents(spark, [*EDGE_CASE_ROWS, (904, EXACT), (None, LONG)], "key", "row"),
        benchmark,
    )
    assert_same_rows(
        clean_df.collect(), [(*row, "theirs", "theirs") for row in EDGE_CASE_ROWS]
    )


def test_empty_inputs_report_no_contamination(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    assert find_contamination(
        documents(spark, [(1, LONG)]), benchmark.limit(0)
    ).collect() == [(1, False, 0, [])]


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError):
        OverlapConfig(masks=("111111",))
