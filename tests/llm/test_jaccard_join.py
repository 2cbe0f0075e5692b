from random import Random

import numpy as np
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.brute_force import (
    find_duplicate_groups,
    find_similar_pairs,
    build_shingles,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
)
from tillhouse.llm import components, jaccard_join
from tillhouse.llm.components import component_labels
from tillhouse.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tillhouse.llm.shingles import SimilarityConfig, bitmap, overlap_bounds


def _numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + count))


def _generate_near_duplicates(count: int) -> list[tuple]:
    """Generate near-duplicates with up to four edits, so many pairs fall on each side of the similarity threshold."""
    rng = Random(0)
    return [
        (
            100 + i,
            replace_words(
                generate_text(3, 150),
                *rng.sample(range(0, 150, 6), rng.randint(0, 4)),
                mark="xy"[i % 2],
            ),
        )
        for i in range(count)
    ]


ROWS = [
    *EDGE_CASE_ROWS,
    *_generate_near_duplicates(120),
    *((300 + step, _numbered_words(1000 + 8 * step, 100)) for step in range(20)),
    (1, _numbered_words(0, 104)),
    (2, _numbered_words(0, 84)),
    (3, _numbered_words(500, 104)),
    (4, _numbered_words(500, 83)),
    (5, "Two Words"),
    (6, " two\twords\n"),
    (7, "two words more"),
    (8, "É"),
    (9, "é"),
    (10, replace_words(LONG_TEXT, *range(0, 30_000, 50))),
]


@trials(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(-300, 300), min_size=1), min_size=2, max_size=4))
def test_bitmap_signatures_never_underestimate_overlap(sets):
    bounds = overlap_bounds(
        [bitmap(np.array(sorted(shingles))) for shingles in sets],
        np.array([len(shingles) for shingles in sets]),
    )
    assert (bounds >= [[len(left & right) for right in sets] for left in sets]).all()


def test_groups_match_brute_force(spark):
    groups = near_duplicate_groups(
        documents(spark, ROWS, "size", "digest", "node"), chunk_sets=16
    ).collect()
    assert_same_rows(groups, find_duplicate_groups(ROWS))
    component_by_doc = {row.doc_id: row.component_id for row in groups}
    assert [component_by_doc[doc_id] for doc_id in (2, 4, 6, 9, 319, 905)] == [
        1,
        4,
        5,
        9,
        300,
        10,
    ]


def test_finds_all_similar_pairs_with_small_vocabulary(spark):
    rng = Random(1)
    texts = sorted(
        {" ".join(rng.choices("abcd", k=rng.randint(1, 14))) for _ in range(150)}
    )
    pairs_df, members_df = similar_pairs(
        documents(spark, enumerate(texts)), SimilarityConfig(2, 65), chunk_sets=8
    )
    doc_id_by_digest = {row.digest: row.doc_id for row in members_df.collect()}
    actual = [
        tuple(sorted((doc_id_by_digest[row.left], doc_id_by_digest[row.right])))
        for row in pairs_df.collect()
    ]
    assert sorted(actual) == find_similar_pairs(
        [build_shingles(text, 2) for text in texts], 65
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    rows = [
        (doc_id, replace_words(generate_text(4, 200), doc_id % 200, mark=f"x{doc_id}"))
        for doc_id in range(1200)
    ]
    assert {
        row.component_id
        for row in near_duplicate_groups(documents(spark, rows)).collect()
    } == {0}
    assert sum(candidate_counts) < 20 * len(rows)


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS[:-2],
        (2, generate_text(1)),
        (1, replace_words(generate_text(1), 7)),
        (None, replace_words(generate_text(1), 0)),
    ]
    actual = drop_near_duplicates(documents(spark, rows, "row", "order")).collect()
    expected = [
        *EDGE_CASE_ROWS[:5],
        (904, generate_text(905)),
        (None, None),
        (1, replace_words(generate_text(1), 7)),
    ]
    assert_same_rows(actual, [(*row, "theirs", "theirs") for row in expected])


def test_single_task_and_distributed_components_match(spark):
    edges_df = create_df(
        spark, "src long, dst long", [(5, 9), (9, 2), (7, 5), (7, 8), (30, 20)]
    ).coalesce(2)
    expected = [(2, 2), (5, 2), (7, 2), (8, 2), (9, 2), (20, 20), (30, 20)]
    assert [
        sorted(component_labels(edges_df, limit).collect()) for limit in (100, 1)
    ] == [expected] * 2


def test_small_graph_is_contracted_per_partition_then_merged(spark, monkeypatch):
    chain_df = spark.range(0, 4, 1, 2)
    contracted_edges = []
    original_components = components.connected_components

    def components_spy(edges_df):
        contracted_edges.extend(edges_df.where("src != dst").collect())
        return original_components(edges_df)

    monkeypatch.setattr(components, "connected_components", components_spy)
    labels_df = component_labels(chain_df.selectExpr("id AS src", "id + 1 AS dst"))
    assert sorted(labels_df.collect()) == [(node, 0) for node in range(5)]
    assert sorted(contracted_edges) == [(1, 0), (2, 0), (3, 2), (4, 2)]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
