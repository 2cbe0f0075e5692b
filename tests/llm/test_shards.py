from collections import Counter

import numpy as np
import pytest

from tests.llm.brute_force import split_words
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tillhouse.llm import lm_scoring
from tillhouse.llm.key_shards import _sort_with_indices, compress_ints, decompress_ints
from tillhouse.llm.word_shards import _partition_words_by_shard


@pytest.mark.parametrize(
    "values", [[], [0], [255, 256], [2**32 - 1], [2**32, 1], [-1, 2**63 - 1, -(2**63)]]
)
def test_compression_round_trips_integers_of_any_width(values):
    assert decompress_ints(compress_ints(np.array(values, np.int64))).tolist() == values


@pytest.mark.parametrize("largest", [9, 2**60 - 1, 2**62])
def test_sorts_keys_of_any_size_with_original_indices(largest):
    keys, indices = _sort_with_indices(np.array([largest, -1, 0, 5]))
    assert (keys.tolist(), indices.tolist()) == ([0, 5, largest], [2, 3, 0])


def test_words_are_batched_per_slice_and_shard_with_exact_counts(spark):
    rows = [*EDGE_CASE_ROWS, *((seed, generate_text(seed)) for seed in range(20))]
    slices_df = lm_scoring._tokenize_slices(
        documents(spark, rows).selectExpr("doc_id AS row", "text")
    )
    assert _partition_words_by_shard(slices_df, 3).count() <= 3 * slices_df.count()
    counts = Counter(
        token for _, text in rows for token in [*split_words(text, lower=True), ""]
    )
    assert sorted(
        lm_scoring._build_vocabulary(slices_df, 3, 8).select("word", "n").collect()
    ) == sorted(counts.items())
