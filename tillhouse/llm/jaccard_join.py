"""Exact Jaccard similarity self-join on word shingles, and near-duplicate grouping by connected components.

1. A prefix filter drops texts that have too many unique shingles to be similar to any other text.
2. The remaining distinct texts are blocked into tiles by size band, where bitmap signatures bound overlap (`tiles`).
3. Candidate pairs are verified by intersecting their sorted shingle arrays.

No stage introduces false negatives. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import column_to_bytes, segments, unique_counts
from tillhouse.llm.components import component_labels
from tillhouse.llm.shingles import (
    ShingleOrder,
    SimilarityConfig,
    bitmap,
    intersection_size,
)
from tillhouse.llm.steps import (
    annotate,
    hint_shuffle_hash,
    map_batches,
    stored,
    summarize_slices,
    text_digest,
    whole_row,
)
from tillhouse.llm.tiles import SETS_PER_CHUNK, find_candidate_pairs
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import release_scratch_tables

# Maximum number of common shingles in the ordering, which is serialized with each task. Affects performance only.
COMMON_SHINGLES = 1 << 19
PROBES = 3
FIRST_PARTNERS, PARTNER_GROWTH = 2, 16

_SKETCH = "size long, rare array<long>, needed long"
_SET = """
    size long, shingles binary, bitmap binary, bands array<int>, lead_length int, prefix array<long>, probes array<long>
"""
_HAS_WORD = r"[^\x20\x09-\x0D]"


def _fit_shingle_order(docs: DataFrame, similarity: SimilarityConfig) -> ShingleOrder:
    """Estimate which shingles are common by counting repeats within each slice of the full corpus."""

    def count_repeated_shingles(batch: pa.RecordBatch) -> list:
        shingles, counts = unique_counts(
            np.concatenate(similarity.shingle_sets(batch["text"]))
        )
        return [shingles[counts > 1], counts[counts > 1]]

    counts = summarize_slices(
        docs.select("text"), count_repeated_shingles, "shingle long, texts long"
    ).groupBy("shingle")
    counts = stored(
        counts.agg(F.floor(F.log2(F.sum("texts"))).alias("level")).where("level > 1")
    )
    sizes = sorted(counts.groupBy("level").count().collect(), reverse=True)
    top_levels = [
        level
        for (level, _), total in zip(sizes, np.cumsum([n for _, n in sizes]))
        if total <= COMMON_SHINGLES
    ]
    common = counts.where(F.col("level").isin(top_levels)).toArrow()
    release_scratch_tables(counts)
    return ShingleOrder(
        pd.Index(common["shingle"].to_numpy()),
        common["level"].to_numpy().astype(np.uint8),
    )


def _build_sketches(
    similarity: SimilarityConfig, rarity: ShingleOrder, texts: pa.Array
) -> list:
    """Build prefix filter sketches. To have a match, a text must share at least `needed` of its `rare` shingles.

    The prefix is slightly longer than required, so a single chance match is not enough to pass the filter.
    Common shingles in the prefix are assumed to be shared.
    """
    rows = []
    for ordered, num_rare in rarity.rarest_first(similarity.shingle_sets(texts)):
        extra_length = similarity.least_overlap(len(ordered)) // 32
        prefix_length = similarity.prefix_length(len(ordered)) + extra_length
        rare = ordered[: min(prefix_length, num_rare)]
        rows.append(
            (len(ordered), rare, extra_length + 1 - (prefix_length - len(rare)))
        )
    return list(zip(*rows))


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return the `text_key` of each exact duplicate or possible near-duplicate. Rare shingles are never hot keys."""
    sketches = sketches.where("size > 0").withColumn("text_key", F.xxhash64("digest"))
    doc_frequency = F.count("*").over(Window.partitionBy("shingle"))
    rare = sketches.select("text_key", F.explode("rare").alias("shingle"))
    shared = rare.select("text_key", (doc_frequency > 1).alias("shared")).where(
        "shared"
    )
    by_text = union_all([shared, sketches.select("text_key", "needed")]).groupBy(
        "text_key"
    )
    is_candidate = F.count("shared") >= F.min("needed")
    return (
        by_text.agg(is_candidate.alias("is_suspect"))
        .where("is_suspect")
        .select("text_key")
    )


def _build_shingle_sets(
    similarity: SimilarityConfig, rarity: ShingleOrder, texts: pa.Array
) -> list:
    sets = similarity.shingle_sets(texts)
    rows = []
    for shingles, (ordered, _) in zip(sets, rarity.rarest_first(sets)):
        size = len(shingles)
        bands = range(
            similarity.band(similarity.least_overlap(size)), similarity.band(size) + 1
        )
        lead_length = similarity.lead_length(size)
        prefix = ordered[: similarity.prefix_length(size)]
        rows.append(
            (
                size,
                shingles.tobytes(),
                bitmap(shingles),
                list(bands),
                lead_length,
                prefix,
                shingles[:PROBES],
            )
        )
    return list(zip(*rows))


def _screen_candidates(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return every row's `doc_id`, `digest` and `size`, and a shingle set for each distinct candidate text.

    Each set has a `node` ID, the number of `rows` with that text, and their minimum `doc_id`.
    """
    rarity = _fit_shingle_order(docs, similarity)
    texts = docs.select("doc_id", text_digest().alias("digest"), "text")
    sketches = stored(
        annotate(
            texts,
            partial(_build_sketches, similarity, rarity),
            _SKETCH,
            keep_text=False,
        )
    )
    doc_digests = stored(sketches.select("doc_id", "digest", "size"))
    candidate_keys = stored(_find_candidates(sketches))
    release_scratch_tables(sketches)
    candidates = texts.withColumn("text_key", F.xxhash64("digest")).join(
        hint_shuffle_hash(candidate_keys), "text_key", "left_semi"
    )
    agg_exprs = (
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("rows"),
        F.first("text").alias("text"),
    )
    sets = annotate(
        candidates.groupBy("digest").agg(*agg_exprs),
        partial(_build_shingle_sets, similarity, rarity),
        _SET,
        False,
    )
    sets = stored(sets.withColumn("node", F.monotonically_increasing_id()))
    release_scratch_tables(candidate_keys)
    return doc_digests, sets


def _verified(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold, with their `intersection` and `union` sizes."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (left, left_offsets), (right, right_offsets) = column_to_bytes(
                batch["left"]
            ), column_to_bytes(batch["right"])
            pairs = zip(segments(left, left_offsets), segments(right, right_offsets))
            overlap = np.array(
                [
                    intersection_size(a.view(np.int64), b.view(np.int64))
                    for a, b in pairs
                ]
            )
            sizes = np.diff([left_offsets, right_offsets]) // 8
            edges = {
                "src": batch["src"],
                "dst": batch["dst"],
                "intersection": overlap,
                "union": sum(sizes) - overlap,
            }
            yield pa.record_batch(edges).filter(similarity.holds(overlap, *sizes))

    shingles = sets.select("node", "shingles")
    joined = (
        hint_shuffle_hash(candidates)
        .join(shingles.toDF("src", "left"), "src")
        .join(shingles.toDF("dst", "right"), "dst")
    )
    return map_batches(
        joined, verify_pairs, "src long, dst long, intersection long, union long"
    )


def _label_components(
    sets: DataFrame, similarity: SimilarityConfig, chunk_sets: int
) -> DataFrame:
    """Return the connected component `label` of each `node` that is similar to at least one other.

    Comparing all pairs in a large component takes quadratic time, and a spanning tree is enough. A fast first pass
    connects most nodes, and exhaustive passes then compare only sets with different labels. The limit on
    candidates per set grows with each pass, until an exhaustive pass finishes without truncation.
    """
    labels = None
    edge_dfs = []
    max_neighbors = FIRST_PARTNERS
    while True:
        exhaustive = labels is not None
        candidates = find_candidate_pairs(
            sets, similarity, labels, exhaustive, max_neighbors, chunk_sets
        )
        num_candidates, has_more = candidates.agg(
            F.count("*"), F.bool_or("has_more")
        ).first()
        if num_candidates or not exhaustive:
            edge_dfs.append(
                stored(_verified(candidates, sets, similarity).select("src", "dst"))
            )
            labels = component_labels(union_all(edge_dfs))
        release_scratch_tables(candidates)
        if exhaustive and not has_more:
            release_scratch_tables(*edge_dfs)
            return labels
        max_neighbors *= PARTNER_GROWTH


def _group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, chunk_sets: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's `doc_id`, `digest` and `size`, and the group of each candidate `digest`.

    A group has its row count in `rows` and its representative row in `first`.
    """
    doc_digests, sets = _screen_candidates(docs, similarity)
    labels = _label_components(sets, similarity, chunk_sets)
    texts = sets.join(labels, "node", "left")
    texts = stored(
        texts.select(
            "digest", "doc_id", "rows", F.coalesce("label", "node").alias("label")
        )
    )
    representative = F.min(
        F.struct(F.isnull("doc_id").alias("is_unnumbered"), "doc_id", "digest")
    ).alias("first")
    groups = texts.groupBy("label").agg(representative, F.sum("rows").alias("rows"))
    groups_by_digest = stored(
        lookup_join(texts.select("digest", "label"), groups, "label").drop("label")
    )
    release_scratch_tables(sets, labels, texts)
    return doc_digests, groups_by_digest


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_sets: int = SETS_PER_CHUNK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each row of `docs`.

    Groups are connected components of the similarity graph. A component's ID is its smallest non-null `doc_id`,
    and its size is its row count. A text that is null or has no words is a singleton. Rows are matched on text,
    regardless of ID, and other columns are ignored. `chunk_sets` does not affect the result.
    """
    return lookup_join(
        *_group_near_duplicates(docs, similarity, chunk_sets), "digest"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("rows", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id`, unchanged, from each component of `near_duplicate_groups`.

    Null IDs sort last. Ties are broken by the lowest text digest, then by the lowest hash of the other
    columns. Rows without words are always kept.
    """
    digests_to_drop = (
        _group_near_duplicates(docs, similarity, SETS_PER_CHUNK)[1]
        .where("digest != first.digest")
        .select("digest")
    )
    has_words = F.coalesce("text", F.lit("")).rlike(_HAS_WORD)
    sort_key = F.struct(
        F.isnull("doc_id"),
        "doc_id",
        F.xxhash64(F.to_json(F.struct("*").dropFields("text"))),
    )
    rows = docs.where(has_words).select(
        whole_row(), text_digest().alias("digest"), sort_key.alias("order")
    )
    deduplicated = rows.groupBy("digest").agg(F.min_by("row", "order").alias("row"))
    return (
        deduplicated.join(digests_to_drop, "digest", "left_anti")
        .select("row.*")
        .union(docs.where(~has_words))
    )


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_sets: int = SETS_PER_CHUNK,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to text digests.

    Each pair has the digests `left` < `right` and the `intersection` and `union` sizes. The mapping has `doc_id`
    and `digest` for every input row. The number of pairs is quadratic in the size of a near-duplicate group,
    so prefer `near_duplicate_groups` unless you need the pairs themselves.
    """
    doc_digests, sets = _screen_candidates(docs, similarity)
    candidates = find_candidate_pairs(sets, similarity, chunk_sets=chunk_sets)
    edges = _verified(candidates, sets, similarity)
    node_digests = sets.select("node", "digest")
    edges = edges.join(node_digests.toDF("src", "one"), "src").join(
        node_digests.toDF("dst", "other"), "dst"
    )
    endpoints = F.least("one", "other").alias("left"), F.greatest("one", "other").alias(
        "right"
    )
    return edges.select(*endpoints, "intersection", "union"), doc_digests.select(
        "doc_id", "digest"
    )
