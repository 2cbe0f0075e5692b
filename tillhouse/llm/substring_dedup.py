"""Remove substrings that occur in an earlier document, using a suffix array sharded across the cluster.

The criterion follows Lee et al., "Deduplicating training data makes language models better" (2022). Suffixes are
partitioned by a key derived from their first bytes (see `fragments`), so those sharing a long enough prefix are
co-located in one shard. Each shard is sorted with the difference-cover algorithm (see `suffix_array`), and adjacent
suffixes are compared byte for byte. Hashes are used only for partitioning and pruning; matches are always exact.

1. Deduplicate the texts and store them in blocks.
2. Count the keys. A suffix whose key occurs only once cannot match, so it is not shuffled.
3. Shuffle the remaining suffixes as fragments, deduplicated within each block. Split hot keys to reduce skew.
4. Sort and compare the suffixes in each shard, then regroup the duplicate ranges by block and merge them.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_column,
    column_to_bytes,
    to_list_column,
    lengths_to_offsets,
    owners,
    unique_counts,
    find_true_runs,
)
from tillhouse.llm.fragments import (
    Runs,
    fragment_bytes,
    minimizer_runs,
    split_into_windows,
)
from tillhouse.llm.steps import (
    arrow_schema,
    record_batch,
    stored,
    summarize_slices,
    text_digest,
)
from tillhouse.llm.suffix_array import (
    WINDOW_BYTES,
    find_equal_prefix_runs,
    suffix_array,
)
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import release_scratch_tables

BLOCK_BYTES = 4 << 20
# Target bytes of input text per shard. One task sorts each shard's fragments.
SHARD_BYTES = 16 << 20
SHARDS_OF_A_SMALL_CORPUS = 8
# Keys with more fragments than this are split into windows that are partitioned individually.
HOT_FRAGMENTS = 8192

_AFTER_EVERY_ID = np.iinfo(np.int64).max
_RUNS_AT_ONCE = 1 << 18
_FRAGMENTS = "key int, fragment binary, rank long, block long, starts array<int>"
_RANGES = "block long, start int, length int"


def _compress_block(batch: pa.RecordBatch) -> list:
    data, offsets = column_to_bytes(batch["text"])
    return [
        [batch["digest"].to_pylist()],
        [batch["rank"].to_numpy()],
        [offsets],
        [zstandard.compress(data, 1)],
    ]


def _decompress_block(
    block: pa.RecordBatch | pa.Table, row: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(zstandard.decompress(block["data"][row].as_buffer()), np.uint8)
    return data, block["offsets"][row].values.to_numpy()


def _count_keys(
    length: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, block_id in enumerate(batch["block"].to_pylist()):
            keys, counts = unique_counts(
                minimizer_runs(*_decompress_block(batch, row), length).keys
            )
            yield record_batch([keys, counts, np.full(len(keys), block_id)], schema)


def _find_hot_and_shared_keys(
    blocks: DataFrame, length: int, n_shards: int, hot_fragments: int
) -> DataFrame:
    """Return each block's `hot` keys and the low 32 bits of its `shared` keys. Collisions only cause extra work."""
    ddl = "key long, fragments int, block long"
    counts = blocks.select("block", "offsets", "data").mapInArrow(
        partial(_count_keys, length, arrow_schema(ddl)), ddl
    )
    total = F.sum("fragments").over(Window.partitionBy("key"))
    shared_keys = (
        counts.repartition(n_shards, "key")
        .withColumn("total", total)
        .where("total > 1")
    )
    low_bits = F.shiftright(F.shiftleft("key", 32), 32).cast("int")
    return shared_keys.groupBy("block").agg(
        F.collect_list(low_bits).alias("shared"),
        F.collect_list(F.when(F.col("total") > hot_fragments, F.col("key"))).alias(
            "hot"
        ),
    )


def _min_rank_per_fragment(
    fragments: pa.Array, ranks: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded fragments and the minimum rank of each distinct fragment."""
    encoded = fragments.dictionary_encode()
    min_ranks = np.full(len(encoded.dictionary), _AFTER_EVERY_ID)
    np.minimum.at(min_ranks, encoded.indices.to_numpy(), ranks)
    return encoded, min_ranks


def _deduplicate_fragments(
    data: np.ndarray, runs: Runs, ranks: np.ndarray, length: int, block: int
) -> list:
    """Return each distinct fragment with its minimum rank. `starts` in later documents are bitwise complemented."""
    encoded, min_ranks = _min_rank_per_fragment(
        fragment_bytes(data, runs, length), ranks
    )
    codes = encoded.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    offsets = lengths_to_offsets(np.bincount(codes))
    starts = np.where(ranks > min_ranks[codes], ~runs.starts, runs.starts)[
        order
    ].astype(np.int32)
    keys = runs.keys[order[offsets[:-1]]].astype(np.int32)
    return [
        keys,
        encoded.dictionary,
        min_ranks,
        np.full(len(min_ranks), block),
        to_list_column(starts, offsets),
    ]


def _extract_block_fragments(
    length: int, schema: pa.Schema, block: pa.Table, census: pa.Table
) -> pa.Table:
    if not census.num_rows:
        return schema.empty_table()
    data, offsets = _decompress_block(block)
    runs = minimizer_runs(data, offsets, length)
    runs = runs.where(
        pd.Index(runs.keys.astype(np.int32)).isin(census["shared"][0].values.to_numpy())
    )
    is_hot = pd.Index(runs.keys).isin(census["hot"][0].values.to_numpy())
    ranks = block["ranks"][0].values.to_numpy()
    block_id = block["block"][0].as_py()

    def to_batch(chunk: Runs) -> pa.RecordBatch:
        chunk_ranks = ranks[np.searchsorted(offsets, chunk.starts, "right") - 1]
        return record_batch(
            _deduplicate_fragments(data, chunk, chunk_ranks, length, block_id), schema
        )

    hot_windows = (
        split_into_windows(data, chunk, length)
        for chunk in runs.where(is_hot).in_portions(_RUNS_AT_ONCE // length)
    )
    return pa.Table.from_batches(
        [
            *map(to_batch, runs.where(~is_hot).in_portions(_RUNS_AT_ONCE)),
            *map(to_batch, hot_windows),
        ],
        schema,
    )


def _find_repeated_spans(
    fragments: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the fragments' suffixes and return the row, start and length of each span also found at a lower rank."""
    data, offsets = column_to_bytes(fragments["fragment"])
    byte_to_row = owners(offsets)
    suffixes = suffix_array(data.astype(np.int64) + 1)
    suffixes = suffixes[
        (np.arange(len(data)) + length <= offsets[1:][byte_to_row])[suffixes]
    ]
    is_duplicate = np.zeros(len(data), bool)
    if len(suffixes):
        runs = find_equal_prefix_runs(data, suffixes, length)
        ranks = fragments["rank"].to_numpy()[byte_to_row[suffixes]]
        is_duplicate[suffixes] = ranks > np.repeat(
            np.minimum.reduceat(ranks, runs[:-1]), np.diff(runs)
        )
    starts, ends = find_true_runs(is_duplicate)
    return (
        byte_to_row[starts],
        starts - offsets[byte_to_row[starts]],
        ends - starts + length - 1,
    )


def _locate_occurrences(
    fragments: pa.RecordBatch,
    rows: np.ndarray,
    span_offsets: np.ndarray,
    lengths: np.ndarray,
) -> list:
    """Return the block, start and length of each span occurrence, and whether it is in a later document of its block."""
    start_lists = fragments["starts"].take(rows)
    span_idx = pc.list_parent_indices(start_lists).to_numpy()
    starts = start_lists.flatten().to_numpy()
    block_ids = fragments["block"].to_numpy()[rows[span_idx]]
    return [
        block_ids,
        np.maximum(starts, ~starts) + span_offsets[span_idx],
        lengths[span_idx],
        starts < 0,
    ]


def _locate_whole_fragments(fragments: pa.RecordBatch) -> list:
    rows = np.arange(fragments.num_rows)
    return _locate_occurrences(
        fragments,
        rows,
        np.zeros_like(rows),
        pc.binary_length(fragments["fragment"]).to_numpy(),
    )


def _find_repeated_ranges(fragments: pa.RecordBatch, length: int) -> Iterator[list]:
    """Yield the duplicate ranges in `fragments`, which must contain only complete key groups."""
    *occurrences, is_duplicate = _locate_whole_fragments(fragments)
    yield [column[is_duplicate] for column in occurrences]
    candidates = fragments.filter(
        pd.Index(fragments["key"].to_numpy()).duplicated(keep=False)
    )
    yield _locate_occurrences(candidates, *_find_repeated_spans(candidates, length))[
        :-1
    ]


def _search_shard(
    length: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate ranges from fragments sorted by key, buffering only the last key's distinct fragments."""
    buffered = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        ranks = batch["rank"].to_numpy()
        keys = batch["key"].to_numpy()
        encoded, min_ranks = _min_rank_per_fragment(batch["fragment"], ranks)
        is_duplicate = ranks > min_ranks[encoded.indices.to_numpy()]
        is_last_key = keys == keys[-1]
        yield record_batch(
            _locate_whole_fragments(batch.filter(is_duplicate))[:-1], schema
        )
        for ranges in _find_repeated_ranges(
            batch.filter(~is_duplicate & ~is_last_key), length
        ):
            yield record_batch(ranges, schema)
        buffered = [batch.filter(~is_duplicate & is_last_key)]
    for final_batch in buffered:
        yield from (
            record_batch(ranges, schema)
            for ranges in _find_repeated_ranges(final_batch, length)
        )


def _merge_ranges(schema: pa.Schema, block: pa.Table, ranges: pa.Table) -> pa.Table:
    """Merge a block's overlapping or adjacent ranges into per-text `bounds`, flattened as [start, end, start, ...]."""
    offsets = block["offsets"][0].values.to_numpy()
    ranges = ranges.sort_by("start")
    starts = ranges["start"].to_numpy().astype(np.int64)
    max_ends = np.maximum.accumulate(starts + ranges["length"].to_numpy())
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    text_idx = text_idx[is_boundary[:-1]]
    bounds = (
        np.column_stack([starts[is_boundary[:-1]], max_ends[is_boundary[1:]]])
        - offsets[text_idx, None]
    )
    text_bounds = to_list_column(
        bounds.ravel(),
        lengths_to_offsets(2 * np.bincount(text_idx, minlength=len(offsets) - 1)),
    )
    return pa.table(
        record_batch(
            [block["digests"][0].values, block["ranks"][0].values, text_bounds], schema
        )
    )


def _find_first_copy_repeats(
    texts: DataFrame, length: int, hot_fragments: int
) -> DataFrame:
    """Return each distinct text's `digest`, minimum `rank` and the `bounds` of the ranges to remove at that rank."""
    distinct_texts = texts.groupBy("digest").agg(
        F.min("rank").alias("rank"), F.first("text").alias("text")
    )
    block_ddl = (
        "digests array<string>, ranks array<long>, offsets array<long>, data binary"
    )
    blocks = summarize_slices(distinct_texts, _compress_block, block_ddl, BLOCK_BYTES)
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()))
    total_bytes = blocks.agg(F.sum(F.element_at("offsets", -1))).first()[0] or 0
    min_shards = min(
        get_shuffle_partitions(texts.sparkSession), SHARDS_OF_A_SMALL_CORPUS
    )
    n_shards = max(math.ceil(total_bytes / SHARD_BYTES), min_shards)

    def group_by_block(frame: DataFrame):
        return frame.repartition(n_shards, "block").groupBy("block")

    block_keys = stored(
        _find_hot_and_shared_keys(blocks, length, n_shards, hot_fragments)
    )
    extract_fragments = partial(
        _extract_block_fragments, length, arrow_schema(_FRAGMENTS)
    )
    fragments = group_by_block(blocks.drop("digests")).cogroup(
        group_by_block(block_keys)
    )
    fragments = fragments.applyInArrow(
        lambda block, keys: extract_fragments(block, keys), _FRAGMENTS
    )
    search = partial(_search_shard, length, arrow_schema(_RANGES))
    ranges = stored(
        fragments.repartition(n_shards, "key")
        .sortWithinPartitions("key")
        .mapInArrow(search, _RANGES)
    )

    ddl = "digest string, rank long, bounds array<long>"
    merge = partial(_merge_ranges, arrow_schema(ddl))
    merged = group_by_block(blocks.drop("data")).cogroup(group_by_block(ranges))
    merged = stored(
        merged.applyInArrow(lambda block, block_ranges: merge(block, block_ranges), ddl)
    )
    release_scratch_tables(blocks, block_keys, ranges)
    return merged


def _remove_ranges(batch: pa.RecordBatch) -> list:
    data, offsets = column_to_bytes(batch["text"])
    bounds = batch["bounds"].flatten().to_numpy()
    text_idx = pc.list_parent_indices(batch["bounds"]).to_numpy()
    segment_lengths = np.diff(bounds + offsets[text_idx], prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    sizes = np.diff(offsets)
    n_removed = np.bincount(text_idx[::2], segment_lengths[1::2], len(sizes)).astype(
        np.int64
    )
    return [
        batch["doc_id"],
        sizes,
        n_removed,
        batch["bounds"],
        to_binary_column(data[keep_mask], lengths_to_offsets(sizes - n_removed)),
    ]


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 50, hot_fragments: int = HOT_FRAGMENTS
) -> DataFrame:
    """Remove every substring of at least `min_length` bytes that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` (end-exclusive),
    and the `kept` bytes, which may end inside a UTF-8 character. Substrings are matched against the original input
    and never cross document boundaries.

    Null text is treated as empty. Rows with the same ID are not deduplicated against each other, and null IDs sort
    last. Other columns are ignored. `hot_fragments` affects only partitioning, not the result.
    """
    if min_length < WINDOW_BYTES:
        raise ValueError(f"repeats must be at least {WINDOW_BYTES} bytes long")
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_AFTER_EVERY_ID))).alias(
        "rank"
    )
    texts = docs.select("doc_id", "text", text_digest().alias("digest"), rank)
    size = F.octet_length("text").cast("long")
    repeats = _find_first_copy_repeats(
        texts.where(size >= min_length), min_length, hot_fragments
    )

    # An unmatched row of at least `min_length` bytes is an exact duplicate of an earlier text, so remove all of it.
    default_bounds = F.when(size >= min_length, F.array(F.lit(0), size)).otherwise(
        F.array()
    )
    joined = texts.join(repeats, ["digest", "rank"], "left")
    joined = joined.select(
        "doc_id", "text", F.coalesce("bounds", default_bounds).alias("bounds")
    )
    result = summarize_slices(
        joined,
        _remove_ranges,
        "doc_id long, n_bytes long, n_removed long, bounds array<long>, kept binary",
    )
    starts = F.filter("bounds", lambda _, i: i % 2 == 0)
    spans = F.transform(
        starts,
        lambda start, i: F.struct(
            start.alias("start"), F.get("bounds", 2 * i + 1).alias("end")
        ),
    )
    return result.select("doc_id", "n_bytes", "n_removed", spans.alias("spans"), "kept")
