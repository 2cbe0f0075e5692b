"""Sharded word counts and lookups over corpus slices, using compressed batches as `key_shards` does for integers.

Each slice stores its distinct words sorted by hash bucket, and each shard covers a range of buckets. The words can
therefore be split into batches for any number of shards, and the shards' responses align with the stored order.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import column_to_bytes, lengths_to_offsets, run_offsets
from tillhouse.llm.key_shards import compress_ints, decompress_ints
from tillhouse.llm.steps import arrow_schema, map_batches
from tillhouse.llm.words import string_hashes

BUCKET_BITS = 24
WORD_LIST_SCHEMA = "letters binary, lengths binary, counts binary, bucket_steps binary"

_SHARD_BATCH_SCHEMA = (
    "shard long, sender long, letters binary, lengths binary, counts binary"
)


def _hash_to_buckets(words: pa.Array) -> np.ndarray:
    return (string_hashes(words) >> np.uint64(64 - BUCKET_BITS)).view(np.int64)


def _pack_words(words: pa.Array, counts: np.ndarray) -> dict:
    word_bytes, offsets = column_to_bytes(words)
    return {
        "letters": zstandard.compress(word_bytes, 1),
        "lengths": compress_ints(np.diff(offsets)),
        "counts": compress_ints(counts),
    }


def _words(row: dict) -> pa.Array:
    offsets = lengths_to_offsets(decompress_ints(row["lengths"]))
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(zstandard.decompress(row["letters"])),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def encode_word_list(words: pa.Array, counts: np.ndarray) -> tuple[dict, np.ndarray]:
    """Return the `WORD_LIST_SCHEMA` columns for a slice's distinct words, and each word's index in the encoded list."""
    buckets = _hash_to_buckets(words)
    order = np.argsort(buckets)
    indices = np.empty_like(order)
    indices[order] = np.arange(len(order))
    bucket_deltas = compress_ints(np.diff(buckets[order], prepend=0))
    return (
        _pack_words(words.take(order), counts[order]) | {"bucket_steps": bucket_deltas},
        indices,
    )


def _partition_words_by_shard(slices: DataFrame, num_shards: int) -> DataFrame:
    schema = arrow_schema(_SHARD_BATCH_SCHEMA)

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard_ids = (
                decompress_ints(row["bucket_steps"]).cumsum() * num_shards
                >> BUCKET_BITS
            )
            words, counts, offsets = (
                _words(row),
                decompress_ints(row["counts"]),
                run_offsets(shard_ids),
            )
            shard_batches = [
                {
                    "shard": shard_ids[start],
                    "sender": row["slice"],
                    **_pack_words(words[start:end], counts[start:end]),
                }
                for start, end in zip(offsets, offsets[1:])
            ]
            yield pa.RecordBatch.from_pylist(shard_batches, schema)

    return map_batches(
        slices.select("slice", *arrow_schema(WORD_LIST_SCHEMA).names),
        split_by_shard,
        _SHARD_BATCH_SCHEMA,
    )


def count_words(
    slices: DataFrame,
    num_shards: int,
    finalize: Callable[[pa.Table, int], pa.Table],
    ddl: str,
) -> DataFrame:
    """Return each distinct `word` with its total count `n` and its `bucket`.

    `finalize` is called with each shard's counts and shard id, and adds the columns declared in `ddl`.
    """

    def sum_counts(shard_batches: pa.Table) -> pa.Table:
        rows = shard_batches.to_pylist()
        words = pa.concat_arrays([_words(row) for row in rows]).dictionary_encode()
        totals = np.zeros(len(words.dictionary), np.int64)
        np.add.at(
            totals,
            words.indices.to_numpy(),
            np.concatenate([decompress_ints(row["counts"]) for row in rows]),
        )
        distinct_words = words.dictionary.cast(pa.binary()).view(pa.string())
        return finalize(
            pa.table(
                {
                    "word": distinct_words,
                    "n": totals,
                    "bucket": _hash_to_buckets(distinct_words),
                }
            ),
            rows[0]["shard"],
        )

    return (
        _partition_words_by_shard(slices, num_shards)
        .groupBy("shard")
        .applyInArrow(sum_counts, f"word string, n long, bucket long, {ddl}")
    )


def look_up_words(
    slices: DataFrame,
    lookup_df: DataFrame,
    num_shards: int,
    build_response: Callable[[pa.Table], dict],
    ddl: str,
) -> DataFrame:
    """Look up each slice's words in `lookup_df`, and return one response row per `sender` and `shard`.

    `build_response` converts the looked-up rows to the columns declared in `ddl`. `lookup_df` must have one row
    per `word`, including its `bucket`. An unmatched word gets a row of nulls.
    """
    ddl = f"sender long, shard long, {ddl}"
    schema = arrow_schema(ddl)

    def look_up_in_shard(shard_batches: pa.Table, entries: pa.Table) -> pa.Table:
        rows = shard_batches.to_pylist()
        requests = [_words(row) for row in rows]
        indices = pc.index_in(
            pa.chunked_array(requests, pa.large_binary()),
            entries["word"].cast(pa.large_binary()),
        )
        matches = entries.drop(["word", "bucket", "home"]).take(indices)
        offsets = lengths_to_offsets([len(words) for words in requests])
        responses = [
            row | build_response(matches[start:end])
            for row, start, end in zip(rows, offsets, offsets[1:])
        ]
        return pa.Table.from_pylist(responses, schema)

    entries = lookup_df.withColumn(
        "home", F.shiftright(F.col("bucket") * num_shards, BUCKET_BITS)
    ).groupBy("home")
    return (
        _partition_words_by_shard(slices, num_shards)
        .drop("counts")
        .groupBy("shard")
        .cogroup(entries)
        .applyInArrow(look_up_in_shard, ddl)
    )
