"""Sharded counting and lookup of integer keys in corpus slices, at any key cardinality.

Each slice is one row, identified by `slice`. Its keys are pre-aggregated into one compressed batch per shard, so a
hot key is sent once per slice and Spark shuffles a few large rows instead of one per key. Negative keys mean missing.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    HASH_MULTIPLIER,
    run_offsets,
    segment_sums,
    segments,
    unique_counts,
)
from tillhouse.llm.steps import arrow_schema, map_batches, record_batch

# Approximate maximum number of keys per shard. Determines the shard count and bounds memory per task.
KEYS_PER_SHARD = 2_000_000

_KEY_BATCH_SCHEMA = "shard long, sender long, steps binary, counts binary"
_LOOKUP_RESULT_SCHEMA = (
    "sender long, shard long, is_found binary, steps binary, weights binary"
)

KeyExtractor = Callable[[dict], np.ndarray]


def compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with a byte shuffle and zstd, dropping high-order bytes that are zero in every value."""
    values = np.ascontiguousarray(values, np.int64).view(np.uint64)
    width = max(math.ceil(int(values.max(initial=0)).bit_length() / 8), 1)
    return bytes([width]) + zstandard.compress(
        values.view(np.uint8).reshape(-1, 8).T[:width].copy(), 1
    )


def decompress_ints(data: bytes) -> np.ndarray:
    """Decompress integers encoded by `compress_ints`."""
    *lower_planes, top_plane = np.frombuffer(
        zstandard.decompress(data[1:]), np.uint8
    ).reshape(data[0], -1)
    values = top_plane.astype(np.uint32 if data[0] <= 4 else np.int64)
    for byte_plane in reversed(lower_planes):
        values <<= 8
        values |= byte_plane
    return values.astype(np.int64, copy=False)


def shard_count(num_keys: int) -> int:
    """Return the number of shards needed for `num_keys` keys."""
    return max(math.ceil(num_keys / KEYS_PER_SHARD), 1)


def _assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return ((keys.view(np.uint64) * HASH_MULTIPLIER) >> np.uint64(32)).view(
        np.int64
    ) * num_shards >> 32


def _partition_keys(
    distinct_keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's shard ID and the indices that stably sort the keys by shard."""
    shard_ids = _assign_shards(distinct_keys, num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    return shard_ids, np.argsort(shard_ids, kind="stable")


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-negative keys in ascending order, with their original indices."""
    indices = np.flatnonzero(keys >= 0)
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        indices = indices[np.argsort(keys[indices])]
        return keys[indices], indices
    # Sorting bit-packed (key, index) integers is several times faster than an argsort.
    packed = keys[indices] << index_bits | indices
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def _build_key_batches(
    slices: DataFrame,
    extract_keys: KeyExtractor,
    num_shards: int,
    with_counts: bool = True,
) -> DataFrame:
    """Build one row per slice and shard, with delta-encoded distinct keys in `steps` and optionally their `counts`."""
    schema = arrow_schema(_KEY_BATCH_SCHEMA)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            keys = extract_keys(row)
            keys, counts = unique_counts(keys[keys >= 0])
            shard_ids, order = _partition_keys(keys, num_shards)
            offsets = run_offsets(shard_ids[order])
            deltas = [
                compress_ints(np.diff(part, prepend=0))
                for part in segments(keys[order], offsets)
            ]
            counts = (
                [compress_ints(part) for part in segments(counts[order], offsets)]
                if with_counts
                else [None] * len(deltas)
            )
            yield record_batch(
                [
                    shard_ids[order[offsets[:-1]]],
                    [row["slice"]] * len(deltas),
                    deltas,
                    counts,
                ],
                schema,
            )

    return map_batches(slices, encode_batches, _KEY_BATCH_SCHEMA)


def count_keys(
    slices: DataFrame, extract_keys: KeyExtractor, num_shards: int, min_count: int
) -> DataFrame:
    """Return each `key` seen at least `min_count` times, with its count `n` and a compact unique ID in `number`."""

    def merge_counts(key_batches: pa.Table) -> pa.Table:
        keys = np.concatenate(
            [
                decompress_ints(deltas).cumsum()
                for deltas in key_batches["steps"].to_pylist()
            ]
        )
        counts = np.concatenate(
            [decompress_ints(counts) for counts in key_batches["counts"].to_pylist()]
        )
        order = np.argsort(keys)
        offsets = run_offsets(keys[order])
        totals = segment_sums(counts[order], offsets)
        frequent = np.flatnonzero(totals >= min_count)
        key_ids = (
            np.arange(len(frequent)) * num_shards + key_batches["shard"][0].as_py()
        )
        return pa.table(
            {
                "key": keys[order[offsets[frequent]]],
                "n": totals[frequent],
                "number": key_ids,
            }
        )

    return (
        _build_key_batches(slices, extract_keys, num_shards)
        .groupBy("shard")
        .applyInArrow(merge_counts, "key long, n long, number long")
    )


def apply_lookup_results(
    slices: DataFrame,
    results: DataFrame,
    update: Callable[[dict, pa.Table], dict],
    ddl: str,
) -> DataFrame:
    """Apply `update` to each slice and its lookup results, matched on `sender`. Output rows have the schema `ddl`."""
    schema = arrow_schema(ddl)

    def update_slice(slice_rows: pa.Table, slice_results: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [update(row, slice_results) for row in slice_rows.to_pylist()], schema
        )

    return (
        slices.groupBy("slice")
        .cogroup(results.groupBy("sender"))
        .applyInArrow(update_slice, ddl)
    )


def look_up_keys(
    slices: DataFrame,
    extract_keys: KeyExtractor,
    lookup_df: DataFrame,
    num_shards: int,
    update: Callable[[dict, np.ndarray, np.ndarray], dict],
) -> DataFrame:
    """Apply `update` to each slice, passing the `number` and `weight` of each `key` from `lookup_df`.

    Unmatched keys get a `number` of -1 and a `weight` of 0.
    """
    schema = arrow_schema(_LOOKUP_RESULT_SCHEMA)

    def add_shard_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "home", pa.array(_assign_shards(batch["key"].to_numpy(), num_shards))
            )

    def probe_shard(key_batches: pa.Table, entries: pa.Table) -> pa.Table:
        keys, key_ids, weights = (
            entries[name].to_numpy() for name in ("key", "number", "weight")
        )
        index = pd.Index(keys)
        rows = key_batches.to_pylist()
        for row in rows:
            positions = index.get_indexer(decompress_ints(row["steps"]).cumsum())
            matched = positions[positions >= 0]
            row["is_found"], row["weights"] = (
                np.packbits(positions >= 0).tobytes(),
                weights[matched].tobytes(),
            )
            row["steps"] = compress_ints(np.diff(key_ids[matched], prepend=0))
        return pa.Table.from_pylist(rows, schema)

    def merge_results(row: dict, results: pa.Table) -> dict:
        keys = extract_keys(row)
        sorted_keys, positions = _sort_with_indices(keys)
        offsets = run_offsets(sorted_keys)
        shard_ids, order = _partition_keys(sorted_keys[offsets[:-1]], num_shards)
        # A trailing sentinel entry holds the defaults for positions without a key.
        key_ids = np.full(len(order) + 1, -1)
        weights = np.zeros(len(order) + 1)
        indices_by_shard = segments(order, run_offsets(shard_ids[order]))
        for requested, result in zip(
            indices_by_shard, results.sort_by("shard").to_pylist(), strict=True
        ):
            matched = requested[
                np.flatnonzero(
                    np.unpackbits(np.frombuffer(result["is_found"], np.uint8))
                )
            ]
            key_ids[matched], weights[matched] = decompress_ints(
                result["steps"]
            ).cumsum(), np.frombuffer(result["weights"])
        inverse_indices = np.full(len(keys), -1, np.int32)
        inverse_indices[positions] = np.repeat(
            np.arange(len(order), dtype=np.int32), np.diff(offsets)
        )
        return update(row, key_ids[inverse_indices], weights[inverse_indices])

    entries = lookup_df.select("key", "number", "weight")
    entries = map_batches(
        entries, add_shard_ids, "key long, number long, weight double, home long"
    ).groupBy("home")
    key_batches = _build_key_batches(
        slices, extract_keys, num_shards, with_counts=False
    ).groupBy("shard")
    return apply_lookup_results(
        slices,
        key_batches.cogroup(entries).applyInArrow(probe_shard, _LOOKUP_RESULT_SCHEMA),
        merge_results,
        slices.schema.toDDL(),
    )
