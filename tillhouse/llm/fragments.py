"""Split texts into fragments so that identical substrings of a given length always get the same key.

A window is a substring of that length. Its key is its minimizer, the minimum hash of the shorter
substrings (k-mers) it contains (Roberts et al., "Reducing storage requirements for biological sequence
comparison", 2004). Consecutive windows usually share a key, and each such run forms one fragment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_column,
    lengths_to_offsets,
    places,
    run_offsets,
    mix_hashes,
    unique_counts,
)
from tillhouse.llm.suffix_array import WINDOW_BYTES, uint64_windows

# Hashing this many windows at a time keeps the working set in the CPU cache.
_STRIDE = 1 << 15


class Runs(NamedTuple):
    """Runs of consecutive windows, each with a start offset, a window count and a shared key."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    def where(self, indexer: np.ndarray | slice) -> "Runs":
        """Return the runs selected by a mask, index array or slice."""
        return Runs(self.starts[indexer], self.windows[indexer], self.keys[indexer])

    def in_portions(self, batch_size: int) -> Iterator["Runs"]:
        """Iterate over the runs in batches of up to `batch_size`."""
        return (
            self.where(slice(start, start + batch_size))
            for start in range(0, len(self.starts), batch_size)
        )


def _minimizer_length(length: int) -> int:
    """Return about half the window length: longer minimizers produce more fragments, and shorter ones repeat by chance."""
    return max(length // (2 * WINDOW_BYTES), 1) * WINDOW_BYTES


def _compute_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    kmer_length = _minimizer_length(length)
    words = uint64_windows(data).copy()
    n_kmers = len(data) - kmer_length + 1
    hashes = words[:n_kmers] * HASH_MULTIPLIER
    for step in range(WINDOW_BYTES, kmer_length, WINDOW_BYTES):
        hashes = (hashes + words[step : step + n_kmers]) * HASH_MULTIPLIER
    span = 1
    while step := min(span, length - kmer_length + 1 - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def minimizer_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    """Assign each window to exactly one run. Texts must have at least `length` bytes; no run crosses a text boundary."""
    change_points, keys = [], []
    for batch_start in range(0, len(data) - length + 1, _STRIDE):
        minimizers = _compute_minimizers(
            data[batch_start : batch_start + _STRIDE + length - 1], length
        )
        starts = run_offsets(minimizers)[:-1]
        change_points.append(batch_start + starts)
        keys.append(minimizers[starts])
    change_points = np.concatenate(change_points)
    keys = mix_hashes(np.concatenate(keys))

    window_ends = offsets[1:] - length + 1
    boundaries = unique_counts(np.concatenate([change_points, offsets, window_ends]))[0]
    starts = boundaries[:-1]
    runs = Runs(
        starts,
        np.diff(boundaries),
        keys[np.searchsorted(change_points, starts, "right") - 1],
    )
    runs = runs.where(
        starts < window_ends[np.searchsorted(offsets, starts, "right") - 1]
    )
    return _split_long_runs(runs, length - _minimizer_length(length) + 1)


def _split_long_runs(runs: Runs, max_windows: int) -> Runs:
    n_parts = -(-runs.windows // max_windows)
    part_offsets = places(n_parts) * max_windows
    starts, windows, keys = (np.repeat(column, n_parts) for column in runs)
    return Runs(
        starts + part_offsets, np.minimum(windows - part_offsets, max_windows), keys
    )


def split_into_windows(data: np.ndarray, runs: Runs, length: int) -> Runs:
    """Split runs into single windows, each keyed by a hash of all its bytes, to break up hot keys."""
    single_windows = _split_long_runs(runs, 1)
    keys = np.zeros(len(single_windows.starts), np.int64)
    for offset in [
        *range(0, length - WINDOW_BYTES, WINDOW_BYTES),
        length - WINDOW_BYTES,
    ]:
        keys = mix_hashes(
            keys.view(np.uint64) + uint64_windows(data)[single_windows.starts + offset]
        )
    return single_windows._replace(keys=keys)


def fragment_bytes(data: np.ndarray, runs: Runs, length: int) -> pa.Array:
    """Return the bytes covered by each run's windows as a binary column."""
    sizes = runs.windows + length - 1
    width = sizes.max(initial=1)
    rows = sliding_window_view(np.pad(data, (0, width)), width)[runs.starts]
    return to_binary_column(
        rows[np.arange(width) < sizes[:, None]], lengths_to_offsets(sizes)
    )
