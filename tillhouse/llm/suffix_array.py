"""Suffix array construction with the DC3 (difference cover modulo 3) algorithm.

See Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction" (2006).
"""

import numpy as np

from tillhouse.llm.arrays import owners, run_offsets

WINDOW_BYTES = 8


def _dense_rank_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's 1-based dense rank and the indices that sort the keys."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = owners(run_offsets(keys[order])) + 1
    return ranks, order


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Symbols are positive integers below 2**31."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    radix = int(text.max()) + 1
    pairs = text[:-1] * radix + text[1:]
    if radix**2 * max(radix, size + 2) >= 2**63:
        pairs = _dense_rank_keys(pairs)[0]

    # Sort the sample suffixes (positions 1 and 2 modulo 3) by their first triple. If there are ties, recurse on
    # the triple ranks. The first half ends in a padded triple, so comparisons never cross into the second half.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triple_ranks, order = _dense_rank_keys(pairs[sample] * radix + text[sample + 2])
    if triple_ranks[order[-1]] < len(sample):
        order = suffix_array(triple_ranks)
    sample = sample[order]
    is_first_half = order < (size + 2) // 3
    rank = np.zeros(size + 3, np.int32)
    rank[sample] = np.arange(1, len(sample) + 1)

    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * (size + 2) + rank[starts + 1]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * (size + 2) + rank[starts + 2]

    # Merge in the non-sample suffixes. After skipping one or two symbols, both compared suffixes are in the sample.
    non_sample = np.arange(0, size, 3)
    non_sample = non_sample[np.argsort(one_symbol_key(non_sample))]
    in_bounds = sample < size
    insert_positions = np.searchsorted(
        one_symbol_key(sample[is_first_half & in_bounds]), one_symbol_key(non_sample)
    )
    insert_positions += np.searchsorted(
        two_symbol_key(sample[~is_first_half]), two_symbol_key(non_sample)
    )
    return np.insert(sample[in_bounds], insert_positions, non_sample)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of each sliding 8-byte window as a uint64."""
    return np.ndarray(len(data) - WINDOW_BYTES + 1, "<u8", data, strides=(1,))


def find_equal_prefix_runs(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return the offsets of runs of sorted suffixes that share their first `length` bytes. Requires `length` >= 8."""
    is_boundary = np.zeros(len(suffixes) + 1, bool)
    is_boundary[[0, -1]] = True
    for offset in [
        *range(0, length - WINDOW_BYTES, WINDOW_BYTES),
        length - WINDOW_BYTES,
    ]:
        windows = uint64_windows(data)[suffixes + offset]
        is_boundary[1:-1] |= windows[1:] != windows[:-1]
    return np.flatnonzero(is_boundary)
