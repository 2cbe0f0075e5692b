"""Word shingle sets stored as sorted arrays of 64-bit hashes, with overlap bounds for set similarity joins."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tillhouse.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    mix_hashes,
    segments,
    unique_counts,
)
from tillhouse.llm.words import split_words, string_hashes

MIN_BITMAP_BITS, MAX_BITMAP_BITS = 1 << 6, 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`words`) and minimum Jaccard similarity (`percent`) for two texts to match.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size produces a single
    shingle, and a text with no words never matches.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"not a usable similarity: {self}")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text in ascending order."""
        words = split_words(texts, lower=True)
        shingles_per_text = []
        for word_hashes in segments(
            string_hashes(words.dictionary)[words.codes], words.offsets
        ):
            shingles = word_hashes
            for offset in range(1, min(self.words, len(word_hashes))):
                shingles = shingles[:-1] * HASH_MULTIPLIER + word_hashes[offset:]
            shingles_per_text.append(shingles)
        mixed = segments(
            mix_hashes(np.concatenate(shingles_per_text)),
            lengths_to_offsets([len(hashes) for hashes in shingles_per_text]),
        )
        return [unique_counts(hashes)[0] for hashes in mixed]

    def holds(self, overlap, size, other_size):
        """Return whether sets of the given sizes that share `overlap` shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return -(-size * self.percent // 100)

    def prefix_length(self, size: int) -> int:
        """Return the prefix filter length. In any global order, this prefix shares a shingle with every match."""
        return size - self.least_overlap(size) + 1

    def lead_length(self, size: int) -> int:
        """Return the shorter prefix length that suffices when the other set is at least as large."""
        return size + (-2 * size * self.percent // (100 + self.percent)) + 1

    def band(self, size: int) -> int:
        """Return a set's size band. Bands grow just fast enough that matching sets are at most one band apart."""
        band, next_boundary = -1, 1
        while next_boundary <= size:
            band = band + 1
            next_boundary = next_boundary * 100 // self.percent + 1
        return band


@dataclass(frozen=True)
class ShingleOrder:
    """Global shingle ordering that puts `common` shingles last, sorted by `levels`, and breaks ties by hash."""

    common: pd.Index
    levels: np.ndarray

    def rarest_first(
        self, shingle_sets: list[np.ndarray]
    ) -> list[tuple[np.ndarray, int]]:
        """Return each set sorted rarest first, along with the number of its shingles that are not in `common`."""
        levels = np.append(self.levels, 0).astype(np.uint8)[
            self.common.get_indexer(np.concatenate(shingle_sets))
        ]
        levels = segments(
            levels, lengths_to_offsets([len(shingles) for shingles in shingle_sets])
        )
        return [
            (shingles[level.argsort(kind="stable")], np.count_nonzero(level == 0))
            for shingles, level in zip(shingle_sets, levels)
        ]


def bitmap(shingles: np.ndarray) -> bytes:
    """Build an XOR bitmap signature with four to eight bits per shingle, clamped to the bitmap size limits.

    The Hamming distance between two signatures is at most the size of their sets' symmetric difference (Sandes,
    Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins with bitwise operations", 2020).
    """
    num_bits = min(
        max(4 << len(shingles).bit_length(), MIN_BITMAP_BITS), MAX_BITMAP_BITS
    )
    return np.packbits(
        np.bincount(shingles & (num_bits - 1), minlength=num_bits) & 1
    ).tobytes()


def overlap_bounds(bitmaps: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise upper bounds on set overlap. Wider signatures are XOR-folded to the narrowest width."""
    width = min(map(len, bitmaps)) // 8
    folded = np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(sig, np.uint64).reshape(-1, width))
            for sig in bitmaps
        ]
    )
    hamming_distances = np.array(
        [np.bitwise_count(folded ^ sig).sum(axis=1, dtype=np.int64) for sig in folded]
    )
    return (sizes[:, None] + sizes - hamming_distances) // 2


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the values present in both arrays. Each must be sorted, non-empty and free of duplicates."""
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )
