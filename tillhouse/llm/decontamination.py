"""Find benchmark passages in training documents with spaced seeds, using only built-in Spark functions.

A seed hashes the tokens at a mask's 1 positions and ignores those at its 0 positions, so it tolerates
substitutions there (Ma, Tromp and Li, "PatternHunter", 2002). Document seeds are joined with benchmark
seeds, and each hit is then verified by comparing the surrounding tokens. The masks form a lossless family
(Kucherov, Noé and Roytberg, 2005): wherever the allowed substitutions fall in a window, at least one seed matches.

Tokens are lowercased runs of letters and digits, and single Chinese or Japanese characters, so matching
ignores case, punctuation and spacing.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.steps import stored, whole_row
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import release_scratch_tables

# Maximum number of benchmark seeds per broadcast, about 60 MB. Larger benchmarks are searched in blocks.
SEEDS_PER_BLOCK = 250_000
CHUNK_TOKENS = 512

# Japanese kana and CJK unified ideographs.
_IDEOGRAPH_RANGES = r"\x{3040}-\x{30ff}\x{3400}-\x{9fff}"
_TOKEN_PATTERN = (
    rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_IDEOGRAPH_RANGES}]]+|[{_IDEOGRAPH_RANGES}]"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria for a leak: `window` consecutive tokens of a benchmark item, with up to `substitutions` mismatches.

    A shorter item must match in full, with only as many substitutions as the masks can always tolerate at its length.
    An item shorter than every mask must match exactly, so a one-word item flags every text containing that word.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11010111", "11110011")

    def __post_init__(self):
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError(
                f"{self.masks} can miss {self.substitutions} substitutions in {self.window} tokens"
            )

    def tolerance(self, length: int) -> int:
        """Return the maximum substitutions in `length` tokens that always leave a seed intact, or -1 if no mask fits."""
        seeds = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(length - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            if not all(
                any(map(set(positions).isdisjoint, seeds))
                for positions in combinations(range(length), count)
            ):
                return count - 1
        return self.substitutions


def _row_key() -> Column:
    """Build a row key that handles null or duplicate IDs. Including the ID avoids hot keys for duplicated texts."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("key")


def _extract_seeds(
    texts: DataFrame, key: Column, config: OverlapConfig, short_lengths: Sequence[int]
) -> DataFrame:
    """Return one row per `seed`, with its token `position` and the `key` and `n_tokens` of its text.

    Texts are first split into overlapping chunks to limit row size while keeping every window within some chunk.
    The seed starts at index `place` in `chunk`, and any window containing it starts at most `before` tokens earlier.
    Each of the `short_lengths` adds an exact-match mask (all ones). A seed's `span` is the length of its mask.
    """
    chunk_overlap = config.window - 1
    words = F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN_PATTERN), 0)
    tokenized = texts.select(
        key.alias("key"),
        F.transform(words, lambda word: F.xxhash64(word)).alias("tokens"),
    )
    chunk_starts = F.sequence(
        F.lit(1),
        F.greatest(F.size("tokens") - chunk_overlap, F.lit(1)),
        F.lit(CHUNK_TOKENS),
    )
    chunks = F.transform(
        chunk_starts,
        lambda start: F.slice("tokens", start, CHUNK_TOKENS + chunk_overlap),
    )
    chunked = tokenized.select(
        "key",
        F.size("tokens").alias("n_tokens"),
        F.posexplode(chunks).alias("chunk_no", "chunk"),
    )

    chunk, index = F.col("chunk"), F.col("place")
    last_index = F.greatest(F.size(chunk) - 1, F.lit(0))
    positions = chunked.select(
        "*", F.explode(F.sequence(F.lit(0), last_index)).alias("place")
    )
    masks = [*config.masks, *("1" * length for length in short_lengths)]
    hashes = [
        F.when(
            index + len(mask) <= F.size(chunk),
            F.xxhash64(
                F.lit(mask),
                *(
                    F.get(chunk, index + offset)
                    for offset, bit in enumerate(mask)
                    if bit == "1"
                ),
            ),
        )
        for mask in masks
    ]
    stack_args = [
        arg for seed, mask in zip(hashes, masks) for arg in (seed, F.lit(len(mask)))
    ]
    lookback = F.least(index, F.lit(config.window - min(map(len, config.masks))))
    return positions.select(
        "*", F.stack(F.lit(len(hashes)), *stack_args).alias("seed", "span")
    ).select(
        "key",
        "n_tokens",
        "seed",
        "span",
        (F.col("chunk_no") * CHUNK_TOKENS + index).alias("position"),
        lookback.alias("before"),
        "chunk",
        "place",
    )


def _seed_context(config: OverlapConfig) -> Column:
    return F.slice(
        "chunk", F.col("place") - F.col("before") + 1, F.col("before") + config.window
    )


def _build_seed_index(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Index benchmark seeds with their context tokens, deduplicating passages shared by multiple items.

    `item_ids` lists the items containing the passage. `owners` is a hash of that list, used as a surrogate key.
    """
    min_mask_length = min(map(len, config.masks))
    span = F.col("span")
    seeds = _extract_seeds(
        benchmark, F.col("item_id"), config, range(1, min_mask_length)
    )
    seeds = seeds.where(
        F.isnotnull("seed") & ((span >= min_mask_length) | (span == F.col("n_tokens")))
    )
    passages = seeds.groupBy(
        "seed",
        F.col("before").alias("item_before"),
        _seed_context(config).alias("item_around"),
        F.least("n_tokens", F.lit(config.window)).alias("width"),
    ).agg(F.sort_array(F.collect_set("key")).alias("item_ids"))
    return passages.withColumn("owners", F.xxhash64("item_ids"))


def _verify_windows(hits: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return the document `start` and `end` of each window around a hit that is within the substitution limit."""
    lookback = F.least("before", "item_before")
    width = F.col("width")
    doc_tokens = F.slice(
        _seed_context(config), F.col("before") - lookback + 1, lookback + width
    )
    item_tokens = F.slice(
        "item_around", F.col("item_before") - lookback + 1, lookback + width
    )
    # Comparisons past the end of either array are null and are dropped.
    matches = F.array_compact(
        F.zip_with(doc_tokens, item_tokens, lambda left, right: left == right)
    )
    aligned = hits.select(
        "key",
        "owners",
        width,
        (F.col("position") - lookback).alias("origin"),
        matches.alias("agrees"),
    )
    shifts = F.when(
        F.size("agrees") >= width, F.sequence(F.lit(0), F.size("agrees") - width)
    )
    substitutions = F.size(
        F.array_remove(F.slice("agrees", F.col("shift") + 1, width), True)
    )
    max_substitutions = F.get(
        F.lit(
            [max(config.tolerance(length), 0) for length in range(config.window + 1)]
        ),
        width,
    )
    start = F.col("origin") + F.col("shift")
    return (
        aligned.select("*", F.explode(shifts).alias("shift"))
        .where(substitutions <= max_substitutions)
        .select("key", "owners", start.alias("start"), (start + width).alias("end"))
    )


def _count_covered_tokens(windows: Column) -> Column:
    """Count the tokens in the union of `windows`, which must be sorted by start position."""

    def merge_window(acc: Column, window: Column) -> Column:
        end = F.greatest(acc["end"], window["end"])
        added_tokens = end - F.greatest(acc["end"], window["start"])
        return F.struct((acc["total"] + added_tokens).alias("total"), end.alias("end"))

    return F.aggregate(
        windows, F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")), merge_window
    )["total"]


def _find_leaks(
    docs: DataFrame, passages: DataFrame, config: OverlapConfig, seeds_per_block: int
) -> DataFrame:
    """Return the `key` of each contaminated row, with `leaked_tokens` and the distinct `owners` of matched passages."""
    seed_index = passages.drop("item_ids")
    n_blocks = max(math.ceil(seed_index.count() / seeds_per_block), 1)
    seed_block = F.pmod(F.xxhash64("seed", "item_around"), F.lit(n_blocks))
    short_widths = (
        seed_index.select("width")
        .where(F.col("width") < min(map(len, config.masks)))
        .distinct()
    )
    seeds = _extract_seeds(
        docs, _row_key(), config, sorted(row.width for row in short_widths.collect())
    )
    block_matches = [
        stored(
            _verify_windows(
                seeds.join(F.broadcast(seed_index.where(seed_block == block)), "seed"),
                config,
            )
        )
        for block in range(n_blocks)
    ]
    windows = F.sort_array(F.collect_set(F.struct("start", "end")))
    leaks = union_all(block_matches).groupBy("key")
    leaks = stored(
        leaks.agg(
            _count_covered_tokens(windows).cast("long").alias("leaked_tokens"),
            F.collect_set("owners").alias("owners"),
        )
    )
    release_scratch_tables(*block_matches)
    return leaks


def _with_item_ids(leaks: DataFrame, passages: DataFrame) -> DataFrame:
    """Resolve each leak's `owners` hashes to a sorted array of distinct `item_ids`."""
    exploded = leaks.withColumn("owners", F.explode("owners"))
    exploded = lookup_join(
        exploded, passages.select("owners", "item_ids").distinct(), "owners"
    )
    grouped = exploded.withColumn("item_id", F.explode_outer("item_ids")).groupBy(
        "key", "leaked_tokens"
    )
    return grouped.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    seeds_per_block: int = SEEDS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `leaked_tokens` and the matched `item_ids` for each row of `docs`.

    `benchmark` has `item_id` and `text` columns. A passage shared by several items is attributed to all of them.
    Null and empty texts never match, and an empty benchmark flags nothing. An item with a null ID can flag a
    document but is omitted from `item_ids`. Each row is checked on its own text, regardless of `doc_id`, and
    other columns are ignored.
    """
    passages = stored(_build_seed_index(benchmark, config))
    raw_leaks = _find_leaks(docs, passages, config, seeds_per_block)
    leaks = stored(_with_item_ids(raw_leaks, passages))
    release_scratch_tables(passages, raw_leaks)
    return lookup_join(stored(docs.select("doc_id", _row_key())), leaks, "key").select(
        "doc_id",
        F.isnotnull("leaked_tokens").alias("contaminated"),
        F.coalesce("leaked_tokens", F.lit(0)).alias("leaked_tokens"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` would flag and return the rest unchanged."""
    passages = stored(_build_seed_index(benchmark, config))
    leaks = _find_leaks(docs, passages, config, SEEDS_PER_BLOCK)
    release_scratch_tables(passages)
    return (
        docs.select(whole_row(), _row_key())
        .join(leaks, "key", "left_anti")
        .select("row.*")
    )
