"""Test rows for membership in a key set that is too large to broadcast, without shuffling the rows.

A Bloom filter of bounded size is broadcast instead. Its few false positives are found by shuffling only the keys,
and are excluded by applying the same technique recursively, so the result is exact.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_of, is_true
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.sources.scratch import materialize

# Each key sets this many bits of one 64-bit word. At four keys per word, the false positive rate is about 1 in 200.
BITS_PER_KEY, KEYS_PER_WORD = 5, 4
MAX_WORDS = 1 << 21
# More keys than this would saturate the largest filter, so larger sets fall back to a join.
MAX_FILTERED_KEYS = 2 * KEYS_PER_WORD * MAX_WORDS


class BloomFilter:
    """A Bloom filter over the `num_keys` values of `key` in `keys_df`: no false negatives and few false positives."""

    def __init__(self, keys_df: DataFrame, key: str, num_keys: int, seed: int = 0):
        key_hash = F.xxhash64(F.lit(seed), key)
        bit_positions = (
            F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
            for index in range(BITS_PER_KEY)
        )
        bit_masks = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        )
        self._bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
        self._word = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % min(
            num_keys // KEYS_PER_WORD + 1, MAX_WORDS
        )
        self._words = materialize(
            keys_df.groupBy(self._word.alias("_word")).agg(
                F.bit_or(self._bits).alias("_bits")
            )
        )

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column `name` indicating whether the row's key passes the filter."""
        joined = rows.join(
            F.broadcast(self._words), self._word == F.col("_word"), "left"
        )
        has_all_bits = self._bits.bitwiseOR(F.col("_bits")) == F.col("_bits")
        return joined.withColumn(name, is_true(has_all_bits)).drop("_word", "_bits")

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key passes the filter."""
        return self.mark(rows, "_passes").where("_passes").drop("_passes")


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows whose key is in `keys_df`. Materialize `keys_df` first, as it is read twice."""
    return (
        rows
        if fits_broadcast(rows)
        else BloomFilter(keys_df, key, keys_df.count()).passing(rows)
    )


class KeySet:
    """The set of `key` values in `keys_df`, a materialized table with unique keys. Null is never a member.

    Membership tests are only valid for keys that were in `keys_df` or the `among` tables when the set was built.
    The set retains scratch tables.
    """

    def __init__(
        self, keys_df: DataFrame, key: str, among: Sequence[DataFrame], level: int = 0
    ):
        self.key = key
        self._listed = keys_df.select(key).where(F.isnotnull(key))
        self._filter = self._strays = None
        # Estimate the size with the flag column that `mark` adds. Keys that fit only without it would cause a shuffle.
        flagged_keys = self._listed.withColumn("_is_listed", F.lit(True))
        self._count = None if fits_broadcast(flagged_keys) else self._listed.count()
        if self._count and self._count <= MAX_FILTERED_KEYS:
            self._filter = BloomFilter(self._listed, key, self._count, seed=level)
            candidate_keys = self._filter.passing(
                union_all(df.select(key) for df in among)
            )
            unioned = union_all([candidate_keys, flagged_keys])
            false_positives = materialize(
                unioned.groupBy(key)
                .agg(F.count("_is_listed").alias("_times"))
                .where("_times = 0")
            )
            self._strays = KeySet(false_positives, key, [self._listed], level + 1)

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column `name` indicating whether the row's key is in the set."""
        if self._count == 0:
            return rows.withColumn(name, F.lit(False))
        if self._filter is None:
            joined = lookup_join(
                rows, self._listed.withColumn(name, F.lit(True)), self.key
            )
            return joined.withColumn(name, F.isnotnull(name))
        false_positive_flag = f"{name}_stray"
        flagged = self._strays.mark(self._filter.mark(rows, name), false_positive_flag)
        return flagged.withColumn(
            name, F.isnotnull(self.key) & F.col(name) & ~F.col(false_positive_flag)
        ).drop(false_positive_flag)


def flag_by_keys(rows: DataFrame, key_sets: Sequence[KeySet], name: str) -> DataFrame:
    """Add a boolean column `name` indicating whether the row matches any of the key sets."""
    flagged = rows
    flags = [f"_in_set_{index}" for index in range(len(key_sets))]
    for key_set, flag in zip(key_sets, flags):
        flagged = key_set.mark(flagged, flag)
    return flagged.select(*rows.columns, any_of(map(F.col, flags)).alias(name))


def split_by_keys(
    rows: DataFrame, key_sets: Sequence[KeySet]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (unmatched, matched) by whether they match any of the key sets."""
    flagged = flag_by_keys(rows, key_sets, "_in_a_set")
    is_member = F.col("_in_a_set")
    return flagged.where(~is_member).select(rows.columns), flagged.where(
        is_member
    ).select(rows.columns)
