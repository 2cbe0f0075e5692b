"""Equi-joins that handle key skew on either side.

A side within the session's broadcast threshold is broadcast. Otherwise hot keys are detected by sampling,
and only their rows are salted. Adaptive query execution cannot be relied on for this: it splits neither
the right side of a left join nor a join whose other side is an aggregate.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import is_true
from tillhouse.operators.sizing import estimate_size_bytes, fits_broadcast
from tillhouse.session import get_shuffle_partitions

# A key is hot if it exceeds this fraction of a side's rows, or the row count of this many average partitions.
HOT_SHARE, HOT_PARTITIONS = 0.002, 2
# The sample is sized to contain this many rows of a key at the hot-key threshold.
SAMPLES_PER_HOT_KEY = 400
# Per-partition limit on the build side's stored size. The hash table is many times larger and cannot spill.
MAX_HASH_JOIN_BYTES = 8 << 20

_LEFT_SLICE = "_left_slice"
_RIGHT_SLICE = "_right_slice"
_MATCHED = "_matched"
_CHEAP_TYPES = ("date", "double", "bigint", "string")


class KeySample:
    """Detects the hot values of all of a table's join keys from a single, lazily computed sample."""

    def __init__(self, rows: DataFrame, *keys: str):
        self._rows = rows
        self._keys = list(dict.fromkeys(keys))

    def hot(self, key: str) -> list:
        """Return the hot values of `key`, which may include null. They affect partitioning, not results."""
        return [row[key] for row in self._hot_rows if self._keys[row.pos] == key]

    @cached_property
    def _hot_rows(self) -> list:
        keys_df = self._rows.select(self._keys)
        num_partitions = get_shuffle_partitions(self._rows.sparkSession)
        row_count = keys_df.count()
        # Salting a key with fewer rows than salt values would cost more in replication than it saves.
        hot_threshold = max(
            row_count * min(HOT_SHARE, HOT_PARTITIONS / num_partitions), num_partitions
        )
        if row_count <= hot_threshold:
            return []
        fraction = min(SAMPLES_PER_HOT_KEY / hot_threshold, 1.0)

        def isolate_key(selected_key: str) -> Column:
            return F.struct(
                *(
                    F.when(F.lit(key == selected_key), F.col(key)).alias(key)
                    for key in self._keys
                )
            )

        sampled_keys = keys_df.sample(fraction, seed=0).select(
            F.posexplode(F.array(*map(isolate_key, self._keys)))
        )
        counts = (
            sampled_keys.select("pos", "col.*")
            .groupBy("pos", *self._keys)
            .agg(F.count("*").alias("_rows"))
        )
        return counts.where(F.col("_rows") > hot_threshold * fraction).collect()


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the hot values of a single key column."""
    return KeySample(rows, key).hot(key)


def _null_safe_isin(key: str, values: Sequence) -> Column:
    is_match = is_true(
        F.col(key).isin([value for value in values if value is not None])
    )
    return is_match | F.isnull(key) if None in values else is_match


def _assign_salt(rows: DataFrame, key: str, is_hot: Column) -> Column:
    """Return a salt for each row with a hot key, and 0 for all other rows.

    The salt hashes the partition id, which spreads out duplicate rows, and one non-key column that is cheap to hash.
    Unlike a random salt, it stays the same when a task is retried.
    """
    candidate_columns = [
        name
        for cheap_type in _CHEAP_TYPES
        for name, dtype in rows.dtypes
        if dtype == cheap_type and name != key
    ]
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *candidate_columns[:1]),
        get_shuffle_partitions(rows.sparkSession),
    )
    return F.when(is_hot, salt).otherwise(0)


def _replicate_salts(rows: DataFrame, hot_on_other_side: Column) -> Column:
    """Explode a row across all salt values if its key is hot on the other side. Other rows get only salt 0."""
    max_salt = F.when(
        hot_on_other_side, get_shuffle_partitions(rows.sparkSession) - 1
    ).otherwise(0)
    return F.explode(F.sequence(F.lit(0), max_salt))


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    left_hot_keys: Sequence,
    right_hot_keys: Sequence,
) -> DataFrame:
    if not left_hot_keys and not right_hot_keys:
        return left.join(right, key, how)
    hot_on_left = _null_safe_isin(key, left_hot_keys)
    hot_on_right = _null_safe_isin(key, right_hot_keys)
    salted_left = left.withColumn(_LEFT_SLICE, _assign_salt(left, key, hot_on_left))
    salted_left = salted_left.withColumn(
        _RIGHT_SLICE, _replicate_salts(left, hot_on_right)
    )
    salted_right = right.withColumns(
        {_RIGHT_SLICE: _assign_salt(right, key, hot_on_right), _MATCHED: F.lit(True)}
    )
    salted_right = salted_right.withColumn(
        _LEFT_SLICE, _replicate_salts(right, hot_on_left)
    )
    joined = salted_left.join(salted_right, [key, _LEFT_SLICE, _RIGHT_SLICE], how)
    # A key that is hot on the right matches on at least one salt value, so drop its unmatched replicas.
    return joined.where(F.isnotnull(_MATCHED) | ~hot_on_right).drop(
        _LEFT_SLICE, _RIGHT_SLICE, _MATCHED
    )


def hint_hash_join_if_small(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if `df` is too large to broadcast but its partitions are small enough to hash.

    Apply this to the narrow side of a join to avoid sorting the wide side.
    """
    is_small = estimate_size_bytes(df) <= MAX_HASH_JOIN_BYTES * get_shuffle_partitions(
        df.sparkSession
    )
    return df.hint("shuffle_hash") if is_small and not fits_broadcast(df) else df


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    sample: KeySample | None = None,
) -> DataFrame:
    """Compute `left.join(right, key, how)` for a left or inner join, spreading hot keys across partitions.

    If `left` is expensive to compute or is joined on several keys, pass a `sample` of the table that its keys
    come from. Filter before joining: Spark cannot push a filter down past the salting.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a skew join is left or inner, not {how!r}")
    if fits_broadcast(right):
        return left.join(F.broadcast(right), key, how)
    if how == "inner" and fits_broadcast(left):
        return F.broadcast(left).join(right, key, how)
    right = right.where(F.isnotnull(key))
    left_hot_keys = (sample or KeySample(left, key)).hot(key)
    return _salted_join(left, right, key, how, left_hot_keys, find_hot_keys(right, key))


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, sample: KeySample | None = None
) -> DataFrame:
    """Perform a left `skew_join` to `lookup_df`, which must have at most one row per key and so is not sampled."""
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, "left")
    return _salted_join(
        rows, lookup_df, key, "left", (sample or KeySample(rows, key)).hot(key), []
    )
