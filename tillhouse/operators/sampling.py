"""Deterministic random sampling with an exact sample size."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import row_hash
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

COPIES_PER_TASK = 100_000
MAX_SORT_ROWS = 100_000
_HASH_BITS = 63
_BUCKET_BITS = 12


def repeat_rows(
    rows: DataFrame, count_col: str, index_col: str, chunk: int = COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, numbering the copies from 1 in `index_col`.

    Rows with more than `chunk` copies are split into chunks and repartitioned to spread the work across tasks.
    """
    count = F.col(count_col)
    unsplit = rows.where(count.between(1, chunk)).withColumn(
        "_first", F.lit(1).cast("bigint")
    )
    chunk_starts = F.sequence(
        F.lit(1).cast("bigint"), count.cast("bigint"), F.lit(chunk).cast("bigint")
    )
    split = rows.where(count > chunk).withColumn("_first", F.explode(chunk_starts))
    chunks = unsplit.unionByName(
        split.repartition(get_shuffle_partitions(rows.sparkSession), *split.columns)
    )
    copy_indices = F.sequence(
        F.col("_first"), F.least(F.col("_first") + (chunk - 1), count)
    )
    return chunks.withColumn(index_col, F.explode(copy_indices)).drop("_first")


def _with_sampling_hash(rows: DataFrame, seed: int) -> DataFrame:
    """Add `_draw`, a non-negative hash of the seed, the row's values and its index among duplicate rows."""
    distinct_rows = materialize(
        rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    )
    sampling_hash = F.shiftrightunsigned(row_hash([*rows.columns, "_copy"], seed), 1)
    return repeat_rows(distinct_rows, "_copies", "_copy").withColumn(
        "_draw", sampling_hash
    )


def _take_lowest_hashes(
    df: DataFrame, num_rows: int, max_sorted: int, remaining_bits: int = _HASH_BITS
) -> DataFrame:
    """Return the `num_rows` rows with the lowest hashes, which must differ only in their low `remaining_bits` bits.

    A histogram of the next few bits lets every bucket be kept or dropped whole, except the one containing the cutoff.
    That bucket is sorted if it is small, and otherwise split recursively.
    """
    shift = max(remaining_bits - _BUCKET_BITS, 0)
    bucket = F.shiftright("_draw", shift)
    for bucket_id, bucket_size in sorted(df.groupBy(bucket).count().collect()):
        if bucket_size >= num_rows:
            boundary_df = df.where(bucket == bucket_id)
            if bucket_size > max_sorted and shift > 0:
                boundary_sample = _take_lowest_hashes(
                    boundary_df, num_rows, max_sorted, shift
                )
            else:
                boundary_sample = boundary_df.orderBy("_draw", *df.columns).limit(
                    num_rows
                )
            return df.where(bucket < bucket_id).unionByName(boundary_sample)
        num_rows -= bucket_size
    return df


def exact_sample(
    rows: DataFrame, fraction: float, seed: int, max_sorted: int = MAX_SORT_ROWS
) -> DataFrame:
    """Sample exactly `fraction` of the rows without replacement, rounding the sample size half to even.

    The sample depends on the seed and the data, not on row order or partitioning. Duplicate rows are sampled
    individually. At most `max_sorted` rows are sorted.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a sample fraction lies from 0 to 1, not at {fraction}")
    sample_size = round(Fraction(str(fraction)) * rows.count())
    return _take_lowest_hashes(
        _with_sampling_hash(rows, seed), sample_size, max_sorted
    ).select(rows.columns)
