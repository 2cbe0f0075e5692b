"""Deterministic, size-bounded training samples that are independent of table partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` distinct rows using the hash in the `draw` column.

    Rows are prefiltered to about twice the sample size, so shuffle volume does not grow with the table.
    """
    is_candidate = F.pmod("draw", F.lit(max(df.count(), 1))) < 2 * sample_size
    return df.where(is_candidate).distinct().orderBy("draw").limit(sample_size)
