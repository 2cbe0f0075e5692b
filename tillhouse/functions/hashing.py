"""Row hashing expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Compute a 64-bit hash of the column values. Different seeds give independent hashes.

    Spark's hash skips nulls, so null flags are included to distinguish (a, null) from (null, a).
    """
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))
