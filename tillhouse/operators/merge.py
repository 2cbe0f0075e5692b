"""Apply changes to a table, either as an upsert by key or as SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.key_sets import KeySet, split_by_keys

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def split_by_change(
    target: DataFrame, changes: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `target` into unchanged rows and rows replaced by `changes`, which must have one row per key."""
    return split_by_keys(target, [KeySet(changes, key, among=[target])])


def upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Replace all target rows for each key in `changes` with its new row, or insert the row if the key is new.

    `changes` must have the target's columns and one row per non-null key. It is read several times, so
    materialize it first. The `change_kind` column labels each output row as kept, updated or inserted.
    """
    unchanged, replaced = split_by_change(target, changes, key)
    updated_keys = (
        replaced.select(key).distinct().withColumn("change_kind", F.lit(UPDATED))
    )
    upserted = changes.join(updated_keys, key, "left").fillna({"change_kind": INSERTED})
    return unchanged.withColumn("change_kind", F.lit(KEPT)).unionByName(upserted)


def build_scd2_history(
    snapshots: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history from snapshots, with each numbered version valid until the next one starts.

    `snapshots` must have one row per key and `valid_from` (nulls sort first), so a key's window partition is bounded
    by the number of snapshot times. A snapshot whose tracked columns are unchanged does not create a version.
    """
    window = Window.partitionBy(key).orderBy(F.asc_nulls_first("valid_from"))
    state = F.struct(*tracked_columns)
    changed_rows = snapshots.withColumn(
        "_opens", ~state.eqNullSafe(F.lag(state).over(window))
    ).where("_opens")
    versions = changed_rows.select(
        key,
        F.row_number().over(window).alias("version_no"),
        *tracked_columns,
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.isnull("valid_to"))
