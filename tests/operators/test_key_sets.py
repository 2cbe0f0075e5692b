import pytest
from pyspark.sql import functions as F

from tests.builders import column, create_df
from tillhouse.operators import key_sets
from tillhouse.operators.key_sets import prefilter_by_keys
from tillhouse.operators.merge import split_by_change
from tillhouse.operators.sizing import estimate_size_bytes


def test_splits_changed_rows_exactly_without_shuffle(spark, no_broadcast, capsys):
    target_df = spark.range(40_000, numPartitions=2).select(
        "id", F.nullifzero(F.col("id") % 20_000).alias("key")
    )
    changes_df = spark.range(1, 30_000, 7, 1).toDF("key")
    unchanged_df, replaced_df = split_by_change(target_df, changes_df, "key")
    unchanged_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    changed_ids = [row_id for row_id in range(40_000) if row_id % 20_000 % 7 == 1]
    assert sorted(column(replaced_df, "id")) == changed_ids
    assert sorted(column(unchanged_df, "id") + changed_ids) == list(range(40_000))
    assert (
        len(changed_ids)
        < prefilter_by_keys(target_df, changes_df, "key").count()
        < 1.1 * len(changed_ids)
    )


@pytest.mark.parametrize(
    "listed", [[], ["a", "c"]], ids=["empty", "too long for a filter"]
)
def test_split_handles_empty_and_oversized_key_sets(
    spark, no_broadcast, monkeypatch, listed
):
    monkeypatch.setattr(key_sets, "MAX_FILTERED_KEYS", 1)
    target_df, changes_df = (
        create_df(spark, "key string", zip([*keys, None])) for keys in ("abc", listed)
    )
    unchanged_df, replaced_df = split_by_change(target_df, changes_df, "key")
    assert sorted(
        column(replaced_df, "key")
    ) == listed and unchanged_df.count() == 4 - len(listed)


def test_key_set_at_broadcast_threshold_avoids_shuffle(spark, settings, capsys):
    target_df = spark.range(5000).toDF("key")
    changes_df = spark.range(1000).toDF("key")
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": str(estimate_size_bytes(changes_df))}
    )
    unchanged_df, replaced_df = split_by_change(target_df, changes_df, "key")
    unchanged_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert (unchanged_df.count(), replaced_df.count()) == (4000, 1000)
