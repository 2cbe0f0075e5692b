import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import column, create_df
from tillhouse.sources.increments import AppendTable, SnapshotTable, UpsertTable


def test_rewriting_step_does_not_duplicate_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for step in (0, 1, 1):
        table.write(spark.range(step, step + 1), step)
    assert sorted(column(table.read(), "id")) == [0, 1]


def test_failed_snapshot_is_not_visible_to_readers(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    table.publish(spark.range(8))
    with pytest.raises(PySparkException):
        table.publish(table.read().where(F.assert_true(F.col("id") < 7).isNull()))
    assert table.read().count() == 8
    table.publish(table.read().where("id < 3"))
    assert (table.steps(), table.read().count()) == ([1, 2], 3)


def test_upsert_keeps_latest_value_across_compactions_and_replays(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key string, value int", ["key"], compact_every=2
    )
    expected = {}
    for step, keys in [(0, "abc"), (1, "b"), (1, "b"), (2, "cd"), (3, ""), (4, "a")]:
        changes = dict.fromkeys(keys, step)
        table.upsert(create_df(spark, "key string, value int", changes.items()), step)
        expected |= changes
        assert dict(table.read().collect()) == expected
    assert dict(table.read(before=2).collect()) == {"a": 0, "b": 1, "c": 0}


def test_table_without_steps_is_empty(spark, tmp_path):
    df = SnapshotTable(spark, str(tmp_path / "never"), "id bigint").read()
    assert (df.dtypes, df.collect()) == ([("id", "bigint")], [])
