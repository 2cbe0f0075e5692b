from types import SimpleNamespace

import pytest

from tillhouse.sources.filesystem import create_temporary_folder, exists
from tillhouse.sources.scratch import (
    materialize,
    release_scratch_tables,
    scratch_scope,
    get_checkpoint_folder,
)


def test_materialize_writes_to_session_checkpoint_folder(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_checkpoint_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_create_temporary_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        create_temporary_folder(spark, str(tmp_path))


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "own"))
    permanent_df = spark.read.parquet(str(tmp_path / "own"))
    scratch_df = materialize(spark.range(5))
    release_scratch_tables(permanent_df, scratch_df, scratch_df)
    assert permanent_df.count() == 5 and not any(
        exists(spark, file) for file in scratch_df.inputFiles()
    )


def test_retained_table_exists_until_outer_scope_exits(spark):
    with scratch_scope():
        with scratch_scope() as retain:
            intermediate_df = materialize(spark.range(3))
            result_df = retain(materialize(intermediate_df))
            files = intermediate_df.inputFiles()[0], result_df.inputFiles()[0]
        assert [exists(spark, file) for file in files] == [False, True]
    assert not exists(spark, files[1])
