import pytest
from pyspark.sql import functions as F

from tillhouse.operators.sizing import fits_broadcast, measured, spread
from tillhouse.schema.platform import LANDING_LINES
from tillhouse.sources.tables import read_table


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [("-1", False), ("7000b", False), ("8k", True), ("10MB", True)],
)
def test_fits_broadcast_uses_session_threshold(spark, settings, threshold, fits):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert fits_broadcast(spark.range(1000)) is fits


def test_filtered_table_fits_broadcast_once_size_is_measured(spark):
    filtered_df = spark.range(5_000_000).where(F.col("id") % 1_000_000 == 0)
    assert not fits_broadcast(filtered_df) and fits_broadcast(measured(filtered_df))


def test_repartitions_only_large_scans_with_too_few_partitions(
    spark, settings, shop_data
):
    small_df, large_df = (
        read_table(spark, shop_data(scale), LANDING_LINES)
        for scale in ("sf0.001", "sf0.1")
    )
    assert spread(small_df) is small_df
    assert (
        spread(large_df).select(F.spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    settings({"spark.sql.files.maxPartitionBytes": "64k"})
    assert spread(large_df) is large_df
