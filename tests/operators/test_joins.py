import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.comparison import assert_same_rows
from tillhouse.operators import weighted
from tillhouse.operators.joins import KeySample, find_hot_keys, lookup_join, skew_join


def _create_keyed_df(spark, id_column: str, keys: list):
    return create_df(spark, f"{id_column} int, key string", enumerate(keys))


def _max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_standard_join(spark, no_broadcast, how):
    left_df = _create_keyed_df(
        spark,
        "l",
        ["hot left", "hot both", "unmatched", None] * 30
        + ["hot right", "cold", "alone"],
    )
    right_df = _create_keyed_df(
        spark,
        "r",
        ["hot right", "hot both", "unwanted", None] * 30 + ["hot left", "cold", "cold"],
    )
    assert_same_rows(
        skew_join(left_df, right_df, "key", how).collect(),
        left_df.join(right_df, "key", how).collect(),
    )


def test_detects_hot_keys_from_sample(spark):
    key = F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 100 != 1, F.col("id"))
    assert set(find_hot_keys(spark.range(600_000).select(key.alias("key")), "key")) == {
        -1,
        None,
    }


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_distributes_identical_hot_key_rows_across_partitions(
    spark, no_broadcast, settings, hot_side
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    skewed_key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    skewed_df = spark.range(90_000, numPartitions=32).select(skewed_key.alias("key"))
    unique_df = spark.range(90_000).select(F.col("id").alias("key"))
    join_inputs = (
        (skewed_df, unique_df) if hot_side == "left" else (unique_df, skewed_df)
    )
    balanced_df = (
        lookup_join(*join_inputs, "key")
        if hot_side == "left"
        else skew_join(*join_inputs, "key")
    )
    assert (
        _max_partition_size(join_inputs[0].join(join_inputs[1], "key", "left")) > 30_000
    )
    assert _max_partition_size(balanced_df) < 10_000


def test_weighted_join_counts_pairs_without_materializing_them(spark):
    duplicates_df = spark.range(200_000).select(
        F.lit("same").alias("key"), F.lit(0.01).alias("amount")
    )
    joined_df = weighted.weighted_join(duplicates_df, duplicates_df, "key")
    totals = joined_df.agg(
        F.count("*"), weighted.count_rows(), weighted.sum_amounts(F.col("amount"))
    ).first()
    assert tuple(totals) == (200_000, 200_000**2, 400_000_000.0)


def test_key_sample_covers_multiple_columns_and_detects_mild_skew_with_many_partitions(
    spark, settings
):
    settings({"spark.sql.shuffle.partitions": "2500"})
    number_col = (
        F.when(F.col("id") % 1000 == 0, -1)
        .otherwise(F.col("id") % 5000)
        .alias("number")
    )
    df = spark.range(3_000_000, numPartitions=2).select(
        number_col, F.lit("all").alias("text")
    )
    sample = KeySample(df, "number", "text")
    assert (sample.hot("number"), sample.hot("text")) == ([-1], ["all"])
