from pyspark.sql import functions as F

from tillhouse.plans.models import recommendations
from tillhouse.session import get_shuffle_partitions


def test_shuffle_partitions_scale_with_order_count_and_session_conf_is_restored(
    spark, monkeypatch
):
    original_materialize = recommendations.materialize
    partition_counts = set()
    original_conf = spark.conf.getAll

    def materialize_spy(df):
        partition_counts.add(get_shuffle_partitions(spark))
        return original_materialize(df)

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    monkeypatch.setattr(recommendations, "ORDERS_PER_PARTITION", 2)
    orders_df = spark.range(24).select(
        F.col("id").cast("string"), (F.col("id") % 3).cast("string")
    )
    recommended = recommendations.recommend(
        orders_df.toDF("customer_id", "product_id"), 5
    ).collect()
    unpurchased_pairs = [
        (customer, product)
        for customer in range(24)
        for product in range(3)
        if product != customer % 3
    ]
    assert (
        sorted((int(row.customer_id), int(row.product_id)) for row in recommended)
        == unpurchased_pairs
    )
    assert partition_counts == {12} and spark.conf.getAll == original_conf
