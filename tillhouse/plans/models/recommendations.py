"""Recommend unpurchased products based on peers: customers who share the same most-purchased product.

A product's score is the greater of its purchase rate among the customer's peers and among all customers.
There are no customer-customer or product-product self-joins, so the cost is linear in the number of
purchases, even if one account has bought every product.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.sampling import repeat_rows
from tillhouse.operators.sizing import measured, small_tasks
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.lake import GOLD, Lake
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.tables import read_delivered_orders

# Added to the denominators of the repeat rate and peer purchase rate to shrink small-sample estimates.
REPEAT_SHRINKAGE = 5
PEER_SHRINKAGE = 10
# Scale shuffle partitions with the order count to keep memory per task constant.
ORDERS_PER_PARTITION = 125_000
_EVERYONE = "everyone"


def _build_customer_profiles(purchases: DataFrame) -> DataFrame:
    """Return each customer's count of distinct `products` and two `audiences`: their peers and all customers.

    Peers share the same most-purchased product. Ties are broken by the highest repeat purchase rate.
    """
    buyer_count = F.count("*")
    repeat_rates = purchases.groupBy("product_id").agg(
        ((F.sum("times") - buyer_count) / (buyer_count + REPEAT_SHRINKAGE)).alias(
            "repeat_rate"
        )
    )
    top_product = F.max(F.struct("times", "repeat_rate", "product_id"))["product_id"]
    audiences = F.array(F.concat(F.lit("fans of "), top_product), F.lit(_EVERYONE))
    return (
        lookup_join(purchases, measured(repeat_rates), "product_id")
        .groupBy("customer_id")
        .agg(F.count("*").alias("products"), audiences.alias("audiences"))
    )


def _rank_products_by_audience(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank each audience's products by `buyers` descending. `place` is a global row number, contiguous per audience."""
    counts = (
        lookup_join(purchases, customers, "customer_id")
        .select(F.explode("audiences").alias("audience"), "product_id")
        .groupBy("audience", "product_id")
        .agg(F.count("*").alias("buyers"))
    )
    return number_rows(
        counts, [F.asc("audience"), F.desc("buyers"), F.asc("product_id")], "place"
    )


def _generate_candidates(
    customers: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return scored candidates from the top-ranked products in each of a customer's audiences.

    For a customer who has bought n products, the top `count` unpurchased ones are within the first n + `count`
    ranks, so truncating there does not affect the result.
    """
    memberships = customers.select(
        "customer_id", "products", F.explode("audiences").alias("audience")
    )
    audience_stats = (
        union_all([rankings, memberships])
        .groupBy("audience")
        .agg(
            F.min("place").alias("top"),
            F.count("place").alias("length"),
            F.count("products").alias("size"),
        )
    )
    customer_audiences = lookup_join(memberships, measured(audience_stats), "audience")
    customer_audiences = customer_audiences.withColumn(
        "depth", F.least(F.col("products") + count, "length")
    )
    ranks = repeat_rows(customer_audiences, "depth", "rank").withColumn(
        "place", F.col("top") + F.col("rank") - 1
    )
    # Subtract one buyer, since a single peer's purchase is not evidence of a group preference.
    peer_score = (F.col("buyers") - 1) / (F.col("size") + PEER_SHRINKAGE)
    score = F.when(
        F.col("audience") == _EVERYONE, F.col("buyers") / F.col("size")
    ).otherwise(peer_score)
    return lookup_join(ranks, rankings.drop("audience"), "place").select(
        "customer_id", "product_id", score.alias("score")
    )


def _top_unpurchased_products(orders: DataFrame, count: int) -> DataFrame:
    purchases = materialize(
        orders.groupBy("customer_id", "product_id").agg(F.count("*").alias("times"))
    )
    customers = materialize(_build_customer_profiles(purchases))
    rankings = materialize(_rank_products_by_audience(purchases, customers))
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        union_all([_generate_candidates(customers, rankings, count), purchases])
        # Repartition before aggregating, or each task would hold all its candidates, many times its input size.
        .repartition(
            get_shuffle_partitions(orders.sparkSession), "customer_id", "product_id"
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), F.max("times").alias("times"))
        .where(F.isnull("times"))
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("position"),
            "product_id",
            "score",
        )
        .where(F.col("position") <= count)
    )


def recommend(orders: DataFrame, count: int) -> DataFrame:
    """Return the top `count` unpurchased products per customer, limited to the customers and products in `orders`."""
    with small_tasks(
        orders.sparkSession, orders.count() // ORDERS_PER_PARTITION
    ), scratch_scope() as retain:
        return retain(materialize(_top_unpurchased_products(orders, count)))


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    train_before: date = date(2026, 3, 1),
    count: int = 5,
) -> DataFrame:
    """Write and return the top `count` recommendations per customer, using delivered orders before `train_before`."""
    history = (
        read_delivered_orders(spark, data_dir)
        .dropna(subset=["customer_id", "product_id"])
        .where(F.col("order_date") < train_before)
    )
    return Lake.open(spark, lake_root).replace(
        GOLD, "product_recommendations", recommend(history, count)
    )
