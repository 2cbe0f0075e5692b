"""Sample orders for review invitations and score reviews by phrase lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sampling import exact_sample
from tillhouse.schema.feeds import FEEDBACK
from tillhouse.schema.platform import REVIEW_PHRASES
from tillhouse.sources.tables import read_delivered_orders, read_table


def review_invitation_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.7, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of exactly `fraction` of the delivered orders for review invitations."""
    columns = ("order_id", "customer_id", "product_id", "order_date", "delivery_date")
    return exact_sample(
        read_delivered_orders(spark, data_dir).select(*columns), fraction, seed
    )


def score_reviews_by_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reviews by exact match against the phrase lookup table, and compare with the customer's rating."""
    phrases = read_table(spark, data_dir, REVIEW_PHRASES).select(
        F.col("phrase").alias("product_review"), F.col("score").alias("phrase_score")
    )
    scored = lookup_join(
        read_table(spark, data_dir, FEEDBACK), phrases, "product_review"
    )
    scores_match = F.col("phrase_score") == F.col("review_score")
    return scored.select(
        "feedback_id", "review_score", "phrase_score", scores_match.alias("agrees")
    )
