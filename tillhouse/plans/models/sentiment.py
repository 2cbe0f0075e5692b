"""Classify sentiment from review text, including reviews not covered by the phrase lookup table."""

from datetime import date

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.retail import SENTIMENTS, has_valid_score, sentiment
from tillhouse.functions.text import ascii_lower
from tillhouse.plans.models.storage import save_model
from tillhouse.schema.feeds import FEEDBACK
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import read_table, create_report_df

# Matches words in any script, and single symbols such as emoji.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"
# Feature hashing keeps the model size fixed regardless of vocabulary size.
HASHED_FEATURES = 1 << 16


def _with_features(reviews: DataFrame) -> DataFrame:
    tokens = F.regexp_extract_all(
        ascii_lower(F.col("product_review")), F.lit(TOKEN_PATTERN), 0
    )
    hasher = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=HASHED_FEATURES,
        binary=True,
    )
    return hasher.transform(reviews.withColumn("tokens", tokens))


def train_sentiment_model(reviews: DataFrame) -> NaiveBayesModel:
    """Fit a naive Bayes model in one pass to predict `sentiment` from `product_review`.

    Duplicate texts are tokenised once per label and weighted by count. One empty review per label smooths the
    priors and keeps all three classes in the model, even if some are missing from the training data.
    """
    counts = reviews.groupBy("product_review", "sentiment").agg(
        F.count("*").alias("weight")
    )
    priors = create_report_df(
        reviews.sparkSession,
        (
            {"product_review": "", "sentiment": label, "weight": 1}
            for label in SENTIMENTS
        ),
        "product_review string, sentiment string, weight bigint",
    )
    label = F.array_position(F.lit(list(SENTIMENTS)), F.col("sentiment")) - 1
    return NaiveBayes(weightCol="weight").fit(
        _with_features(counts.unionByName(priors)).withColumn("label", label)
    )


def predict_sentiment(model: NaiveBayesModel, reviews: DataFrame) -> DataFrame:
    """Add `predicted_sentiment` and its probability, `confidence`."""
    return model.transform(_with_features(reviews)).select(
        *reviews.columns,
        F.get(F.lit(list(SENTIMENTS)), F.col("prediction").cast("int")).alias(
            "predicted_sentiment"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def review_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    train_before: date = date(2026, 1, 1),
) -> DataFrame:
    """Train on reviews before `train_before`, labelled by score, and classify reviews from that date on by text."""
    labelled_reviews = (
        read_table(spark, data_dir, FEEDBACK)
        .where((F.col("product_review") != "") & has_valid_score())
        .withColumn("sentiment", sentiment(F.col("review_score")))
    )
    is_training = F.col("review_date") < train_before
    model = train_sentiment_model(labelled_reviews.where(is_training))
    saved_model = save_model(Lake.open(spark, lake_root), "review_sentiment", model)
    return predict_sentiment(saved_model, labelled_reviews.where(~is_training)).select(
        "feedback_id", "review_date", "sentiment", "predicted_sentiment", "confidence"
    )
