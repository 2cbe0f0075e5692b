"""Predict the risk of cancellation or return from features available at order time."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import retail
from tillhouse.operators.frames import union_all
from tillhouse.plans.models.storage import save_model
from tillhouse.schema.feeds import ORDER_STATUSES, ORDERS
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table, create_report_df

HASHED_FEATURES = 1 << 13
# Promised delivery times are binned on a log scale. Up to ten days, each value gets its own bin.
PROMISE_BINS_PER_DOUBLING = 6


def _categorical_features() -> dict[str, Column]:
    """Return the categorical feature expressions. Payment status is excluded to avoid target leakage."""
    promised_days = F.datediff("delivery_date", "order_date")
    features = {
        "category": F.col("product_category"),
        "payment": F.col("payment_method"),
        "city": F.col("customer_location"),
        "promise": F.round(F.log2(promised_days + 1) * PROMISE_BINS_PER_DOUBLING),
        "member_discount": F.col("discount_pct") >= retail.MEMBER_DISCOUNT_BAND[0],
    }
    return {name: feature.cast("string") for name, feature in features.items()}


def _with_features(df: DataFrame) -> DataFrame:
    """One-hot encode the categorical features with feature hashing, which handles nulls and unseen values."""
    return FeatureHasher(
        inputCols=list(_categorical_features()),
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    ).transform(df)


def train_loss_model(orders: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to predict `is_lost`.

    Orders with the same features and label are aggregated into one weighted row, so iterations do not rescan them.
    One synthetic row per class, with null features, allows training on a small or empty dataset.
    """
    counts = (
        orders.withColumns(_categorical_features())
        .groupBy(*_categorical_features(), "is_lost")
        .agg(F.count("*").alias("weight"))
    )
    priors = create_report_df(
        orders.sparkSession,
        ({"is_lost": is_lost, "weight": 1} for is_lost in (False, True)),
        "is_lost boolean, weight bigint",
    )
    train_df = union_all([counts, priors]).withColumn(
        "label", F.col("is_lost").cast("int")
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, standardization=False, maxIter=30, tol=1e-4
    )
    return estimator.fit(_with_features(materialize(train_df)))


def predict_loss(model: LogisticRegressionModel, orders: DataFrame) -> DataFrame:
    """Add `loss_probability`, the predicted probability of cancellation or return."""
    scored = model.transform(
        _with_features(orders.withColumns(_categorical_features()))
    )
    return scored.select(
        *orders.columns,
        vector_to_array(F.col("probability"))[1].alias("loss_probability")
    )


def order_loss_risk_model(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    train_before: date = date(2026, 1, 1),
) -> DataFrame:
    """Train a cancellation and return model on orders before `train_before`, and score orders from that date on."""
    labelled_orders = (
        read_table(spark, data_dir, ORDERS)
        .where(F.col("order_status").isin(*ORDER_STATUSES))
        .withColumn("is_lost", ~retail.has_status(retail.DELIVERED))
    )
    is_training = F.col("order_date") < train_before
    model = save_model(
        Lake.open(spark, lake_root),
        "order_loss",
        train_loss_model(labelled_orders.where(is_training)),
    )
    scored = predict_loss(model, labelled_orders.where(~is_training))
    return scored.select("order_id", "order_date", "is_lost", "loss_probability")
