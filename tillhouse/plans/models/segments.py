"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schema.feeds import PERIOD_END
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import MODELS, Lake
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_delivered_orders, create_report_df

RFM_COLUMNS = ("recency_days", "order_rows", "revenue")


def compute_customer_rfm(delivered_orders: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, order count and revenue per customer from orders with a positive amount through `as_of`."""
    return (
        delivered_orders.where(
            F.isnotnull("customer_id")
            & (F.col("order_date") <= as_of)
            & (F.col("final_amount") > 0)
        )
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("order_rows"),
            F.sum("final_amount").alias("revenue"),
        )
    )


def _fit_scaling(customers: DataFrame) -> list[dict]:
    """Return the mean and standard deviation of each log1p-transformed RFM column, using 1 for a zero deviation."""
    stats = customers.agg(
        *(F.array(F.avg(F.log1p(c)), F.stddev_pop(F.log1p(c))) for c in RFM_COLUMNS)
    ).first()
    return [
        {"measure": column, "mean": mean, "deviation": stddev or 1.0}
        for column, (mean, stddev) in zip(RFM_COLUMNS, stats)
    ]


def customer_segments_model(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    as_of: date = PERIOD_END,
    segments: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster customers with k-means on standardised log RFM features. Segment 1 has the highest mean revenue.

    The scaling parameters and centroids are saved so that new customers can be assigned without retraining.
    """
    customers = materialize(
        compute_customer_rfm(read_delivered_orders(spark, data_dir), as_of)
    )
    if customers.isEmpty():
        return customers.withColumn("segment_no", F.lit(None).cast("int"))
    scaling = _fit_scaling(customers)
    scaled_features = F.array(
        *((F.log1p(s["measure"]) - s["mean"]) / s["deviation"] for s in scaling)
    )
    features_df = customers.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(k=segments, seed=seed, tol=0.01).fit(features_df)
    clustered = model.transform(features_df)

    revenue_df = clustered.groupBy("prediction").agg(
        F.avg("revenue").alias("mean_revenue")
    )
    cluster_order = [
        row.prediction
        for row in revenue_df.orderBy(F.desc("mean_revenue"), "prediction").take(
            segments
        )
    ]
    centroids = (
        {"segment_no": rank, "centre": model.clusterCenters()[cluster_id].tolist()}
        for rank, cluster_id in enumerate(cluster_order, start=1)
    )
    lake = Lake.open(spark, lake_root)
    centroids_df = create_report_df(
        spark, centroids, "segment_no int, centre array<double>"
    )
    scaling_df = create_report_df(
        spark, scaling, "measure string, mean double, deviation double"
    )
    run_concurrently(
        spark,
        lambda: lake.replace(MODELS, "segment_centres", centroids_df),
        lambda: lake.replace(MODELS, "segment_scaling", scaling_df),
    )
    segment_no = F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int")
    return clustered.select(*customers.columns, segment_no.alias("segment_no"))
