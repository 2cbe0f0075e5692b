"""Product analytics: top sellers, ratings, risk flags and satisfaction by delivery time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, month_start
from tillhouse.functions.numeric import INTEGER_DECIMAL_TYPE, money_sum, percent
from tillhouse.functions.retail import (
    CANCELLED,
    LOW_SCORE,
    RETURNED,
    has_status,
    has_valid_score,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import KeySample, lookup_join
from tillhouse.schema.feeds import FEEDBACK, ORDERS
from tillhouse.schema.platform import PRODUCT_REVIEWS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_delivered_orders, read_table

SLOW_AFTER_DAYS = 5
# A product is flagged if it has at least this many orders or reviews and exceeds this percentage of the overall rate.
RISK_MIN_CASES = 30
RISK_RATE_PCT = 150


def top_products_by_region(
    spark: SparkSession, data_dir: str, ranks: int = 3
) -> DataFrame:
    """Return the top products by revenue per region and month, including ties, with their revenue share.

    Totals use a separate aggregate rather than a window. With only the rank in the window, each task can
    discard rows beyond the rank limit before the shuffle.
    """
    group_cols = ["customer_region", "month"]
    sales = (
        read_delivered_orders(spark, data_dir)
        .dropna(subset=["customer_region", "order_date", "product_id"])
        .withColumn("month", month_start(F.col("order_date")))
    )
    revenue = money_sum(F.col("final_amount"))
    rank = F.dense_rank().over(
        Window.partitionBy(group_cols).orderBy(F.desc("revenue"))
    )
    top_products = (
        sales.groupBy(*group_cols, "product_id")
        .agg(revenue.alias("revenue"))
        .withColumn("revenue_rank", rank)
        .where(F.col("revenue_rank") <= ranks)
    )
    return top_products.join(
        sales.groupBy(group_cols).agg(revenue.alias("cell_revenue")), group_cols
    ).select(
        "customer_region",
        month_label(F.col("month")).alias("month"),
        "product_id",
        "revenue",
        "revenue_rank",
        percent(F.col("revenue"), F.col("cell_revenue")).alias("revenue_share_pct"),
    )


def _aggregate_reviews_by_order(feedback: DataFrame) -> DataFrame:
    return (
        feedback.where(has_valid_score())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("reviews"),
            F.sum("review_score").alias("points"),
            F.count_if(F.col("review_score") <= LOW_SCORE).alias("low_reviews"),
        )
    )


def _aggregate_reviews_by_order_product(
    feedback: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each reviewed order's review metrics once per distinct product with that order ID."""
    items = orders.select("order_id", "product_id").dropna()
    joined = lookup_join(
        items.distinct(),
        _aggregate_reviews_by_order(feedback),
        "order_id",
        KeySample(items, "order_id"),
    )
    return joined.where(F.isnotnull("reviews")).drop("order_id")


def _total(col_name: str) -> Column:
    return F.zeroifnull(F.sum(col_name))


def product_ratings_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's average rating from order feedback, site reviews, and both combined."""
    order_reviews = _aggregate_reviews_by_order_product(
        *(read_table(spark, data_dir, feed) for feed in (FEEDBACK, ORDERS))
    )
    site_reviews = (
        read_table(spark, data_dir, PRODUCT_REVIEWS)
        .where(has_valid_score() & F.isnotnull("product_id"))
        .select("product_id", F.col("review_score").alias("site_score"))
    )
    order_review_count = _total("reviews")
    site_review_count = F.count("site_score")
    return (
        union_all([order_reviews, site_reviews])
        .groupBy("product_id")
        .agg(
            order_review_count.alias("order_reviews"),
            site_review_count.alias("site_reviews"),
            F.try_divide(_total("points"), order_review_count).alias("order_avg_score"),
            F.try_divide(_total("site_score"), site_review_count).alias(
                "site_avg_score"
            ),
            (
                (_total("points") + _total("site_score"))
                / (order_review_count + site_review_count)
            ).alias("avg_score"),
        )
    )


def product_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products whose cancellation, return or low-review rate is well above the overall rate."""
    feedback, orders = (
        read_table(spark, data_dir, feed) for feed in (FEEDBACK, ORDERS)
    )
    outcomes = orders.where(F.isnotnull("product_id")).select(
        "product_id",
        F.lit(1).alias("order_rows"),
        has_status(CANCELLED).cast("int").alias("cancelled_orders"),
        has_status(RETURNED).cast("int").alias("returned_orders"),
    )
    measures = (
        "order_rows",
        "cancelled_orders",
        "returned_orders",
        "reviews",
        "low_reviews",
    )
    totals = [_total(name).alias(name) for name in measures]
    outcomes_and_reviews = union_all(
        [outcomes, _aggregate_reviews_by_order_product(feedback, orders)]
    )
    products = materialize(outcomes_and_reviews.groupBy("product_id").agg(*totals))
    overall_totals = products.agg(*totals).first()

    def is_high_risk(numerator: str, denominator: str) -> Column:
        """Compare the product and overall rates by integer cross-multiplication, so rounding cannot affect a flag."""
        scaled_rate = (
            F.col(numerator).cast(INTEGER_DECIMAL_TYPE)
            * overall_totals[denominator]
            * 100
        )
        scaled_threshold = (
            F.col(denominator).cast(INTEGER_DECIMAL_TYPE)
            * overall_totals[numerator]
            * RISK_RATE_PCT
        )
        return (F.col(denominator) >= RISK_MIN_CASES) & (scaled_rate > scaled_threshold)

    return products.withColumns(
        {
            "cancel_flag": is_high_risk("cancelled_orders", denominator="order_rows"),
            "return_flag": is_high_risk("returned_orders", denominator="order_rows"),
            "review_flag": is_high_risk("low_reviews", denominator="reviews"),
        }
    )


def delivery_time_and_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delivery-time percentiles per city, with mean review scores for fast and slow deliveries.

    Percentiles come from a histogram of delivery days, which avoids sorting or collecting a city's orders.
    """
    deliveries = (
        read_delivered_orders(spark, data_dir)
        .select(
            "order_id",
            "customer_location",
            F.datediff("delivery_date", "order_date").alias("days"),
        )
        .where(F.isnotnull("customer_location") & (F.col("days") >= 0))
    )
    histogram = (
        lookup_join(
            deliveries,
            _aggregate_reviews_by_order(read_table(spark, data_dir, FEEDBACK)),
            "order_id",
        )
        .groupBy("customer_location", "days")
        .agg(
            F.count("*").alias("deliveries"),
            F.sum("reviews").alias("reviews"),
            F.sum("points").alias("points"),
        )
    )
    window = Window.partitionBy("customer_location")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("deliveries").over(window.orderBy("days")),
            "in_city": F.sum("deliveries").over(window),
        }
    )
    is_slow = F.col("days") > SLOW_AFTER_DAYS

    def percentile(percentage: int) -> Column:
        return F.min(
            F.when(F.col("up_to") * 100 >= F.col("in_city") * percentage, F.col("days"))
        )

    def mean_score(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("points"))) / F.sum(
            F.when(condition, F.col("reviews"))
        )

    return cumulative.groupBy("customer_location").agg(
        F.sum("deliveries").alias("deliveries"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.sum(F.when(is_slow, F.col("deliveries")).otherwise(0)).alias(
            "slow_deliveries"
        ),
        mean_score(~is_slow).alias("fast_avg_score"),
        mean_score(is_slow).alias("slow_avg_score"),
    )
