"""KPI aggregations that define the gold tables.

Each takes stored or weighted silver rows (see `tillhouse.operators.weighted`). Revenue is the final
amount of delivered orders. Rows with a null grouping key are excluded from groups and shares, and
every metric is computed exactly before it is rounded to two decimal places.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillhouse.functions import retail
from tillhouse.functions.dates import month_label, month_start
from tillhouse.functions.numeric import INTEGER_DECIMAL_TYPE, rounded_percent
from tillhouse.functions.retail import CANCELLED, DELIVERED, RETURNED, has_status
from tillhouse.operators.frames import combine_single_rows
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import rank_descending, top_rows
from tillhouse.operators.sizing import measured
from tillhouse.operators.weighted import (
    count_rows,
    count_non_null,
    mean,
    sum_amounts,
    sum_integers,
    with_default_weight,
)
from tillhouse.session import run_concurrently

PRODUCT_KEY = ("product_id", "product_name", "product_category")
# Totals at or above this limit, caused only by extreme outliers, get a null share and are left out of the denominator.
_MAX_SHARE_INPUT = 1e30


def _group_by_non_null_keys(df: DataFrame, *keys: str) -> GroupedData:
    return with_default_weight(df).dropna(subset=keys).groupBy(*keys)


def _filter_delivered(orders: DataFrame) -> DataFrame:
    return orders.where(has_status(DELIVERED))


def _revenue() -> Column:
    return sum_amounts(F.col("final_amount")).alias("total_revenue_inr")


def _order_count() -> Column:
    return count_non_null(F.col("order_id")).alias("total_orders")


def _avg_order_value() -> Column:
    return mean(F.col("final_amount")).alias("avg_order_value")


def _customer_count() -> Column:
    return F.count_distinct("customer_id").alias("unique_customers")


def _avg_discount_rate() -> Column:
    return mean(F.col("discount_pct")).alias("avg_discount_pct")


def _percent_of_total(group_total: Column) -> Column:
    """Return each group's percentage of the total. The window is unpartitioned, so use only on small summaries."""
    return rounded_percent(group_total, F.sum(group_total).over(Window.partitionBy()))


def _with_revenue_share(summary: DataFrame) -> DataFrame:
    revenue = F.rint(F.col("total_revenue_inr") * 100)
    revenue = F.when(
        F.abs(revenue) < _MAX_SHARE_INPUT, revenue.try_cast(INTEGER_DECIMAL_TYPE)
    )
    return summary.withColumn("revenue_share_pct", _percent_of_total(revenue))


def membership_counts(customers: DataFrame) -> DataFrame:
    """Return one row counting all customer rows and those flagged as Prime, regardless of membership dates."""
    member_count = F.count_if("is_prime_customer")
    return customers.agg(
        F.count("*").alias("total_customers"), member_count.alias("prime_customers")
    )


def revenue_summary(
    orders: DataFrame, customers: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the top-level KPIs in one row. GMV, discounts and rates cover orders of every status."""
    cancelled = count_rows(has_status(CANCELLED))
    returned = count_rows(has_status(RETURNED))
    delivered_amount = F.when(has_status(DELIVERED), F.col("final_amount"))
    order_metrics = with_default_weight(orders).agg(
        count_rows().alias("total_orders"),
        count_rows(has_status(DELIVERED)).alias("delivered_orders"),
        cancelled.alias("cancelled_orders"),
        returned.alias("returned_orders"),
        rounded_percent(cancelled, count_rows()).alias("cancellation_rate_pct"),
        rounded_percent(returned, count_rows()).alias("return_rate_pct"),
        sum_amounts(F.col("final_amount")).alias("total_gmv_inr"),
        sum_amounts(delivered_amount).alias("total_revenue_inr"),
        sum_amounts(F.col("total_discount")).alias("total_discount_inr"),
        mean(delivered_amount).alias("avg_order_value_inr"),
    )
    score = F.col("review_score")
    review_metrics = with_default_weight(reviews).agg(
        mean(score).alias("avg_review_score"),
        count_rows(score <= retail.LOW_SCORE).alias("low_reviews_count"),
        count_rows(score >= retail.HIGH_SCORE).alias("high_reviews_count"),
    )
    product_count = products.agg(F.count("*").alias("total_products"))
    return combine_single_rows(
        order_metrics, membership_counts(customers), product_count, review_metrics
    )


def monthly_revenue_trend(orders: DataFrame) -> DataFrame:
    """Aggregate revenue and billed order counts for each month with delivered orders."""
    by_month = _group_by_non_null_keys(
        _filter_delivered(orders).withColumn("month", month_start(F.col("order_date"))),
        "month",
    )
    trend = by_month.agg(
        _revenue().alias("revenue"),
        count_non_null(F.col("final_amount")).alias("orders"),
    )
    return trend.withColumn("month", month_label(F.col("month")))


def category_performance(orders: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and discounts by the category on the order. The discount rate is a fraction."""
    discount = sum_amounts(F.col("total_discount")).alias("total_discount")
    by_category = _group_by_non_null_keys(_filter_delivered(orders), "product_category")
    return _with_revenue_share(
        by_category.agg(
            _revenue(),
            _order_count(),
            _avg_order_value(),
            discount,
            _avg_discount_rate(),
        )
    )


def product_sales(orders: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and units by product. A renamed product has one row per name."""
    units = sum_integers(F.col("order_qty")).cast("bigint").alias("total_units_sold")
    return _group_by_non_null_keys(_filter_delivered(orders), *PRODUCT_KEY).agg(
        _revenue(), _order_count(), units, _avg_order_value()
    )


def product_performance(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each sold product's sales, review metrics (null if unreviewed) and dense rank by revenue."""
    score = F.col("review_score")
    ratings = _group_by_non_null_keys(reviews, "product_id").agg(
        mean(score).alias("avg_review_score"),
        count_non_null(score).alias("review_count"),
    )
    sales = product_sales(orders)
    ranked, ratings = run_concurrently(
        orders.sparkSession,
        partial(rank_descending, sales, "total_revenue_inr"),
        partial(measured, ratings),
    )
    return lookup_join(ranked, ratings, "product_id").select(
        *sales.columns,
        "avg_review_score",
        "review_count",
        F.col("dense_rank").alias("revenue_rank")
    )


def top_products(sales: DataFrame, limit: int = 5) -> DataFrame:
    """Return at most `limit` top products by revenue, breaking ties by id, name and category."""
    revenue = sales.select(
        *PRODUCT_KEY, F.col("total_revenue_inr").alias("final_amount")
    )
    return top_rows(revenue, [F.desc("final_amount"), *map(F.asc, PRODUCT_KEY)], limit)


def customer_segment_summary(orders: DataFrame) -> DataFrame:
    """Compare Prime and Non-Prime sales by membership at order time. A customer can appear in both segments."""
    segmented = _filter_delivered(orders).withColumn(
        "segment", retail.segment(F.col("is_prime_active"))
    )
    by_segment = _group_by_non_null_keys(segmented, "segment")
    return _with_revenue_share(
        by_segment.agg(
            _revenue(),
            _order_count(),
            _customer_count(),
            _avg_order_value(),
            _avg_discount_rate(),
        )
    )


def prime_split(segments: DataFrame) -> DataFrame:
    """Pivot Prime and Non-Prime revenue into one row, defaulting to 0 for a missing segment."""

    def get_segment_revenue(segment: str) -> Column:
        return F.zeroifnull(
            F.max(F.when(F.col("segment") == segment, F.col("total_revenue_inr")))
        )

    return segments.agg(
        get_segment_revenue(retail.PRIME).alias("prime_revenue_inr"),
        get_segment_revenue(retail.NON_PRIME).alias("non_prime_revenue_inr"),
    )


def regional_performance(orders: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and distinct customers by the region on the order."""
    by_region = _group_by_non_null_keys(_filter_delivered(orders), "customer_region")
    return _with_revenue_share(
        by_region.agg(_revenue(), _order_count(), _customer_count(), _avg_order_value())
    )


def payment_method_summary(orders: DataFrame) -> DataFrame:
    """Aggregate order count and value by payment method, including cancelled and returned orders."""
    summary = _group_by_non_null_keys(orders, "payment_method").agg(
        _order_count(), _revenue(), _avg_order_value()
    )
    return summary.withColumn(
        "order_share_pct", _percent_of_total(F.col("total_orders"))
    )


def status_distribution(orders: DataFrame) -> DataFrame:
    """Count order rows by status."""
    return _group_by_non_null_keys(orders, "order_status").agg(
        count_rows().alias("order_rows")
    )


def feedback_score_distribution(reviews: DataFrame) -> DataFrame:
    """Return the count and share of reviews for each observed score."""
    summary = _group_by_non_null_keys(reviews, "review_score").agg(
        count_non_null(F.col("feedback_id")).alias("count")
    )
    return summary.withColumn("share_pct", _percent_of_total(F.col("count")))


def feedback_category_csat(reviews: DataFrame) -> DataFrame:
    """Return the mean score and score count by the product category of the reviewed order."""
    score = F.col("review_score")
    by_category = _group_by_non_null_keys(reviews, "product_category")
    return by_category.agg(
        mean(score).alias("avg_score"), count_non_null(score).alias("review_count")
    )
