"""Forecast daily revenue per category with a linear trend and multiplicative weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.schema.feeds import CATEGORIES
from tillhouse.sources.tables import read_delivered_orders, create_report_df

# Slopes are shrunk toward zero based on their uncertainty. A slope this many standard errors from zero is halved.
SHRINKAGE_STD_ERRORS = 2.0


def daily_revenue(
    delivered_orders: DataFrame, latest_start_date: date, end_date: date
) -> DataFrame:
    """Return `revenue` per category and `day` through `end_date`, filling days without sales with 0.

    All series start on the earliest order date or `latest_start_date`, whichever comes first. Their size is
    bounded by the date range, so the data is small after the first aggregation.
    """
    categories = create_report_df(
        delivered_orders.sparkSession,
        (
            {"product_category": category, "order_date": latest_start_date}
            for category in CATEGORIES
        ),
        "product_category string, order_date date",
    )
    sales = delivered_orders.where(
        F.col("product_category").isin(*CATEGORIES) & (F.col("order_date") <= end_date)
    )
    series = (
        union_all([sales, categories])
        .groupBy("product_category", "order_date")
        .agg(F.sum("final_amount").alias("revenue"))
        .groupBy("product_category")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("order_date", "revenue"))).alias(
                "by_day"
            ),
            F.min("order_date").alias("first_day"),
        )
        .withColumn("first_day", F.min("first_day").over(Window.partitionBy()))
    )
    return series.withColumn(
        "day", F.explode(F.sequence("first_day", F.lit(end_date)))
    ).select(
        "product_category",
        "day",
        F.zeroifnull(F.try_element_at("by_day", "day")).alias("revenue"),
    )


def with_forecast(
    series: DataFrame, last_training_day: date, shrinkage: float = SHRINKAGE_STD_ERRORS
) -> DataFrame:
    """Add a `forecast` column, fitted only on data through `last_training_day`.

    Each category has its own linear trend with slope shrinkage. Day-of-week factors are pooled across categories
    with equal weights, since a single category has too few observations per weekday to estimate them reliably.
    """
    by_category = Window.partitionBy("product_category")
    by_weekday = Window.partitionBy(F.dayofweek("day"))
    is_training = F.col("day") <= last_training_day
    train_revenue = F.when(is_training, F.col("revenue"))
    day_offset = F.datediff("day", F.lit(last_training_day))
    level = F.avg(train_revenue).over(by_category)
    r_squared = F.regr_r2(train_revenue, day_offset).over(by_category)
    scaled_r_squared = r_squared * (F.count(train_revenue).over(by_category) - 2)
    slope_weight = F.try_divide(
        scaled_r_squared, scaled_r_squared + shrinkage**2 * (1 - r_squared)
    )
    slope = F.regr_slope(train_revenue, day_offset).over(by_category) * slope_weight
    trend = level + F.zeroifnull(slope) * (
        day_offset - F.avg(F.when(is_training, day_offset)).over(by_category)
    )
    fitted = series.withColumns(
        {"level": level, "trend": F.greatest(trend, F.lit(0.0))}
    )
    observed = F.sum(F.try_divide(train_revenue, "level")).over(by_weekday)
    expected = F.sum(F.when(is_training, F.try_divide("trend", "level"))).over(
        by_weekday
    )
    seasonal_factor = F.greatest(
        F.coalesce(F.try_divide(observed, expected), F.lit(1.0)), F.lit(0.0)
    )
    return fitted.select(
        *series.columns, (F.col("trend") * seasonal_factor).alias("forecast")
    )


def category_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    last_training_day: date = date(2026, 5, 2),
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual delivered revenue per category for the `days` days after `last_training_day`."""
    start_date = last_training_day + timedelta(days=1)
    end_date = last_training_day + timedelta(days=days)
    series = daily_revenue(read_delivered_orders(spark, data_dir), start_date, end_date)
    return (
        with_forecast(series, last_training_day)
        .where(F.col("day") >= start_date)
        .select(
            "product_category",
            F.col("day").alias("forecast_date"),
            F.col("revenue").alias("actual_revenue"),
            F.col("forecast").alias("forecast_revenue"),
        )
    )
