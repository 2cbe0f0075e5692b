"""Revenue analytics beyond the gold tables: profit, subtotals and growth."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions import retail
from tillhouse.functions.dates import month_label, month_start
from tillhouse.functions.numeric import (
    from_hundredths,
    hundredths,
    nan_to_null,
    outsize,
    percent,
    round2,
    rounded_percent,
    sum_hundredths,
    sum_out_of_range,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.weighted import count_rows, sum_doubles, sum_integers
from tillhouse.plans.marts.facts import order_facts, segmented_order_facts
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_delivered_orders

CUBE_DIMENSIONS = ("customer_region", "product_category", "age_group", "segment")


def category_profit_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, cost and gross profit per category and quarter for orders with a known cost."""
    sales = order_facts(spark, data_dir, product_columns=["cost_price_per_unit"])
    amount, unit_cost = (
        nan_to_null(F.col(name)) for name in ("final_amount", "cost_price_per_unit")
    )
    is_costed = amount.isNotNull() & unit_cost.isNotNull() & F.isnotnull("order_qty")
    row_overflow_cost = outsize(unit_cost * F.col("order_qty"))
    revenue = sum_integers(F.when(is_costed, hundredths(amount)))
    cost = sum_integers(
        F.when(
            is_costed & row_overflow_cost.isNull(),
            hundredths(unit_cost) * F.col("order_qty"),
        )
    )
    overflow_revenue, overflow_cost = (
        sum_doubles(F.when(is_costed, c)) for c in (outsize(amount), row_overflow_cost)
    )
    total_revenue = from_hundredths(revenue) + overflow_revenue
    profit = from_hundredths(revenue - cost) + (overflow_revenue - overflow_cost)
    exact_pct = F.when(
        (overflow_revenue == 0) & (overflow_cost == 0),
        rounded_percent(revenue - cost, revenue),
    )
    year = F.year("order_date").alias("order_year")
    quarter = F.quarter("order_date").alias("order_quarter")
    return (
        sales.dropna(subset=["order_date", "product_category"])
        .groupBy(year, quarter, "product_category")
        .agg(
            count_rows(is_costed).alias("costed_rows"),
            count_rows(~is_costed).alias("uncosted_rows"),
            total_revenue.alias("revenue"),
            (from_hundredths(cost) + overflow_cost).alias("cost"),
            profit.alias("gross_profit"),
            exact_pct.otherwise(round2(percent(profit, total_revenue))).alias(
                "profit_pct"
            ),
        )
    )


def _with_subtotals(df: DataFrame) -> DataFrame:
    """Repeat each row once per grouping set, nulling the dimensions whose bit is set in `rolled_up`."""
    grouping_ids = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(CUBE_DIMENSIONS) - 1)))
    masked_dimensions = {
        name: F.when(F.col("rolled_up").bitwiseAND(1 << bit) == 0, F.col(name))
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    return df.withColumn("rolled_up", grouping_ids).withColumns(masked_dimensions)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and exact distinct customers by region, category, age group and segment, with all subtotals.

    `rolled_up` is a bitmask of the rolled-up dimensions, so 15 is the grand total. A distinct count inside
    Spark's `cube` would shuffle every customer sixteen times. Instead, customers with purchases in the same set
    of cube cells are counted together first, and only those few sets are expanded.
    """
    sales = segmented_order_facts(spark, data_dir, ["customer_age"]).withColumns(
        {
            "age_group": retail.age_group(F.col("customer_age")),
            "segment": retail.segment(F.col("is_prime_active")),
        }
    )
    per_customer = materialize(
        sales.groupBy(*CUBE_DIMENSIONS, "customer_id").agg(
            count_rows().alias("order_rows"),
            sum_integers(hundredths(F.col("final_amount"))).alias("revenue"),
            sum_doubles(outsize(F.col("final_amount"))).alias("outsize"),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("order_rows", "revenue", "outsize")]
    cell_totals = per_customer.groupBy(*CUBE_DIMENSIONS).agg(*sums)
    cell_sets = (
        per_customer.where(F.isnotnull("customer_id"))
        .repartition("customer_id")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(F.struct(*CUBE_DIMENSIONS))).alias("cells"))
        .groupBy("cells")
        .agg(F.count("*").alias("customers"), F.min("customer_id").alias("set_id"))
        .select("set_id", "customers", F.inline("cells"))
    )
    return (
        union_all([_with_subtotals(cell_totals), _with_subtotals(cell_sets).distinct()])
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.zeroifnull(F.sum("customers")).alias("unique_customers"),
            (from_hundredths(F.sum("revenue")) + F.sum("outsize")).alias("revenue"),
        )
    )


def _fill_missing_months(monthly_revenue: DataFrame) -> DataFrame:
    """Zero-fill each category's missing months, from the earliest to the latest month across all categories."""
    measures = ("exact", "outsize")
    month_totals = F.try_element_at("by_month", "month")
    series = monthly_revenue.groupBy("product_category").agg(
        F.map_from_entries(
            F.collect_list(F.struct("month", F.struct(*measures)))
        ).alias("by_month"),
        F.min("month").alias("first"),
        F.max("month").alias("last"),
    )
    global_window = Window.partitionBy()
    months = F.sequence(
        F.min("first").over(global_window),
        F.max("last").over(global_window),
        F.expr("INTERVAL 1 MONTH"),
    )
    return (
        series.withColumn("months", months)
        .withColumn("month", F.explode("months"))
        .select(
            "product_category",
            "month",
            *(F.zeroifnull(month_totals[name]).alias(name) for name in measures)
        )
    )


def category_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled monthly revenue per category, with MoM and YoY growth and trailing 3-month and YTD totals."""
    monthly_revenue = (
        read_delivered_orders(spark, data_dir)
        .dropna(subset=["product_category", "order_date"])
        .groupBy("product_category", month_start(F.col("order_date")).alias("month"))
        .agg(
            sum_hundredths(F.col("final_amount")).alias("exact"),
            sum_out_of_range(F.col("final_amount")).alias("outsize"),
        )
    )
    category_window = Window.partitionBy("product_category").orderBy("month")
    ytd_window = Window.partitionBy("product_category", F.year("month")).orderBy(
        "month"
    )

    def growth_pct(lag_months: int) -> Column:
        prev_exact, prev_overflow = (
            F.lag(name, lag_months).over(category_window)
            for name in ("exact", "outsize")
        )
        return percent(
            F.col("exact") - prev_exact + 100 * (F.col("outsize") - prev_overflow),
            prev_exact + 100 * prev_overflow,
        )

    def sum_revenue(window: WindowSpec) -> Column:
        return from_hundredths(F.sum("exact").over(window)) + F.sum("outsize").over(
            window
        )

    return _fill_missing_months(monthly_revenue).select(
        "product_category",
        month_label(F.col("month")).alias("month"),
        (from_hundredths(F.col("exact")) + F.col("outsize")).alias("revenue"),
        growth_pct(1).alias("month_growth_pct"),
        growth_pct(12).alias("year_growth_pct"),
        sum_revenue(category_window.rowsBetween(-2, 0)).alias("trailing_3m_revenue"),
        sum_revenue(ytd_window).alias("year_to_date_revenue"),
    )
