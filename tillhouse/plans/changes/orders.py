"""Upsert order changes into the stored orders and refresh revenue for the affected months."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, month_or_unknown, month_start
from tillhouse.functions.numeric import money_sum
from tillhouse.functions.retail import DELIVERED, has_status
from tillhouse.operators.frames import latest_per_key, union_all
from tillhouse.operators.merge import KEPT, split_by_change, upsert
from tillhouse.schema.feeds import ORDERS
from tillhouse.session import run_concurrently
from tillhouse.sources.deliveries import (
    ARRIVAL_ORDER_COLUMNS,
    arrival_order,
    parse_feed_rows,
    read_deliveries,
)
from tillhouse.sources.increments import (
    STEP_COLUMN,
    MonthlySnapshotTable,
    SnapshotTable,
)
from tillhouse.sources.lake import BRONZE, GOLD, REJECTED, Lake
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table, create_report_df

MONTHLY_REVENUE = "monthly_revenue"
_REVENUE_COLUMNS = ("order_id", "order_date", "order_status", "final_amount")


def get_latest_orders(records: DataFrame) -> DataFrame:
    """Return the latest record for each order id. `records` must include the arrival order columns."""
    keyed_records = records.where(F.isnotnull(ORDERS.key))
    return latest_per_key(keyed_records, [ORDERS.key], arrival_order()).drop(
        *ARRIVAL_ORDER_COLUMNS
    )


def current_orders_table(lake: Lake) -> MonthlySnapshotTable:
    """Return the target table for order upserts, partitioned by order month."""
    return MonthlySnapshotTable(
        lake.spark,
        lake.path(BRONZE, "current_orders"),
        f"{ORDERS.ddl}, change_kind string",
    )


def _with_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn("month", month_or_unknown(F.col("order_date")))


def stage_changes(lake: Lake, lines: DataFrame) -> DataFrame:
    """Return the latest version of each incoming order, writing records with a null id to the rejected zone."""
    records = materialize(parse_feed_rows(lines, ORDERS, keep=ARRIVAL_ORDER_COLUMNS))
    lake.replace(REJECTED, "orders_without_key", records.where(F.isnull(ORDERS.key)))
    return materialize(get_latest_orders(records))


def orders_upsert(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Upsert the deliveries into the stored orders, keeping the latest version of each order.

    The first run initializes the table from the feed. An upsert rewrites only the old and new month partitions
    of changed orders. Readers see the previous snapshot until the new one is complete.
    """
    lake = Lake.open(spark, lake_root)
    table = current_orders_table(lake)

    def read_or_init_orders() -> DataFrame:
        if not table.steps():
            table.replace_months(
                _with_month(read_table(spark, data_dir, ORDERS)).hint(
                    "rebalance", "month"
                )
            )
        return table.read()

    lines = read_deliveries(spark, data_dir)
    target, changes = run_concurrently(
        spark, read_or_init_orders, partial(stage_changes, lake, lines)
    )
    replaced = split_by_change(target.select(ORDERS.key, "month"), changes, ORDERS.key)[
        1
    ]
    months = [
        row.month
        for row in union_all([replaced, _with_month(changes)])
        .select("month")
        .distinct()
        .collect()
    ]
    merged = upsert(
        target.where(F.col("month").isin(months)).select(ORDERS.column_names),
        changes,
        ORDERS.key,
    )
    step = table.replace_months(
        _with_month(merged).hint("rebalance", "month"), emptied=months
    )
    change_kind = F.when(F.col(STEP_COLUMN) == step, F.col("change_kind")).otherwise(
        KEPT
    )
    return table.read().select(*ORDERS.column_names, change_kind.alias("change_kind"))


def _select_sales(orders: DataFrame) -> DataFrame:
    sales = orders.where(has_status(DELIVERED) & F.isnotnull("order_date"))
    return sales.select(
        month_start(F.col("order_date")).alias("month"), "order_date", "final_amount"
    )


def _aggregate_monthly_totals(sales: DataFrame) -> DataFrame:
    totals = sales.groupBy("month").agg(
        F.count("order_date").alias("order_rows"),
        money_sum(F.col("final_amount")).alias("revenue"),
        F.count("final_amount").alias("orders"),
    )
    return totals.withColumn("month", month_label(F.col("month")))


def store_monthly_revenue(lake: Lake, orders: DataFrame) -> DataFrame:
    """Fully rebuild the monthly revenue table, partitioned by month."""
    return lake.replace(
        GOLD,
        MONTHLY_REVENUE,
        _aggregate_monthly_totals(_select_sales(orders)),
        partition_by="month",
    )


def get_affected_months(replaced: DataFrame, changes: DataFrame) -> Sequence[date]:
    """Return the start date of each month where an order's old or new version contributes to revenue."""
    months = _select_sales(replaced.unionByName(changes)).select("month").distinct()
    return [row.month for row in months.collect()]


def filter_orders_by_months(
    orders: DataFrame, month_starts: Sequence[date]
) -> DataFrame:
    """Filter orders to the given months, using plain date ranges to allow predicate pushdown."""
    order_date = F.col("order_date")
    predicates = [
        (order_date >= start) & (order_date <= F.last_day(F.lit(start)))
        for start in month_starts
    ] or [F.lit(False)]
    while len(predicates) > 1:
        predicates = [
            reduce(or_, predicates[i : i + 2]) for i in range(0, len(predicates), 2)
        ]
    return orders.where(predicates[0])


def refresh_monthly_revenue(
    lake: Lake, orders: DataFrame, changes: DataFrame
) -> DataFrame:
    """Overwrite only the month partitions affected by `changes`, and return the full table.

    Affected months are recomputed rather than adjusted, so the refresh is idempotent. A month with no
    remaining orders is overwritten with zeros.
    """
    orders = orders.select(changes.columns).where(has_status(DELIVERED))
    months = get_affected_months(
        split_by_change(orders, changes, ORDERS.key)[1], changes
    )
    unchanged = split_by_change(
        filter_orders_by_months(orders, months), changes, ORDERS.key
    )[0]
    placeholders = create_report_df(
        lake.spark, ({"month": month} for month in months), "month date"
    )
    sales = _select_sales(unchanged.unionByName(changes))
    return lake.replace_partitions(
        GOLD,
        MONTHLY_REVENUE,
        _aggregate_monthly_totals(union_all([sales, placeholders])),
        "month",
    )


def monthly_revenue_incremental_refresh(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Incrementally refresh monthly revenue and return each month's metrics before and after the changes.

    Only the first run builds the table. It also saves a baseline snapshot, which later runs report as "before".
    """
    lake = Lake.open(spark, lake_root)
    orders = read_table(spark, data_dir, ORDERS)
    records = parse_feed_rows(
        read_deliveries(spark, data_dir), ORDERS, keep=ARRIVAL_ORDER_COLUMNS
    )
    baseline = SnapshotTable(
        spark,
        lake.path(GOLD, "opening_revenue"),
        "month string, revenue double, orders bigint",
    )

    def read_or_init_baseline() -> DataFrame:
        return (
            baseline.read()
            if baseline.steps()
            else baseline.publish(store_monthly_revenue(lake, orders))
        )

    before, changes = run_concurrently(
        spark,
        read_or_init_baseline,
        lambda: materialize(
            get_latest_orders(records.select(*ARRIVAL_ORDER_COLUMNS, *_REVENUE_COLUMNS))
        ),
    )
    after = refresh_monthly_revenue(lake, orders, changes).where(
        F.col("order_rows") > 0
    )
    metric_columns = (
        F.zeroifnull(f"{state}.{metric}").alias(f"{metric}_{state}")
        for state in ("before", "after")
        for metric in ("revenue", "orders")
    )
    return (
        before.alias("before")
        .join(after.alias("after"), "month", "full")
        .select("month", *metric_columns)
    )
