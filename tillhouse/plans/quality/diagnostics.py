"""Diagnostic reports for failed checks: duplicate and orphan keys, monthly trends and revenue impact."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_or_unknown, month_start
from tillhouse.functions.numeric import (
    from_hundredths,
    hundredths,
    money_sum,
    outsize,
    sum_hundredths,
)
from tillhouse.functions.retail import DELIVERED, has_status
from tillhouse.functions.text import (
    extract_digits,
    normalize_text,
    concat_matching_names,
)
from tillhouse.operators.frames import has_several_values, union_all
from tillhouse.operators.joins import KeySample, lookup_join
from tillhouse.operators.quality import (
    find_orphan_keys,
    explode_failure_counts,
    find_duplicate_keys,
    quality_score_aggregates,
    with_check_results,
)
from tillhouse.operators.sizing import measured
from tillhouse.operators.weighted import (
    WEIGHT_COLUMN,
    sum_amounts,
    sum_integers,
    weighted_join,
)
from tillhouse.plans.quality.validation import check_feed, read_with_parents
from tillhouse.schema.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS
from tillhouse.schema.rules import ForeignKey
from tillhouse.schema.table import TableSchema
from tillhouse.sources.tables import read_table


def _summarize_duplicate_keys(df: DataFrame, feed: TableSchema) -> DataFrame:
    """Summarize duplicate keys. Detection uses only the key column, so full rows are shuffled only for candidates."""
    joined = lookup_join(df, measured(find_duplicate_keys(df, feed.key)), feed.key)
    candidates = joined.where(F.isnotnull("row_count") | F.isnull(feed.key))
    versions = candidates.groupBy(*feed.column_names).agg(F.count("*").alias("copies"))
    conflicts = {
        name: has_several_values(name) for name in feed.column_names if name != feed.key
    }
    return (
        versions.groupBy(
            F.lit(feed.name).alias("table_name"), F.col(feed.key).alias("row_key")
        )
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("versions"),
            concat_matching_names(conflicts).alias("conflicting_columns"),
        )
        .where(F.col("row_count") > 1)
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate primary key with its number of distinct row versions and conflicting columns."""
    return union_all(
        _summarize_duplicate_keys(read_table(spark, data_dir, feed), feed)
        for feed in FEEDS
    )


def _summarize_orphan_keys(
    child: DataFrame, parent: DataFrame, rule: ForeignKey
) -> DataFrame:
    """Summarize one foreign key's orphans. Only parents matching an orphan's normalized key are aggregated."""
    normalized_key = normalize_text(F.col(rule.column)).alias("loose_key")
    orphans = measured(
        find_orphan_keys(child, parent, rule.column).select("*", normalized_key)
    )
    orphan_lookup = orphans.select(
        "loose_key", F.lit(True).alias("resembles")
    ).distinct()
    likely_parents = (
        lookup_join(
            parent.select(rule.column, normalized_key), orphan_lookup, "loose_key"
        )
        .where("resembles")
        .groupBy("loose_key")
        .agg(F.min(rule.column).alias("likely_parent"))
    )
    return orphans.join(likely_parents, "loose_key", "left").select(
        F.lit(rule.label.replace("→", "_")).alias("relation"),
        F.col(rule.column).alias("orphan_key"),
        F.col("row_count").alias("child_rows"),
        "likely_parent",
    )


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each orphan foreign key and its likely parent, matched after normalizing case and spaces."""
    tables = {feed.name: read_table(spark, data_dir, feed) for feed in FEEDS}
    return union_all(
        _summarize_orphan_keys(tables[feed.name], tables[rule.parent], rule)
        for feed in FEEDS
        for rule in feed.foreign_keys
    )


def _is_malformed_id(column: str, prefix: str, min_digits: int) -> Column:
    return ~F.col(column).rlike(rf"\A{prefix}[0-9]{{{min_digits},}}\z")


def _count_failures(df: DataFrame, **predicates: Column) -> DataFrame:
    counts = (
        F.count_if(predicate).alias(name) for name, predicate in predicates.items()
    )
    wide_df = df.agg(F.count("*").alias("total_rows"), *counts)
    long_df = wide_df.unpivot(
        "total_rows", list(predicates), "rule_name", "rows_failed"
    )
    return long_df.select("rule_name", "rows_failed", "total_rows")


def documented_rules_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of business rules excluded from the quality score, such as formats, prices and review timing."""
    products, customers, orders, feedback = (
        read_table(spark, data_dir, feed) for feed in FEEDS
    )
    order_outcomes = orders.groupBy("order_id").agg(
        F.bool_or(~has_status(DELIVERED)).alias("undelivered"),
        F.max("delivery_date").alias("last_delivery"),
    )
    has_membership_date = F.isnotnull("prime_start_date") | F.isnotnull(
        "prime_end_date"
    )
    return union_all(
        [
            _count_failures(
                products,
                product_id_format=_is_malformed_id("product_id", "PRD-", 3),
                cost_below_retail=F.col("cost_price_per_unit")
                >= F.col("retail_price_per_unit"),
            ),
            _count_failures(
                customers,
                customer_id_format=_is_malformed_id("customer_id", "Cust-", 4),
                phone_format=~extract_digits(F.col("customer_contact_no")).rlike(
                    r"[789][0-9]{9}\z"
                ),
                non_member_dates=~F.col("is_prime_customer") & has_membership_date,
            ),
            _count_failures(
                orders, order_id_format=_is_malformed_id("order_id", "ORD-", 5)
            ),
            _count_failures(
                lookup_join(feedback, order_outcomes, "order_id"),
                feedback_id_format=_is_malformed_id("feedback_id", "FB-", 5),
                review_of_delivered=F.col("undelivered"),
                review_after_delivery=F.col("last_delivery") > F.col("review_date"),
            ),
        ]
    )


def quality_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly quality score for orders. Uniqueness and foreign key checks span all months."""
    checked = check_feed(read_with_parents(spark, data_dir, ORDERS), ORDERS)
    by_month = checked.rows.groupBy(month_start(F.col("order_date")).alias("month"))
    failure_counts = by_month.agg(F.count("*").alias("total_rows"), *checked.tallies())
    scores = (
        with_check_results(explode_failure_counts(failure_counts))
        .groupBy("month", "total_rows", "bad_rows")
        .agg(*quality_score_aggregates())
    )
    month = month_or_unknown(F.col("month")).alias("month")
    return scores.select(month, "total_rows", "failed_checks", "bad_rows", "dq_score")


def revenue_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue per category, breaking out quarantined orders and fan-out from duplicate dimension keys."""
    tables = read_with_parents(spark, data_dir, ORDERS)
    checked = check_feed(tables, ORDERS)
    sales = checked.rows.where(has_status(DELIVERED))
    sample = KeySample(tables[ORDERS.name], PRODUCTS.key, CUSTOMERS.key)
    for dimension in (PRODUCTS, CUSTOMERS):
        sales = weighted_join(
            sales, tables[dimension.name], dimension.key, sample=sample
        )
    amount = F.col("final_amount")
    fanout = from_hundredths(sum_integers(hundredths(amount)) - sum_hundredths(amount))
    overflow_fanout = F.zeroifnull(
        F.sum(outsize(amount) * F.nullifzero(F.col(WEIGHT_COLUMN) - 1))
    )
    return sales.groupBy("product_category").agg(
        money_sum(amount).alias("bronze_revenue"),
        money_sum(F.when(checked.is_bad, amount)).alias("quarantined_revenue"),
        money_sum(F.when(checked.is_bad, None).otherwise(amount)).alias(
            "clean_revenue"
        ),
        sum_amounts(amount).alias("silver_revenue"),
        (fanout + overflow_fanout).alias("fanout_revenue"),
    )
