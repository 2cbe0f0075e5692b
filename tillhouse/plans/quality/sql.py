"""DuckDB reference queries for the quality jobs. Value rules are redefined here rather than imported."""

from tillhouse.plans.sql_parts import (
    delivered_rows,
    divide_half_even,
    to_hundredths,
    sum_money,
    nan_to_null,
    union_all,
    total,
    replace_nan_with_null,
)
from tillhouse.schema.feeds import FEEDS, ORDERS
from tillhouse.schema.table import TableSchema

_ALLOWED_VALUES = {
    "order_status": "'Delivered', 'Cancelled', 'Returned'",
    "payment_method": "'UPI', 'Cash on Delivery', 'Credit Card', 'Debit Card', 'Net Banking', 'EMI'",
    "payment_status": "'Paid', 'Refunded'",
    "customer_region": "'North', 'South', 'East', 'West', 'Central'",
    "customer_gender": "'Male', 'Female', 'Other'",
    "product_category": "'Electronics', 'Apparel', 'Grocery', 'Furniture', 'Sports'",
    "currency": "'INR'",
}
_RANGES = {
    "customer_age": "BETWEEN 18 AND 65",
    "review_score": "BETWEEN 1 AND 5",
    "order_qty": ">= 1",
    "unit_price": "> 0",
    "final_amount": ">= 0",
    "discount_pct": "BETWEEN 0 AND 1",
    "cost_price_per_unit": "> 0",
    "retail_price_per_unit": "> 0",
}
_DATE_VIOLATIONS = {
    "orders_data": {"date_logic::delivery>=order": "delivery_date < order_date"},
    "customers_data": {
        "date_logic::prime_end>prime_start": "prime_end_date <= prime_start_date"
    },
}
_RELATIONS = (
    ("orders", "products", "product_id"),
    ("orders", "customers", "customer_id"),
    ("feedback", "orders", "order_id"),
)


def _is_orphan(key: str, parent: str) -> str:
    return f"{key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {parent}_data WHERE {key} IS NOT NULL)"


def _failure_predicates(feed: TableSchema) -> dict[str, str]:
    columns = feed.column_names
    return {
        **{f"null_check::{name}": f"{name} IS NULL" for name in feed.required_columns},
        f"pk_unique::{feed.key}": f"count(*) OVER (PARTITION BY {feed.key}) > 1",
        **{
            f"enum_check::{c}": f"{c} NOT IN ({values})"
            for c, values in _ALLOWED_VALUES.items()
            if c in columns
        },
        **{
            f"range_check::{c}": f"NOT ({c} {bounds})"
            for c, bounds in _RANGES.items()
            if c in columns
        },
        **_DATE_VIOLATIONS.get(feed.name, {}),
        **{
            f"fk_check::{child}→{parent}": _is_orphan(key, parent)
            for child, parent, key in _RELATIONS
            if feed.name == f"{child}_data"
        },
    }


def rows_with_failures(feed: TableSchema) -> str:
    """Build a feed subquery with list columns `failed` (all failures) and `reasons` (those causing quarantine)."""
    failure_exprs = ", ".join(
        f"CASE WHEN {predicate} THEN '{name}' END"
        for name, predicate in _failure_predicates(feed).items()
    )
    return f"""(
        SELECT *, [name FOR name IN failed IF NOT starts_with(name, 'date_logic')] AS reasons
        FROM (SELECT *, [{failure_exprs}] AS failed FROM {replace_nan_with_null(feed)}))"""


def _check_results(feed: TableSchema, by: str = "NULL") -> str:
    check_names = list(_failure_predicates(feed))
    counts = ", ".join(
        f"count(failed[{index}])" for index in range(1, len(check_names) + 1)
    )
    return f"""
        SELECT *, coalesce({divide_half_even('10000 * rows_failed', 'total_rows')}, 0) AS rate FROM (
            SELECT '{feed.name}' AS table_name, {FEEDS.index(feed)} AS table_no, {by} AS month,
                count(*) AS total_rows, count(*) FILTER (len(reasons) > 0) AS bad_rows,
                unnest({check_names}) AS check_name, unnest(range({len(check_names)})) AS check_no,
                unnest([{counts}]) AS rows_failed
            FROM {rows_with_failures(feed)} {'' if by == 'NULL' else 'GROUP BY month'})"""


_ALL_RESULTS = f"({union_all(map(_check_results, FEEDS))})"
_SCORE = divide_half_even("10000 * count(*) - sum(rate)", "count(*)")

QUALITY_CHECK_RESULTS = f"""
SELECT table_name, check_name, rows_failed = 0 AS passed, rows_failed, total_rows,
    rate::DOUBLE / 10000 AS fail_rate
FROM {_ALL_RESULTS}
"""

FAILED_CHECK_DIGEST = f"""
SELECT row_number() OVER (ORDER BY table_no, check_no)::INT AS position, table_name, check_name, rows_failed
FROM {_ALL_RESULTS} WHERE rows_failed > 0 ORDER BY 1 LIMIT 10
"""

QUALITY_REPORT = f"""
SELECT table_name, total_rows AS rows_validated, {_SCORE}::DOUBLE / 100 AS dq_score,
    count(*)::INT AS total_checks, count(*) FILTER (rows_failed > 0)::INT AS failed_checks, bad_rows,
    {divide_half_even(f'sum({_SCORE}) OVER ()', '4')}::DOUBLE / 100 AS overall_score
FROM {_ALL_RESULTS} GROUP BY table_name, total_rows, bad_rows
"""

QUARANTINE_BAD_ROWS = union_all(
    f"""SELECT '{feed.name}' AS table_name, {feed.key} AS row_key,
            array_to_string(list_sort(reasons), ',') AS failed_checks
        FROM {rows_with_failures(feed)} WHERE len(reasons) > 0""" for feed in FEEDS
)

VALID_ORDERS = f"SELECT * EXCLUDE (failed, reasons) FROM {rows_with_failures(ORDERS)} WHERE len(reasons) = 0"

_ORDER_MONTH = "coalesce(strftime(order_date, '%Y-%m'), 'unknown')"

QUALITY_TREND_BY_MONTH = f"""
SELECT month, total_rows, count(*) FILTER (rows_failed > 0)::INT AS failed_checks, bad_rows,
    {_SCORE}::DOUBLE / 100 AS dq_score
FROM ({_check_results(ORDERS, by=_ORDER_MONTH)}) GROUP BY month, total_rows, bad_rows
"""

REVENUE_LAYER_RECONCILIATION = f"""
WITH sales AS (
    SELECT *, {to_hundredths('final_amount')}
        * greatest(1, (SELECT count(*) FROM customers_data c WHERE c.customer_id = o.customer_id))
        * greatest(1, (SELECT count(*) FROM products_data p WHERE p.product_id = o.product_id)) AS in_silver
    FROM {rows_with_failures(ORDERS)} o WHERE order_status = 'Delivered'
)
SELECT product_category, {sum_money('final_amount')} AS bronze_revenue,
    {sum_money('final_amount', 'len(reasons) > 0')} AS quarantined_revenue,
    {sum_money('final_amount', 'len(reasons) = 0')} AS clean_revenue,
    coalesce(sum(in_silver), 0)::DOUBLE / 100 AS silver_revenue,
    (coalesce(sum(in_silver), 0) - {total('final_amount')})::DOUBLE / 100 AS fanout_revenue
FROM sales GROUP BY 1
"""


def _duplicate_keys(feed: TableSchema) -> str:
    conflicts = ", ".join(
        f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
        for name in feed.column_names
    )
    return f"""
        SELECT '{feed.name}' AS table_name, {feed.key} AS row_key, count(*) AS row_count,
            count(DISTINCT whole_row) AS versions, concat_ws(',', {conflicts}) AS conflicting_columns
        FROM {replace_nan_with_null(feed)} whole_row GROUP BY {feed.key} HAVING count(*) > 1"""


DUPLICATE_KEY_REPORT = union_all(map(_duplicate_keys, FEEDS))


def _normalize_key(key: str) -> str:
    return f"translate(trim({key}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


ORPHAN_KEY_REPORT = union_all(
    f"""SELECT '{child}_{parent}' AS relation, orphan_key, child_rows,
            (SELECT min({key}) FROM {parent}_data WHERE {_normalize_key(key)} = {_normalize_key('orphan_key')})
                AS likely_parent
        FROM (SELECT {key} AS orphan_key, count(*) AS child_rows
              FROM {child}_data WHERE {_is_orphan(key, parent)} GROUP BY 1)"""
    for child, parent, key in _RELATIONS
)

_FROM_REVIEWED_ORDER = "FROM orders_data o WHERE o.order_id = feedback_data.order_id"
_DOCUMENTED_RULES = (
    ("product_id_format", "products_data", r"NOT product_id SIMILAR TO 'PRD-\d{3,}'"),
    (
        "customer_id_format",
        "customers_data",
        r"NOT customer_id SIMILAR TO 'Cust-\d{4,}'",
    ),
    ("order_id_format", "orders_data", r"NOT order_id SIMILAR TO 'ORD-\d{5,}'"),
    ("feedback_id_format", "feedback_data", r"NOT feedback_id SIMILAR TO 'FB-\d{5,}'"),
    (
        "phone_format",
        "customers_data",
        r"NOT customer_contact_no SIMILAR TO '(?s).*[789](\D*\d){9}\D*'",
    ),
    (
        "cost_below_retail",
        "products_data",
        f"{nan_to_null('cost_price_per_unit')} >= {nan_to_null('retail_price_per_unit')}",
    ),
    (
        "non_member_dates",
        "customers_data",
        "NOT is_prime_customer AND coalesce(prime_start_date, prime_end_date) IS NOT NULL",
    ),
    (
        "review_of_delivered",
        "feedback_data",
        f"EXISTS ({_FROM_REVIEWED_ORDER} AND order_status <> 'Delivered')",
    ),
    (
        "review_after_delivery",
        "feedback_data",
        f"EXISTS ({_FROM_REVIEWED_ORDER} AND delivery_date > review_date)",
    ),
)

DOCUMENTED_RULES_AUDIT = union_all(
    f"""SELECT '{rule}' AS rule_name, (SELECT count(*) FROM {table} WHERE {predicate}) AS rows_failed,
            (SELECT count(*) FROM {table}) AS total_rows"""
    for rule, table, predicate in _DOCUMENTED_RULES
)


def _column_drift(feed: TableSchema, column: str) -> str:
    """Build a query comparing a column's distribution in each delivery with the full baseline."""
    running_window = "OVER (PARTITION BY delivery_id ORDER BY value)"
    delivered_count, baseline_count = (
        f"sum({count_col}) {running_window}" if column in _RANGES else count_col
        for count_col in ("own", "usual")
    )
    return f"""
        SELECT '{feed.name}' AS table_name, delivery_id, '{column}' AS column_name,
            sum(usual)::BIGINT AS baseline_values, sum(own)::BIGINT AS delivered_values,
            {"max(gap)" if column in _RANGES else "sum(gap) / 2"}::DOUBLE / nullif(sum(usual) * sum(own), 0) AS distance
        FROM (SELECT *, abs({delivered_count} * sum(usual) OVER whole - {baseline_count} * sum(own) OVER whole) AS gap
              FROM (SELECT delivery_id, value, count(value) FILTER (is_new) AS own, count(value) - own AS usual
                    FROM (SELECT delivery_id, {column} AS value, true AS is_new FROM delivered
                          UNION ALL SELECT delivery_id, {column}, false
                          FROM (SELECT DISTINCT delivery_id FROM delivered), {replace_nan_with_null(feed)})
                    GROUP BY 1, 2)
              WINDOW whole AS (PARTITION BY delivery_id))
        GROUP BY delivery_id"""


DELIVERY_VALUE_DRIFT = union_all(
    f"""WITH delivered AS MATERIALIZED {delivered_rows(feed)}
        FROM ({union_all(_column_drift(feed, name) for name in feed.column_names if name in _ALLOWED_VALUES | _RANGES)})"""
    for feed in FEEDS
)
