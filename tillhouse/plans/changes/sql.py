"""DuckDB reference queries for the expected output of the change-processing jobs."""

from tillhouse.plans.marts import sql as marts
from tillhouse.plans.marts.gold import GOLD_TABLES
from tillhouse.plans.marts.silver import SILVER_TABLES
from tillhouse.plans.quality.sql import rows_with_failures
from tillhouse.plans.sql_parts import (
    delivered_rows,
    masked_customers,
    masked_feed,
    sum_money,
    union_all,
    replace_nan_with_null,
)
from tillhouse.schema.feeds import CUSTOMERS, FEEDBACK, FEEDS, ORDERS, PRODUCTS
from tillhouse.schema.table import TableSchema

_NEWEST_FIRST = "delivered_at DESC, delivery_id DESC, line_no DESC"

ORDERS_UPSERT = f"""
WITH changes AS MATERIALIZED (
    SELECT * EXCLUDE (delivery_id, line_no, delivered_at) FROM {delivered_rows(ORDERS)}
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_NEWEST_FIRST}) = 1
)
SELECT *, 'kept' AS change_kind FROM {replace_nan_with_null(ORDERS)} ANTI JOIN changes USING (order_id)
UNION ALL
SELECT *, if(order_id IN (SELECT order_id FROM orders_data), 'updated', 'inserted') FROM changes
"""

MONTHLY_REVENUE_INCREMENTAL_REFRESH = f"""
SELECT strftime(order_date, '%Y-%m') AS month,
    {sum_money('final_amount', 'NOT is_after')} AS revenue_before,
    count(final_amount) FILTER (NOT is_after) AS orders_before,
    {sum_money('final_amount', 'is_after')} AS revenue_after,
    count(final_amount) FILTER (is_after) AS orders_after
FROM (SELECT *, false AS is_after FROM {replace_nan_with_null(ORDERS)}
      UNION ALL BY NAME SELECT *, true AS is_after FROM ({ORDERS_UPSERT}))
WHERE order_status = 'Delivered' AND order_date IS NOT NULL GROUP BY 1
"""

_TRACKED_COLUMNS = "customer_location, customer_region, is_prime_customer, prime_start_date, prime_end_date"

CUSTOMER_HISTORY = f"""
WITH states AS (
    (SELECT *, NULL::TIMESTAMP AS valid_from FROM (SELECT DISTINCT customer_id, {_TRACKED_COLUMNS} FROM customers_data)
     QUALIFY count(*) OVER (PARTITION BY customer_id) = 1)
    UNION ALL
    (SELECT customer_id, {_TRACKED_COLUMNS}, delivered_at FROM {delivered_rows(CUSTOMERS)}
     QUALIFY row_number() OVER (PARTITION BY customer_id, delivered_at ORDER BY {_NEWEST_FIRST}) = 1)
), versions AS (
    SELECT * FROM states WHERE customer_id IS NOT NULL
    QUALIFY row({_TRACKED_COLUMNS}) IS DISTINCT FROM
        lag(row({_TRACKED_COLUMNS})) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, row_number() OVER in_time::INT AS version_no, {_TRACKED_COLUMNS}, valid_from,
    lead(valid_from) OVER in_time AS valid_to, lead(valid_from) OVER in_time IS NULL AS is_current
FROM versions WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
"""

QUARANTINE_REPLAY = f"""
WITH orphans AS (
    SELECT order_id, customer_id, product_id,
        customer_id IS NOT NULL AND NOT EXISTS (FROM customers_data c WHERE c.customer_id = o.customer_id)
            AS no_customer,
        product_id IS NOT NULL AND NOT EXISTS (FROM products_data p WHERE p.product_id = o.product_id)
            AS no_product
    FROM orders_data o
), rechecked AS (
    SELECT *, concat_ws(',', if(no_customer AND customer_at IS NULL, 'customer_id', NULL),
                             if(no_product AND product_at IS NULL, 'product_id', NULL)) AS waiting_for
    FROM orphans
    LEFT JOIN (SELECT customer_id, min(delivered_at) AS customer_at FROM {delivered_rows(CUSTOMERS)} GROUP BY 1)
        USING (customer_id)
    LEFT JOIN (SELECT product_id, min(delivered_at) AS product_at FROM {delivered_rows(PRODUCTS)} GROUP BY 1)
        USING (product_id)
    WHERE no_customer OR no_product
)
SELECT order_id, customer_id, product_id, if(waiting_for = '', 'released', 'held') AS outcome,
    CASE WHEN waiting_for = ''
         THEN greatest(if(no_customer, customer_at, NULL), if(no_product, product_at, NULL)) END AS released_at,
    waiting_for
FROM rechecked
"""

ORDERS_WITH_CUSTOMER_AS_OF = f"""
WITH history AS MATERIALIZED ({CUSTOMER_HISTORY})
SELECT delivery_id, line_no, delivered_at, order_id, o.customer_id, order_date, order_status, final_amount,
    CASE WHEN version_no IS NOT NULL THEN 'found'
         WHEN o.customer_id IN (SELECT customer_id FROM history) THEN 'not_yet_known' ELSE 'missing' END
        AS customer_match,
    version_no, valid_from, valid_to, {_TRACKED_COLUMNS}
FROM (SELECT * EXCLUDE (customer_location, customer_region) FROM {delivered_rows(ORDERS)}) o
LEFT JOIN history h ON o.customer_id = h.customer_id
    AND coalesce(valid_from, '-infinity') <= delivered_at AND delivered_at < coalesce(valid_to, 'infinity')
"""


def _quarantined_rows(feed: TableSchema) -> str:
    subquery = f"(SELECT * EXCLUDE (failed, reasons) FROM {rows_with_failures(feed)} WHERE len(reasons) > 0)"
    return masked_customers(subquery) if feed is CUSTOMERS else subquery


_DATASETS = {
    **{("bronze", feed.name): masked_feed(feed) for feed in FEEDS},
    **{
        ("silver", name): f"({getattr(marts, f'SILVER_{name.upper()}')})"
        for name in SILVER_TABLES
    },
    **{("quarantine", feed.name): _quarantined_rows(feed) for feed in FEEDS},
    **{
        ("gold", name): f"({getattr(marts, f'GOLD_{name.upper()}')})"
        for name in GOLD_TABLES
    },
}

_IS_ERASURE_REQUESTED = "customer_id IN (SELECT customer_id FROM erasure_requests)"
_HAS_ERASED_ORDER = (
    f"order_id IN (SELECT order_id FROM orders_data WHERE {_IS_ERASURE_REQUESTED})"
)
_ERASURE_PREDICATES = {
    **dict.fromkeys(
        [CUSTOMERS.name, ORDERS.name, "customers_clean", "orders_enriched"],
        _IS_ERASURE_REQUESTED,
    ),
    "customer_history": _IS_ERASURE_REQUESTED,
    FEEDBACK.name: _HAS_ERASED_ORDER,
    "feedback_enriched": f"{_IS_ERASURE_REQUESTED} OR {_HAS_ERASED_ORDER}",
}

CUSTOMER_ERASURE = union_all(
    f"""SELECT '{zone}' AS zone, '{name}' AS dataset, count(*) AS rows_before,
            count(*) FILTER (is_erased) AS rows_removed, rows_before - rows_removed AS rows_after
        FROM (SELECT {_ERASURE_PREDICATES[name]} AS is_erased FROM {subquery})"""
    for (zone, name), subquery in {
        **_DATASETS,
        ("history", "customer_history"): f"({CUSTOMER_HISTORY})",
    }.items()
    if name in _ERASURE_PREDICATES
)


def _lake_snapshot_before(moment: str, run_no: int) -> str:
    """Build a query for every dataset's rows as text, with deliveries before `moment` upserted into the feeds."""
    merged_ctes = ", ".join(
        f"""{feed.name} AS MATERIALIZED (
            WITH changes AS MATERIALIZED (
                SELECT * EXCLUDE (delivery_id, line_no, delivered_at) FROM {delivered_rows(feed)}
                WHERE {feed.key} IS NOT NULL AND delivered_at < TIMESTAMP '{moment}'
                QUALIFY row_number() OVER (PARTITION BY {feed.key} ORDER BY {_NEWEST_FIRST}) = 1)
            FROM {replace_nan_with_null(feed)} ANTI JOIN changes USING ({feed.key}) UNION ALL FROM changes)"""
        for feed in FEEDS
    )
    snapshot_query = union_all(
        f"SELECT {run_no} AS state, '{zone}' AS zone, '{name}' AS dataset, whole::VARCHAR AS content FROM {subquery} whole"
        for (zone, name), subquery in _DATASETS.items()
    )
    return f"WITH {merged_ctes} FROM ({snapshot_query})"


MEDALLION_INCREMENTAL_REFRESH = f"""
WITH states AS ({union_all(map(_lake_snapshot_before, ["-infinity", "2026-06-06", "infinity"], range(3)))}),
runs AS (FROM (VALUES (1), (2)) numbers(run_no), (VALUES {", ".join(map(str, _DATASETS))}) datasets(zone, dataset))
SELECT run_no, zone, dataset, sum(now)::BIGINT AS row_count, sum(greatest(now - earlier, 0))::BIGINT AS rows_added,
    sum(greatest(earlier - now, 0))::BIGINT AS rows_removed
FROM (SELECT run_no, zone, dataset, count(*) FILTER (state = run_no) AS now,
          count(*) FILTER (state = run_no - 1) AS earlier
      FROM runs LEFT JOIN states USING (zone, dataset) GROUP BY run_no, zone, dataset, content)
GROUP BY ALL
"""
