"""DuckDB SQL for the expected output of the publishing jobs."""

from tillhouse.plans.sql_parts import masked_customers, union_all, replace_nan_with_null
from tillhouse.schema.feeds import FEEDS
from tillhouse.schema.table import TableSchema


def _completeness_query(feed: TableSchema) -> str:
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in feed.required_columns)
    null_column_exprs = ", ".join(
        f"if(count({name}) < count(*), '{name}', NULL)"
        for name in feed.required_columns
    )
    return f"""
        SELECT '{feed.name}' AS table_name, {len(feed.columns)} AS column_count, count(*) AS source_rows,
            count(*) FILTER ({is_incomplete}) AS incomplete, concat_ws(',', {null_column_exprs}) AS with_nulls
        FROM {replace_nan_with_null(feed)}"""


_COMPLETENESS = f"({union_all(map(_completeness_query, FEEDS))})"

CATALOG_FULL_RELOAD = f"""
SELECT table_name, column_count, source_rows, incomplete AS rejected_rows,
    source_rows - incomplete AS loaded_rows, true AS verified
FROM {_COMPLETENESS}
"""

CATALOG_RELOAD_REFUSAL = f"""
SELECT table_name, if(incomplete > 0, 'refused', 'loaded') AS status, incomplete AS offending_rows,
    with_nulls AS offending_columns, source_rows - incomplete AS published_rows
FROM {_COMPLETENESS}
"""

MASKED_CUSTOMER_EXPORT = (
    f"SELECT * FROM {masked_customers('customers_data', salt='copy1:')}"
)

SQL_STOCK_COVER = """
WITH products AS (
    SELECT product_id, product_name, stock_qty,
        (SELECT coalesce(sum(order_qty), 0)::BIGINT FROM orders_data o
         WHERE o.product_id = c.product_id AND order_status = 'Delivered' AND order_qty >= 1
           AND order_date BETWEEN DATE '2026-03-02' AND DATE '2026-05-30') AS units_90d
    FROM product_catalog c WHERE is_active = 1
)
SELECT *,
    CASE WHEN stock_qty IS NOT NULL AND units_90d > 0 THEN 90 * greatest(stock_qty, 0)::DOUBLE / units_90d END
        AS days_of_cover,
    coalesce(days_of_cover < 14, false) AS running_low
FROM products
"""
