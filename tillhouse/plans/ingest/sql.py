"""DuckDB reference queries for the expected output of the ingestion jobs."""

from tillhouse.plans.sql_parts import (
    split_csv_fields,
    delivered_cells,
    delivered_rows,
    to_hundredths,
    masked_customers,
    union_all,
    cast_cell,
)
from tillhouse.schema.feeds import CUSTOMERS, FEEDBACK, FEEDS, ORDERS, PRODUCTS
from tillhouse.schema.table import ColumnSpec, TableSchema

LAND_SOURCE_FILES = """
SELECT source_file, CASE WHEN count(line_no) > 0 THEN 'landed' ELSE 'skipped' END AS status,
    count(DISTINCT delivery_id) AS deliveries, count(line_no) AS records,
    coalesce(sum(strlen(record_text)), 0)::BIGINT AS record_bytes
FROM (VALUES ('orders_data.csv'), ('customer_data.csv'), ('products_data.csv'), ('feedback_data.csv'),
             ('returns_data.csv')) listed(source_file)
LEFT JOIN landing_lines USING (source_file)
GROUP BY source_file
"""

BRONZE_ORDERS = f"SELECT * EXCLUDE (delivered_at) FROM {delivered_rows(ORDERS)}"
BRONZE_CUSTOMERS = f"SELECT * EXCLUDE (delivered_at) FROM {masked_customers(delivered_rows(CUSTOMERS))}"
BRONZE_PRODUCTS = f"SELECT * EXCLUDE (delivered_at) FROM {delivered_rows(PRODUCTS)}"
BRONZE_FEEDBACK = f"SELECT * EXCLUDE (delivered_at) FROM {delivered_rows(FEEDBACK)}"


def _header_diff(feed: TableSchema) -> str:
    return f"""(
        SELECT *, [name FOR name IN declared IF NOT list_contains(found, name)] AS missing,
            [name FOR name IN found IF NOT list_contains(declared, name)] AS extra,
            [name FOR name IN found IF list_contains(declared, name)]
                <> [name FOR name IN declared IF list_contains(found, name)] AS reordered
        FROM (
            SELECT *, {feed.column_names} AS declared, {split_csv_fields('header_line')} AS names,
                list_filter(names, lambda name, place: list_position(names, name) = place) AS found
            FROM (SELECT delivery_id, source_file, header_line, count(*) AS records
                  FROM landing_lines WHERE source_file = '{feed.source_file}' GROUP BY ALL)))"""


SCHEMA_DRIFT_REPORT = union_all(
    f"""SELECT delivery_id, source_file, header_line, records,
            array_to_string(missing, ',') AS missing_columns, array_to_string(extra, ',') AS extra_columns,
            reordered, len(missing) + len(extra) = 0 AND NOT reordered AS conforms
        FROM {_header_diff(feed)}""" for feed in FEEDS
)


def _is_cast_failure(column: ColumnSpec) -> str:
    return f"({column.name} IS NOT NULL AND {cast_cell(column.name, column.dtype)} IS NULL)"


def _cast_failure_profile(feed: TableSchema) -> str:
    profile_query = union_all(
        f"""SELECT '{feed.name}' AS table_name, '{column.name}' AS column_name, count(*) AS records,
                count(*) - count({column.name}) AS missing_cells,
                count(*) FILTER ({_is_cast_failure(column)}) AS unreadable_cells,
                count({cast_cell(column.name, column.dtype)}) AS readable_cells,
                (SELECT {column.name} FROM cells WHERE {_is_cast_failure(column)}
                 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS commonest_unreadable
            FROM cells"""
        for column in feed.columns
    )
    return f"WITH cells AS MATERIALIZED {delivered_cells(feed)} {profile_query}"


CAST_FAILURE_PROFILE = union_all(map(_cast_failure_profile, FEEDS))


def _compliance_query(feed: TableSchema) -> str:
    def build_drift_query(drift_type: str) -> str:
        names_query = (
            f"SELECT DISTINCT unnest({drift_type}) AS name FROM {_header_diff(feed)}"
        )
        return f"(SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM ({names_query}))"

    masked_columns = (
        "customer_name(name),customer_email(email),customer_contact_no(phone)"
        if feed is CUSTOMERS
        else ""
    )
    cast_failure_count = " + ".join(
        f"count(*) FILTER ({_is_cast_failure(column)})" for column in feed.columns
    )
    return f"""
        SELECT '{feed.name}' AS table_name, '{feed.source_file}' AS source_file,
            if(count(*) > 0, 'compliant', 'failed') AS status, count(*) AS rows_in, count(*) AS rows_out,
            if(count(*) > 0, '{masked_columns}', '') AS pii_cols_masked, {build_drift_query('missing')} AS missing_columns,
            {build_drift_query('extra')} AS extra_columns, {cast_failure_count} AS unreadable_cells
        FROM {delivered_cells(feed)}"""


GOVERNANCE_COMPLIANCE_REPORT = f"""
SELECT *, if(bool_and(status = 'compliant') OVER (), 'compliant', 'non_compliant') AS overall
FROM ({union_all(map(_compliance_query, FEEDS))})
"""

SOURCE_LAKE_RECONCILIATION = f"""
WITH pairs AS (
    SELECT coalesce(s.order_id, o.order_id) AS id, s.order_id IS NOT NULL AS in_source,
        o.order_id AS lake_id, o.order_date AS lake_date,
        concat_ws(',',
            if(s.product_id IS DISTINCT FROM o.product_id, 'product_id', NULL),
            if(s.customer_id IS DISTINCT FROM o.customer_id, 'customer_id', NULL),
            if(s.order_date IS DISTINCT FROM o.order_date, 'order_date', NULL),
            if(s.order_status IS DISTINCT FROM o.order_status, 'order_status', NULL),
            if(s.final_amount * 100 IS DISTINCT FROM {to_hundredths('o.final_amount')}, 'final_amount', NULL)
        ) AS differing
    FROM source_orders s FULL JOIN (FROM orders_data WHERE order_id IS NOT NULL) o ON s.order_id = o.order_id
), findings AS (
    SELECT id AS order_id, count(lake_id) AS lake_rows, min(differing) AS columns,
        CASE WHEN count(lake_id) = 0 THEN 'missing_in_lake'
             WHEN NOT in_source
                 THEN if(max(lake_date) >= (SELECT min(order_date) FROM source_orders), 'missing_in_source', NULL)
             WHEN count(lake_id) > 1 THEN 'repeated_in_lake'
             WHEN min(differing) <> '' THEN 'differs' END AS finding
    FROM pairs GROUP BY id, in_source
)
SELECT order_id, finding, lake_rows, if(finding = 'differs', findings.columns, NULL) AS differing_columns
FROM findings WHERE finding IS NOT NULL
"""
