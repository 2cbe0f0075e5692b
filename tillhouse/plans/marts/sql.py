"""DuckDB SQL for the expected output of the silver, gold and report jobs."""

from tillhouse.plans.quality.sql import FAILED_CHECK_DIGEST, QUALITY_REPORT
from tillhouse.plans.sql_parts import (
    AGE_GROUP,
    MARGIN_PCT,
    SILVER_ORDERS,
    SILVER_REVIEWS,
    SILVER_SALES,
    divide_half_even,
    masked_customers,
    mean,
    sum_money,
    percentage,
    price_tier,
    total,
    replace_nan_with_null,
)
from tillhouse.schema.feeds import PRODUCTS

SILVER_ORDERS_ENRICHED = f"SELECT * FROM {SILVER_ORDERS}"

SILVER_FEEDBACK_ENRICHED = f"SELECT * FROM {SILVER_REVIEWS}"

SILVER_CUSTOMERS_CLEAN = f"""
SELECT *, coalesce(prime_end_date - prime_start_date, 0)::INT AS prime_tenure_days,
    coalesce(is_prime_customer AND DATE '2026-05-31' BETWEEN prime_start_date AND prime_end_date, false)
        AS is_prime_active_now,
    {AGE_GROUP} AS age_group
FROM {masked_customers('customers_data')}
"""

SILVER_PRODUCTS_CLEAN = f"""
SELECT *, {MARGIN_PCT} AS margin_pct, {price_tier('retail_price_per_unit')} AS price_tier
FROM {replace_nan_with_null(PRODUCTS)}
"""

_IS_DELIVERED = "order_status = 'Delivered'"
_REVENUE = f"{sum_money('final_amount')} AS total_revenue_inr"
_ORDER_VALUE = f"{mean('final_amount')} AS avg_order_value"
_REVENUE_OF_ALL = f"sum({total('final_amount')}) OVER ()"
_REVENUE_SHARE = (
    f"{percentage(total('final_amount'), _REVENUE_OF_ALL)} AS revenue_share_pct"
)

GOLD_REVENUE_SUMMARY = f"""
SELECT count(*) AS total_orders, count(*) FILTER ({_IS_DELIVERED}) AS delivered_orders,
    count(*) FILTER (order_status = 'Cancelled') AS cancelled_orders,
    count(*) FILTER (order_status = 'Returned') AS returned_orders,
    {percentage('cancelled_orders', 'total_orders')} AS cancellation_rate_pct,
    {percentage('returned_orders', 'total_orders')} AS return_rate_pct,
    {sum_money('final_amount')} AS total_gmv_inr, {sum_money('final_amount', _IS_DELIVERED)} AS total_revenue_inr,
    {sum_money('total_discount')} AS total_discount_inr, {mean('final_amount', _IS_DELIVERED)} AS avg_order_value_inr,
    (SELECT count(*) FROM customers_data) AS total_customers,
    (SELECT count(*) FROM customers_data WHERE is_prime_customer) AS prime_customers,
    (SELECT count(*) FROM products_data) AS total_products,
    (SELECT {mean('review_score')} FROM {SILVER_REVIEWS}) AS avg_review_score,
    (SELECT count(*) FROM {SILVER_REVIEWS} WHERE review_score <= 2) AS low_reviews_count,
    (SELECT count(*) FROM {SILVER_REVIEWS} WHERE review_score >= 4) AS high_reviews_count
FROM {SILVER_ORDERS}
"""

GOLD_MONTHLY_REVENUE_TREND = f"""
SELECT strftime(order_date, '%Y-%m') AS month, {sum_money('final_amount')} AS revenue, count(final_amount) AS orders
FROM {SILVER_SALES} WHERE order_date IS NOT NULL GROUP BY 1
"""

GOLD_CATEGORY_PERFORMANCE = f"""
SELECT product_category, {_REVENUE}, count(order_id) AS total_orders, {_ORDER_VALUE},
    {sum_money('total_discount')} AS total_discount, {mean('discount_pct')} AS avg_discount_pct, {_REVENUE_SHARE}
FROM {SILVER_SALES} WHERE product_category IS NOT NULL GROUP BY 1
"""

GOLD_PRODUCT_PERFORMANCE = f"""
WITH sales AS (
    SELECT product_id, product_name, product_category, {_REVENUE}, count(order_id) AS total_orders,
        coalesce(sum(order_qty), 0)::BIGINT AS total_units_sold, {_ORDER_VALUE}
    FROM {SILVER_SALES}
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND product_category IS NOT NULL
    GROUP BY 1, 2, 3
), ratings AS (
    SELECT product_id, {mean('review_score')} AS avg_review_score, count(review_score) AS review_count
    FROM {SILVER_REVIEWS} GROUP BY 1
)
SELECT *, dense_rank() OVER (ORDER BY total_revenue_inr DESC) AS revenue_rank
FROM sales LEFT JOIN ratings USING (product_id)
"""

GOLD_CUSTOMER_SEGMENT_SUMMARY = f"""
SELECT if(is_prime_active, 'Prime', 'Non-Prime') AS segment, {_REVENUE}, count(order_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers, {_ORDER_VALUE},
    {mean('discount_pct')} AS avg_discount_pct, {_REVENUE_SHARE}
FROM {SILVER_SALES} GROUP BY 1
"""

GOLD_REGIONAL_PERFORMANCE = f"""
SELECT customer_region, {_REVENUE}, count(order_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers, {_ORDER_VALUE}, {_REVENUE_SHARE}
FROM {SILVER_SALES} WHERE customer_region IS NOT NULL GROUP BY 1
"""

GOLD_PAYMENT_METHOD_SUMMARY = f"""
SELECT payment_method, count(order_id) AS total_orders, {_REVENUE}, {_ORDER_VALUE},
    {percentage('count(order_id)', 'sum(count(order_id)) OVER ()')} AS order_share_pct
FROM {SILVER_ORDERS} WHERE payment_method IS NOT NULL GROUP BY 1
"""

GOLD_FEEDBACK_SCORE_DISTRIBUTION = f"""
SELECT review_score, count(feedback_id) AS "count",
    {percentage('count(feedback_id)', 'sum(count(feedback_id)) OVER ()')} AS share_pct
FROM {SILVER_REVIEWS} WHERE review_score IS NOT NULL GROUP BY 1
"""

GOLD_FEEDBACK_CATEGORY_CSAT = f"""
SELECT product_category, {mean('review_score')} AS avg_score, count(review_score) AS review_count
FROM {SILVER_REVIEWS} WHERE product_category IS NOT NULL GROUP BY 1
"""

TOP_FIVE_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY total_revenue_inr DESC, product_id, product_name, product_category)::INT
        AS position,
    product_id, product_name, product_category, total_revenue_inr AS final_amount
FROM ({GOLD_PRODUCT_PERFORMANCE}) ORDER BY 1 LIMIT 5
"""

PRIME_SPLIT_AND_PENETRATION = f"""
SELECT (SELECT {sum_money('final_amount', 'is_prime_active')} FROM {SILVER_SALES}) AS prime_revenue_inr,
    (SELECT {sum_money('final_amount', 'NOT is_prime_active')} FROM {SILVER_SALES}) AS non_prime_revenue_inr,
    count(*) AS total_customers, count(*) FILTER (is_prime_customer) AS prime_customers,
    {divide_half_even('1000 * prime_customers', 'total_customers')}::DOUBLE / 10 AS prime_penetration_pct
FROM customers_data
"""

ORDER_STATUS_DISTRIBUTION = f"""
SELECT order_status, count(*) AS order_rows FROM {SILVER_ORDERS} WHERE order_status IS NOT NULL GROUP BY 1
"""

RECENT_MONTHLY_REVENUE = (
    f"SELECT * FROM ({GOLD_MONTHLY_REVENUE_TREND}) ORDER BY month DESC LIMIT 6"
)

INSIGHT_METRICS_REPORT = f"""
WITH summary AS (
    SELECT COLUMNS(*)::DOUBLE FROM (
        SELECT headline.*, prime_revenue_inr, non_prime_revenue_inr
        FROM ({GOLD_REVENUE_SUMMARY}) headline POSITIONAL JOIN ({PRIME_SPLIT_AND_PENETRATION}) split)
)
SELECT 'summary' AS section, label, value FROM summary UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(*)))
UNION ALL SELECT 'order_status_dist', order_status, order_rows FROM ({ORDER_STATUS_DISTRIBUTION})
UNION ALL SELECT 'category_revenue', product_category, total_revenue_inr FROM ({GOLD_CATEGORY_PERFORMANCE})
UNION ALL SELECT 'regional_revenue', customer_region, total_revenue_inr FROM ({GOLD_REGIONAL_PERFORMANCE})
UNION ALL SELECT 'payment_method_split', payment_method, total_orders FROM ({GOLD_PAYMENT_METHOD_SUMMARY})
UNION ALL SELECT 'review_score_dist', review_score::VARCHAR, "count" FROM ({GOLD_FEEDBACK_SCORE_DISTRIBUTION})
UNION ALL SELECT 'monthly_revenue_trend', month, revenue FROM ({RECENT_MONTHLY_REVENUE})
UNION ALL SELECT 'top_5_products', position::VARCHAR, final_amount FROM ({TOP_FIVE_PRODUCTS})
"""

BUSINESS_RISK_REPORT = f"""
SELECT quality_state, unnest([1, 2, 3, 4, 5]) AS position, NULL::VARCHAR AS table_name,
    unnest(['overall_score', 'cancellation_rate_pct', 'return_rate_pct', 'low_reviews_count', 'avg_review_score'])
        AS item,
    unnest([score, cancellation_rate_pct, return_rate_pct, low_reviews_count, avg_review_score]) AS value
FROM ({GOLD_REVENUE_SUMMARY}),
    (SELECT 'present' AS quality_state, max(overall_score) AS score FROM ({QUALITY_REPORT})
     UNION ALL SELECT 'absent', NULL)
UNION ALL SELECT 'present', position + 5, table_name, check_name, rows_failed FROM ({FAILED_CHECK_DIGEST})
"""
