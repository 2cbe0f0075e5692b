"""DuckDB SQL reference queries for the analytics jobs with exact results."""

from tillhouse.plans.sql_parts import (
    AGE_GROUP,
    SALES,
    SILVER_SALES,
    to_hundredths,
    sum_money,
    percentage,
    total,
)

CATEGORY_PROFIT_BY_QUARTER = f"""
WITH quarters AS (
    SELECT order_year, order_quarter, product_category, count(*) FILTER (costed) AS costed_rows,
        count(*) FILTER (NOT costed) AS uncosted_rows, {total('final_amount', 'costed')} AS earned,
        coalesce(sum(order_qty * {to_hundredths('cost_price_per_unit')}) FILTER (costed), 0) AS spent
    FROM (SELECT *, final_amount + order_qty + cost_price_per_unit IS NOT NULL AS costed FROM {SILVER_SALES})
    WHERE order_date IS NOT NULL AND product_category IS NOT NULL GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (earned, spent), earned::DOUBLE / 100 AS revenue, spent::DOUBLE / 100 AS cost,
    (earned - spent)::DOUBLE / 100 AS gross_profit, {percentage('earned - spent', 'earned')} AS profit_pct
FROM quarters
"""

REVENUE_CUBE = f"""
SELECT grouping(customer_region, product_category, age_group, segment)::INT AS rolled_up,
    customer_region, product_category, age_group, segment, count(*) AS order_rows,
    count(DISTINCT customer_id) AS unique_customers, {sum_money('final_amount')} AS revenue
FROM (SELECT *, {AGE_GROUP} AS age_group, if(is_prime_active, 'Prime', 'Non-Prime') AS segment
      FROM {SILVER_SALES})
GROUP BY CUBE (customer_region, product_category, age_group, segment) HAVING count(*) > 0
"""

CATEGORY_REVENUE_GROWTH = f"""
WITH sales AS (
    SELECT product_category, date_trunc('month', order_date) AS first_day, final_amount FROM {SALES}
    WHERE product_category IS NOT NULL AND order_date IS NOT NULL
), grid AS (
    SELECT product_category, unnest(generate_series(
        (SELECT min(first_day) FROM sales), (SELECT max(first_day) FROM sales), INTERVAL 1 MONTH)) AS first_day
    FROM (SELECT DISTINCT product_category FROM sales)
), monthly AS (
    SELECT product_category, first_day, {total('final_amount')}::DOUBLE AS earned
    FROM grid LEFT JOIN sales USING (product_category, first_day) GROUP BY 1, 2
)
SELECT product_category, strftime(first_day, '%Y-%m') AS month, earned / 100 AS revenue,
    (earned - lag(earned, 1) OVER in_time) * 100 / nullif(lag(earned, 1) OVER in_time, 0) AS month_growth_pct,
    (earned - lag(earned, 12) OVER in_time) * 100 / nullif(lag(earned, 12) OVER in_time, 0) AS year_growth_pct,
    sum(earned) OVER (in_time ROWS 2 PRECEDING) / 100 AS trailing_3m_revenue,
    sum(earned) OVER (PARTITION BY product_category, year(first_day) ORDER BY first_day) / 100
        AS year_to_date_revenue
FROM monthly WINDOW in_time AS (PARTITION BY product_category ORDER BY first_day)
"""

TOP_PRODUCTS_BY_REGION = f"""
SELECT customer_region, month, product_id, earned / 100 AS revenue,
    dense_rank() OVER (cell ORDER BY earned DESC)::INT AS revenue_rank,
    earned * 100 / nullif(sum(earned) OVER cell, 0) AS revenue_share_pct
FROM (SELECT customer_region, strftime(order_date, '%Y-%m') AS month, product_id,
          {total('final_amount')}::DOUBLE AS earned
      FROM {SALES} WHERE customer_region IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
      GROUP BY 1, 2, 3)
WINDOW cell AS (PARTITION BY customer_region, month) QUALIFY revenue_rank <= 3
"""

_PRODUCT_FEEDBACK = """(
    SELECT product_id, review_score
    FROM feedback_data JOIN (SELECT DISTINCT order_id, product_id FROM orders_data) USING (order_id)
    WHERE review_score BETWEEN 1 AND 5)"""

PRODUCT_RATINGS_BY_CHANNEL = f"""
SELECT product_id, count(*) FILTER (NOT on_site) AS order_reviews, count(*) FILTER (on_site) AS site_reviews,
    avg(review_score) FILTER (NOT on_site) AS order_avg_score,
    avg(review_score) FILTER (on_site) AS site_avg_score, avg(review_score) AS avg_score
FROM (SELECT *, false AS on_site FROM {_PRODUCT_FEEDBACK}
      UNION ALL SELECT product_id, review_score, true FROM product_reviews WHERE review_score BETWEEN 1 AND 5)
WHERE product_id IS NOT NULL GROUP BY 1
"""


def _is_high_rate(numerator: str, denominator: str) -> str:
    return f"{denominator} >= 30 AND 2 * {numerator} * sum({denominator}) OVER () > 3 * {denominator} * sum({numerator}) OVER ()"


PRODUCT_RISK_FLAGS = f"""
WITH products AS (
    SELECT product_id, count(*) AS order_rows, count(*) FILTER (order_status = 'Cancelled') AS cancelled_orders,
        count(*) FILTER (order_status = 'Returned') AS returned_orders,
        (SELECT count(*) FROM {_PRODUCT_FEEDBACK} f WHERE f.product_id = o.product_id) AS reviews,
        (SELECT count(*) FROM {_PRODUCT_FEEDBACK} f WHERE f.product_id = o.product_id AND review_score <= 2)
            AS low_reviews
    FROM orders_data o WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT *, {_is_high_rate('cancelled_orders', 'order_rows')} AS cancel_flag,
    {_is_high_rate('returned_orders', 'order_rows')} AS return_flag, {_is_high_rate('low_reviews', 'reviews')} AS review_flag
FROM products
"""

DELIVERY_TIME_AND_SATISFACTION = f"""
WITH deliveries AS (
    SELECT order_id, customer_location, (delivery_date - order_date)::INT AS days FROM {SALES}
    WHERE customer_location IS NOT NULL AND delivery_date >= order_date
), times AS (
    SELECT customer_location, count(*) AS deliveries,
        list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
        list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
        count(*) FILTER (days > 5) AS slow_deliveries
    FROM deliveries GROUP BY 1
), scores AS (
    SELECT customer_location, avg(review_score) FILTER (days <= 5) AS fast_avg_score,
        avg(review_score) FILTER (days > 5) AS slow_avg_score
    FROM deliveries JOIN feedback_data USING (order_id) WHERE review_score BETWEEN 1 AND 5 GROUP BY 1
)
SELECT * FROM times LEFT JOIN scores USING (customer_location)
"""

ACTIVE_MEMBERS_BY_DAY = """
WITH active AS (
    SELECT DISTINCT customer_id, unnest(generate_series(greatest(prime_start_date, DATE '2023-12-31'),
        least(prime_end_date, DATE '2026-05-31'), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM customers_data WHERE is_prime_customer AND customer_id IS NOT NULL AND prime_start_date <= prime_end_date
), compared AS (
    FROM (SELECT *, true AS today FROM active)
    FULL JOIN (SELECT customer_id, calendar_date + 1 AS calendar_date, true AS yesterday FROM active)
        USING (customer_id, calendar_date)
)
SELECT calendar_date, count(today) AS active_members, count(today) FILTER (yesterday IS NULL) AS joined,
    count(yesterday) FILTER (today IS NULL) AS lapsed
FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2026-05-31', INTERVAL 1 DAY))::DATE AS calendar_date)
LEFT JOIN compared USING (calendar_date) GROUP BY 1
"""

_BEFORE_JOINING = "order_date BETWEEN joined_on - 90 AND joined_on - 1"
_AFTER_JOINING = "order_date BETWEEN joined_on AND joined_on + 89"

PRIME_SPEND_UPLIFT = f"""
SELECT strftime(joined_on, '%Y-%m') AS start_month, count(DISTINCT customer_id) AS members,
    count(*) FILTER ({_BEFORE_JOINING}) AS orders_before, count(*) FILTER ({_AFTER_JOINING}) AS orders_after,
    {sum_money('final_amount', _BEFORE_JOINING)} AS revenue_before, {sum_money('final_amount', _AFTER_JOINING)} AS revenue_after,
    {sum_money('total_discount', _BEFORE_JOINING)} AS discount_before, {sum_money('total_discount', _AFTER_JOINING)} AS discount_after
FROM (SELECT customer_id, min(prime_start_date) AS joined_on FROM customers_data
      WHERE is_prime_customer AND customer_id IS NOT NULL AND prime_start_date IS NOT NULL GROUP BY 1)
LEFT JOIN {SALES} USING (customer_id) GROUP BY 1
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT strftime(first_order, '%Y-%m') AS cohort_month,
        date_diff('month', first_order, order_date)::INT AS months_since,
        count(DISTINCT customer_id) AS active_customers, {sum_money('final_amount')} AS revenue
    FROM (SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_order FROM {SALES}
          WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
    GROUP BY 1, 2
)
SELECT cohort_month, months_since, active_customers, cohort_size,
    active_customers::DOUBLE * 100 / cohort_size AS retention_pct, revenue
FROM cohorts
JOIN (SELECT cohort_month, active_customers AS cohort_size FROM cohorts WHERE months_since = 0) USING (cohort_month)
"""

CUSTOMER_VALUE_RANKING = f"""
SELECT customer_id, order_rows, recency_days, earned / 100 AS revenue, dense_rank() OVER by_value AS revenue_rank,
    sum(earned) OVER by_value * 100 / nullif(sum(earned) OVER (), 0) AS cumulative_share_pct,
    (1 + 10 * (rank() OVER by_value - 1) // count(*) OVER ())::INT AS value_decile
FROM (SELECT customer_id, count(*) AS order_rows, (DATE '2026-05-31' - max(order_date))::INT AS recency_days,
          {total('final_amount')}::DOUBLE AS earned
      FROM {SALES} WHERE customer_id IS NOT NULL GROUP BY 1)
WINDOW by_value AS (ORDER BY earned DESC)
"""

CUSTOMER_IDENTITY_CLUSTERS = r"""
WITH RECURSIVE accounts AS (
    SELECT customer_id, regexp_replace(customer_contact_no, '\D', '', 'g') AS digits,
        translate(trim(customer_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
    FROM customers_data WHERE customer_id IS NOT NULL
), contacts AS (
    SELECT customer_id, email AS contact FROM accounts WHERE strpos(email, '@') BETWEEN 2 AND length(email) - 1
    UNION SELECT customer_id, right(digits, 10) FROM accounts WHERE length(digits) >= 10
), reaches AS (
    SELECT DISTINCT customer_id, customer_id AS smaller FROM accounts
    UNION
    SELECT b.customer_id, smaller
    FROM reaches JOIN contacts a USING (customer_id) JOIN contacts b USING (contact) WHERE smaller < b.customer_id
)
SELECT customer_id, min(smaller) AS cluster_id, count(*) OVER (PARTITION BY min(smaller)) AS cluster_size
FROM reaches GROUP BY 1
"""
