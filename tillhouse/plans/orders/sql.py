"""DuckDB SQL for the expected output of the order business rule jobs."""

from tillhouse.plans.sql_parts import (
    ORDER_IN_ANY_PRIME_TERM,
    round2,
    replace_nan_with_null,
)
from tillhouse.schema.feeds import ORDERS, PRODUCTS

ORDER_AMOUNT_AUDIT = f"""
SELECT order_id, {round2('unit_price * 0.18')} AS due_tax, {round2('unit_price * order_qty')} AS due_total,
    {round2('due_total * discount_pct')} AS due_discount, {round2('due_total - due_discount')} AS due_final,
    concat_ws(',',
        if(abs(unit_price_tax - due_tax) > 0.005, 'unit_price_tax', NULL),
        if(abs(total_amount - due_total) > 0.005, 'total_amount', NULL),
        if(abs(total_discount - due_discount) > 0.005, 'total_discount', NULL),
        if(abs(final_amount - due_final) > 0.005, 'final_amount', NULL)) AS wrong_columns
FROM {replace_nan_with_null(ORDERS)} WHERE wrong_columns <> ''
"""

MEMBERSHIP_TERMS = """
SELECT customer_id, CASE WHEN is_prime_customer THEN prime_start_date END AS term_start,
    (term_start + INTERVAL 1 YEAR)::DATE AS term_end,
    prime_start_date IS NOT DISTINCT FROM term_start AND prime_end_date IS NOT DISTINCT FROM term_end
        AS stored_agrees
FROM customers_data
"""

DISCOUNT_BAND_CHECK = f"""
SELECT *, if(is_prime_active, 0.08, 0.02)::DOUBLE AS band_low, if(is_prime_active, 0.15, 0.07)::DOUBLE AS band_high,
    discount_pct BETWEEN band_low AND band_high AS in_band
FROM (SELECT order_id, customer_id, discount_pct, {ORDER_IN_ANY_PRIME_TERM} AS is_prime_active
      FROM {replace_nan_with_null(ORDERS)} o)
"""

PAYMENT_RULE_CHECK = f"""
SELECT order_id,
    CASE WHEN final_amount <= 5000 THEN 'UPI,Cash on Delivery'
         WHEN final_amount > 5000 THEN 'Credit Card,Debit Card,Net Banking,EMI' END AS allowed_methods,
    list_contains(string_split(allowed_methods, ','), payment_method) AS method_ok,
    if(order_status = 'Cancelled', 'Refunded', 'Paid') AS expected_payment_status,
    payment_status = expected_payment_status AS status_ok
FROM {replace_nan_with_null(ORDERS)}
"""

RESTAMP_AND_REPRICE_ORDERS = f"""
WITH places AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS versions
    FROM (SELECT DISTINCT customer_id, customer_location, customer_region FROM customers_data)
), offers AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS versions
    FROM (SELECT DISTINCT product_id, product_name, product_category, retail_price_per_unit AS unit_price
          FROM {replace_nan_with_null(PRODUCTS)})
)
SELECT order_id, customer_id, product_id,
    CASE WHEN c.versions = 1 THEN 'found'
         WHEN customer_id IN (SELECT customer_id FROM places) THEN 'ambiguous' ELSE 'missing' END AS customer_match,
    CASE WHEN p.versions = 1 THEN 'found'
         WHEN product_id IN (SELECT product_id FROM offers) THEN 'ambiguous' ELSE 'missing' END AS product_match,
    customer_location, customer_region, product_name, product_category, unit_price,
    {round2('unit_price * 0.18')} AS unit_price_tax, {round2('unit_price * order_qty')} AS total_amount,
    {round2('total_amount * discount_pct')} AS total_discount,
    {round2('total_amount - total_discount')} AS final_amount
FROM (SELECT order_id, customer_id, product_id, order_qty, discount_pct FROM {replace_nan_with_null(ORDERS)})
LEFT JOIN (FROM places WHERE versions = 1) c USING (customer_id)
LEFT JOIN (FROM offers WHERE versions = 1) p USING (product_id)
"""

SCORE_REVIEWS_BY_PHRASE = """
SELECT feedback_id, review_score, score AS phrase_score, score = review_score AS agrees
FROM feedback_data LEFT JOIN review_phrases ON product_review = phrase
"""

ASSIGN_ORDER_NUMBERS = """
SELECT printf('ORD-%05d', row_number() OVER (ORDER BY order_date, order_id, customer_id, product_id))
        AS new_order_id,
    order_date, order_id, customer_id, product_id
FROM orders_data
"""
