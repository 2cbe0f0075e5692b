"""DuckDB SQL fragments shared by the job packages' `sql` modules.

Those modules define a reference query for each job, written for clarity rather than scale, over views
named after the input tables. Tests compare job output against these queries; the jobs never run them.
"""

from tillhouse.schema.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.schema.table import TableSchema


def nan_to_null(value: str) -> str:
    """Convert NaN to null. Comparing with NaN is unreliable: Parquet statistics make DuckDB assume there are none."""
    return f"(CASE WHEN NOT isnan({value}) THEN {value} END)"


def replace_nan_with_null(feed: TableSchema) -> str:
    """Build a feed subquery with NaN replaced by null."""
    columns = (
        f"{nan_to_null(c.name)} AS {c.name}" if c.dtype == "double" else c.name
        for c in feed.columns
    )
    return f"(SELECT {', '.join(columns)} FROM {feed.name})"


def round2(value: str) -> str:
    """Scale by 100, round half to even, and scale back."""
    return f"(round_even(({value}) * 100, 0) / 100)"


def to_hundredths(amount: str) -> str:
    """Convert an amount to integer hundredths. NaN becomes null."""
    return f"round_even({nan_to_null(amount)}::DOUBLE * 100, 0)::BIGINT"


def total(amount: str, where: str = "true") -> str:
    """Sum amounts in hundredths, returning 0 if there are none."""
    return f"coalesce(sum({to_hundredths(amount)}) FILTER ({where}), 0)"


def sum_money(amount: str, where: str = "true") -> str:
    """Sum amounts exactly and convert the result to a double."""
    return f"({total(amount, where)}::DOUBLE / 100)"


def divide_half_even(numerator: str, denominator: str) -> str:
    """Divide two integers, rounding half to even. A zero denominator yields null."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    shifted = f"(2 * abs({dividend}) + abs({divisor}))"
    tie_rounded_to_odd = f"{shifted} % (4 * abs({divisor})) = 2 * abs({divisor})"
    return f"(sign({dividend}) * sign({divisor}) * ({shifted} // (2 * abs({divisor})) - ({tie_rounded_to_odd})::INT))"


def mean(value: str, where: str = "true") -> str:
    """Compute the exact mean, rounded half to even to two decimal places."""
    return f"({divide_half_even(total(value, where), f'count({value}) FILTER ({where})')}::DOUBLE / 100)"


def percentage(numerator: str, denominator: str) -> str:
    """Express a ratio of integers as a percentage, rounded half to even to two decimal places."""
    return f"({divide_half_even(f'10000 * ({numerator})', denominator)}::DOUBLE / 100)"


def price_tier(amount: str) -> str:
    """Map an amount to its price tier."""
    return f"""CASE WHEN {amount} > 10000 THEN 'Luxury' WHEN {amount} > 2000 THEN 'Premium'
                    WHEN {amount} > 500 THEN 'Mid-Range' WHEN {amount} > 0 THEN 'Budget' END"""


def masked_customers(customers: str, salt: str = "") -> str:
    """Build a customer subquery with names, emails and phone numbers masked."""
    word_pattern = r"[^\t-\r\x{85}\p{Z}]+"
    phone_groups = f"regexp_extract_all(customer_contact_no, '{word_pattern}')"
    return f"""(SELECT * REPLACE (
        array_to_string([word[1] || '***' FOR word IN regexp_extract_all(customer_name, '{word_pattern}')], ' ')
            AS customer_name,
        sha256('{salt}' || split_part(customer_email, '@', 1))[:12] || '@'
            || regexp_extract(customer_email, '(?s)@(.*)', 1) AS customer_email,
        CASE len({phone_groups}) WHEN 0 THEN '' WHEN 1 THEN 'XXXXX'
            ELSE {phone_groups}[1] || repeat(' XXXXX', len({phone_groups}) - 1) END AS customer_contact_no
    ) FROM {customers})"""


def masked_feed(feed: TableSchema) -> str:
    """Build a subquery of a feed as stored in the bronze layer."""
    return (
        masked_customers(feed.name)
        if feed is CUSTOMERS
        else replace_nan_with_null(feed)
    )


def split_csv_fields(line: str) -> str:
    """Split a CSV record into a list of unquoted fields."""
    return f"""[CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1)]"""


def cast_cell(text: str, dtype: str) -> str:
    """Cast a raw field to its declared type, or to null if it cannot be parsed."""
    is_number = rf"regexp_full_match({text}, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')"
    decimal_value = f"try_cast({text} AS DECIMAL(38, 18))"
    is_date = rf"regexp_full_match({text}, '(?s) *\d{{4}}-\d\d-\d\d([ T].*)?')"
    return {
        "string": text,
        "double": f"CASE WHEN {is_number} THEN try_cast({text} AS DOUBLE) END",
        "bigint": f"CASE WHEN {is_number} AND {decimal_value} = floor({decimal_value}) THEN try_cast({decimal_value} AS BIGINT) END",
        "boolean": f"CASE lower(trim({text}, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END",
        "date": f"CASE WHEN {is_date} THEN try_cast(trim({text}, ' ')[:10] AS DATE) END",
    }[dtype]


def delivered_cells(feed: TableSchema) -> str:
    """Build a subquery that parses a feed's delivered records into raw string fields, with missing values as null."""
    fields = ", ".join(
        f"cells[list_position(header, '{name}')] AS {name}"
        for name in feed.column_names
    )
    return f"""(SELECT delivery_id, line_no, delivered_at, {fields} FROM (
        SELECT *, {split_csv_fields('header_line')} AS header,
            [CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None') THEN cell END
             FOR cell IN {split_csv_fields('record_text')}] AS cells
        FROM landing_lines WHERE source_file = '{feed.source_file}'))"""


def delivered_rows(feed: TableSchema) -> str:
    """Build a subquery that parses a feed's delivered records into typed rows."""
    columns = ", ".join(
        f"{cast_cell(column.name, column.dtype)} AS {column.name}"
        for column in feed.columns
    )
    return f"(SELECT delivery_id, line_no, delivered_at, {columns} FROM {delivered_cells(feed)})"


def union_all(queries) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


MARGIN_PCT = round2(
    "(retail_price_per_unit - cost_price_per_unit) / nullif(retail_price_per_unit, 0) * 100"
)

AGE_GROUP = """CASE WHEN customer_age BETWEEN 1 AND 25 THEN '18-25' WHEN customer_age BETWEEN 26 AND 35 THEN '26-35'
    WHEN customer_age BETWEEN 36 AND 45 THEN '36-45' WHEN customer_age BETWEEN 46 AND 65 THEN '46-65' END"""

SENTIMENT = """CASE WHEN review_score IN (1, 2) THEN 'Negative' WHEN review_score = 3 THEN 'Neutral'
    WHEN review_score IN (4, 5) THEN 'Positive' END"""

ORDER_IN_ANY_PRIME_TERM = """EXISTS (FROM customers_data c WHERE c.customer_id = o.customer_id
    AND is_prime_customer AND o.order_date BETWEEN prime_start_date AND prime_end_date)"""

SILVER_ORDERS = f"""(
    SELECT o.*, customer_age, customer_gender, is_prime_customer, prime_start_date, prime_end_date,
        cost_price_per_unit, retail_price_per_unit, {MARGIN_PCT} AS margin_pct,
        (delivery_date - order_date)::INT AS delivery_days, year(order_date)::INT AS order_year,
        month(order_date)::INT AS order_month, quarter(order_date)::INT AS order_quarter,
        coalesce(is_prime_customer AND order_date BETWEEN prime_start_date AND prime_end_date, false)
            AS is_prime_active,
        {price_tier('final_amount')} AS price_tier
    FROM {replace_nan_with_null(ORDERS)} o
    LEFT JOIN {replace_nan_with_null(CUSTOMERS)} c ON o.customer_id = c.customer_id
    LEFT JOIN {replace_nan_with_null(PRODUCTS)} p ON o.product_id = p.product_id)"""

SILVER_SALES = f"(FROM {SILVER_ORDERS} WHERE order_status = 'Delivered')"

SILVER_REVIEWS = f"""(
    SELECT f.*, order_date, product_id, product_name, product_category, customer_id,
        (review_date - order_date)::INT AS days_to_review, {SENTIMENT} AS sentiment
    FROM feedback_data f LEFT JOIN orders_data o ON f.order_id = o.order_id)"""

SALES = f"(FROM {replace_nan_with_null(ORDERS)} WHERE order_status = 'Delivered')"
