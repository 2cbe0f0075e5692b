"""Test data builders. Each row factory returns valid defaults, so tests override only the fields they need.

All names, addresses and phone numbers are synthetic.
"""

import csv
import io
import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schema import platform
from tillhouse.schema.feeds import FEEDS
from tillhouse.schema.table import TableSchema

NAN = float("nan")
LAYOUTS = [
    value
    for value in vars(platform).values()
    if isinstance(value, platform.TableLayout)
]
TABLES = {table.name: table for table in (*FEEDS, *LAYOUTS)}


def create_df(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, partitioned across the session's cores."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate_column_function(
    spark: SparkSession, column_fn, dtype: str, values
) -> list:
    """Apply a column function to each value and collect the results."""
    result: Column = column_fn(F.col("value"))
    return [
        row[0]
        for row in create_df(spark, f"value {dtype}", zip(values))
        .select(result)
        .collect()
    ]


def column(rows: DataFrame, name: str) -> list:
    """Collect a column's values in row order."""
    return [row[name] for row in rows.collect()]


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Append a Parquet file to each named table in `data_dir`. Any other missing tables are created empty."""
    assert set(rows) <= set(TABLES)
    for name, table in TABLES.items():
        path = data_dir / f"{name}.parquet"
        if name in rows or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                rows.get(name, []), to_arrow_schema(table.struct)
            )
            pq.write_table(arrow_table, path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def csv_line(values) -> str:
    """Serialize values as one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def build_landing_lines(
    feed: TableSchema,
    delivery_id: int,
    day: int,
    rows: list[dict | str],
    header: str = "",
) -> list[dict]:
    """Build the landing lines for a file delivered on the given day of June 2026. String rows are used verbatim."""
    return [
        {
            "delivery_id": delivery_id,
            "line_no": line_no,
            "source_file": feed.source_file,
            "delivered_at": datetime(2026, 6, day),
            "header_line": header or ",".join(feed.column_names),
            "record_text": (
                row
                if isinstance(row, str)
                else csv_line(row[name] for name in feed.column_names)
            ),
        }
        for line_no, row in enumerate(rows, start=1)
    ]


def product(product_id="PRD-001", **overrides) -> dict:
    return {
        "product_id": product_id,
        "product_name": "Kettle",
        "product_category": "Electronics",
        "cost_price_per_unit": 60.0,
        "retail_price_per_unit": 100.0,
    } | overrides


def customer(customer_id="Cust-0001", **overrides) -> dict:
    return {
        "customer_id": customer_id,
        "customer_name": "Ada King",
        "customer_email": "ada@post.example",
        "customer_contact_no": "+999 70000 10000",
        "customer_location": "Northport",
        "customer_region": "North",
        "customer_age": 30,
        "customer_gender": "Female",
        "is_prime_customer": False,
        "prime_start_date": None,
        "prime_end_date": None,
    } | overrides


def prime_customer(
    customer_id: str | None, start_date: date | None, end_date: date | None, **overrides
) -> dict:
    return (
        customer(
            customer_id,
            is_prime_customer=True,
            prime_start_date=start_date,
            prime_end_date=end_date,
        )
        | overrides
    )


def order(order_id="ORD-00001", **overrides) -> dict:
    return {
        "order_id": order_id,
        "product_id": "PRD-001",
        "customer_id": "Cust-0001",
        "order_date": date(2025, 3, 10),
        "customer_location": "Northport",
        "customer_region": "North",
        "product_name": "Kettle",
        "product_category": "Electronics",
        "delivery_date": date(2025, 3, 13),
        "order_status": "Delivered",
        "order_qty": 2,
        "unit_price": 100.0,
        "unit_price_tax": 18.0,
        "total_amount": 200.0,
        "discount_pct": 0.05,
        "total_discount": 10.0,
        "final_amount": 190.0,
        "currency": "INR",
        "payment_method": "UPI",
        "payment_status": "Paid",
    } | overrides


def review(feedback_id="FB-00001", **overrides) -> dict:
    return {
        "feedback_id": feedback_id,
        "order_id": "ORD-00001",
        "review_date": date(2025, 3, 20),
        "product_review": "Boils fast.",
        "review_score": 5,
    } | overrides


def source_order(order_id="ORD-00001", **overrides) -> dict:
    return {
        "order_id": order_id,
        "product_id": "PRD-001",
        "customer_id": "Cust-0001",
        "order_date": date(2025, 3, 10),
        "order_status": "Delivered",
        "final_amount": 190,
        "created_at": datetime(2025, 3, 10, 9),
    } | overrides


def lineage_entry(inputs, outputs, day=1, **overrides) -> dict:
    return {
        "run_id": "local",
        "agent": "mart_build",
        "logged_at": datetime(2026, 4, day),
        "inputs": inputs,
        "outputs": outputs,
        "status": "success",
    } | overrides


def step_log_entry(status: str | None, minute=0, **overrides) -> dict:
    return {
        "run_id": "local",
        "logged_at": datetime(2026, 4, 1, 6, minute),
        "log_level": "INFO",
        "agent": "quality",
        "step_name": "check",
        "message": "logged",
        "status": status,
    } | overrides
