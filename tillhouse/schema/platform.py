"""Schemas for supporting tables: nightly deliveries, source databases, a lookup table and run logs."""

from dataclasses import dataclass

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableLayout:
    """The name and schema of a table that is read as is, without validation rules."""

    name: str
    ddl: str

    @property
    def struct(self) -> StructType:
        """The Spark schema for reading."""
        return StructType.fromDDL(self.ddl)


LANDING_LINES = TableLayout(
    "landing_lines",
    "delivery_id bigint, line_no bigint, source_file string, delivered_at timestamp_ntz, "
    "header_line string, record_text string",
)

SOURCE_ORDERS = TableLayout(
    "source_orders",
    "order_id string, product_id string, customer_id string, order_date date, order_status string, "
    "final_amount decimal(12,2), created_at timestamp_ntz",
)

PRODUCT_CATALOG = TableLayout(
    "product_catalog",
    "product_id string, product_name string, product_category string, cost_price decimal(10,2), "
    "retail_price decimal(10,2), stock_qty int, is_active tinyint, created_at timestamp_ntz",
)

PRODUCT_REVIEWS = TableLayout(
    "product_reviews",
    "review_id string, product_id string, review_score tinyint, review_text string, "
    "reviewed_at timestamp_ntz",
)

REVIEW_PHRASES = TableLayout("review_phrases", "phrase string, score bigint")

ERASURE_REQUESTS = TableLayout(
    "erasure_requests",
    "request_id bigint, customer_id string, requested_at timestamp_ntz",
)

LINEAGE_LOG = TableLayout(
    "lineage_log",
    "run_id string, agent string, logged_at timestamp_ntz, inputs array<string>, outputs array<string>, "
    "rows_in bigint, rows_out bigint, status string, notes string",
)

STEP_LOG = TableLayout(
    "step_log",
    "run_id string, logged_at timestamp_ntz, log_level string, agent string, step_name string, "
    "message string, status string, elapsed_s double, metrics string",
)

# Status values used in the lineage and step logs.
STARTED = "start"
SUCCESS = "success"
PARTIAL = "partial"
FAILED = "failed"
