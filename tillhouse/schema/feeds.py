"""Schemas and validation rules for the products, customers, orders and feedback feeds."""

from datetime import date

from tillhouse.functions import retail
from tillhouse.schema.rules import AllowedValues, DateOrder, ForeignKey, Range
from tillhouse.schema.table import ColumnSpec, TableSchema

# Reporting period. Jobs that need an as-of date default to its last day, so reruns are deterministic.
PERIOD_START = date(2024, 1, 1)
PERIOD_END = date(2026, 5, 31)
LAST_ORDER_DATE = date(2026, 5, 30)

# Allowed values for categorical columns.
ORDER_STATUSES = (retail.DELIVERED, retail.CANCELLED, retail.RETURNED)
PAYMENT_METHODS = retail.SMALL_ORDER_METHODS + retail.LARGE_ORDER_METHODS
PAYMENT_STATUSES = (retail.PAID, retail.REFUNDED)
REGIONS = ("North", "South", "East", "West", "Central")
GENDERS = ("Male", "Female", "Other")
CATEGORIES = ("Electronics", "Apparel", "Grocery", "Furniture", "Sports")
CURRENCIES = ("INR",)

# Value rules, in report order. Each applies to every feed that declares its columns.
VALUE_RULES = (
    AllowedValues("order_status", ORDER_STATUSES),
    AllowedValues("payment_method", PAYMENT_METHODS),
    AllowedValues("payment_status", PAYMENT_STATUSES),
    AllowedValues("customer_region", REGIONS),
    AllowedValues("customer_gender", GENDERS),
    AllowedValues("product_category", CATEGORIES),
    AllowedValues("currency", CURRENCIES),
    Range("customer_age", 18, 65),
    Range("review_score", retail.MIN_SCORE, retail.MAX_SCORE),
    Range("order_qty", 1),
    Range("unit_price", 0, open_low=True),
    Range("final_amount", 0),
    Range("discount_pct", 0, 1),
    Range("cost_price_per_unit", 0, open_low=True),
    Range("retail_price_per_unit", 0, open_low=True),
    DateOrder("delivery_date", earlier="order_date", label="delivery>=order"),
    DateOrder(
        "prime_end_date",
        earlier="prime_start_date",
        label="prime_end>prime_start",
        strict=True,
    ),
)

PRODUCTS = TableSchema(
    name="products_data",
    description="What the shop sells, at today's prices",
    source_file="products_data.csv",
    key="product_id",
    columns=(
        ColumnSpec("product_id", "string", "Like PRD-001"),
        ColumnSpec("product_name", "string", "Name on the shelf; not unique"),
        ColumnSpec("product_category", "string", "Department that sells it"),
        ColumnSpec("cost_price_per_unit", "double", "What the shop pays, in INR"),
        ColumnSpec(
            "retail_price_per_unit", "double", "What the shop charges today, in INR"
        ),
    ),
    rules=VALUE_RULES,
)

CUSTOMERS = TableSchema(
    name="customers_data",
    description="Customer accounts and their membership terms",
    source_file="customer_data.csv",
    key="customer_id",
    columns=(
        ColumnSpec("customer_id", "string", "Like Cust-0001"),
        ColumnSpec(
            "customer_name", "string", "Reduced to initials in the lake", pii="name"
        ),
        ColumnSpec(
            "customer_email", "string", "Pseudonymised in the lake", pii="email"
        ),
        ColumnSpec(
            "customer_contact_no",
            "string",
            "Reduced to its prefix in the lake",
            pii="phone",
        ),
        ColumnSpec("customer_location", "string", "Home city", required=False),
        ColumnSpec(
            "customer_region", "string", "Sales region of that city", required=False
        ),
        ColumnSpec("customer_age", "bigint", "In years", required=False),
        ColumnSpec(
            "customer_gender", "string", "As the customer gave it", required=False
        ),
        ColumnSpec(
            "is_prime_customer", "boolean", "Set for anyone who took out a membership"
        ),
        ColumnSpec("prime_start_date", "date", "First day of the term", required=False),
        ColumnSpec("prime_end_date", "date", "Last day of the term", required=False),
    ),
    rules=VALUE_RULES,
)

ORDERS = TableSchema(
    name="orders_data",
    description="Orders as billed, one product each",
    source_file="orders_data.csv",
    key="order_id",
    columns=(
        ColumnSpec("order_id", "string", "Like ORD-00001"),
        ColumnSpec("product_id", "string", "What was bought"),
        ColumnSpec("customer_id", "string", "Who bought it"),
        ColumnSpec("order_date", "date", "Day of purchase"),
        ColumnSpec(
            "customer_location",
            "string",
            "The customer's city on that day",
            required=False,
        ),
        ColumnSpec(
            "customer_region",
            "string",
            "The customer's region on that day",
            required=False,
        ),
        ColumnSpec("product_name", "string", "The product's name on that day"),
        ColumnSpec("product_category", "string", "The product's category on that day"),
        ColumnSpec(
            "delivery_date", "date", "Promised or actual day of arrival", required=False
        ),
        ColumnSpec("order_status", "string", "How the order ended"),
        ColumnSpec("order_qty", "bigint", "Units bought"),
        ColumnSpec("unit_price", "double", "Charged per unit, without tax"),
        ColumnSpec("unit_price_tax", "double", "Tax on one unit"),
        ColumnSpec("total_amount", "double", "Price of all units, before the discount"),
        ColumnSpec(
            "discount_pct", "double", "The discount as a fraction, such as 0.05"
        ),
        ColumnSpec("total_discount", "double", "The discount as an amount"),
        ColumnSpec("final_amount", "double", "Due after the discount, without tax"),
        ColumnSpec("currency", "string", "Currency of all amounts"),
        ColumnSpec("payment_method", "string", "How the customer paid"),
        ColumnSpec("payment_status", "string", "Whether the shop kept the money"),
    ),
    rules=(
        *VALUE_RULES,
        ForeignKey("product_id", parent=PRODUCTS.name, label="orders→products"),
        ForeignKey("customer_id", parent=CUSTOMERS.name, label="orders→customers"),
    ),
)

FEEDBACK = TableSchema(
    name="feedback_data",
    description="Customers' reviews of their orders",
    source_file="feedback_data.csv",
    key="feedback_id",
    columns=(
        ColumnSpec("feedback_id", "string", "Like FB-00001"),
        ColumnSpec("order_id", "string", "The order under review"),
        ColumnSpec("review_date", "date", "Day of writing"),
        ColumnSpec(
            "product_review", "string", "A stock phrase or free text", required=False
        ),
        ColumnSpec("review_score", "bigint", "The customer's own rating"),
    ),
    rules=(
        *VALUE_RULES,
        ForeignKey("order_id", parent=ORDERS.name, label="feedback→orders"),
    ),
)

# In dependency order: parent tables precede the feeds that reference them.
FEEDS = (PRODUCTS, CUSTOMERS, ORDERS, FEEDBACK)
