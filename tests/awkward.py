"""A small retail dataset of edge cases. All personal data and malformed records are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from tests.builders import (
    NAN,
    customer,
    build_landing_lines,
    lineage_entry,
    prime_customer,
    order,
    product,
    review,
    source_order,
    step_log_entry,
)
from tillhouse.schema.feeds import CUSTOMERS, FEEDBACK, ORDERS, PRODUCTS


def _with_null_variants(row: dict) -> list[dict]:
    return [row | {name: None} for name in row] + [dict.fromkeys(row)] * 2


_PRODUCTS = [
    product(),
    product(),
    product("PRD-002", retail_price_per_unit=500.0),
    product("PRD-002", retail_price_per_unit=500.01, cost_price_per_unit=NAN),
    product("PRD-003", retail_price_per_unit=0.0, product_name='Desk, 14"'),
    product("PRD-004", retail_price_per_unit=NAN, product_category="grocery"),
    product("prd-005 ", cost_price_per_unit=-1.0, retail_price_per_unit=10000.01),
    product("", product_name=""),
    *_with_null_variants(product("PRD-009")),
]

_CUSTOMERS = [
    prime_customer("Cust-0001", date(2025, 3, 10), date(2026, 3, 10)),
    prime_customer(
        "Cust-0001",
        date(2024, 3, 9),
        date(2025, 3, 9),
        customer_age=26,
        customer_email="ADA@post.example ",
    ),
    prime_customer(
        "Cust-0002",
        date(2024, 2, 29),
        date(2025, 2, 28),
        customer_contact_no="7000020000",
        customer_age=17,
    ),
    prime_customer(
        "Cust-0003",
        date(2025, 5, 1),
        date(2025, 4, 1),
        customer_email="a@b@c",
        customer_contact_no=" ",
    ),
    prime_customer(
        "Cust-0004",
        date(2023, 1, 1),
        date(2023, 12, 31),
        customer_email="@x",
        customer_contact_no="123",
    ),
    prime_customer(
        "Cust-0005",
        date(2026, 5, 31),
        date(2026, 5, 31),
        customer_email="x@",
        customer_contact_no="123",
    ),
    customer(
        "Cust-0006",
        customer_name="\t😀da  李 ",
        customer_email="",
        customer_contact_no="0 70000\t20000",
    ),
    customer(
        "Cust-0007",
        customer_name=" ",
        prime_start_date=date(2025, 1, 1),
        customer_age=66,
    ),
    customer("Cust-7\n", customer_gender="female", customer_region="North "),
    *_with_null_variants(
        prime_customer("Cust-0009", date(2025, 1, 1), date(2026, 1, 1))
    ),
]

_ORDERS = [
    order(),
    order(),
    order(product_id="PRD-002", order_status="Returned"),
    order(
        "ORD-00002",
        customer_id="Cust-0002",
        order_date=date(2025, 2, 28),
        final_amount=500.0,
    ),
    order(
        "ORD-00003",
        customer_id="Cust-0002",
        order_date=date(2024, 2, 28),
        final_amount=-500.0,
    ),
    order(
        "ORD-00004",
        customer_id="cust-0002 ",
        product_id="PRD-005",
        final_amount=5000.0,
        discount_pct=0.07,
    ),
    order(
        "ORD-00005",
        customer_id="Cust-0404",
        product_id="PRD-404",
        final_amount=5000.01,
        payment_method="EMI",
    ),
    order(
        "ORD-00006",
        customer_id="Cust-0404",
        final_amount=NAN,
        discount_pct=NAN,
        unit_price=NAN,
    ),
    order(
        "ORD-00007",
        customer_id="Cust-0009",
        product_id="PRD-009",
        order_status="Cancelled",
        order_qty=0,
    ),
    order(
        "ORD-00008",
        product_category="Sports",
        final_amount=0.0,
        order_date=date(2026, 3, 2),
        customer_id="",
    ),
    order(
        "ORD-00010",
        product_category="Sports",
        final_amount=-0.0,
        customer_region="East",
        product_id="",
    ),
    order(
        "ORD-00011",
        product_id="PRD-003",
        order_status="delivered",
        currency="USD",
        discount_pct=7.0,
    ),
    order(
        "",
        product_id="PRD-004",
        delivery_date=date(2025, 3, 16),
        product_name="Renamed",
        final_amount=0.01,
    ),
    order("", product_id="PRD-004", product_name="Renamed", final_amount=0.04),
    *_with_null_variants(order("ORD-00009", customer_id="Cust-0009")),
]

_FEEDBACK = [
    review(),
    review(),
    review(
        "FB-00002",
        product_review='Said "no",\r\nthen \\ 👍 ',
        review_score=1,
        order_id="ORD-00002",
    ),
    review("FB-00003", product_review="", review_score=6, order_id="ORD-00404"),
    review(
        "FB-00004", product_review="boils fast.", review_score=0, order_id="ord-00002"
    ),
    review(
        "FB-00005",
        product_review='"' * 20_000,
        review_score=3,
        order_id="",
        review_date=date(2025, 3, 1),
    ),
    *_with_null_variants(review("FB-00009", order_id="ORD-00009")),
]

_LANDING_LINES = [
    *build_landing_lines(PRODUCTS, 1, 1, _PRODUCTS),
    *build_landing_lines(CUSTOMERS, 2, 1, _CUSTOMERS),
    *build_landing_lines(ORDERS, 3, 1, _ORDERS[2:8] + _ORDERS[-3:]),
    *build_landing_lines(FEEDBACK, 4, 1, _FEEDBACK),
    *build_landing_lines(
        ORDERS, 5, 9, [order("ORD-00003", order_status="Returned"), order("ORD-00100")]
    ),
    *build_landing_lines(
        ORDERS,
        6,
        3,
        [order("ORD-00003"), order("ORD-00002", order_date=date(2026, 6, 1))],
    ),
    *build_landing_lines(
        CUSTOMERS,
        7,
        4,
        [customer("Cust-0404"), customer("Cust-0002"), customer("Cust-0007")],
    ),
    *build_landing_lines(
        CUSTOMERS,
        8,
        2,
        [customer("Cust-0404"), customer("Cust-0002", customer_region="East")],
    ),
    *build_landing_lines(
        PRODUCTS,
        9,
        5,
        ['x," 1e2 ",PRD-404,other,9,surplus', "x,1.,NA", 'x,"1,5"', "x,INR 5, NA", ""],
        header='"note, product_id",retail_price_per_unit,"product_id",product_id,Cost_Price_Per_Unit',
    ),
    *build_landing_lines(
        FEEDBACK,
        10,
        5,
        [
            "4.0,2026-02-30",
            "4.5,2026-05-31T23:59:59",
            ' 04 ," 2026-05-31 x"',
            "1e30,31/05/2026",
            '"",2026-5-1',
        ],
        header="review_score,review_date, feedback_id",
    ),
    build_landing_lines(ORDERS, 11, 5, ["a,b"], header="coupon,percent")[0]
    | {"source_file": "Orders_Data.csv"},
]

_LINEAGE = [
    lineage_entry(
        ["in/customer_data.csv"], ["landing/customer_data.csv"], agent="ingest"
    ),
    lineage_entry(["landing/customer_data.csv", None], ["bronze"], agent="governance"),
    lineage_entry(
        ["landing/customer_data.csv", "b/customer_data.csv"],
        ["leak", "leak"],
        status="failed",
    ),
    lineage_entry(["leak", "bronze", "bronze"], ["m1", None], day=2),
    lineage_entry(["leak", "bronze", "bronze"], ["m1", None], day=2),
    lineage_entry(["m3"], ["m1"], day=2, status="partial", run_id="other"),
    lineage_entry(["m1", "m2"], ["m2"], day=3),
    lineage_entry(["m2"], ["m3"], day=4),
    lineage_entry(["m4"], ["m4"]),
    lineage_entry(None, ["bronze"], day=5),
    lineage_entry(["m3"], [], status="Success"),
    lineage_entry([], None),
]

_METRICS = [
    '{"rows": 5, "score": 99.5, "name": "7", "ok": true, "none": null, "deep": {"rows": 1}, "list": [1]}',
    ' {"rows": -1e2, "a.b": 2, "": 3} ',
    '{"rows": 5, "rows": 6}',
    '{"rows": 5, "sco',
    '{"rows": 5} trailing',
    '{"rows": 5}]',
    '{"rows": 5}}',
    '{"rows": 5},{"rows": 6}',
    "{'rows': 5}",
    "[1]",
    "7",
    "",
]

_STEPS = [
    step_log_entry("start"),
    step_log_entry("failed", 1, elapsed_s=1.5),
    step_log_entry("failed", 1, elapsed_s=1.5),
    step_log_entry("failed", 1, elapsed_s=NAN),
    step_log_entry("failed", 1),
    step_log_entry("failed", 2, step_name="Load"),
    step_log_entry("success", 3, elapsed_s=2.25),
    step_log_entry("start", 4, run_id="hung", elapsed_s=9.0),
    *(step_log_entry(None, 5, metrics=metrics_json) for metrics_json in _METRICS * 2),
]


def _catalog_product(
    product_id: str, stock_qty: int | None, is_active: int | None = 1
) -> dict:
    return {
        "product_id": product_id,
        "product_name": "Kettle",
        "product_category": "Electronics",
        "cost_price": 60,
        "retail_price": Decimal("99.99"),
        "stock_qty": stock_qty,
        "is_active": is_active,
    }


EDGE_CASE_TABLES = {
    "products_data": _PRODUCTS,
    "customers_data": _CUSTOMERS,
    "orders_data": _ORDERS,
    "feedback_data": _FEEDBACK,
    "landing_lines": _LANDING_LINES,
    "lineage_log": _LINEAGE,
    "step_log": _STEPS,
    "source_orders": [
        source_order(),
        source_order(
            "ORD-00006", customer_id="Cust-0404", final_amount=None, created_at=None
        ),
        source_order("ORD-00007", product_id=None, created_at=datetime(2026, 3, 1)),
        source_order(
            "ORD-00200",
            order_status="Returned",
            created_at=datetime(2026, 5, 1, 5, 59, 59, 999_999),
        ),
    ],
    "product_catalog": [
        _catalog_product("PRD-001", -3),
        _catalog_product("PRD-002", None),
        _catalog_product("PRD-003", 2**31 - 1),
        _catalog_product("PRD-004", 5, is_active=None),
    ],
    "product_reviews": [
        {
            "review_id": "R1",
            "product_id": "PRD-001",
            "review_score": 2,
            "review_text": "é👍" * 30_000,
        },
        {
            "review_id": "R2",
            "product_id": "PRD-777",
            "review_score": 5,
            "review_text": "",
        },
        {"review_id": "R3", "product_id": "PRD-888", "review_score": 10},
        {"review_id": "R4", "product_id": None, "review_score": 4},
    ],
    "review_phrases": [{"phrase": "Boils fast.", "score": 5}],
}
