"""Tests against hand-calculated results, using synthetic rows with boundary values, nulls and duplicate keys."""

from datetime import date

import pytest

from tests.builders import (
    NAN,
    customer,
    build_landing_lines,
    prime_customer,
    order,
    product,
    review,
    source_order,
    write_tables,
)
from tests.comparison import assert_same_rows
from tillhouse.plans.jobs import JOBS
from tillhouse.schema.feeds import PRODUCTS

DESK_ORDER_FIELDS = {
    "product_id": "PRD-002",
    "product_category": "Furniture",
    "customer_id": "Cust-0002",
    "customer_region": "East",
}
SMALL = "UPI,Cash on Delivery"
LARGE = "Credit Card,Debit Card,Net Banking,EMI"
HEADER = "retail_price_per_unit,product_id,product_category,Product_Name"

# PRD-002 is duplicated in the product master, so its order appears twice in silver.
# The first order falls on the last day of a membership term.
SAMPLE_TABLES = {
    "products_data": [
        product(),
        *[product("PRD-002", product_category="Furniture")] * 2,
    ],
    "customers_data": [
        prime_customer("Cust-0001", date(2024, 3, 10), date(2025, 3, 10)),
        customer("Cust-0002"),
    ],
    "orders_data": [
        order("ORD-00001", discount_pct=0.08, total_discount=16.0, final_amount=184.0),
        order(
            "ORD-00002",
            order_date=date(2025, 4, 1),
            discount_pct=0.07,
            final_amount=NAN,
            payment_method=None,
        ),
        order("ORD-00003", final_amount=5000.0, **DESK_ORDER_FIELDS),
        order(
            "ORD-00004",
            customer_id="cust-0002 ",
            order_status="Cancelled",
            final_amount=5000.01,
        ),
    ],
    "feedback_data": [
        review("FB-00001"),
        review("FB-00001", review_score=2, review_date=date(2025, 3, 12)),
        review("FB-00003", order_id="ORD-00003", review_score=None),
        review("FB-4", order_id=None),
    ],
    "source_orders": [
        source_order(final_amount=184),
        source_order("ORD-00002"),
        source_order("ORD-00009"),
    ],
    "product_catalog": [
        {
            "product_id": "PRD-001",
            "product_name": "Kettle",
            "stock_qty": 1,
            "is_active": 1,
        },
        {
            "product_id": "PRD-002",
            "product_name": "Desk",
            "stock_qty": None,
            "is_active": 1,
        },
    ],
    "product_reviews": [
        {"review_id": str(score), "product_id": "PRD-001", "review_score": score}
        for score in (0, 5)
    ],
    "landing_lines": build_landing_lines(
        PRODUCTS,
        1,
        1,
        ["100,a,Furniture", "200,a,Furniture", "x,NA,Toys", "300"],
        HEADER,
    ),
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **SAMPLE_TABLES)


def test_stock_cover_lookback_includes_ninetieth_day(spark, shop):
    stock_cover = JOBS["sql_stock_cover"](
        spark, shop, last_day=date(2025, 6, 7), low_days=23
    ).collect()
    assert_same_rows(
        stock_cover,
        [
            ("PRD-001", "Kettle", 1, 4, 22.5, True),
            ("PRD-002", "Desk", None, 2, None, False),
        ],
    )


def test_cost_does_not_overflow_for_large_quantity(spark, data_folder):
    data_dir = data_folder(
        products_data=[product()], orders_data=[order(order_qty=2 * 10**15)]
    )
    assert JOBS["category_profit_by_quarter"](spark, data_dir).first().cost == 1.2e17
