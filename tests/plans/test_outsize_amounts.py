"""Check that reports include amounts that are too large for exact arithmetic."""

from datetime import date

import pytest

from tests.builders import customer, order, product
from tests.comparison import assert_same_rows
from tillhouse.plans.analytics.customers import (
    customer_cohort_retention,
    customer_value_ranking,
)
from tillhouse.plans.analytics.products import top_products_by_region
from tillhouse.plans.analytics.revenue import (
    category_profit_by_quarter,
    category_revenue_growth,
    revenue_cube,
)
from tillhouse.plans.quality.diagnostics import revenue_layer_reconciliation

EXACT, OUTSIZE, BOTH = 5e19, 2e20, 2.5e20


@pytest.fixture
def shop(data_folder):
    orders = [
        order("ORD-1", final_amount=EXACT, order_date=date(2025, 2, 10)),
        order("ORD-2", final_amount=OUTSIZE, customer_id="Cust-0002"),
    ]
    products = [product(cost_price_per_unit=5e19)]
    return data_folder(
        orders_data=orders, products_data=products, customers_data=[customer()]
    )


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (
            category_profit_by_quarter,
            "costed_rows revenue cost gross_profit profit_pct",
            [(2, BOTH, 2e20, 5e19, 20.0)],
        ),
        (
            category_revenue_growth,
            "month_growth_pct year_to_date_revenue",
            [(None, EXACT), (300.0, BOTH)],
        ),
        (
            customer_cohort_retention,
            "cohort_month revenue",
            [("2025-02", EXACT), ("2025-03", OUTSIZE)],
        ),
        (
            customer_value_ranking,
            "revenue_rank revenue cumulative_share_pct",
            [(1, OUTSIZE, 80.0), (2, EXACT, 100.0)],
        ),
        (
            top_products_by_region,
            "revenue revenue_share_pct",
            [(EXACT, 100.0), (OUTSIZE, 100.0)],
        ),
    ],
)
def test_report_includes_oversized_amount(spark, shop, job, columns, expected):
    assert_same_rows(job(spark, shop).select(columns.split()).collect(), expected)


def test_grand_total_includes_oversized_amount(spark, shop):
    assert_same_rows(
        revenue_cube(spark, shop).where("rolled_up = 15").select("revenue").collect(),
        [(BOTH,)],
    )


def test_reconciliation_includes_oversized_orphan_in_quarantine_and_join_fanout(
    spark, shop, data_folder
):
    layer_totals = revenue_layer_reconciliation(
        spark, data_folder(products_data=[product()])
    ).collect()
    assert_same_rows(
        layer_totals, [("Electronics", BOTH, OUTSIZE, EXACT, 2 * BOTH, BOTH)]
    )
