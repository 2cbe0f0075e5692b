"""Report tests with manually calculated expected results. All accounts and contact details are synthetic."""

from datetime import date, timedelta

from tests.builders import customer, lineage_entry, prime_customer, order, review
from tillhouse.plans.analytics.customers import (
    build_account_edges,
    customer_identity_clusters,
    customer_value_ranking,
)
from tillhouse.plans.analytics.members import active_members_by_day, prime_spend_uplift
from tillhouse.plans.analytics.products import (
    delivery_time_and_satisfaction,
    product_risk_flags,
)
from tillhouse.plans.analytics.revenue import category_revenue_growth, revenue_cube
from tillhouse.plans.audit.lineage import stale_datasets
from tillhouse.schema.feeds import CUSTOMERS
from tillhouse.sources.tables import read_table


def _account(customer_id: str, email: str | None, phone: str | None) -> dict:
    return customer(customer_id, customer_email=email, customer_contact_no=phone)


def test_accounts_are_clustered_transitively_by_email_and_phone(spark, data_folder):
    accounts = [
        _account("a", " Ada@post.example", None),
        _account("b", "ada@post.example", "+999 70000 10000"),
        _account("c", None, "0-7000010000"),
        _account("d", "@post.example", "12345"),
        _account("e", "@post.example", "12345"),
    ]
    clusters_df = customer_identity_clusters(
        spark, data_folder(customers_data=accounts)
    )
    assert sorted(clusters_df.collect()) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]


def test_shared_phone_yields_one_edge_per_account_and_does_not_leak_into_plan(
    spark, data_folder, no_broadcast, capsys
):
    accounts = [_account(f"Cust-{i:04}", None, "7000010000") for i in range(500)]
    edges_df = build_account_edges(
        read_table(spark, data_folder(customers_data=accounts), CUSTOMERS)
    )
    assert edges_df.count() == 500
    edges_df.explain()
    assert "7000010000" not in capsys.readouterr().out


def test_revenue_ties_get_same_rank_cumulative_share_and_decile(spark, data_folder):
    spend = {"a": 40.0, "b": 25.0, "c": 25.0, "d": 10.0}
    data_dir = data_folder(
        orders_data=[
            order(customer_id=customer_id, final_amount=amount)
            for customer_id, amount in spend.items()
        ]
    )
    ranking_df = customer_value_ranking(spark, data_dir).select(
        "revenue_rank", "cumulative_share_pct", "value_decile"
    )
    assert sorted(ranking_df.collect()) == [
        (1, 40, 1),
        (2, 90, 3),
        (2, 90, 3),
        (3, 100, 8),
    ]


def test_contiguous_renewal_is_not_counted_as_lapse_or_signup(spark, data_folder):
    memberships = [
        prime_customer("a", date(2023, 1, 1), date(2024, 1, 1)),
        prime_customer("a", date(2024, 1, 2), date(2024, 1, 2)),
    ]
    data_dir = data_folder(
        customers_data=[
            *memberships,
            prime_customer("b", date(2024, 1, 2), date(2025, 1, 2)),
        ]
    )
    daily_df = active_members_by_day(spark, data_dir, last_day=date(2024, 1, 3))
    assert [tuple(row)[1:] for row in sorted(daily_df.collect())] == [
        (1, 0, 0),
        (2, 1, 0),
        (1, 0, 1),
    ]


def test_uplift_periods_are_ninety_days_each(spark, data_folder):
    start_date = date(2025, 6, 1)
    orders = [
        order(order_date=start_date + timedelta(days=days))
        for days in (-91, -90, -1, 0, 89, 90)
    ]
    data_dir = data_folder(
        customers_data=[prime_customer("Cust-0001", start_date, None)] * 2,
        orders_data=orders,
    )
    assert prime_spend_uplift(spark, data_dir).collect() == [
        ("2025-06", 1, 2, 2, 380, 380, 20, 20)
    ]


def test_delivery_percentiles_are_discrete_and_not_weighted_by_review_count(
    spark, data_folder
):
    order_date = order()["order_date"]
    orders = [
        order(f"{days} days", delivery_date=order_date + timedelta(days=days))
        for days in range(1, 11)
    ]
    reviews = [
        review(order_id="6 days", review_score=score) for score in (1, 2, 9)
    ] * 10
    cities_df = delivery_time_and_satisfaction(
        spark, data_folder(orders_data=orders, feedback_data=reviews)
    )
    assert cities_df.collect() == [("Northport", 10, 5, 9, 5, None, 1.5)]


def test_risk_flag_requires_rate_strictly_above_150_percent_of_overall_rate(
    spark, data_folder
):
    def build_product_orders(
        product_id: str, cancelled: int, returned: int
    ) -> list[dict]:
        statuses = (
            ["Cancelled"] * cancelled
            + ["Returned"] * returned
            + ["Delivered"] * (30 - cancelled - returned)
        )
        return [
            order(product_id=product_id, order_status=status) for status in statuses
        ]

    data_dir = data_folder(
        orders_data=build_product_orders("a", 9, 10) + build_product_orders("b", 3, 3)
    )
    flags_df = product_risk_flags(spark, data_dir).select(
        "product_id", "cancel_flag", "return_flag"
    )
    assert sorted(flags_df.collect()) == [("a", False, True), ("b", False, False)]


def test_cube_subtotals_count_distinct_customers(spark, data_folder):
    orders = [
        order(),
        order(customer_region="East"),
        order(customer_id="other"),
        order(customer_id=None),
    ]
    cube_df = revenue_cube(spark, data_folder(orders_data=orders)).where(
        "rolled_up IN (7, 15)"
    )
    counts_by_region = {
        row.customer_region: (row.order_rows, row.unique_customers)
        for row in cube_df.collect()
    }
    assert counts_by_region == {"North": (3, 2), "East": (1, 1), None: (4, 2)}


def test_growth_series_zero_fills_months_without_sales(spark, data_folder):
    orders = [
        order(order_date=day, final_amount=100.0)
        for day in (date(2024, 11, 30), date(2025, 1, 31))
    ]
    series = sorted(
        category_revenue_growth(spark, data_folder(orders_data=orders))
        .drop("product_category")
        .collect()
    )
    assert series == [
        ("2024-11", 100, None, None, 100, 100),
        ("2024-12", 0, -100, None, 100, 100),
        ("2025-01", 100, None, None, 200, 100),
    ]


def test_dataset_is_stale_only_after_successful_rewrite_of_direct_input(
    spark, data_folder
):
    entries = [
        lineage_entry(["a"], ["b"], day=1),
        lineage_entry(["b"], ["c"], day=2),
        lineage_entry([], ["a"], day=3),
        lineage_entry(["a"], ["b"], day=4, status="failed"),
    ]
    staleness_df = stale_datasets(spark, data_folder(lineage_log=entries)).select(
        "dataset", "is_stale"
    )
    assert dict(staleness_df.collect()) == {"a": False, "b": True, "c": False}
