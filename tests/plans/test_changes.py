from datetime import date, datetime

import pytest

from tests.awkward import EDGE_CASE_TABLES
from tests.builders import customer, build_landing_lines, create_df, order, product
from tests.comparison import assert_same_rows
from tillhouse.plans.changes.customers import (
    customer_history,
    orders_with_customer_as_of,
)
from tillhouse.plans.changes.orders import (
    current_orders_table,
    monthly_revenue_incremental_refresh,
    filter_orders_by_months,
    orders_upsert,
    refresh_monthly_revenue,
    store_monthly_revenue,
)
from tillhouse.plans.changes.replay import OrphanQuarantine, quarantine_replay
from tillhouse.schema.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.sources.increments import SnapshotTable
from tillhouse.sources.lake import GOLD, REJECTED
from tillhouse.sources.tables import read_table


def test_orders_upsert_is_idempotent(spark, lake, data_folder):
    data_dir = data_folder(**EDGE_CASE_TABLES)
    first_df, second_df = (orders_upsert(spark, data_dir, lake.root) for _ in range(2))
    assert_same_rows(
        second_df.drop("change_kind").collect(), first_df.drop("change_kind").collect()
    )
    assert [
        df.where("change_kind = 'inserted'").count() for df in (first_df, second_df)
    ] == [1, 0]
    assert lake.read(REJECTED, "orders_without_key").count() == 2


def test_refresh_rewrites_only_affected_month_partitions(spark, lake, data_folder):
    initial_orders = [
        order("stays", order_date=date(2025, 1, 5)),
        order("moves", order_date=date(2025, 2, 5)),
    ]
    orders_df = read_table(spark, data_folder(orders_data=initial_orders), ORDERS)
    files_before = set(store_monthly_revenue(lake, orders_df).inputFiles())
    ddl = "order_id string, order_date date, order_status string, final_amount double"
    changes_df = create_df(spark, ddl, [("moves", date(2025, 3, 5), "Delivered", 7.5)])
    for _ in range(2):
        refreshed_df = refresh_monthly_revenue(lake, orders_df, changes_df)
    assert dict(refreshed_df.select("month", "revenue").collect()) == {
        "2025-01": 190,
        "2025-02": 0,
        "2025-03": 7.5,
    }
    (unchanged_file,) = files_before & set(refreshed_df.inputFiles())
    assert "month=2025-01" in unchanged_file


def test_customer_history_backfills_late_files_and_ignores_duplicates(
    spark, lake, data_folder
):
    east = customer(customer_region="East")
    west = customer(customer_region="West")
    data_dir = data_folder(
        customers_data=[customer()],
        landing_lines=build_landing_lines(CUSTOMERS, 1, 5, [east]),
    )
    customer_history(spark, data_dir, lake.root)
    data_folder(
        landing_lines=build_landing_lines(CUSTOMERS, 2, 6, [east])
        + build_landing_lines(CUSTOMERS, 3, 2, [west])
    )
    history_df = customer_history(spark, data_dir, lake.root).select(
        "version_no", "customer_region", "valid_to"
    )
    expected = [
        (1, "North", datetime(2026, 6, 2)),
        (2, "West", datetime(2026, 6, 5)),
        (3, "East", None),
    ]
    assert sorted(history_df.collect()) == expected


def test_orphan_is_released_exactly_once_when_all_foreign_keys_resolve(
    spark, lake, data_folder, monkeypatch
):
    def replay() -> list:
        return (
            quarantine_replay(spark, data_dir, lake.root)
            .select("outcome", "released_at", "waiting_for")
            .collect()
        )

    def interrupt_write(*_):
        raise InterruptedError

    data_dir = data_folder(
        orders_data=[order()] * 2,
        landing_lines=build_landing_lines(CUSTOMERS, 1, 2, [customer()]),
    )
    assert replay() == [("held", None, "product_id")] * 2
    data_folder(landing_lines=build_landing_lines(PRODUCTS, 2, 4, [product()]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SnapshotTable, "write", interrupt_write)
        replay()
    assert replay() == replay() == [("released", datetime(2026, 6, 4), "")] * 2
    assert OrphanQuarantine(lake).held.read().isEmpty()


@pytest.fixture
def an_order_moves(data_folder):
    initial_orders = [
        order("stays", order_date=date(2025, 1, 5)),
        order("moves", order_date=date(2025, 2, 5)),
    ]
    return data_folder(
        orders_data=initial_orders,
        landing_lines=build_landing_lines(ORDERS, 1, 1, [order("moves")]),
    )


def test_upsert_preserves_unaffected_partitions_and_previous_snapshot(
    spark, lake, an_order_moves
):
    merged_df = orders_upsert(spark, an_order_moves, lake.root)
    previous_df = current_orders_table(lake).read(before=2)
    assert sorted(merged_df.select("order_id", "change_kind").collect()) == [
        ("moves", "updated"),
        ("stays", "kept"),
    ]
    assert sorted(previous_df.select("order_id", "month").collect()) == [
        ("moves", "2025-02"),
        ("stays", "2025-01"),
    ]
    (unchanged_file,) = set(merged_df.inputFiles()) & set(previous_df.inputFiles())
    assert "month=2025-01" in unchanged_file


def test_monthly_refresh_is_idempotent_and_preserves_unaffected_partitions(
    spark, lake, an_order_moves
):
    def run_refresh() -> set[str]:
        rows = monthly_revenue_incremental_refresh(
            spark, an_order_moves, lake.root
        ).collect()
        assert sorted(rows) == [
            ("2025-01", 190, 1, 190, 1),
            ("2025-02", 190, 1, 0, 0),
            ("2025-03", 0, 0, 190, 1),
        ]
        return set(lake.read(GOLD, "monthly_revenue").inputFiles())

    (unchanged_file,) = run_refresh() & run_refresh()
    assert "month=2025-01" in unchanged_file


def test_month_bounds_are_pushed_down_to_scan(spark, an_order_moves, capsys):
    orders_df = read_table(spark, an_order_moves, ORDERS)
    filter_orders_by_months(orders_df, [date(2025, 2, 1), date(2025, 7, 1)]).explain(
        "formatted"
    )
    assert "LessThanOrEqual(order_date,2025-02-28)" in capsys.readouterr().out


def test_as_of_join_uses_customer_version_at_order_arrival_time(spark, data_folder):
    lines = build_landing_lines(
        CUSTOMERS, 1, 5, [customer(customer_region="East"), customer("new")]
    )
    lines += build_landing_lines(
        ORDERS, 2, 4, [order(), order(customer_id="new"), order(customer_id=None)]
    )
    lines += build_landing_lines(ORDERS, 3, 5, [order(customer_region="West")])
    joined_df = orders_with_customer_as_of(
        spark, data_folder(customers_data=[customer()], landing_lines=lines)
    )
    sorted_df = joined_df.orderBy("delivery_id", "line_no")
    assert sorted_df.select(
        "customer_match", "version_no", "customer_region"
    ).collect() == [
        ("found", 1, "North"),
        ("not_yet_known", None, None),
        ("missing", None, None),
        ("found", 2, "East"),
    ]
