"""Tests for compaction, erasure and incremental refresh, including recovery from interrupted runs."""

from datetime import date

import pytest

from tests.builders import column, customer, build_landing_lines, order, product, review
from tests.comparison import assert_same_rows
from tests.reports import local_path
from tillhouse.plans.changes import incremental
from tillhouse.plans.changes.compaction import (
    MonthlyTable,
    bronze_compaction,
    order_records_table,
)
from tillhouse.plans.changes.erasure import customer_erasure
from tillhouse.plans.ingest.bronze import parse_bronze_rows
from tillhouse.schema.feeds import CUSTOMERS, ORDERS
from tillhouse.sources.deliveries import read_deliveries
from tillhouse.sources.lake import AUDIT, BRONZE, PROGRESS, REJECTED, SILVER, Lake

LANDING_LINES = [
    *build_landing_lines(
        ORDERS, 1, 1, [order(), order(), order(None, order_date=None)]
    ),
    *build_landing_lines(
        ORDERS, 2, 2, [order("ORD-00002"), order(order_date=date(2025, 4, 1))]
    ),
]
EXPECTED_COMPACTION = [
    ("2025-03", 3, 2, 2, 0, 1),
    ("2025-04", 1, 1, 1, 0, 1),
    ("unknown", 1, 1, 0, 2, 1),
]


def test_compaction_merges_only_months_with_too_many_files(spark, lake, data_folder):
    report = bronze_compaction(
        spark, data_folder(landing_lines=LANDING_LINES), lake.root
    )
    assert (
        sorted(report.drop("files_before", "bytes_before").collect())
        == EXPECTED_COMPACTION
    )
    assert column(report.orderBy("month"), "files_before") == [2, 1, 1]
    files = sorted(order_records_table(lake).read().inputFiles())
    assert ["/batch=" in file for file in files] == [False, True, True]


def test_compaction_preserves_rows_and_respects_target_file_size(
    spark, lake, shop_data
):
    report = bronze_compaction(
        spark, shop_data("sf0.001"), lake.root, target_bytes=20_000
    ).collect()
    assert all(1 <= row.files_after <= -(-row.bytes_before // 20_000) for row in report)
    assert max(row.files_after for row in report) > 1
    expected_df = parse_bronze_rows(
        read_deliveries(spark, shop_data("sf0.001")), ORDERS
    )
    assert_same_rows(
        order_records_table(lake).read().drop("month").collect(), expected_df.collect()
    )


def test_compaction_restores_partially_overwritten_month_on_retry(
    spark, lake, data_folder, monkeypatch
):
    data_dir = data_folder(landing_lines=LANDING_LINES)
    original_replace_months = MonthlyTable._replace_months

    def fail_after_partial_write(table, df):
        original_replace_months(table, df.where("delivery_id = 2"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MonthlyTable, "_replace_months", fail_after_partial_write)
        bronze_compaction(spark, data_dir, lake.root)
    assert (
        sorted(
            bronze_compaction(spark, data_dir, lake.root)
            .drop("files_before", "bytes_before")
            .collect()
        )
        == EXPECTED_COMPACTION
    )


def test_compaction_without_deliveries_returns_no_rows(spark, data_folder):
    assert bronze_compaction(spark, data_folder()).collect() == []


def test_erasure_recovers_from_interruption_and_is_idempotent(
    spark, lake, data_folder, monkeypatch
):
    data_dir = data_folder(
        customers_data=[customer(), customer("leaves")],
        orders_data=[order(), order("theirs", customer_id="leaves")],
        feedback_data=[
            review(),
            review("on theirs", order_id="theirs", review_score=9),
        ],
        erasure_requests=[
            {"request_id": 1, "customer_id": "leaves"},
            {"request_id": 2, "customer_id": "cust-0001"},
        ],
    )
    original_replace = Lake.replace

    def truncate_orders_and_fail(self, zone, name, df):
        if (zone, name) == (BRONZE, ORDERS.name) and self.has(zone, name):
            original_replace(self, zone, name, df.limit(0))
            raise InterruptedError
        return original_replace(self, zone, name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Lake, "replace", truncate_orders_and_fail)
        customer_erasure(spark, data_dir, lake.root)
    report = customer_erasure(spark, data_dir, lake.root).collect()
    empty_tables = {("quarantine", "customers_data"), ("quarantine", "feedback_data")}
    assert [row[3:] for row in report] == [
        (0, row[:2] not in empty_tables) for row in report
    ] and len(report) == 10
    assert column(lake.read(SILVER, "feedback_enriched"), "feedback_id") == ["FB-00001"]
    (leftover_path,) = local_path(lake.path(PROGRESS, "rewrites")).iterdir()
    assert column(spark.read.parquet(str(leftover_path)), "order_id") == ["ORD-00001"]


def test_customer_update_propagates_to_orders_once_after_failed_run(
    spark, lake, data_folder, monkeypatch
):
    data_dir = data_folder(
        products_data=[product()],
        customers_data=[customer(), customer("Cust-0002")],
        orders_data=[order(), order("ORD-00002", customer_id="Cust-0002")],
        landing_lines=build_landing_lines(
            CUSTOMERS,
            1,
            1,
            [customer(customer_age=99), customer("Cust-0002"), customer(None)],
        ),
    )

    def apply_and_count_changes() -> dict:
        report = incremental.apply_deliveries(lake, read_deliveries(spark, data_dir))
        change_counts = {
            (row["zone"], row["dataset"]): (row["rows_added"], row["rows_removed"])
            for row in report
        }
        return {
            dataset: counts for dataset, counts in change_counts.items() if any(counts)
        }

    def raise_interrupted(_):
        raise InterruptedError

    incremental.bootstrap_from_tables(lake, data_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "build_gold", raise_interrupted)
        apply_and_count_changes()
    assert apply_and_count_changes() == {
        ("bronze", "customers_data"): (1, 1),
        ("silver", "customers_clean"): (1, 1),
        ("silver", "orders_enriched"): (1, 1),
        ("quarantine", "customers_data"): (1, 0),
    }
    assert apply_and_count_changes() == {}
    missing_key_df = incremental.get_current_lake(lake).read(
        REJECTED, "customers_data_without_key"
    )
    assert column(missing_key_df, "customer_name") == ["A*** K***"]
    assert (
        sorted(column(lake.read(AUDIT, "lineage_log"), "status"))
        == ["failed"] + ["success"] * 7
    )
