"""Tests for streaming jobs with out-of-order input and restarts between batches."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    NAN,
    column,
    customer,
    build_landing_lines,
    prime_customer,
    order,
    product,
    review,
    source_order,
    step_log_entry,
)
from tests.comparison import assert_same_rows
from tillhouse.schema.feeds import CUSTOMERS, FEEDBACK, ORDERS
from tillhouse.sources.filesystem import glob_paths
from tillhouse.sources.scratch import get_checkpoint_folder
from tillhouse.sources.tables import read_table
from tillhouse.streaming import deliveries, orders, reviews, steps
from tillhouse.streaming.jobs import STREAM_JOBS
from tillhouse.streaming.runtime import STATE_STORE_SETTINGS


@pytest.fixture
def feed(lake, data_folder):
    """Return a function that writes rows, keyed by table name, and runs a job on all available input."""

    def run_job(job_name: str, **rows_by_table) -> None:
        STREAM_JOBS[job_name].start(
            lake, data_folder(**rows_by_table)
        ).awaitTermination()

    return run_job


@pytest.fixture
def crash_after_writing(feed, monkeypatch):
    """Like `feed`, but the job fails after writing the batch and before committing its checkpoint."""

    def run_failing_job(module, job_name: str, **rows_by_table) -> None:
        original_start_stream = module.start_stream

        def start_failing_stream(stream_df, lake, name, write_batch, *options):
            def write_and_fail(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                raise RuntimeError("crash made up for the test")

            return original_start_stream(
                stream_df, lake, name, write_and_fail, *options
            )

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="crash made up"
        ):
            patch.setattr(module, "start_stream", start_failing_stream)
            feed(job_name, **rows_by_table)

    return run_failing_job


def test_records_are_masked_and_written_to_bronze_exactly_once(
    lake, feed, crash_after_writing
):
    crash_after_writing(
        deliveries,
        "landing_to_bronze",
        landing_lines=build_landing_lines(CUSTOMERS, 1, 1, [customer()] * 2),
    )
    feed(
        "landing_to_bronze",
        landing_lines=build_landing_lines(ORDERS, 2, 1, [order(order_qty="two")]),
    )
    expected = [("customers_data", 1, 2, 1, 4), ("orders_data", 2, 1, 1, 1)]
    assert_same_rows(deliveries.summarize_bronze_deliveries(lake).collect(), expected)
    assert set(
        column(
            deliveries.streaming_bronze_table(lake, CUSTOMERS).read(), "customer_name"
        )
    ) == {"A*** K***"}


def test_late_record_does_not_overwrite_newer_state(lake, feed, crash_after_writing):
    latest_lines = build_landing_lines(
        ORDERS,
        1,
        9,
        [order(), order(order_status="Returned", final_amount=None), order(None)],
    )
    crash_after_writing(deliveries, "latest_order_state", landing_lines=latest_lines)
    feed(
        "latest_order_state", landing_lines=build_landing_lines(ORDERS, 2, 3, [order()])
    )
    expected_state = (
        "ORD-00001",
        "Returned",
        None,
        datetime(2026, 6, 3),
        datetime(2026, 6, 9),
        3,
    )
    assert deliveries.order_state_table(lake).read().collect() == [expected_state]


def test_quality_gate_routes_each_order_exactly_once(lake, feed, crash_after_writing):
    master_tables = {"customers_data": [customer()] * 2, "products_data": [product()]}
    crash_after_writing(
        orders, "order_quality_gate", orders_data=[order()], **master_tables
    )
    invalid_order = order("bad", customer_id="nobody", final_amount=NAN)
    feed(
        "order_quality_gate",
        orders_data=[order(delivery_date=date(2020, 1, 1)), invalid_order],
    )
    quarantined_row = (
        "bad",
        "quarantined",
        "fk_check::orders→customers,null_check::final_amount",
    )
    assert_same_rows(
        orders.read_order_validation_results(lake).collect(),
        [("ORD-00001", "accepted", "")] * 2 + [quarantined_row],
    )


def test_replayed_batch_does_not_double_count_revenue(lake, feed, crash_after_writing):
    prime_customers = [
        prime_customer("Cust-0001", date(2025, 1, 1), date(2025, 3, 10))
    ] * 2
    feed(
        "segment_revenue",
        orders_data=[order(), order(order_date=date(2025, 3, 11))],
        customers_data=prime_customers,
    )
    crash_after_writing(
        orders, "segment_revenue", orders_data=[order(final_amount=0.1)]
    )
    feed(
        "segment_revenue",
        orders_data=[order(final_amount=NAN), order(order_status="Returned")],
    )
    expected = [
        ("2025-03", "Electronics", "Prime", 3, 190.1),
        ("2025-03", "Electronics", "Non-Prime", 1, 190.0),
    ]
    assert_same_rows(orders.segment_revenue(lake).collect(), expected)


def test_running_revenue_includes_amounts_above_exact_limit(lake, feed):
    feed("segment_revenue", orders_data=[order(final_amount=1e25)])
    feed("segment_revenue", orders_data=[order(final_amount=1e19)])
    assert_same_rows(
        orders.segment_revenue(lake).collect(),
        [("2025-03", "Electronics", "Non-Prime", 2, 1.000001e25)],
    )


def test_row_arriving_one_year_late_updates_all_four_windows(lake, feed):
    event_time = datetime(2025, 3, 10, 6)
    feed(
        "order_rate_windows",
        source_orders=[
            source_order(created_at=ts)
            for ts in (event_time, datetime(2026, 3, 10), None)
        ],
    )
    late_order = source_order(
        created_at=event_time, order_status="Cancelled", final_amount=None
    )
    feed("order_rate_windows", source_orders=[late_order])
    window_starts = [event_time - timedelta(hours=hours) for hours in (0, 6, 12, 18)]
    windows_df = (
        orders.order_rates_table(lake).read().where("year(window_start) = 2025")
    )
    expected = [
        (start, start + timedelta(days=1), 2, 1, 0, Decimal("190.00"))
        for start in window_starts
    ]
    assert_same_rows(windows_df.collect(), expected)


def test_reviews_match_late_orders_and_resent_rows_are_deduplicated(
    lake, feed, crash_after_writing
):
    order_row = order(discount_pct=NAN, total_discount=0.0)
    review_rows = [
        review(review_date=order_row["order_date"] + timedelta(days=days))
        for days in (-1, 0, 45, 46)
    ]
    crash_after_writing(reviews, "review_order_match", feedback_data=review_rows)
    same_id_orders = [
        order_row,
        order_row | {"total_discount": -0.0},
        order_row | {"currency": None},
    ]
    feed("review_order_match", orders_data=same_id_orders, feedback_data=review_rows)
    assert sorted(
        column(reviews.matched_reviews_table(lake).read(), "days_to_review")
    ) == [0, 0, 45, 45]


def test_monitor_clears_unfinished_step_on_completion(spark, lake, feed):
    feed(
        "step_monitor",
        step_log=[
            step_log_entry("start", step_name="slow"),
            step_log_entry("failed", 2),
        ],
    )
    assert sorted(column(steps.find_failed_or_unfinished_steps(lake), "step_name")) == [
        "check",
        "slow",
    ]
    late_entries = [
        step_log_entry("failed", 2),
        step_log_entry("success", 2),
        step_log_entry("start", 1),
    ]
    feed(
        "step_monitor",
        step_log=[step_log_entry("success", 9, step_name="slow"), *late_entries],
    )
    expected_state = (
        "local",
        "quality",
        "check",
        1,
        1,
        1,
        0,
        "failed",
        datetime(2026, 4, 1, 6, 2),
    )
    assert steps.find_failed_or_unfinished_steps(lake).collect() == [expected_state]
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)


def test_quality_gate_scratch_space_does_not_grow_per_batch(spark, lake, data_folder):
    data_dir = data_folder(customers_data=[customer()], products_data=[product()])
    for _ in range(3):
        data_folder(orders_data=[order()])
    paths_before = glob_paths(spark, f"{get_checkpoint_folder(spark)}/*")
    STREAM_JOBS["order_quality_gate"].start(
        lake, data_dir, files_per_batch=1
    ).awaitTermination()
    assert orders.accepted_orders_table(lake).read().count() == 3
    assert (
        len(glob_paths(spark, f"{get_checkpoint_folder(spark)}/*"))
        == len(paths_before) + 2
    )


def test_hot_key_reviews_are_salted_and_matched_once_across_restart(
    spark, lake, feed, data_folder
):
    feed("review_order_match", feedback_data=[review(f"FB-{i}") for i in range(200)])
    feed("review_order_match", orders_data=[order()])
    assert reviews.matched_reviews_table(lake).read().count() == 200
    join_inputs = (
        read_table(spark, data_folder(), table) for table in (FEEDBACK, ORDERS)
    )
    assert (
        reviews.prepare_join_inputs(*join_inputs, ["ORD-00001"])[0]
        .select("slice")
        .distinct()
        .count()
        > 50
    )
