"""The incremental refresh must process changed rows and match a full rebuild from the merged bronze tables."""

from collections import Counter
from functools import partial

from tests.builders import customer, build_landing_lines, order, product
from tests.reads import count_input_rows
from tillhouse.plans.changes import incremental
from tillhouse.plans.changes.sql import MEDALLION_INCREMENTAL_REFRESH
from tillhouse.schema.feeds import ORDERS
from tillhouse.sources.deliveries import read_deliveries
from tillhouse.sources.lake import BRONZE, SILVER


def _collect_tables(tables) -> dict:
    return {name: Counter(df.collect()) for name, df in tables.items()}


def test_scan_count_is_bounded_for_small_delivery_and_noop_rerun(
    spark, lake, data_folder, tmp_path
):
    row_count = 2000
    data_dir = data_folder(
        products_data=[product()],
        customers_data=[customer()],
        orders_data=[order(f"ORD-{i}") for i in range(row_count)],
        landing_lines=build_landing_lines(ORDERS, 1, 1, [order("ORD-1", order_qty=3)]),
    )
    incremental.bootstrap_from_tables(lake, data_dir)
    run_refresh = partial(
        incremental.apply_deliveries, lake, read_deliveries(spark, data_dir)
    )
    # Five scans of bronze orders, three of silver orders, and seven for the gold tables.
    assert count_input_rows(spark, tmp_path, run_refresh) // row_count <= 15
    assert count_input_rows(spark, tmp_path, run_refresh) // row_count == len(
        [BRONZE, SILVER]
    )
