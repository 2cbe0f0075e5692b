import pytest

from tests.builders import column, customer, create_df, order, product, review
from tests.comparison import assert_matches_sql
from tests.reads import count_input_rows
from tillhouse.operators import key_sets
from tillhouse.plans.changes.erasure import customer_erasure, erase_customers
from tillhouse.plans.changes.sql import CUSTOMER_ERASURE
from tillhouse.schema.feeds import ORDERS
from tillhouse.sources.lake import BRONZE, SILVER
from tillhouse.sources.rewrite import StagedRewrite


def test_large_erasure_list_does_not_shuffle_tables(
    spark, lake, data_folder, no_broadcast, monkeypatch, capsys
):
    data_dir = data_folder(
        customers_data=[customer(), customer("leaves"), customer(None)],
        orders_data=[
            order(),
            order("theirs", customer_id="leaves"),
            order("nobody's", customer_id=None),
        ],
        feedback_data=[review(), review("on theirs", order_id="theirs")],
        erasure_requests=[
            {"request_id": 1, "customer_id": "leaves"},
            {"request_id": 2, "customer_id": None},
        ],
    )
    original_run = StagedRewrite.run

    def explain_and_run(rewrite, df, verify):
        df.explain()
        original_run(rewrite, df, verify)

    monkeypatch.setattr(StagedRewrite, "run", explain_and_run)
    customer_erasure(spark, data_dir, lake.root)
    plans = capsys.readouterr().out
    assert (
        plans.count("== Physical Plan ==") == 10
        and "Exchange hashpartitioning" not in plans
    )
    assert sorted(column(lake.read(SILVER, "orders_enriched"), "order_id")) == [
        "ORD-00001",
        "nobody's",
    ]
    assert column(lake.read(SILVER, "feedback_enriched"), "feedback_id") == ["FB-00001"]


def test_erasure_scans_each_dataset_four_times(spark, lake, data_folder, tmp_path):
    row_count = 2000
    orders = [
        *(order(f"ORD-{i}") for i in range(row_count)),
        order("theirs", customer_id="leaves"),
    ]
    data_dir = data_folder(
        products_data=[product()],
        customers_data=[customer(), customer("leaves")],
        orders_data=orders,
    )
    customer_erasure(spark, data_dir, lake.root)
    requests_df = create_df(spark, "customer_id string", [("leaves",)])
    # Bronze orders need one extra scan to look up the order IDs of the customers being erased.
    assert (
        count_input_rows(spark, tmp_path, lambda: erase_customers(lake, requests_df))
        // row_count
        == 4 * len([BRONZE, SILVER]) + 1
    )
    assert lake.read(BRONZE, ORDERS.name).count() == row_count


def test_join_based_erasure_counts_handle_null_duplicate_and_missing_rows(
    spark, data_folder, no_broadcast, monkeypatch
):
    monkeypatch.setattr(key_sets, "MAX_FILTERED_KEYS", 0)
    data_dir = data_folder(
        customers_data=[customer("leaves")] * 2,
        orders_data=[
            order(),
            order(None, customer_id="leaves"),
            order("nobody's", customer_id=None),
        ]
        * 2,
        erasure_requests=[
            {"request_id": 1, "customer_id": "leaves"},
            {"request_id": 2, "customer_id": None},
        ],
    )
    assert_matches_sql(customer_erasure(spark, data_dir), CUSTOMER_ERASURE, data_dir)
