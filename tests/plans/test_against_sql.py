"""Check that every job with an exact result matches its reference SQL on each test dataset."""

import importlib
from importlib.util import find_spec

import pytest

from tests.awkward import EDGE_CASE_TABLES
from tests.builders import customer, order, review, write_tables
from tests.comparison import assert_matches_sql
from tillhouse.plans.jobs import JOBS


def _get_reference_sql(job) -> str | None:
    module_name = job.__module__.rpartition(".")[0] + ".sql"
    return (
        getattr(importlib.import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


REFERENCE_SQL = {
    name: sql for name, job in JOBS.items() if (sql := _get_reference_sql(job))
}

JOBS_WITH_JOINS = (
    "duplicate_key_report",
    "discount_band_check",
    "restamp_and_reprice_orders",
    "orders_upsert",
    "product_risk_flags",
)


@pytest.fixture(scope="module")
def folders(spark, shop_data, tmp_path_factory):
    skewed_tables = {
        "orders_data": [order("ORD-00002", customer_id="Cust-0002")] * 60
        + [order(None, customer_id=None)] * 40,
        "customers_data": [
            customer("Cust-0002", customer_age=age) for age in range(20, 60)
        ],
        "feedback_data": [
            review(f"FB-1{i:04}", order_id="ORD-00002") for i in range(30)
        ],
    }
    skewed_dir = tmp_path_factory.mktemp("skewed")
    write_tables(skewed_dir, **EDGE_CASE_TABLES)
    return {
        "shop": shop_data("sf0.01"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
        "skewed": write_tables(skewed_dir, **skewed_tables),
    }


@pytest.mark.parametrize("data", ["shop", "awkward", "empty"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, folders, name, data):
    assert_matches_sql(
        JOBS[name](spark, folders[data]), REFERENCE_SQL[name], folders[data]
    )


@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_job_matches_reference_sql_with_skewed_keys_and_no_broadcast(
    spark, folders, no_broadcast, name
):
    assert_matches_sql(
        JOBS[name](spark, folders["skewed"]), REFERENCE_SQL[name], folders["skewed"]
    )
