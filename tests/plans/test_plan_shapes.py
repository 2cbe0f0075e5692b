"""Check the physical plan properties that determine whether a job scales."""

import re

import pytest
from tillhouse.operators.quality import count_failures
from tillhouse.plans.analytics.products import top_products_by_region
from tillhouse.plans.ingest.bronze import parse_bronze_rows
from tillhouse.plans.marts import kpis
from tillhouse.plans.marts.facts import order_facts
from tillhouse.plans.publishing.stock_cover import sql_stock_cover
from tillhouse.schema.feeds import CUSTOMERS, ORDERS
from tillhouse.schema.platform import LANDING_LINES
from tillhouse.schema.rules import RowRule
from tillhouse.sources.tables import read_table

MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def data(shop_data):
    return shop_data("sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_predicate_pushdown_and_column_pruning_apply_through_salted_join(
    spark, data, plan_of, no_broadcast
):
    plan = plan_of(kpis.monthly_revenue_trend(order_facts(spark, data)))
    assert "_left_slice" in plan and "Broadcast" not in plan
    assert "EqualTo(order_status,Delivered)" in plan
    assert "product_name" not in plan


@pytest.mark.parametrize("feed", [ORDERS, CUSTOMERS], ids=lambda feed: feed.name)
def test_parsing_and_masking_avoid_shuffles_python_udfs_and_oversized_codegen_methods(
    spark, data, plan_of, feed
):
    parsed_df = parse_bronze_rows(read_table(spark, data, LANDING_LINES), feed)
    assert not re.search("Exchange|Python", plan_of(parsed_df))
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", plan_of(parsed_df, "codegen")),
            )
        )
        < MAX_JIT_METHOD_BYTES
    )


def test_filter_on_parsed_column_does_not_reparse_record(spark, data, plan_of):
    filtered_df = parse_bronze_rows(
        read_table(spark, data, LANDING_LINES), ORDERS
    ).where("order_id IS NOT NULL")
    assert plan_of(filtered_df).count("split(record_text") == 1


def test_all_row_rules_share_one_scan(spark, data, plan_of):
    row_rules = [rule for rule in ORDERS.checks if isinstance(rule, RowRule)]
    assert (
        plan_of(
            count_failures(read_table(spark, data, ORDERS), row_rules, {}), "simple"
        ).count("FileScan")
        == 1
    )


def test_sql_on_published_tables_pushes_down_date_filters(spark, data, plan_of):
    assert "GreaterThanOrEqual(order_date,2026-03-02)" in plan_of(
        sql_stock_cover(spark, data)
    )
