"""Check that sketch estimates stay within their stated error bounds of the exact results."""

import pytest

from tests.awkward import EDGE_CASE_TABLES
from tests.builders import write_tables
from tests.comparison import connect_duckdb
from tillhouse.plans.analytics import estimates
from tillhouse.plans.sql_parts import SALES, replace_nan_with_null
from tillhouse.schema.feeds import FEEDS


@pytest.fixture(params=["shop", "awkward", "empty"])
def data(request, spark, shop_data, tmp_path):
    if request.param == "shop":
        return shop_data("sf0.1")
    return write_tables(
        tmp_path, **(EDGE_CASE_TABLES if request.param == "awkward" else {})
    )


def _query_duckdb(data_dir: str, sql: str, *parameters) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql, parameters).fetchall()


def _is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_distinct_customers(spark, data):
    exact_counts = _query_duckdb(
        data,
        f"""SELECT customer_region, strftime(order_date, '%Y-%m') AS month, count(*), count(DISTINCT customer_id)
            FROM {SALES} WHERE customer_id IS NOT NULL AND customer_region IS NOT NULL AND order_date IS NOT NULL
            GROUP BY CUBE (customer_region, month) HAVING count(*) > 0""",
    )
    approx_counts = {
        row[:2]: row for row in estimates.approx_unique_customers(spark, data).collect()
    }
    assert len(approx_counts) == len(exact_counts)
    for region, month, row_count, customer_count in exact_counts:
        assert approx_counts[region, month].order_rows == row_count
        assert _is_within_tolerance(
            approx_counts[region, month].approx_customers, customer_count
        )


def test_order_value_percentiles(spark, data):
    amounts_sql = f"""SELECT product_category, list(final_amount) FROM {SALES}
                      WHERE product_category IS NOT NULL AND final_amount IS NOT NULL GROUP BY 1"""
    amounts = dict(_query_duckdb(data, amounts_sql))
    approx_quantiles = estimates.approx_order_value_quantiles(spark, data).collect()
    assert len(approx_quantiles) == 6 * len(amounts)
    for category, percentile, row_count, value in approx_quantiles:
        rank = percentile * row_count / 100
        tolerance = 0.002 * row_count + 1
        assert row_count == len(amounts[category]) and value in amounts[category]
        assert sum(amount < value for amount in amounts[category]) <= rank + tolerance
        assert sum(amount <= value for amount in amounts[category]) >= rank - tolerance


def test_heavy_hitters(spark, data):
    heavy_hitters = {
        row[:2]: row for row in estimates.approx_heavy_keys(spark, data).collect()
    }
    for column_name in ("customer_id", "product_id", "customer_location"):
        counts_sql = f"SELECT {column_name}, count(*), sum(count(*)) OVER () FROM orders_data GROUP BY 1"
        for value, row_count, total_rows in _query_duckdb(data, counts_sql):
            if (estimate := heavy_hitters.pop((column_name, value), None)) is None:
                assert value is None or row_count < 0.01 * total_rows
            else:
                assert (
                    value is not None
                    and row_count >= 0.005 * total_rows
                    and estimate.total_rows == total_rows
                )
                assert abs(estimate.approx_rows - row_count) <= 0.002 * total_rows + 1
    assert not heavy_hitters


def test_column_profile(spark, data):
    profiles = {
        row[:2]: row for row in estimates.approx_column_profile(spark, data).collect()
    }
    assert len(profiles) == 41
    for feed in FEEDS:
        for spec in feed.columns:
            max_length_sql = (
                f"max(length({spec.name}))" if spec.dtype == "string" else "NULL"
            )
            stats_sql = f"count(*), count(*) - count({spec.name}), {max_length_sql}, count(DISTINCT {spec.name})"
            ((*exact_stats, distinct_count),) = _query_duckdb(
                data, f"SELECT {stats_sql} FROM {replace_nan_with_null(feed)}"
            )
            profile = profiles[feed.name, spec.name]
            assert [
                profile.row_count,
                profile.null_count,
                profile.max_length,
            ] == exact_stats
            assert _is_within_tolerance(profile.approx_distinct, distinct_count)
