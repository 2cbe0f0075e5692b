import pytest

from tests.builders import column, create_df
from tillhouse.plans.marts import kpis


def test_revenue_summary_computes_kpis_from_known_counts(spark):
    orders_df = create_df(
        spark,
        "order_status string, final_amount double, total_discount double, copies bigint",
        [
            ("Delivered", 157_562_821.74, 0, 1),
            ("Delivered", 0, 0, 8035),
            ("Cancelled", 0, 0, 1189),
            ("Returned", 0, 0, 775),
        ],
    )
    reviews_df = create_df(
        spark,
        "review_score bigint, copies bigint",
        enumerate([314, 574, 1213, 1209, 2315], start=1),
    )
    empty_df = create_df(spark, "is_prime_customer boolean", [])
    summary = kpis.revenue_summary(orders_df, empty_df, empty_df, reviews_df).first()
    assert (summary.cancellation_rate_pct, summary.return_rate_pct) == (11.89, 7.75)
    assert summary.avg_order_value_inr == 19_607.12
    assert (
        summary.avg_review_score,
        summary.low_reviews_count,
        summary.high_reviews_count,
    ) == (3.82, 888, 3524)
