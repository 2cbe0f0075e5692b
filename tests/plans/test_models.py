"""Each model must beat a naive baseline on holdout data, avoid data leakage, and handle edge-case or empty input."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest

from tests.awkward import EDGE_CASE_TABLES
from tests.builders import NAN, order, review
from tests.comparison import connect_duckdb
from tillhouse.plans.models.forecast import category_revenue_forecast
from tillhouse.plans.models.order_loss import order_loss_risk_model
from tillhouse.plans.models.recommendations import product_recommendations
from tillhouse.plans.models.segments import RFM_COLUMNS, customer_segments_model
from tillhouse.plans.models.sentiment import review_sentiment_model
from tillhouse.plans.sql_parts import SALES
from tillhouse.sources.lake import MODELS

LATER_DATE = date(2026, 4, 1)


def test_sentiment_beats_majority_class_baseline(spark, shop_data):
    holdout_pdf = review_sentiment_model(spark, shop_data("sf0.01")).toPandas()
    accuracy = (holdout_pdf.sentiment == holdout_pdf.predicted_sentiment).mean()
    assert accuracy >= holdout_pdf.sentiment.value_counts(normalize=True).max() + 0.10
    assert holdout_pdf.confidence.between(0, 1).all()


def test_sentiment_trains_on_earlier_reviews_and_is_case_insensitive(
    spark, data_folder
):
    train_reviews = [
        review(product_review="lovely"),
        review(product_review="awful", review_score=1),
    ] * 3
    holdout_reviews = [
        review(text, product_review=text, review_date=LATER_DATE)
        for text in ["awful", "AWFUL", "..."] * 9
    ]
    scored_rows = review_sentiment_model(
        spark, data_folder(feedback_data=train_reviews + holdout_reviews)
    ).collect()
    predictions = {
        row.feedback_id: (row.predicted_sentiment, row.confidence)
        for row in scored_rows
    }
    assert len(scored_rows) == len(holdout_reviews)
    assert (
        predictions["awful"] == predictions["AWFUL"]
        and predictions["awful"][0] == "Negative"
    )
    assert None not in predictions["..."]


def test_loss_risk_meets_auc_and_calibration_thresholds(spark, shop_data):
    holdout_pdf = order_loss_risk_model(spark, shop_data("sf0.01")).toPandas()
    positive_count = holdout_pdf.is_lost.sum()
    negative_count = (~holdout_pdf.is_lost).sum()
    auc = (
        holdout_pdf.loss_probability.rank()[holdout_pdf.is_lost].mean()
        - (positive_count + 1) / 2
    ) / negative_count
    assert auc >= 0.58
    assert abs(holdout_pdf.loss_probability.mean() - holdout_pdf.is_lost.mean()) <= 0.03


def test_loss_risk_avoids_target_leakage_and_scores_unseen_values(spark, data_folder):
    refunded = {"order_status": "Cancelled", "payment_status": "Refunded"}
    unseen_values = {
        "product_category": "Boats",
        "payment_method": None,
        "discount_pct": NAN,
        "delivery_date": None,
    }
    holdout_orders = [
        order("kept"),
        order("lost", **refunded),
        order("strange", **unseen_values),
    ]
    orders = [order(), order(**refunded)] * 5 + [
        row | {"order_date": LATER_DATE} for row in holdout_orders
    ]
    scored_df = order_loss_risk_model(spark, data_folder(orders_data=orders))
    risks = dict(scored_df.select("order_id", "loss_probability").collect())
    assert risks["kept"] == risks["lost"] and 0 <= risks["strange"] <= 1


def test_segments_have_low_inertia_and_are_numbered_by_spend(spark, lake, shop_data):
    customers_pdf = customer_segments_model(
        spark, shop_data("sf0.01"), lake.root
    ).toPandas()
    log_rfm = np.log1p(customers_pdf[list(RFM_COLUMNS)])
    scaled_rfm = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    inertia = (
        (
            (
                scaled_rfm
                - scaled_rfm.groupby(customers_pdf.segment_no).transform("mean")
            )
            ** 2
        )
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.40 * (scaled_rfm**2).to_numpy().sum()
    mean_spend = customers_pdf.groupby("segment_no").revenue.mean()
    assert (
        list(mean_spend.index) == [1, 2, 3, 4, 5] and mean_spend.is_monotonic_decreasing
    )
    assert (
        lake.read(MODELS, "segment_centres").count(),
        lake.read(MODELS, "segment_scaling").count(),
    ) == (5, 3)


def test_identical_customers_share_segment_and_segment_numbers_are_consecutive(
    spark, data_folder
):
    orders = [
        order(customer_id=customer_id, final_amount=amount)
        for customer_id, amount in zip("abc", (5.0, 5.0, 900.0))
    ]
    segments_df = customer_segments_model(spark, data_folder(orders_data=orders))
    assert dict(segments_df["customer_id", "segment_no"].collect()) == {
        "a": 2,
        "b": 2,
        "c": 1,
    }


def test_forecast_beats_training_mean_baseline(spark, shop_data):
    forecast_pdf = category_revenue_forecast(spark, shop_data("sf0.1")).toPandas()
    training_mean_sql = f"""SELECT product_category, sum(final_amount) / (DATE '2026-05-03' - DATE '2024-01-01')
                        FROM {SALES} WHERE order_date <= DATE '2026-05-02' GROUP BY 1"""
    baseline = forecast_pdf.product_category.map(
        dict(connect_duckdb(shop_data("sf0.1")).sql(training_mean_sql).fetchall())
    )
    assert len(forecast_pdf) == 140
    mae = (forecast_pdf.actual_revenue - forecast_pdf.forecast_revenue).abs().mean()
    assert mae <= 0.8 * (forecast_pdf.actual_revenue - baseline).abs().mean()


def test_forecast_extrapolates_trend_without_lookahead(spark, data_folder):
    start_date = date(2026, 5, 3) - timedelta(days=70)
    trend_orders = [
        order(order_date=start_date + timedelta(days=day), final_amount=100.0 + day)
        for day in range(70)
    ]
    data_dir = data_folder(
        orders_data=[
            *trend_orders,
            order(order_date=date(2026, 5, 3), final_amount=1e6),
        ]
    )
    first_day_rows = (
        category_revenue_forecast(spark, data_dir)
        .where("forecast_date = '2026-05-03'")
        .collect()
    )
    revenue_by_category = {
        row.product_category: (row.actual_revenue, row.forecast_revenue)
        for row in first_day_rows
    }
    assert revenue_by_category["Electronics"] == pytest.approx(
        (1e6, 170)
    ) and revenue_by_category["Sports"] == (0, 0)


def _get_products_by_customer(data_dir: str, comparison_op: str) -> dict[str, set[str]]:
    sql = f"""SELECT customer_id, list(product_id) FROM {SALES} WHERE order_date {comparison_op} DATE '2026-03-01'
              AND customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1"""
    return {
        customer: set(products)
        for customer, products in connect_duckdb(data_dir).sql(sql).fetchall()
    }


def _collect_validated_recommendations(spark, data_dir: str) -> dict[str, set[str]]:
    train_purchases = _get_products_by_customer(data_dir, "<")
    rows_by_customer = defaultdict(list)
    for row in sorted(product_recommendations(spark, data_dir).collect()):
        rows_by_customer[row.customer_id].append(row)
    known_products = set().union(*train_purchases.values())
    assert rows_by_customer.keys() <= train_purchases.keys()
    for customer, basket in train_purchases.items():
        rows = rows_by_customer[customer]
        assert [row.position for row in rows] == list(
            range(1, min(5, len(known_products) - len(basket)) + 1)
        )
        assert len(
            {row.product_id for row in rows if row.product_id in known_products}
            - basket
        ) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
    return {
        customer: {row.product_id for row in rows}
        for customer, rows in rows_by_customer.items()
    }


def test_recommendations_beat_popularity_baseline(spark, shop_data):
    data_dir = shop_data("sf0.1")
    recommended = _collect_validated_recommendations(spark, data_dir)
    train_purchases = _get_products_by_customer(data_dir, "<")
    holdout_purchases = _get_products_by_customer(data_dir, ">=")
    buyer_counts = Counter(
        product for basket in train_purchases.values() for product in basket
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer in train_purchases.keys() & holdout_purchases.keys():
        baseline = islice(
            (
                product
                for product in best_sellers
                if product not in train_purchases[customer]
            ),
            5,
        )
        hits += not holdout_purchases[customer].isdisjoint(recommended[customer])
        baseline_hits += not holdout_purchases[customer].isdisjoint(baseline)
    assert hits > baseline_hits


def test_recommends_all_unpurchased_products_when_few_remain(spark, data_folder):
    baskets = {"all": range(40), "nearly all": range(38), "one": range(1)}
    orders = [
        order(customer_id=customer_id, product_id=f"P{i:02}")
        for customer_id in baskets
        for i in baskets[customer_id]
    ]
    recommended = _collect_validated_recommendations(
        spark, data_folder(orders_data=orders)
    )
    assert (recommended["all"], recommended["nearly all"]) == (set(), {"P38", "P39"})


@pytest.mark.parametrize(
    ("job", "rows_without_data", "rows_of_awkward_data"),
    [
        (review_sentiment_model, 0, 0),
        (order_loss_risk_model, 0, 1),
        (customer_segments_model, 0, 5),
        (category_revenue_forecast, 140, 140),
        (product_recommendations, 0, 17),
    ],
)
def test_models_handle_empty_and_edge_case_data(
    spark, data_folder, job, rows_without_data, rows_of_awkward_data
):
    assert job(spark, data_folder()).dropna().count() == rows_without_data
    assert (
        job(spark, data_folder(**EDGE_CASE_TABLES)).dropna().count()
        == rows_of_awkward_data
    )
