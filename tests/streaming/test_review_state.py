from datetime import date, timedelta

from tests.builders import order, review
from tillhouse.schema.feeds import FEEDBACK, ORDERS
from tillhouse.sources.increments import SnapshotTable
from tillhouse.sources.lake import PROGRESS
from tillhouse.sources.tables import read_table, create_report_df
from tillhouse.streaming import reviews


def test_join_inputs_limit_duplication_and_match_every_review(spark, data_folder):
    days = [date(1968, 1, 1) + timedelta(days=offset) for offset in range(1500)]
    data_dir = data_folder(
        orders_data=[order(str(day), order_date=day) for day in days],
        feedback_data=[
            review(order_id=str(day), review_date=day + timedelta(lag))
            for day in days
            for lag in (0, 45)
        ],
    )
    reviews_df, orders_df = reviews.prepare_join_inputs(
        *(read_table(spark, data_dir, table) for table in (FEEDBACK, ORDERS)), []
    )
    assert reviews_df.count() < 3300
    assert reviews_df.join(orders_df, ["order_id", "period", "slice"]).count() == 3000


def test_existing_state_keeps_short_period_length(spark, lake):
    empty_ids_df = create_report_df(spark, [], "order_id string")
    SnapshotTable(
        spark, lake.path(PROGRESS, "hot_order_ids"), "order_id string"
    ).publish(empty_ids_df)
    assert reviews._get_or_create_state_layout(lake, empty_ids_df) == ([], 45)
