from collections import Counter
from fractions import Fraction

from tests.builders import column, evaluate_column_function, order
from tillhouse.plans.orders.numbering import assign_order_numbers, format_id
from tillhouse.plans.orders.reviews import review_invitation_sample
from tillhouse.sources.tables import read_delivered_orders


def test_ids_are_zero_padded_but_never_truncated(spark):
    ids = evaluate_column_function(
        spark, lambda number: format_id(number, "ORD-", 5), "bigint", [7, 123_456]
    )
    assert ids == ["ORD-00007", "ORD-123456"]


def test_id_prefix_and_width_are_configurable(spark, data_folder):
    numbered_df = assign_order_numbers(
        spark, data_folder(orders_data=[order(), order()]), prefix="%d/", width=2
    )
    assert sorted(column(numbered_df, "new_order_id")) == ["%d/01", "%d/02"]


def test_invitation_sample_covers_about_70_percent_of_each_large_group(
    spark, shop_data
):
    invitations_df = review_invitation_sample(spark, shop_data("sf0.01"))
    sample = invitations_df.collect()
    population = (
        read_delivered_orders(spark, shop_data("sf0.01"))
        .select(invitations_df.columns)
        .collect()
    )
    assert len(sample) == round(Fraction(7, 10) * len(population))
    assert Counter(sample) <= Counter(population)
    for key_fn in (lambda row: row.customer_id, lambda row: str(row.order_date)[:7]):
        sample_counts = Counter(map(key_fn, sample))
        for group, size in Counter(map(key_fn, population)).items():
            assert size < 100 or abs(sample_counts[group] - 0.7 * size) <= 3 * size**0.5
