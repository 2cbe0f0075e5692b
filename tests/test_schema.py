from collections import Counter

import pytest

from tillhouse.schema.feeds import CUSTOMERS, FEEDS, ORDERS
from tillhouse.schema.table import ColumnSpec, TableSchema


def test_feeds_declare_57_checks():
    assert [len(feed.checks) for feed in FEEDS] == [9, 10, 31, 7]
    expected_counts = {
        "null_check": 17,
        "pk_unique": 1,
        "enum_check": 6,
        "range_check": 4,
        "date_logic": 1,
        "fk_check": 2,
    }
    assert Counter(rule.kind for rule in ORDERS.checks) == expected_counts


def test_checks_are_in_report_order():
    assert [rule.name for rule in CUSTOMERS.checks][4:] == [
        "null_check::is_prime_customer",
        "pk_unique::customer_id",
        "enum_check::customer_region",
        "enum_check::customer_gender",
        "range_check::customer_age",
        "date_logic::prime_end>prime_start",
    ]


@pytest.mark.parametrize(
    "declaration",
    [
        {"dtype": "timestamp"},
        {"dtype": "string", "pii": "passport"},
        {"dtype": "bigint", "pii": "phone"},
    ],
)
def test_column_spec_rejects_unsupported_dtype_or_pii(declaration):
    with pytest.raises(ValueError):
        ColumnSpec("value", **declaration)


@pytest.mark.parametrize("names", [(), ("other",), ("id", "id")])
def test_table_schema_requires_key_column_exactly_once(names):
    with pytest.raises(ValueError):
        TableSchema(
            "things",
            "things.csv",
            "id",
            tuple(ColumnSpec(name, "string") for name in names),
        )
