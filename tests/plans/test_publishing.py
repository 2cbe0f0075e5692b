import pytest

from tests.builders import column, customer
from tests.reports import read_report
from tillhouse.plans.publishing.exports import masked_customer_export
from tillhouse.schema.feeds import CUSTOMERS
from tillhouse.sources.lake import EXPORTS
from tillhouse.sources.tables import table_path


def test_export_applies_and_reports_custom_masking_policy(spark, lake, data_folder):
    policy = {"customer_location": "name"}
    exported_df = masked_customer_export(
        spark, data_folder(customers_data=[customer()]), lake.root, policy
    )
    assert column(exported_df, "customer_location") == ["N***"]
    assert read_report(lake, "customer_export")["pii_cols_masked"] == [
        "customer_location(name)"
    ]


@pytest.mark.parametrize(
    "policy", [{"customer_name": "passport"}, {"custmer_name": "name"}]
)
def test_invalid_masking_policy_raises_and_exports_nothing(
    spark, lake, data_folder, policy
):
    with pytest.raises(ValueError):
        masked_customer_export(spark, data_folder(), lake.root, policy)
    assert not lake.has(EXPORTS, CUSTOMERS.name)
