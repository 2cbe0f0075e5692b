"""PII-masked exports of production data for non-production use."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.masking import standard_masks
from tillhouse.operators.conform import describe_policy, mask_columns
from tillhouse.schema.feeds import CUSTOMERS
from tillhouse.sources.lake import EXPORTS, Lake, with_generated_at
from tillhouse.sources.tables import read_table, create_report_df


def masked_customer_export(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    policy: Mapping[str, str] | None = None,
    salt: str = "copy1:",
) -> DataFrame:
    """Export masked customer data for non-production use, and record the masked columns and their PII types.

    `policy` maps columns to PII types and defaults to the schema's PII policy. Use a unique, secret `salt`
    for each export, so that pseudonymised emails cannot be guessed or linked across exports.
    """
    policy = CUSTOMERS.pii_policy if policy is None else policy
    masked_df = mask_columns(
        read_table(spark, data_dir, CUSTOMERS), policy, standard_masks(salt)
    )
    lake = Lake.open(spark, lake_root)
    exported_df = lake.replace(EXPORTS, CUSTOMERS.name, masked_df)
    record = {
        "output_path": lake.table_path(EXPORTS, CUSTOMERS.name),
        "pii_cols_masked": describe_policy(policy),
    }
    report_df = create_report_df(
        spark, [record], "output_path string, pii_cols_masked array<string>"
    )
    lake.write_report("customer_export", with_generated_at(report_df))
    return exported_df
