"""Process erasure requests by deleting customers, their orders and those orders' reviews from the lake."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import RowCountMismatch
from tillhouse.operators.key_sets import KeySet, flag_by_keys, split_by_keys
from tillhouse.plans.changes.customers import HISTORY, customer_history
from tillhouse.plans.ingest.bronze import replace_bronze_from_tables
from tillhouse.plans.marts.silver import (
    CUSTOMERS_CLEAN,
    FEEDBACK_ENRICHED,
    ORDERS_ENRICHED,
    build_silver,
)
from tillhouse.plans.quality.validation import (
    quarantine_all,
    read_quarantine,
    write_quarantine,
)
from tillhouse.schema.feeds import CUSTOMERS, FEEDBACK, ORDERS
from tillhouse.schema.platform import ERASURE_REQUESTS
from tillhouse.schema.table import TableSchema
from tillhouse.session import run_concurrently
from tillhouse.sources.filesystem import exists, touch
from tillhouse.sources.lake import BRONZE, PROGRESS, QUARANTINE, SILVER, Lake
from tillhouse.sources.rewrite import StagedRewrite
from tillhouse.sources.scratch import materialize, release_scratch_tables, scratch_scope
from tillhouse.sources.tables import read_table, create_report_df

_ERASE_FLAG = "_to_erase"
_REPORT_SCHEMA = "zone string, dataset string, rows_before bigint, rows_removed bigint, rows_after bigint"


@dataclass(frozen=True)
class _Dataset:
    zone: str
    name: str
    read: Callable[[], DataFrame]
    write: Callable[[DataFrame], object]


def _table_dataset(
    lake: Lake, zone: str, name: str, reported_zone: str | None = None
) -> _Dataset:
    return _Dataset(
        reported_zone or zone,
        name,
        partial(lake.read, zone, name),
        partial(lake.replace, zone, name),
    )


def _get_feed_datasets(
    lake: Lake, feed: TableSchema, silver_name: str
) -> list[_Dataset]:
    quarantine_io = partial(read_quarantine, lake, feed), partial(
        write_quarantine, lake, feed, is_masked=True
    )
    quarantine = _Dataset(QUARANTINE, feed.name, *quarantine_io)
    return [
        _table_dataset(lake, BRONZE, feed.name),
        quarantine,
        _table_dataset(lake, SILVER, silver_name),
    ]


def _rewrite(lake: Lake, dataset: _Dataset) -> StagedRewrite:
    return StagedRewrite(lake, f"{dataset.zone}-{dataset.name}", dataset.write)


def _erase_from_dataset(
    lake: Lake, lists: Sequence[KeySet], dataset: _Dataset, stored: DataFrame
) -> dict:
    """Delete rows matching the key sets and return row counts collected during the filter and verification passes."""
    observation = Observation()
    metrics = (F.count("*").alias("rows"), F.count_if(_ERASE_FLAG).alias("listed"))

    def flag_for_erasure(df: DataFrame) -> DataFrame:
        return flag_by_keys(
            df, [key_set for key_set in lists if key_set.key in df.columns], _ERASE_FLAG
        )

    def verify_row_count(staged: DataFrame) -> None:
        if staged.count() != observation.get["rows"] - observation.get["listed"]:
            raise RowCountMismatch(
                f"the copy of {dataset.zone} {dataset.name} does not have the rows to be kept"
            )

    # Observe after the joins, in the write stage, where retried tasks are not double-counted.
    retained = (
        flag_for_erasure(stored)
        .observe(observation, *metrics)
        .where(~F.col(_ERASE_FLAG))
        .drop(_ERASE_FLAG)
    )
    _rewrite(lake, dataset).run(retained, verify_row_count)
    rows_after, remaining_matches = (
        flag_for_erasure(dataset.read()).agg(*metrics).first()
    )
    if remaining_matches:
        raise RowCountMismatch(
            f"{dataset.zone} {dataset.name} still has rows that were to be erased"
        )
    rows_before = observation.get["rows"]
    counts = {
        "rows_before": rows_before,
        "rows_removed": rows_before - rows_after,
        "rows_after": rows_after,
    }
    return {"zone": dataset.zone, "dataset": dataset.name, **counts}


def _stage_order_ids(orders: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Materialize the given customers' distinct order IDs in scratch storage."""
    with scratch_scope() as keep:
        matched_orders = split_by_keys(
            orders, [KeySet(customer_ids, "customer_id", [orders])]
        )[1]
        return keep(materialize(matched_orders.select("order_id").dropna().distinct()))


def erase_customers(lake: Lake, requests: DataFrame) -> DataFrame:
    """Erase every `customer_id` in `requests` from bronze, silver, quarantine and history, and write a report.

    Reviews are looked up through their orders, so they are deleted first. This ensures that an interrupted
    erasure never leaves orphaned reviews that a rerun could not find.
    """

    def erase_from_datasets(datasets: list[_Dataset], **lists: DataFrame) -> list[dict]:
        run_concurrently(
            lake.spark, *(_rewrite(lake, dataset).finish for dataset in datasets)
        )
        tables = run_concurrently(lake.spark, *(dataset.read for dataset in datasets))
        with scratch_scope():
            key_sets = [
                KeySet(ids, key, [df for df in tables if key in df.columns])
                for key, ids in lists.items()
            ]
            tasks = (
                partial(_erase_from_dataset, lake, key_sets, dataset, df)
                for dataset, df in zip(datasets, tables)
            )
            return run_concurrently(lake.spark, *tasks)

    order_datasets = _get_feed_datasets(lake, ORDERS, ORDERS_ENRICHED)
    _rewrite(lake, order_datasets[0]).finish()
    customer_ids = materialize(requests.select("customer_id").dropna().distinct())
    order_ids = _stage_order_ids(order_datasets[0].read(), customer_ids)

    report_rows = erase_from_datasets(
        _get_feed_datasets(lake, FEEDBACK, FEEDBACK_ENRICHED),
        customer_id=customer_ids,
        order_id=order_ids,
    )
    customer_datasets = [
        *_get_feed_datasets(lake, CUSTOMERS, CUSTOMERS_CLEAN),
        _table_dataset(lake, SILVER, HISTORY, "history"),
    ]
    report_rows += erase_from_datasets(
        [*order_datasets, *customer_datasets], customer_id=customer_ids
    )
    release_scratch_tables(customer_ids, order_ids)
    return lake.write_report(
        "erasure", create_report_df(lake.spark, report_rows, _REPORT_SCHEMA)
    )


def customer_erasure(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Process customer erasure requests and report the rows removed per dataset.

    If the lake has no bronze zone, it is first bootstrapped from the feeds. Customer history is built if missing.
    """
    lake = Lake.open(spark, lake_root)
    start_marker, success_marker = (
        lake.path(PROGRESS, "first_build", marker) for marker in ("_BEGUN", "_BUILT")
    )
    if not exists(spark, success_marker) and (
        exists(spark, start_marker) or not exists(spark, lake.path(BRONZE))
    ):
        touch(spark, start_marker)
        bronze = replace_bronze_from_tables(lake, data_dir)
        run_concurrently(
            spark,
            partial(build_silver, lake),
            partial(quarantine_all, lake, bronze, is_masked=True),
        )
        customer_history(spark, data_dir, lake.root)
        touch(spark, success_marker)
    elif not lake.has(SILVER, HISTORY):
        customer_history(spark, data_dir, lake.root)
    return erase_customers(lake, read_table(spark, data_dir, ERASURE_REQUESTS))
