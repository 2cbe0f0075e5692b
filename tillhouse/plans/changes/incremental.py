"""Incrementally refresh the lake from unprocessed deliveries.

Each run writes a new version of bronze, silver, quarantine and gold alongside the previous one, and commits it only
once complete. Readers never see partial results, and an interrupted run can simply be rerun. Only silver rows that
depend on a changed key are rejoined and diffed, and only delivered and quarantined rows are validated. Gold depends
on whole tables, so it is fully recomputed.
"""

from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_lit
from tillhouse.operators.comparison import Change, row_changes
from tillhouse.operators.conform import mask_columns
from tillhouse.operators.frames import latest_per_key
from tillhouse.operators.key_sets import (
    KeySet,
    flag_by_keys,
    prefilter_by_keys,
    split_by_keys,
)
from tillhouse.operators.sizing import measured
from tillhouse.plans.audit.run_log import Attempt, Measures, RunLog
from tillhouse.plans.ingest.bronze import replace_bronze_from_tables
from tillhouse.plans.marts import silver
from tillhouse.plans.marts.gold import GOLD_TABLES, build_gold
from tillhouse.plans.quality.validation import quarantine_all, read_quarantine
from tillhouse.schema.feeds import (
    CUSTOMERS,
    FEEDBACK,
    FEEDS,
    ORDERS,
    PERIOD_END,
    PRODUCTS,
)
from tillhouse.schema.platform import LANDING_LINES
from tillhouse.schema.table import TableSchema
from tillhouse.session import run_concurrently
from tillhouse.sources.deliveries import (
    ARRIVAL_ORDER_COLUMNS,
    arrival_order,
    parse_feed_rows,
    read_deliveries,
)
from tillhouse.sources.lake import (
    BRONZE,
    GOLD,
    LANDING,
    PROGRESS,
    QUARANTINE,
    REJECTED,
    SILVER,
    Lake,
    compressed_writer,
)
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.tables import create_report_df
from tillhouse.sources.versions import latest_version, new_version

VERSIONS = "versions"

_DELIVERY = ["source_file", "delivery_id", "delivered_at"]
_APPLIED = "applied_deliveries"
_REPLACED = "_is_replaced"
_REPORT = "run_no int, zone string, dataset string, row_count bigint, rows_added bigint, rows_removed bigint"
# Maps each incrementally merged dataset to the feeds whose changed keys make a row stale. Other rows are copied as is.
_DEPENDS_ON = {
    **{(BRONZE, feed.name): [feed] for feed in FEEDS},
    (SILVER, silver.ORDERS_ENRICHED): [ORDERS, CUSTOMERS, PRODUCTS],
    (SILVER, silver.FEEDBACK_ENRICHED): [FEEDBACK, ORDERS],
}

Tables = Mapping[str, DataFrame]
ChangedKeys = Mapping[str, KeySet]


def get_current_lake(lake: Lake) -> Lake | None:
    """Return the latest committed version as a `Lake`, or None if there is none."""
    root = latest_version(lake.spark, lake.path(VERSIONS))
    return Lake(lake.spark, root) if root else None


def read_zone(lake: Lake, zone: str) -> Tables:
    """Read the datasets in one zone of a lake version, keyed by name."""
    if zone == QUARANTINE:
        return {feed.name: read_quarantine(lake, feed) for feed in FEEDS}
    if zone == BRONZE:
        return {feed.name: lake.read(BRONZE, feed.name, feed.struct) for feed in FEEDS}
    names = silver.SILVER_TABLES if zone == SILVER else GOLD_TABLES
    return dict(
        zip(
            names,
            run_concurrently(
                lake.spark, *(partial(lake.read, zone, name) for name in names)
            ),
        )
    )


def _changes(new: Lake, lines: DataFrame, feed: TableSchema) -> DataFrame:
    """Return the latest masked record per key, writing records with a null key to the rejected zone."""
    records = materialize(
        mask_columns(
            parse_feed_rows(lines, feed, keep=ARRIVAL_ORDER_COLUMNS), feed.pii_policy
        )
    )
    new.replace(REJECTED, f"{feed.name}_without_key", records.where(F.isnull(feed.key)))
    return materialize(
        latest_per_key(
            records.where(F.isnotnull(feed.key)), [feed.key], arrival_order()
        ).drop(*ARRIVAL_ORDER_COLUMNS)
    )


def _get_changed_keys(old: Lake, changes: Tables) -> ChangedKeys:
    """Build each feed's changed key set for lookups in the old version, where bronze covers every zone's keys."""
    tables = read_zone(old, BRONZE).values()

    def build_key_set(feed: TableSchema) -> tuple[str, KeySet]:
        return feed.name, KeySet(
            changes[feed.name],
            feed.key,
            [df for df in tables if feed.key in df.columns],
        )

    return dict(
        run_concurrently(old.spark, *(partial(build_key_set, feed) for feed in FEEDS))
    )


def _split_unchanged_and_stale(
    zone: str, name: str, rows: DataFrame, changed: ChangedKeys
) -> tuple[DataFrame, DataFrame]:
    return split_by_keys(rows, [changed[feed.name] for feed in _DEPENDS_ON[zone, name]])


def _stage_affected_rows(old: Lake, changed: ChangedKeys) -> Tables:
    """Materialize existing orders and reviews that changed or whose parent changed, so the lookup runs only once."""
    bronze = read_zone(old, BRONZE)

    def find_affected_rows(feed: TableSchema) -> tuple[str, DataFrame]:
        df = changed[feed.name].mark(bronze[feed.name], _REPLACED)
        df = flag_by_keys(
            df, [changed[fk.parent] for fk in feed.foreign_keys], "_has_new_parent"
        )
        df = df.where(F.col(_REPLACED) | F.col("_has_new_parent"))
        return feed.name, materialize(df.select(*feed.column_names, _REPLACED))

    return dict(
        run_concurrently(
            old.spark,
            *(partial(find_affected_rows, feed) for feed in (ORDERS, FEEDBACK)),
        )
    )


def _diff_datasets(before: Tables, after: Tables) -> dict[str, Change]:
    """Diff each dataset, ignoring the `failed_checks` and `generated_at` metadata columns."""

    def drop_metadata_columns(tables: Tables) -> Tables:
        return {
            name: df.drop("failed_checks", "generated_at")
            for name, df in tables.items()
        }

    return row_changes(drop_metadata_columns(before), drop_metadata_columns(after))


def _with_row_counts(found: Mapping[str, Change], stored: Tables) -> dict[str, Change]:
    """Update diffs computed on a subset of rows with the row counts of the full `stored` tables."""
    return {
        **found,
        **{
            name: found[name]._replace(row_count=df.count())
            for name, df in stored.items()
        },
    }


def _merge_into_bronze(
    old: Lake, new: Lake, changes: Tables, changed: ChangedKeys, affected: Tables
) -> dict[str, Change]:
    unchanged, stale = {}, {}
    for name, df in read_zone(old, BRONZE).items():
        unchanged[name], stale[name] = _split_unchanged_and_stale(
            BRONZE, name, df, changed
        )
    stale |= {
        name: df.where(_REPLACED).drop(_REPLACED) for name, df in affected.items()
    }
    after = new.replace_all(
        BRONZE,
        {
            name: partial(df.unionByName, changes[name])
            for name, df in unchanged.items()
        },
    )
    return _with_row_counts(_diff_datasets(stale, changes), after)


def _merge_into_silver(
    old: Lake,
    new: Lake,
    changes: Tables,
    changed: ChangedKeys,
    affected: Tables,
    as_of: date,
) -> dict[str, Change]:
    before = read_zone(old, SILVER)
    unchanged = {}
    stale = {}
    for name in (silver.ORDERS_ENRICHED, silver.FEEDBACK_ENRICHED):
        unchanged[name], stale[name] = _split_unchanged_and_stale(
            SILVER, name, before[name], changed
        )
    products, customers, orders, _ = read_zone(new, BRONZE).values()

    def get_rows_to_enrich(feed: TableSchema) -> DataFrame:
        return (
            affected[feed.name]
            .where(~F.col(_REPLACED))
            .drop(_REPLACED)
            .unionByName(changes[feed.name])
        )

    def enrich_feedback() -> DataFrame:
        reviews = materialize(get_rows_to_enrich(FEEDBACK))
        order_lookup = orders.select(
            [
                name
                for name in orders.columns
                if name in before[silver.FEEDBACK_ENRICHED].columns
            ]
        )
        return silver.feedback_enriched(
            reviews, measured(prefilter_by_keys(order_lookup, reviews, ORDERS.key))
        )

    def append_unchanged_rows(name: str) -> tuple[str, DataFrame]:
        compressed_writer(unchanged[name]).parquet(
            new.table_path(SILVER, name), mode="append"
        )
        return name, new.read(SILVER, name, unchanged[name].schema)

    builders = {
        silver.ORDERS_ENRICHED: partial(
            silver.orders_enriched, get_rows_to_enrich(ORDERS), customers, products
        ),
        silver.CUSTOMERS_CLEAN: partial(silver.customers_clean, customers, as_of),
        silver.PRODUCTS_CLEAN: partial(silver.products_clean, products),
        silver.FEEDBACK_ENRICHED: enrich_feedback,
    }
    # Diff the new rows before appending the unchanged ones, to avoid scanning the full tables for them.
    diffs = _diff_datasets({**before, **stale}, new.replace_all(SILVER, builders))
    return _with_row_counts(
        diffs,
        dict(
            run_concurrently(
                new.spark, *(partial(append_unchanged_rows, name) for name in unchanged)
            )
        ),
    )


def _update_quarantine(
    old: Lake, new: Lake, changes: Tables, changed: ChangedKeys
) -> dict[str, Change]:
    """Validate only changed and quarantined rows. Upserts never duplicate or delete a key, so the rest stay valid."""
    before = read_zone(old, QUARANTINE)

    def stage_rows_to_validate(name: str) -> tuple[str, DataFrame]:
        unchanged = split_by_keys(before[name].drop("failed_checks"), [changed[name]])[
            0
        ]
        return name, materialize(unchanged.unionByName(changes[name]))

    rows_to_validate = dict(
        run_concurrently(
            new.spark, *(partial(stage_rows_to_validate, name) for name in before)
        )
    )
    return _diff_datasets(
        before,
        quarantine_all(
            new, read_zone(new, BRONZE), is_masked=True, suspects=rows_to_validate
        ),
    )


def _rebuild_gold(old: Lake, new: Lake) -> dict[str, Change]:
    after = build_gold(new)
    return _diff_datasets(
        {name: old.read(GOLD, name, df.schema) for name, df in after.items()}, after
    )


def _to_report_rows(zone: str, found: Mapping[str, Change]) -> list[dict]:
    return [
        {"zone": zone, "dataset": name, **change._asdict()}
        for name, change in found.items()
    ]


def _unchanged_report_rows(lake: Lake, zone: str) -> list[dict]:
    tables = read_zone(lake, zone)
    counts = run_concurrently(lake.spark, *(df.count for df in tables.values()))
    return _to_report_rows(zone, dict(zip(tables, map(Change, counts))))


def _apply(
    old: Lake,
    new: Lake,
    run_log: RunLog,
    lines: DataFrame,
    line_count: int,
    as_of: date,
) -> list[dict]:
    report, row_counts = [], {LANDING: line_count}

    def run_stage(
        name: str,
        source_zone: str,
        target_zone: str,
        refresh: Callable[[], Mapping[str, Change]],
    ) -> None:
        def run_with_metrics() -> Measures:
            report.extend(stage_report := _to_report_rows(target_zone, refresh()))
            row_counts[target_zone] = sum(row["row_count"] for row in stage_report)
            return Measures(row_counts[source_zone], row_counts[target_zone])

        source = LANDING_LINES.name if source_zone == LANDING else new.path(source_zone)
        run_log.record(
            Attempt(name, 1, [source, old.path(target_zone)], [new.path(target_zone)]),
            run_with_metrics,
        )

    latest_records = run_concurrently(
        new.spark, *(partial(_changes, new, lines, feed) for feed in FEEDS)
    )
    changes = {feed.name: df for feed, df in zip(FEEDS, latest_records)}
    changed = _get_changed_keys(old, changes)
    affected = _stage_affected_rows(old, changed)
    run_stage(
        "bronze",
        LANDING,
        BRONZE,
        partial(_merge_into_bronze, old, new, changes, changed, affected),
    )
    run_stage(
        "silver",
        BRONZE,
        SILVER,
        partial(_merge_into_silver, old, new, changes, changed, affected, as_of),
    )
    run_stage(
        "quality",
        BRONZE,
        QUARANTINE,
        partial(_update_quarantine, old, new, changes, changed),
    )
    run_stage("gold", SILVER, GOLD, partial(_rebuild_gold, old, new))
    return report


def apply_deliveries(
    lake: Lake, lines: DataFrame, as_of: date = PERIOD_END
) -> list[dict]:
    """Apply unprocessed feed deliveries and return each dataset's total, added and removed row counts."""
    old = get_current_lake(lake)
    if old is None:
        raise FileNotFoundError(f"{lake.root} has no version to start from")
    applied = old.read(PROGRESS, _APPLIED)
    lines = lines.where(F.col("source_file").isin([feed.source_file for feed in FEEDS]))
    lines = lines.join(applied, _DELIVERY, "left_anti")
    with scratch_scope():
        deliveries = materialize(lines.groupBy(_DELIVERY).count())
        line_count = deliveries.agg(F.sum("count")).first()[0]
        if not line_count:
            return [
                row
                for zone in (BRONZE, SILVER, QUARANTINE, GOLD)
                for row in _unchanged_report_rows(old, zone)
            ]
        with new_version(lake.spark, lake.path(VERSIONS)) as root:
            new = Lake(lake.spark, root)
            new.replace(
                PROGRESS, _APPLIED, applied.unionByName(deliveries.select(_DELIVERY))
            )
            return _apply(
                old,
                new,
                RunLog(lake, root.rpartition("/")[2]),
                lines,
                line_count,
                as_of,
            )


def bootstrap_from_tables(lake: Lake, data_dir: str, as_of: date = PERIOD_END) -> None:
    """Build the initial lake version from the four feed tables, with no deliveries applied."""
    with new_version(lake.spark, lake.path(VERSIONS)) as root:
        initial_lake = Lake(lake.spark, root)
        initial_lake.replace(
            PROGRESS,
            _APPLIED,
            read_deliveries(lake.spark, data_dir).select(_DELIVERY).limit(0),
        )
        bronze = replace_bronze_from_tables(initial_lake, data_dir)
        silver.build_silver(initial_lake, as_of)
        run_concurrently(
            lake.spark,
            partial(quarantine_all, initial_lake, bronze, is_masked=True),
            partial(build_gold, initial_lake),
        )


def medallion_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    first_run_before: datetime = datetime(2026, 6, 6),
) -> DataFrame:
    """Apply the deliveries to the lake in two incremental runs and report each run's changes per dataset."""
    lake = Lake.open(spark, lake_root)
    lines = read_deliveries(spark, data_dir)
    if get_current_lake(lake) is None:
        bootstrap_from_tables(lake, data_dir)
    runs = enumerate(
        [
            lines.where(F.col("delivered_at") < timestamp_ntz_lit(first_run_before)),
            lines,
        ],
        start=1,
    )
    report_rows = [
        {"run_no": run_no, **row}
        for run_no, batch in runs
        for row in apply_deliveries(lake, batch)
    ]
    return create_report_df(spark, report_rows, _REPORT)
