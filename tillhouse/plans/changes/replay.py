"""Release orders quarantined for an unknown customer or product once the master record arrives."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.joins import KeySample, lookup_join
from tillhouse.operators.quality import validate_rows
from tillhouse.operators.sizing import measured
from tillhouse.schema.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.sources.deliveries import parse_feed_rows, read_deliveries
from tillhouse.sources.increments import AppendTable, SnapshotTable
from tillhouse.sources.lake import QUARANTINE, Lake
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table

MASTER_FEEDS = (CUSTOMERS, PRODUCTS)
RELEASED, HELD = "released", "held"
_ORPHAN_SCHEMA = f"{ORDERS.ddl}, waiting_for string, last_arrival timestamp_ntz"


def _is_waiting_for(key: str) -> Column:
    return F.find_in_set(F.lit(key), "waiting_for") > 0


class OrphanQuarantine:
    """Track quarantined orphan orders in `held` and resolved ones in `released`.

    A replay writes released orders under the `held` version it read before publishing the next version.
    If it fails between the two writes, a retry overwrites the same output, so no order is released twice.
    """

    def __init__(self, lake: Lake):
        self.held = SnapshotTable(
            lake.spark, lake.path(QUARANTINE, "orphan_orders"), _ORPHAN_SCHEMA
        )
        self.released = AppendTable(
            lake.spark, lake.path(QUARANTINE, "released_orders"), _ORPHAN_SCHEMA
        )

    def hold(
        self, orders: DataFrame, customers: DataFrame, products: DataFrame
    ) -> None:
        """Initialize the quarantine with orphan orders, listing their unmatched foreign keys in `waiting_for`."""
        validation = validate_rows(
            orders,
            ORDERS.foreign_keys,
            {CUSTOMERS.name: customers, PRODUCTS.name: products},
        )
        sorted_rules = sorted(validation.rules, key=lambda rule: rule.column)
        waiting_for = concat_matching_names(
            {rule.column: validation.fails(rule) for rule in sorted_rules}
        )
        orphans = validation.rows.where(validation.is_bad)
        null_arrival = F.lit(None).cast("timestamp_ntz").alias("last_arrival")
        self.held.publish(
            orphans.select(
                *orders.columns, waiting_for.alias("waiting_for"), null_arrival
            )
        )

    def replay(self, lines: DataFrame) -> None:
        """Release orders whose missing master records have all arrived, timestamped with the latest arrival."""
        version = self.held.steps()[-1]
        held = self.held.read()
        rechecked = held
        arrived_at = {}
        sample = KeySample(held, *(master.key for master in MASTER_FEEDS))
        for master in MASTER_FEEDS:
            records = parse_feed_rows(lines, master, keep=["delivered_at"])
            arrivals = records.groupBy(master.key).agg(
                F.min("delivered_at").alias(f"{master.key}_arrived")
            )
            rechecked = lookup_join(rechecked, measured(arrivals), master.key, sample)
            arrived_at[master.key] = F.when(
                _is_waiting_for(master.key), F.col(f"{master.key}_arrived")
            )
        updates = {
            "last_arrival": F.greatest("last_arrival", *arrived_at.values()),
            "waiting_for": concat_matching_names(
                {
                    key: _is_waiting_for(key) & ts.isNull()
                    for key, ts in arrived_at.items()
                }
            ),
        }
        rechecked = materialize(
            rechecked.withColumns(updates).drop(
                *(f"{key}_arrived" for key in arrived_at)
            )
        )
        is_resolved = F.col("waiting_for") == ""
        self.released.write(rechecked.where(is_resolved), version)
        self.held.write(rechecked.where(~is_resolved), version + 1)


def quarantine_replay(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Recheck orphan orders against incoming master records and report each as released or held."""
    quarantine = OrphanQuarantine(Lake.open(spark, lake_root))
    if not quarantine.held.steps():
        quarantine.hold(
            *(read_table(spark, data_dir, feed) for feed in (ORDERS, *MASTER_FEEDS))
        )
    quarantine.replay(read_deliveries(spark, data_dir))
    is_released = F.col("waiting_for") == ""
    return (
        quarantine.released.read()
        .unionByName(quarantine.held.read())
        .select(
            "order_id",
            "customer_id",
            "product_id",
            F.when(is_released, RELEASED).otherwise(HELD).alias("outcome"),
            F.when(is_released, F.col("last_arrival")).alias("released_at"),
            "waiting_for",
        )
    )
