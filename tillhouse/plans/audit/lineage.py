"""Queries over the lineage log, where each entry links all of a stage's inputs to all of its outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.graph import find_nearest_origins, find_reachable_pairs
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizing import measured
from tillhouse.schema.feeds import CUSTOMERS
from tillhouse.schema.platform import FAILED, LINEAGE_LOG, PARTIAL, SUCCESS
from tillhouse.sources.lake import AUDIT, Lake
from tillhouse.sources.tables import read_table


def _wrote_data() -> Column:
    return F.col("status").isin(SUCCESS, PARTIAL)


def explode_dataset_edges(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row per distinct edge from input dataset `src` to output dataset `dst`."""
    return (
        entries.withColumn("src", F.explode(F.array_distinct("inputs")))
        .withColumn("dst", F.explode(F.array_distinct("outputs")))
        .dropna(subset=["src", "dst"])
    )


def _build_dataset_graph(entries: DataFrame) -> DataFrame:
    """Build the edge list. Every run of a stage logs the same inputs and outputs, so deduplicate before exploding."""
    return explode_dataset_edges(entries.select("inputs", "outputs").distinct())


def lineage_dataset_edges(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Append the log to the lineage archive and aggregate its edges by input dataset, output dataset and stage.

    The archive is append-only. Entries are deduplicated on read, so archiving a log twice gives the same result.
    """
    archive = Lake.open(spark, lake_root).append(
        AUDIT, "lineage_archive", read_table(spark, data_dir, LINEAGE_LOG)
    )
    return (
        explode_dataset_edges(archive.distinct())
        .groupBy(
            F.col("src").alias("input_dataset"),
            F.col("dst").alias("output_dataset"),
            "agent",
        )
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("status") == FAILED).alias("failed_entries"),
            F.count_distinct("run_id").alias("runs"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )


def stale_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each written dataset as stale if a direct input of its latest build has since been rewritten."""
    writes = (
        read_table(spark, data_dir, LINEAGE_LOG)
        .where(_wrote_data())
        .select(F.explode("outputs").alias("dataset"), "logged_at", "inputs")
        .where(F.isnotnull("dataset"))
    )
    last_writes = measured(
        writes.groupBy("dataset").agg(F.max("logged_at").alias("last_written_at"))
    )
    other_inputs = F.array_remove("inputs", F.col("dataset"))
    latest_inputs = (
        lookup_join(writes, last_writes, "dataset")
        .where(F.col("logged_at") == F.col("last_written_at"))
        .select(
            "dataset", "last_written_at", F.explode_outer(other_inputs).alias("input")
        )
        .distinct()
    )
    newer_input_count = F.count_if(F.col("input_written_at") > F.col("last_written_at"))
    return (
        lookup_join(
            measured(latest_inputs),
            last_writes.toDF("input", "input_written_at"),
            "input",
        )
        .groupBy("dataset", "last_written_at")
        .agg(
            F.count("input").alias("input_count"),
            newer_input_count.alias("newer_inputs"),
            (newer_input_count > 0).alias("is_stale"),
        )
    )


def lineage_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's direct and transitive downstream datasets, with the minimum hop count to each."""
    edges = _build_dataset_graph(
        read_table(spark, data_dir, LINEAGE_LOG).where(_wrote_data())
    )
    return find_reachable_pairs(edges).toDF("dataset", "downstream_dataset", "hops")


def unmasked_data_trace(
    spark: SparkSession, data_dir: str, masking_stage: str = "governance"
) -> DataFrame:
    """Return the datasets derived from a raw customer file without passing through the masking stage.

    Failed attempts are included, since they may have written data before failing.
    """
    edges = _build_dataset_graph(
        read_table(spark, data_dir, LINEAGE_LOG).where(F.col("agent") != masking_stage)
    )
    unmasked = find_nearest_origins(
        edges, lambda name: name.endswith(f"/{CUSTOMERS.source_file}")
    )
    return unmasked.select(
        F.col("node").alias("dataset"), F.col("hops").cast("int"), "origin"
    )
