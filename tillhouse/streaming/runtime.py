"""Shared streaming utilities: file sources, triggers, state store settings and checkpointing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.hashing import row_hash
from tillhouse.schema.platform import TableLayout
from tillhouse.schema.table import TableSchema
from tillhouse.session import default_settings
from tillhouse.sources.lake import PROGRESS, Lake
from tillhouse.sources.scratch import scratch_scope

FILES_PER_BATCH = 1000

# Without a watermark, state outgrows the heap, so use RocksDB and checkpoint only its changelog.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table: TableSchema | TableLayout,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving in `folder` as a stream, using the table's declared schema."""
    return (
        spark.readStream.schema(table.struct)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def distinct_rows(stream_df: DataFrame, keep: list[str]) -> DataFrame:
    """Deduplicate a stream on all columns and return the `keep` columns.

    The state store holds a 128-bit hash of each row rather than the full row, which may contain long strings.
    """
    hash_cols = {f"_half_{seed}": row_hash(stream_df.columns, seed) for seed in (0, 1)}
    return (
        stream_df.withColumns(hash_cols)
        .select(*keep, *hash_cols)
        .dropDuplicates(list(hash_cols))
        .select(keep)
    )


def start_stream(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    write_batch: Callable[[DataFrame, int], object],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query with trigger interval `every`. If it is None, process all available data and stop.

    After a failure Spark replays the same rows with the same batch id, so `write_batch` must be idempotent and
    overwrite any earlier output for that id. Scratch tables are released at the end of each micro-batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with default_settings(stream_df.sparkSession, STATE_STORE_SETTINGS):
        return writer.start(checkpointLocation=lake.path(PROGRESS, "streams", name))
