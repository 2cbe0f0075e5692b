"""Spark helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import lengths_to_offsets, run_offsets
from tillhouse.session import default_settings
from tillhouse.sources.scratch import materialize

# To bound memory use, a task processes about this many bytes of text at a time, plus at most one document.
SLICE_BYTES = 2 << 20
# With Spark's default 64 MB batch limit, each task uses several times that much memory, half of it off-heap.
BATCH_BYTES = 8 << 20

_BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and clean up its shuffle files."""
    with default_settings(frame.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(frame)


def hint_shuffle_hash(build_side: DataFrame) -> DataFrame:
    """Mark a narrow DataFrame as the build side of a shuffle hash join with wide text or array rows.

    It grows with the corpus, which rules out a broadcast, and a hash join avoids sorting the wide rows.
    """
    return build_side.hint("shuffle_hash")


def text_digest() -> Column:
    """Return a 128-bit digest of `text`, treating null as the empty string."""
    return F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32)


def whole_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def row_without_text() -> Column:
    """Return a lightweight `whole_row`. `text` is zeroed rather than dropped because it may be the only column."""
    return F.struct("*").withField("text", F.lit(0)).alias("row")


def unpack_row_with_columns(frame: DataFrame, *names: str) -> DataFrame:
    """Unpack a `whole_row` struct and append the named columns, replacing any fields with the same name."""
    row_fields = [
        name for name in frame.schema["row"].dataType.names if name.lower() not in names
    ]
    return frame.select(
        *(F.col("row")[name].alias(name) for name in row_fields), *names
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema. Call this on the driver, as parsing requires the session."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with exactly this schema from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_batches(
    frame: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` to wide rows, setting the session's batch size limit if it is unset.

    The limit stays set because the result is evaluated lazily.
    """
    if frame.sparkSession.conf.get(_BATCH_LIMIT_KEY, None) is None:
        frame.sparkSession.conf.set(_BATCH_LIMIT_KEY, BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # Python workers are reused, so memory retained by Arrow's pool would add to the footprint of later tasks.
        pa.default_memory_pool().release_unused()

    return frame.mapInArrow(process_partition, schema)


def text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty slices with about `max_bytes` of `text` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_offsets = run_offsets(lengths_to_offsets(sizes)[:-1] // max_bytes)
        for start, length in zip(slice_offsets, np.diff(slice_offsets)):
            yield batch.slice(start, length)


def annotate(
    docs: DataFrame,
    measure: Callable[[pa.Array], Sequence],
    ddl: str,
    keep_text: bool = True,
) -> DataFrame:
    """Add the columns declared in `ddl`, which `measure` computes from each slice of texts, one value per text.

    New columns replace input columns with the same name. If `keep_text` is false, the input texts are
    not sent back to the JVM.
    """
    added_schema = StructType.fromDDL(ddl)
    added_arrow_schema = arrow_schema(ddl)
    input_fields = [field for field in docs.schema if keep_text or field.name != "text"]
    schema = StructType(
        list(
            {
                field.name.lower(): field for field in [*input_fields, *added_schema]
            }.values()
        )
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            added = record_batch(measure(batch["text"]), added_arrow_schema)
            yield pa.record_batch(
                {
                    name: (added if name in added_schema.names else batch)[name]
                    for name in schema.names
                }
            )

    return map_batches(docs, process_partition, schema)


def summarize_slices(
    docs: DataFrame,
    summarize: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `summarize` to each slice of documents and return the resulting rows with schema `ddl`."""
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes):
            yield record_batch(summarize(batch), schema)

    return map_batches(docs, process_partition, ddl)
