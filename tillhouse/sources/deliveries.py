"""Read and parse nightly CSV deliveries, stored as one row per record along with its file's header.

Headers drift between files, so each record is parsed against its own header. This needs only a projection,
with no shuffle, and works on both streaming and batch DataFrames.
"""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.cells import plain_header, split_fields
from tillhouse.operators.conform import cast_to_schema
from tillhouse.operators.sizing import spread
from tillhouse.schema.platform import LANDING_LINES
from tillhouse.schema.table import TableSchema
from tillhouse.sources.tables import read_table

RECORD_ID_COLUMNS = ("delivery_id", "line_no")
ARRIVAL_ORDER_COLUMNS = ("delivered_at", *RECORD_ID_COLUMNS)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered records and partition them for parsing, which costs far more per row than reading."""
    return spread(read_table(spark, data_dir, LANDING_LINES))


def arrival_order() -> Column:
    """Return an oldest-to-newest sort key. Files can arrive late, so delivery time takes precedence over delivery id."""
    return F.struct(*ARRIVAL_ORDER_COLUMNS)


def filter_feed_records(lines: DataFrame, schema: TableSchema) -> DataFrame:
    """Filter delivered records to a single feed."""
    return lines.where(F.col("source_file") == schema.source_file)


def parse_raw_fields(
    records: DataFrame, schema: TableSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns, then each schema column as an unquoted string. Missing fields are null.

    Each `record_text` is parsed against its `header_line`. Names must match exactly; duplicates use the first match.
    """
    header = F.col("header_line")
    drifted_header = F.col("drifted_header")
    has_drifted = header != ",".join(schema.column_names)
    records = records.withColumn(
        "drifted_header", F.when(has_drifted, plain_header(header))
    )

    def map_to_columns(fields: Column) -> Column:
        def get_field(schema_index: int, name: str) -> Column:
            index = F.coalesce(
                F.find_in_set(F.lit(name), drifted_header) - 1, F.lit(schema_index)
            )
            return F.get(fields, index).alias(name)

        return F.struct(*starmap(get_field, enumerate(schema.column_names)))

    # Using a generator stops Spark from duplicating the split expression in every downstream filter on a field.
    return records.select(
        *keep,
        F.inline(
            F.transform(F.array(split_fields(F.col("record_text"))), map_to_columns)
        )
    )


def parse_feed_raw_fields(
    lines: DataFrame, schema: TableSchema, keep: Sequence[str] = RECORD_ID_COLUMNS
) -> DataFrame:
    """Apply `parse_raw_fields` to one feed's records."""
    return parse_raw_fields(filter_feed_records(lines, schema), schema, keep)


def parse_feed_rows(
    lines: DataFrame, schema: TableSchema, keep: Sequence[str] = RECORD_ID_COLUMNS
) -> DataFrame:
    """Parse one feed's records into typed, unmasked rows. Missing and unparseable values are null."""
    return cast_to_schema(parse_feed_raw_fields(lines, schema, keep), schema)
