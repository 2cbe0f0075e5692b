"""Distribution drift between each delivery and its feed's baseline table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numeric import INTEGER_DECIMAL_TYPE
from tillhouse.operators.frames import union_all
from tillhouse.operators.ordering import running_total
from tillhouse.schema.feeds import FEEDS
from tillhouse.schema.rules import AllowedValues, Range
from tillhouse.schema.table import TableSchema
from tillhouse.sources.deliveries import parse_feed_rows, read_deliveries
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table

_COLUMN_KEYS = ["table_name", "column_name"]
_DELIVERY_COLUMN_KEYS = ["table_name", "delivery_id", "column_name"]


def _unpivot_checked_columns(
    df: DataFrame, feed: TableSchema, *id_columns: str
) -> DataFrame:
    """Unpivot checked columns to one row per value, in `text` for `AllowedValues` rules or `number` for `Range` rules."""

    def build_value_struct(rule: AllowedValues | Range) -> Column:
        value, null = F.col(rule.column), F.lit(None)
        text, number = (null, value) if isinstance(rule, Range) else (value, null)
        name = F.lit(rule.column).alias("column_name")
        return F.struct(
            name,
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        )

    value_structs = F.array(
        *(
            build_value_struct(rule)
            for rule in feed.checks
            if isinstance(rule, (AllowedValues, Range))
        )
    )
    return df.select(
        F.lit(feed.name).alias("table_name"), *id_columns, F.inline(value_structs)
    )


def _histogram(df: DataFrame, count_col: str) -> DataFrame:
    """Count the occurrences of each value. Null values keep their row, with a count of 0."""
    return materialize(
        df.groupBy(df.columns).agg(
            (F.count("text") + F.count("number")).alias(count_col)
        )
    )


def delivery_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift, which row-level checks cannot detect, per delivery and checked column.

    Uses total variation distance for categorical columns and the Kolmogorov-Smirnov statistic for numeric ones.
    Both evaluate the baseline only at the delivered values, so it is never replicated per delivery.
    """
    lines = read_deliveries(spark, data_dir)
    baseline = _histogram(
        union_all(
            _unpivot_checked_columns(read_table(spark, data_dir, feed), feed)
            for feed in FEEDS
        ),
        "usual",
    )
    delivered = _histogram(
        union_all(
            _unpivot_checked_columns(parse_feed_rows(lines, feed), feed, "delivery_id")
            for feed in FEEDS
        ),
        "own",
    )
    totals = delivered.groupBy(_DELIVERY_COLUMN_KEYS).agg(
        F.sum("own").alias("delivered_values")
    )
    totals = totals.join(
        baseline.groupBy(_COLUMN_KEYS).agg(F.sum("usual").alias("baseline_values")),
        _COLUMN_KEYS,
        "left",
    )
    totals = materialize(totals.fillna({"baseline_values": 0}))

    def scaled_difference(delivered_count: Column, baseline_count: Column) -> Column:
        """Return the delivered minus the baseline proportion, multiplied by both totals to keep it an integer."""
        return delivered_count.cast(INTEGER_DECIMAL_TYPE) * F.col(
            "baseline_values"
        ) - baseline_count.cast(INTEGER_DECIMAL_TYPE) * F.col("delivered_values")

    def select_values(histogram: DataFrame, value_col: str) -> DataFrame:
        return histogram.where(F.isnotnull(value_col)).drop(
            "number" if value_col == "text" else "text"
        )

    delivered_count = F.col("own")
    baseline_count = F.zeroifnull("usual")
    categorical_df = select_values(delivered, "text").join(
        select_values(baseline, "text"), [*_COLUMN_KEYS, "text"], "left"
    )
    total_variation = F.sum(
        F.greatest(scaled_difference(delivered_count, baseline_count), F.lit(0))
    )

    numeric_df, value_keys = select_values(delivered, "number"), [
        *_COLUMN_KEYS,
        "number",
    ]
    baseline_cdf = union_all(
        [select_values(baseline, "number"), numeric_df.select(value_keys)]
    )
    baseline_cdf = running_total(
        baseline_cdf.groupBy(value_keys).agg(F.sum(baseline_count).alias("usual")),
        _COLUMN_KEYS,
        "number",
        "usual",
    )
    numeric_df = running_total(numeric_df, _DELIVERY_COLUMN_KEYS, "number", "own").join(
        baseline_cdf, value_keys
    )
    delivered_cumulative = F.col("own_so_far")
    baseline_cumulative = F.col("usual_so_far")
    cdf_differences = scaled_difference(
        delivered_cumulative, baseline_cumulative
    ), scaled_difference(
        delivered_cumulative - delivered_count, baseline_cumulative - baseline_count
    )
    ks_statistic = F.max(F.greatest(*map(F.abs, cdf_differences)))

    scaled_distances = union_all(
        df.join(totals, _DELIVERY_COLUMN_KEYS)
        .groupBy(_DELIVERY_COLUMN_KEYS)
        .agg(metric.cast("double").alias("gap"))
        for df, metric in (
            (categorical_df, total_variation),
            (numeric_df, ks_statistic),
        )
    )
    scale = (
        F.col("baseline_values").cast(INTEGER_DECIMAL_TYPE) * F.col("delivered_values")
    ).cast("double")
    return totals.join(scaled_distances, _DELIVERY_COLUMN_KEYS, "left").select(
        *_DELIVERY_COLUMN_KEYS,
        "baseline_values",
        "delivered_values",
        F.try_divide("gap", scale).alias("distance")
    )
