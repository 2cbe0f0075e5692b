"""Evaluate data quality rules: count failures, flag failing rows, and compute a quality score.

All row rules for a table share one scan. Key rules work on row counts per key, so a duplicate or orphan
key is shuffled as one row per task, however often it occurs.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.numeric import from_hundredths, rounded_quotient, rounded_ratio
from tillhouse.operators.conform import replace_nan_with_null
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import KeySample, lookup_join
from tillhouse.operators.sizing import measured
from tillhouse.schema.rules import ForeignKey, RowRule, Rule, UniqueKey

RATE_PLACES = 4
_RATE_SCALE = 10**RATE_PLACES
_QUARANTINING = "_quarantining_failures"
_NOTED = "_noted_failures"


def get_applicable_rules(
    rules: Iterable[Rule], df: DataFrame, parents: Mapping[str, DataFrame]
) -> list[Rule]:
    """Return the rules whose columns exist in `df` and, for foreign keys, in the parent. Others are skipped."""

    def is_applicable(rule: Rule) -> bool:
        if isinstance(rule, ForeignKey):
            if (
                rule.parent not in parents
                or rule.column not in parents[rule.parent].columns
            ):
                return False
        return set(rule.columns) <= set(df.columns)

    return [rule for rule in rules if is_applicable(rule)]


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated value of `key`, including null, with its `row_count`."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def find_orphan_keys(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return each non-null value of `key` that is missing from the parent table, with its `row_count`.

    Both sides are unioned and aggregated together, which takes a single shuffle and no join.
    """
    child_keys = df.select(
        key, F.lit(1).alias("child_rows"), F.lit(False).alias("is_parent")
    )
    parent_keys = parent_df.select(
        key, F.lit(0).alias("child_rows"), F.lit(True).alias("is_parent")
    )
    return (
        child_keys.unionByName(parent_keys)
        .where(F.isnotnull(key))
        .groupBy(key)
        .agg(
            F.sum("child_rows").alias("row_count"),
            F.bool_or("is_parent").alias("has_parent"),
        )
        .where(~F.col("has_parent"))
        .drop("has_parent")
    )


def _find_violating_keys(
    df: DataFrame, rule: Rule, parents: Mapping[str, DataFrame]
) -> DataFrame:
    if isinstance(rule, ForeignKey):
        return find_orphan_keys(df, parents[rule.parent], rule.column)
    return find_duplicate_keys(df, rule.column)


def _failure_column_name(rule: Rule) -> str:
    return _QUARANTINING if rule.quarantines else _NOTED


@dataclass(frozen=True)
class CheckedRows:
    """Validation result: `rows` holds each input row once, with its `columns` and the names of its failed `rules`.

    The names are stored in two string columns, one for quarantining rules and one for the rest. This avoids a flag
    column per rule: once a filter combines n aliased flags, Spark infers 2^n constraints from it.
    """

    rows: DataFrame
    columns: Sequence[str]
    rules: Sequence[Rule]

    @property
    def is_bad(self) -> Column:
        """Whether the row fails a quarantining rule."""
        return F.col(_QUARANTINING) != ""

    def fails(self, rule: Rule) -> Column:
        """Return whether the row fails `rule`."""
        return F.find_in_set(F.lit(rule.name), _failure_column_name(rule)) > 0

    def tallies(self) -> list[Column]:
        """Return aggregates over `rows`: the `bad_rows` count and a `failures` array with one count per rule."""
        return [
            F.count_if(self.is_bad).alias("bad_rows"),
            F.array([F.count_if(self.fails(rule)) for rule in self.rules]).alias(
                "failures"
            ),
        ]

    def bad_rows(self, observation: Observation | None = None) -> DataFrame:
        """Return the rows to quarantine, including duplicates, with sorted, comma-separated `failed_checks`.

        If given, `observation` collects the `tallies` metrics during the first action on the result.
        """
        df = self.rows
        if observation is not None:
            # Observed aggregates are interpreted rather than code-generated, so filter to failing rows first.
            has_failure = self.is_bad | (F.col(_NOTED) != "")
            df = df.where(has_failure).observe(observation, *self.tallies())
        rule_names = F.sort_array(F.split(F.rtrim(_QUARANTINING, F.lit(",")), ","))
        return df.where(self.is_bad).select(
            *self.columns, F.array_join(rule_names, ",").alias("failed_checks")
        )

    def valid_rows(self) -> DataFrame:
        """Return the rows that pass every quarantining rule."""
        return self.rows.where(~self.is_bad).select(*self.columns)


def _add_failures(df: DataFrame, conditions: Mapping[Rule, Column]) -> DataFrame:
    """Append the name of each rule whose failure condition is true to the matching failure column."""

    def append_rule_names(name: str) -> Column:
        failed = (
            F.when(cond, f"{rule.name},")
            for rule, cond in conditions.items()
            if _failure_column_name(rule) == name
        )
        return F.concat_ws("", *([name] if name in df.columns else []), *failed)

    return df.withColumns(
        {name: append_rule_names(name) for name in (_QUARANTINING, _NOTED)}
    )


def validate_rows(
    df: DataFrame, rules: Iterable[Rule], parents: Mapping[str, DataFrame]
) -> CheckedRows:
    """Annotate each row with the rules it fails.

    Row rules are evaluated first, so columns the caller does not need can be pruned before the joins. For key rules,
    only the violating keys are joined back. There are usually few, in which case the table is not shuffled.
    """
    df = replace_nan_with_null(df)
    rules = get_applicable_rules(rules, df, parents)
    rule_names = [rule.name for rule in rules]
    if len(set(rule_names)) < len(rule_names) or any(
        "," in name for name in rule_names
    ):
        raise ValueError(
            f"rule names must be distinct and free of commas: {rule_names}"
        )
    flagged_df = _add_failures(
        df, {rule: rule.fails() for rule in rules if isinstance(rule, RowRule)}
    )
    key_rules = [rule for rule in rules if not isinstance(rule, RowRule)]
    key_conditions = {}
    sample = KeySample(df, *(rule.column for rule in key_rules))
    for index, rule in enumerate(key_rules):
        flag_col = f"_offends_{index}"
        violations = measured(
            _find_violating_keys(df, rule, parents).select(
                rule.column, F.lit(True).alias(flag_col)
            )
        )
        flagged_df = lookup_join(flagged_df, violations, rule.column, sample)
        key_conditions[rule] = F.col(flag_col)
        if isinstance(rule, UniqueKey):
            has_duplicate_nulls = (
                violations.where(F.isnull(rule.column)).agg(F.count("*") > 0).scalar()
            )
            key_conditions[rule] |= F.isnull(rule.column) & has_duplicate_nulls
    checked_df = _add_failures(flagged_df, key_conditions).select(
        *df.columns, _QUARANTINING, _NOTED
    )
    return CheckedRows(checked_df, df.columns, rules)


def count_failures(
    df: DataFrame, rules: Iterable[Rule], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per applicable rule, with `check_no`, `check_name`, `rows_failed` and `total_rows`.

    This is cheaper than `validate_rows`, since no keys are joined back to the table.
    """
    df = replace_nan_with_null(df)
    rules = get_applicable_rules(rules, df, parents)
    failures = [
        F.count_if(rule.fails()) if isinstance(rule, RowRule) else F.lit(0)
        for rule in rules
    ]
    row_failures = explode_failure_counts(
        df.agg(F.count("*").alias("total_rows"), F.array(failures).alias("failures"))
    )
    key_failures = (
        _find_violating_keys(df, rule, parents).select(
            F.lit(index).alias("check_no"), F.col("row_count").alias("rows_failed")
        )
        for index, rule in enumerate(rules)
        if not isinstance(rule, RowRule)
    )
    return (
        union_all([row_failures, *key_failures])
        .groupBy("check_no")
        .agg(
            F.sum("rows_failed").alias("rows_failed"),
            F.max("total_rows").alias("total_rows"),
        )
        .withColumn(
            "check_name",
            F.get(
                F.lit([rule.name for rule in rules]).cast("array<string>"), "check_no"
            ),
        )
    )


def explode_failure_counts(counts: DataFrame) -> DataFrame:
    """Explode the `failures` array into one row per rule, with `check_no` and `rows_failed`."""
    failures = F.col("failures").cast("array<bigint>")
    return counts.select(
        "*", F.posexplode(failures).alias("check_no", "rows_failed")
    ).drop("failures")


def with_check_results(counts: DataFrame) -> DataFrame:
    """Add `passed` and `fail_rate`. `passed` uses the failure count, because the rate can round to zero."""
    rate = rounded_ratio(F.col("rows_failed"), F.col("total_rows"), RATE_PLACES)
    return counts.withColumns(
        {"passed": F.col("rows_failed") == 0, "fail_rate": F.zeroifnull(rate)}
    )


def quality_score_aggregates() -> list[Column]:
    """Return the `dq_score`, `total_checks` and `failed_checks` aggregates for `with_check_results` output.

    The score is 100 minus the mean failure rate as a percentage, or 100 if there are no checks. Rates have four
    decimal places, so they scale to integer hundredths of a point, which keeps the score exact.
    """
    check_count = F.count("passed")
    penalty = F.sum(F.rint(F.col("fail_rate") * _RATE_SCALE).cast("bigint"))
    score = from_hundredths(
        rounded_quotient(check_count * _RATE_SCALE - penalty, check_count)
    )
    return [
        F.coalesce(score, F.lit(100.0)).alias("dq_score"),
        check_count.cast("int").alias("total_checks"),
        F.count_if(~F.col("passed")).cast("int").alias("failed_checks"),
    ]
