"""Streaming aggregation of the step log into per-step state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schema.platform import FAILED, STARTED, SUCCESS
from tillhouse.sources.increments import UpsertTable
from tillhouse.sources.lake import AUDIT, Lake
from tillhouse.streaming.runtime import distinct_rows, start_stream

_STEP_KEYS = ("run_id", "agent", "step_name")
_STEP_STATE_DDL = """
    run_id string, agent string, step_name string, starts bigint, successes bigint, failures bigint,
    unfinished bigint, last_status string, last_at timestamp_ntz
"""
# Tie-breaker for events with the same timestamp: statuses later in this list take precedence.
_STATUS_PRECEDENCE = [STARTED, SUCCESS, FAILED]


def step_state_table(lake: Lake) -> UpsertTable:
    """Return the table holding each step's start, success and failure counts and latest status."""
    return UpsertTable(
        lake.spark, lake.path(AUDIT, "step_state"), _STEP_STATE_DDL, _STEP_KEYS
    )


def start_step_monitor(
    lines: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each step's state per run. Handles duplicate and out-of-order events."""
    status = F.col("status")
    events = distinct_rows(
        lines.where(status.isin(_STATUS_PRECEDENCE)),
        [*_STEP_KEYS, "logged_at", "status"],
    )
    starts, successes, failures = (
        F.count_if(status == name) for name in (STARTED, SUCCESS, FAILED)
    )
    latest_event = F.max(
        F.struct(
            "logged_at", F.array_position(F.lit(_STATUS_PRECEDENCE), status), "status"
        )
    )
    states = events.groupBy(*_STEP_KEYS).agg(
        starts.alias("starts"),
        successes.alias("successes"),
        failures.alias("failures"),
        F.greatest(starts - successes - failures, F.lit(0)).alias("unfinished"),
        latest_event["status"].alias("last_status"),
        latest_event["logged_at"].alias("last_at"),
    )
    return start_stream(
        states, lake, "step_monitor", step_state_table(lake).upsert, every, "update"
    )


def find_failed_or_unfinished_steps(lake: Lake) -> DataFrame:
    """Return steps that have failed at least once or have started more often than they have finished."""
    return (
        step_state_table(lake)
        .read()
        .where((F.col("failures") > 0) | (F.col("unfinished") > 0))
    )
