r"""Rebuild conversations from their event logs and render them for training, using only built-in Spark functions.

An event has a `conv_id`; the `turn` and `message_id` of the message it applies to; a `sequence` number; and a
`kind`, a `role` and a `text`. The kinds are:

- `message`, `edit` and `regenerate`, which overwrite the message's text;
- `delta`, which appends to the message's text, as in streamed output; and
- `delete`, which removes the message until a later event overwrites it.

A turn is rendered as `### role:`, a newline, the text, `</turn>` and a newline. To prevent turn injection, roles and
texts are escaped: backslashes are doubled and a backslash is inserted into each delimiter, as in `##\#` and `<\/turn>`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MESSAGE = "message"
EDIT = "edit"
REGENERATE = "regenerate"
DELTA = "delta"
DELETE = "delete"
# Conversations are resolved and rendered in parts of this many turns to limit task and row size.
TURNS_PER_PART = 64

_OPENER, _AFTER_ROLE, _CLOSER = "### ", ":\n", "</turn>\n"
_TEXT_ESCAPE_PATTERN = r"\\|(?<=##)#|(?<=<)/(?=turn>)"
_ROLE_ESCAPE_PATTERN = rf"{_TEXT_ESCAPE_PATTERN}|\n"


def _escape(content: Column, pattern: str) -> Column:
    return F.regexp_replace(content, pattern, r"\\$0")


def unescape(content: Column) -> Column:
    """Reverse the escaping applied during rendering."""
    return F.regexp_replace(content, r"(?s)\\(.)", "$1")


def resolve_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay events to get the final state of each message: `conv_id`, `part`, `turn`, `role` and `text`.

    Events may arrive out of order and are deduplicated. They are ordered by `sequence` (nulls first); on ties, deltas
    come last, and text breaks any remaining ties. A message takes its latest non-null role, or an empty string.
    Null text is treated as empty, null IDs and turns are valid grouping keys, and a null turn has a null part.
    Unknown event kinds and extra columns are ignored.
    """
    is_delta = F.col("kind") == DELTA
    valid_events = events.where(
        F.col("kind").isin(MESSAGE, EDIT, REGENERATE, DELTA, DELETE)
    ).select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        *("turn", "message_id", "sequence", "kind", "role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    valid_events = valid_events.distinct().withColumn(
        "order", F.struct("sequence", is_delta, "text", "kind", "role")
    )

    message_keys = ("conv_id", "part", "turn", "message_id")
    last_reset = F.max(F.when(~is_delta, F.col("order"))).over(
        Window.partitionBy(*message_keys)
    )
    events_with_reset = valid_events.repartition("conv_id", "part").withColumn(
        "reset", last_reset
    )
    is_current = F.isnull("reset") | (F.col("order") >= F.col("reset"))
    current_events = F.sort_array(F.collect_list(F.when(is_current, F.col("order"))))
    messages = events_with_reset.groupBy(*message_keys).agg(
        F.coalesce(
            F.max(F.when(F.isnotnull("role"), F.col("order")))["role"], F.lit("")
        ).alias("role"),
        current_events.alias("current"),
    )
    active_messages = messages.where(F.col("current")[0]["kind"] != DELETE)
    return active_messages.select(
        "conv_id",
        "part",
        "turn",
        "role",
        F.array_join("current.text", "").alias("text"),
    )


def render_conversations(
    messages: DataFrame, loss_role: str = "assistant"
) -> DataFrame:
    """Return one row per `conv_id` and `part`, with the rendered `text` and the `loss_spans` of `loss_role` messages.

    Spans are measured in code points and have exclusive ends. To rebuild a conversation, concatenate its parts in
    ascending order, nulls last. Messages in the same turn are ordered by role and text.
    """
    header = F.concat(
        F.lit(_OPENER), _escape(F.col("role"), _ROLE_ESCAPE_PATTERN), F.lit(_AFTER_ROLE)
    )
    body = _escape(F.col("text"), _TEXT_ESCAPE_PATTERN)
    part_window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    body_end = F.sum(F.length("block")).over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - len(_CLOSER)
    blocks = messages.withColumn("body", body).withColumn(
        "block", F.concat(header, "body", F.lit(_CLOSER))
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    return (
        blocks.withColumn("end", body_end)
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("end", "block")))["block"], ""
            ).alias("text"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == loss_role, span))
            ).alias("loss_spans"),
        )
    )


def format_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Resolve an event log into messages and render them. Conversations with no remaining messages are omitted."""
    return render_conversations(resolve_messages(events, turns_per_part))


def parse_turns(text: Column) -> Column:
    """Parse a rendered part into the `role` and `text` of each turn."""

    def parse_turn(block: Column) -> Column:
        role, body = (
            unescape(F.split(block, _AFTER_ROLE, 2)[index]) for index in (0, 1)
        )
        return F.struct(
            F.substr(role, F.lit(len(_OPENER) + 1)).alias("role"), body.alias("text")
        )

    return F.transform(F.array_remove(F.split(text, _CLOSER), ""), parse_turn)


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by the loss spans of a rendered part."""
    span_texts = F.transform(
        spans,
        lambda span: unescape(
            F.substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )
    return F.array_join(span_texts, "")
