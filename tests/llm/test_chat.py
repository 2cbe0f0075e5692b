"""Tests for chat message resolution and formatting. All chat turns are synthetic."""

from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from tests.builders import create_df
from tests.comparison import assert_same_rows
from tillhouse.llm.chat import resolve_messages, format_conversations
from tillhouse.llm.chat_audit import digest_conversations

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, sequence long, kind string, role string, text string"


def _create_events_df(spark, rows):
    return (
        create_df(spark, EVENTS_SCHEMA, rows)
        .coalesce(2)
        .withColumns({name: F.lit("theirs") for name in ("part", "order")})
    )


def test_resolve_messages_handles_out_of_order_and_duplicate_events(spark):
    events = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 0, 0, 2, "edit", None, "Hello"),
        (1, 1, 0, 3, "delta", "assistant", "Go "),
        (1, 1, 0, 4, "delta", "assistant", "away"),
        (1, 1, 0, 5, "regenerate", None, None),
        (1, 1, 0, 5, "delta", None, "ha"),
        (1, 1, 0, 7, "delta", None, "ha"),
        (1, 1, 0, 8, "typing", None, "..."),
        (1, 2, 0, 9, "message", "user", "Oops"),
        (1, 2, 0, 10, "delete", None, None),
        (1, 2, 0, 11, "delta", None, "late"),
        (2, 0, 0, 1, "delete", "user", None),
        (2, 0, 0, 2, "message", None, "Back"),
        (None, None, None, None, "delta", None, None),
        (None,) * 7,
    ]
    messages_df = resolve_messages(
        _create_events_df(spark, Random(0).sample(events * 2, 2 * len(events)))
    ).drop("part")
    expected = [
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "haha"),
        (2, 0, "user", "Back"),
        (None, None, "", ""),
    ]
    assert_same_rows(messages_df.collect(), expected)


def test_format_conversations_applies_template_and_computes_loss_spans(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "\\### a </turn>"),
        (1, 1, 0, 1, "message", "assistant", "né"),
    ]
    (formatted,) = format_conversations(_create_events_df(spark, events)).collect()
    assert (
        formatted.text
        == "### user:\n\\\\##\\# a <\\/turn></turn>\n### assistant:\nné</turn>\n"
    )
    assert [formatted.text[start:end] for start, end in formatted.loss_spans] == ["né"]


def test_multipart_conversations_round_trip(spark):
    rng = Random(1)
    adversarial_fragments = [
        "\\",
        "#",
        "### ",
        "</turn>",
        "\n",
        ":",
        "<",
        "/turn>",
        "assistant",
        "\N{THUMBS UP SIGN}",
        "$1",
        "\r",
    ]

    def random_text() -> str:
        return "".join(rng.choices(adversarial_fragments, k=rng.randint(0, 9)))

    turns = [
        (n % 3 or None, n // 5, rng.choice(["assistant", random_text()]), random_text())
        for n in range(600)
    ]
    turns += [(1, None, "assistant", "long " * 100_000), turns[0]]
    events = [
        (conv_id, turn, n, n, "message", role, text)
        for n, (conv_id, turn, role, text) in enumerate(turns)
    ]
    formatted_df = format_conversations(
        _create_events_df(spark, events), turns_per_part=8
    )
    assert formatted_df.where("conv_id = 2").count() == 15

    def expected_digest(conv_id: int | None) -> tuple:
        conv_turns = sorted(
            (turn is None, turn, role, text)
            for turn_conv_id, turn, role, text in turns
            if turn_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        return (
            conv_id,
            len(conv_turns),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    assert_same_rows(
        digest_conversations(formatted_df).drop("formatted_chars").collect(),
        map(expected_digest, (None, 1, 2)),
    )


def test_empty_event_log_returns_no_rows(spark):
    assert (
        digest_conversations(
            format_conversations(_create_events_df(spark, []))
        ).collect()
        == []
    )
