"""Parse rendered conversations and compute checksums to verify that formatting neither dropped nor added content."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.chat import extract_loss_text, parse_turns
from tillhouse.llm.steps import arrow_schema, record_batch

_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 4096


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    n_chars = 0
    for part in parts:
        turns_hash.update(
            "".join(
                f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
            ).encode()
        )
        loss_hash.update(part["loss"].encode())
        n_turns = n_turns + len(part["turns"])
        loss_chars = loss_chars + len(part["loss"])
        n_chars = n_chars + part["chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
    )


def digest_conversations(rendered: DataFrame) -> DataFrame:
    """Return one row of checksums and counts per conversation, using only the output of `render_conversations`.

    `turns_sha256` hashes each turn's role and text, each followed by a newline, and `loss_sha256` hashes the text in
    the loss spans. SHA-256 is sequential, so a conversation's parts stream through a single task, a batch at a time.
    """
    schema = arrow_schema(_DIGEST_SCHEMA)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            _digest_conversation(*conversation)
            for conversation in groupby(parts, lambda part: part["conv_id"])
        )
        while rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield record_batch(list(zip(*rows)), schema)

    text = F.col("text")
    parsed_parts = rendered.select(
        "conv_id",
        "part",
        parse_turns(text).alias("turns"),
        extract_loss_text(text, F.col("loss_spans")).alias("loss"),
        F.length(text).alias("chars"),
    )
    sorted_parts = parsed_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part")
    )
    return sorted_parts.mapInArrow(digest_partition, _DIGEST_SCHEMA)
