"""Pack tokenized examples into training sequences using vector bin packing.

Each sequence has three limits: tokens, segments and tokens that contribute to the loss. Sequences are filled one
at a time by greedily adding the example whose demand vector has the largest dot product with the remaining
capacity (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin packing", 2011).

Each task packs its own partition in pools of bounded size, so token IDs are never shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import segments
from tillhouse.llm.steps import arrow_schema, map_batches, record_batch, text_slices
from tillhouse.llm.vocabularies import BytePairs
from tillhouse.llm.words import as_bytes

POOL_EXAMPLES = 4096
POOL_TOKENS = 2_000_000
ID_BYTES = 4

_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, loss_tokens long"
_SEQUENCE_BITS = 32


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


class _Piece(NamedTuple):
    """The token range [`start`, `end`) of an example whose tokens contribute to the loss from `loss_start` onward."""

    doc_id: int | None
    ids: bytes
    loss_start: int
    start: int
    end: int

    def demand(self) -> tuple[int, int, int]:
        return (
            self.end - self.start,
            1,
            max(self.end - max(self.start, self.loss_start), 0),
        )

    def longest_head(self, tokens: int, loss_tokens: int) -> int:
        return min(
            self.end - self.start,
            tokens,
            max(self.loss_start - self.start, 0) + loss_tokens,
        )

    def cut(self, length: int) -> tuple["_Piece", "_Piece"]:
        return self._replace(end=self.start + length), self._replace(
            start=self.start + length
        )


class _PiecePool:
    """Pieces not yet assigned to a sequence, bucketed by demand (`shapes`) so that each bucket is scored once."""

    def __init__(self, pieces: Iterable[_Piece], limits: SequenceLimits):
        by_demand = defaultdict(list)
        for piece in pieces:
            by_demand[piece.demand()].append(piece)
        self.shapes = list(by_demand.values())
        self.demands = np.array(list(by_demand), float).reshape(-1, 3).T.copy()
        # Normalize each dimension by its limit, and weight it by the number of sequences it alone would fill.
        scale = np.array(limits, float)
        self.weights = self.demands @ [len(bucket) for bucket in self.shapes] / scale**3

    def add(self, piece: _Piece) -> None:
        self.shapes.append([piece])
        self.demands = np.column_stack([self.demands, piece.demand()])

    def best(self, capacity: np.ndarray, must_fit: bool = True) -> int | None:
        """Return the index of the bucket with the largest weighted dot product of demand and `capacity`, if any."""
        scores = (self.weights * capacity) @ self.demands
        if must_fit:
            scores[(self.demands > capacity[:, None]).any(axis=0)] = -1
        return int(scores.argmax()) if scores.max(initial=-1) >= 0 else None

    def take(self, bucket_idx: int) -> _Piece:
        piece = self.shapes[bucket_idx].pop()
        if not self.shapes[bucket_idx]:
            self.shapes[bucket_idx], self.demands[:, bucket_idx] = (
                self.shapes[-1],
                self.demands[:, -1],
            )
            self.shapes.pop()
            self.demands = self.demands[:, :-1]
        return piece


def _fill_sequence(
    pool: _PiecePool, limits: SequenceLimits, min_cut: int | None
) -> list[_Piece]:
    sequence, capacity = [], np.array(limits)
    while (bucket_idx := pool.best(capacity)) is not None:
        sequence.append(pool.take(bucket_idx))
        capacity -= sequence[-1].demand()
    free_tokens, free_segments, free_loss_tokens = capacity.tolist()
    if (
        min_cut
        and free_segments
        and (bucket_idx := pool.best(capacity, must_fit=False)) is not None
    ):
        length = pool.shapes[bucket_idx][-1].longest_head(free_tokens, free_loss_tokens)
        if length >= min_cut:
            head, remainder = pool.take(bucket_idx).cut(length)
            sequence.append(head)
            pool.add(remainder)
    return sequence


def _pack_pool(
    examples: Iterable[_Piece], limits: SequenceLimits, min_cut: int | None
) -> list[list[_Piece]]:
    pieces = []
    for remainder in examples:
        while remainder.start < remainder.end:
            head, remainder = remainder.cut(
                remainder.longest_head(limits.tokens, limits.loss_tokens)
            )
            pieces.append(head)
    pool, sequences = _PiecePool(pieces, limits), []
    while pool.shapes:
        sequences.append(_fill_sequence(pool, limits, min_cut))
    return sequences


def _pack_pools(
    examples: Iterable[_Piece], limits: SequenceLimits, min_cut: int | None
) -> Iterator[list[list[_Piece]]]:
    """Yield each pool's packed sequences, carrying its last, partially filled sequence over to the next pool."""
    pending, num_tokens = [], 0
    for example in examples:
        pending.append(example)
        num_tokens += example.end
        if len(pending) >= POOL_EXAMPLES or num_tokens >= POOL_TOKENS:
            *sequences, pending = _pack_pool(pending, limits, min_cut)
            num_tokens = 0
            yield sequences
    yield _pack_pool(pending, limits, min_cut)


def _pack_rows(
    rows: DataFrame,
    extract_examples: Callable[[pa.RecordBatch], Iterable[tuple]],
    limits: SequenceLimits,
    min_cut: int | None,
) -> DataFrame:
    """Pack the (document ID, token IDs, prompt length) tuples that `extract_examples` produces from `rows`."""
    if min(limits) < 1:
        raise ValueError(f"every limit must be positive: {limits}")
    ddl = f"{_PIECES}, ids binary"
    schema = arrow_schema(ddl)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        examples = (
            _Piece(doc_id, ids, prompt_tokens or 0, 0, len(ids) // ID_BYTES)
            for batch in batches
            for doc_id, ids, prompt_tokens in extract_examples(batch)
            if ids
        )
        for sequences in _pack_pools(examples, limits, min_cut):
            output_rows = []
            for sequence in sequences:
                offset = 0
                for piece in sequence:
                    length, _, loss_tokens = piece.demand()
                    ids, doc_tokens = (
                        piece.ids[piece.start * ID_BYTES : piece.end * ID_BYTES],
                        len(piece.ids) // ID_BYTES,
                    )
                    output_rows.append(
                        (
                            piece.doc_id,
                            piece.start,
                            length,
                            doc_tokens,
                            sequence_id,
                            offset,
                            loss_tokens,
                            ids,
                        )
                    )
                    offset += length
                sequence_id += 1
            if output_rows:
                yield record_batch(list(zip(*output_rows)), schema)

    # Sort within partitions so that a task retried after executor loss produces identical sequences.
    return map_batches(rows.sortWithinPartitions(*rows.columns), pack_partition, ddl)


def pack(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    min_cut: int | None = None,
) -> DataFrame:
    """Pack tokenized examples into sequences and return one row per piece.

    Each input row has a `doc_id`, its `ids` as little-endian uint32 values, and the number of leading `prompt_tokens`,
    which are excluded from the loss. Each output row has the example's `doc_id` and `doc_tokens`; the piece's `start`
    within the example; its `length`, `loss_tokens` and `ids`; and its `sequence_id` and `offset`. Pieces are contiguous
    within a sequence. Sequence IDs are unique but not consecutive.

    By default, an example is split only if it exceeds a limit on its own, which suits instruction data. With `min_cut`,
    examples are also split to fill gaps of at least that many tokens where nothing fits whole, which leaves almost no
    padding. Every token appears in exactly one piece. Duplicate rows are packed separately, a null `doc_id` stays
    null, examples without tokens produce no pieces, and other columns are ignored.
    """

    def extract_examples(batch: pa.RecordBatch) -> Iterable[tuple]:
        return zip(
            batch["doc_id"].to_pylist(),
            as_bytes(batch["ids"]),
            batch["prompt_tokens"].to_pylist(),
        )

    return _pack_rows(
        examples.select("doc_id", "prompt_tokens", "ids"),
        extract_examples,
        limits,
        min_cut,
    )


def pack_texts(
    docs: DataFrame,
    vocabulary: BytePairs,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    min_cut: int | None = None,
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize each row and pack the examples as in `pack`, using a single Python worker per task.

    Each example is the tokens of the `prompt` column, if specified, followed by those of `text`, then `eos_id`.
    A null text or prompt is treated as empty.
    """
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def tokenize_examples(batch: pa.RecordBatch) -> Iterator[tuple]:
        for text_slice in text_slices([batch]):
            prompts, texts = (
                segments(*vocabulary.encode_texts(text_slice[name]))
                for name in ("prompt", "text")
            )
            for doc_id, prompt_ids, text_ids in zip(
                text_slice["doc_id"].to_pylist(), prompts, texts
            ):
                yield doc_id, np.concatenate(
                    [prompt_ids, text_ids], dtype="<u4"
                ).tobytes() + eos_bytes, len(prompt_ids)

    rows = docs.select(
        "doc_id", "text", (F.col(prompt) if prompt else F.lit("")).alias("prompt")
    )
    return _pack_rows(rows, tokenize_examples, limits, min_cut)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SequenceLimits().tokens, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with `ids` padded to `sequence_length` and `segments` sorted by offset.

    Only the last `loss_tokens` of a segment's `length` tokens contribute to the loss.
    """
    segment_cols = ("offset", "length", "loss_tokens", "doc_id")
    sorted_pieces = F.sort_array(F.collect_list(F.struct(*segment_cols, "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.rpad(
                ids,
                sequence_length * ID_BYTES,
                F.lit(pad_id.to_bytes(ID_BYTES, "little")),
            ).alias("ids"),
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "segments"
            ),
        )
    )
