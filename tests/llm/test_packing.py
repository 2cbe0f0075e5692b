"""Tests for sequence packing. All prompts and answers are synthetic."""

from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.builders import create_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tillhouse.llm import packing
from tillhouse.llm.arrays import segments
from tillhouse.llm.packing import SequenceLimits, assemble_sequences, pack, pack_texts
from tillhouse.llm.vocabularies import BYTE_BPE_FILE, BytePairs, vocabulary_path


@pytest.fixture
def vocabulary():
    return BytePairs(vocabulary_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(vocabulary_path(BYTE_BPE_FILE)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _decode_token_ids(raw: bytes) -> list[int]:
    return np.frombuffer(raw, "<u4").tolist()


def _group_and_validate_sequences(chunks: list, limits: SequenceLimits) -> list[list]:
    """Group chunks by sequence and assert that each sequence is contiguous and within the limits."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        *offsets, total_tokens = accumulate(
            (chunk.length for chunk in sequence), initial=0
        )
        assert [
            chunk.offset for chunk in sequence
        ] == offsets and total_tokens <= limits.tokens
        assert (
            len(sequence) <= limits.segments
            and sum(chunk.loss_tokens for chunk in sequence) <= limits.loss_tokens
        )
    return list(sequences.values())


def test_pretokenization_preserves_token_ids(vocabulary, encode):
    rng = Random(0)
    parts = [*"  \n\t\r\x1c\x85\xa0'.é7ß漢²", "\N{EM SPACE}", "\N{THUMBS UP SIGN}"]
    parts += ["<|endoftext|>", "the", "s", "ll", "ing"]
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "".join(rng.choices(parts, k=30)) for _ in range(2000)
    ]
    assert [
        ids.tolist() for ids in segments(*vocabulary.encode_texts(pa.array(texts)))
    ] == list(map(encode, texts))


def test_packs_each_token_exactly_once_with_low_padding(
    spark, vocabulary, encode, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_EXAMPLES", 50)
    rows = list(
        enumerate(
            [text for _, text in EDGE_CASE_ROWS]
            + [generate_text(seed, 150 + seed) for seed in range(300)]
        )
    )
    chunks = pack_texts(
        documents(spark, rows, "ids", "prompt"), vocabulary, 0, min_cut=8
    ).collect()
    token_ids_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.length) == (
            len(token_ids_by_doc[chunk.doc_id]),
            len(_decode_token_ids(chunk.ids)),
        )
        token_ids_by_doc[chunk.doc_id] += _decode_token_ids(chunk.ids)
    assert token_ids_by_doc == {doc_id: [*encode(text), 0] for doc_id, text in rows}
    assert all(
        chunk.doc_tokens == len(token_ids_by_doc[chunk.doc_id]) for chunk in chunks
    )
    assert sum(chunk.length for chunk in chunks) > 0.99 * 1024 * len(
        _group_and_validate_sequences(chunks, SequenceLimits())
    )


def test_packs_complementary_examples_together_without_splitting(spark):
    example_lengths = [(50, 5), (50, 45)] * 20
    rows = [
        (doc_id, bytes(4 * total_tokens), prompt_tokens)
        for doc_id, (total_tokens, prompt_tokens) in enumerate(example_lengths)
    ]
    limits = SequenceLimits(tokens=100, segments=4, loss_tokens=50)
    chunks = pack(
        create_df(spark, "doc_id long, ids binary, prompt_tokens long", rows).coalesce(
            1
        ),
        limits,
    ).collect()
    assert [
        sorted(chunk.loss_tokens for chunk in sequence)
        for sequence in _group_and_validate_sequences(chunks, limits)
    ] == [[5, 45]] * 20


def test_packs_rows_with_duplicate_and_null_ids_within_segment_limit(spark, vocabulary):
    limits = SequenceLimits(segments=3)
    chunks = pack_texts(
        documents(spark, [(None, None), (1, "")] * 6).coalesce(1), vocabulary, 0, limits
    ).collect()
    assert [
        len(sequence) for sequence in _group_and_validate_sequences(chunks, limits)
    ] == [3] * 4


def test_assembled_sequence_contains_prompt_answer_and_padding(
    spark, vocabulary, encode
):
    examples_df = create_df(
        spark,
        "doc_id long, question string, text string",
        [(1, "Who goes there?", " A friend.")],
    )
    (sequence,) = assemble_sequences(
        pack_texts(examples_df, vocabulary, 7, prompt="question"), 12, pad_id=9
    ).collect()
    assert _decode_token_ids(sequence.ids) == [
        *encode("Who goes there? A friend."),
        7,
        9,
        9,
        9,
        9,
    ]
    assert sequence.segments == [(0, 8, 4, 1)]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_texts(documents(spark, []), vocabulary, 0).collect() == []


def test_rejects_vocabulary_with_unsupported_pretokenizer():
    with pytest.raises(ValueError):
        BytePairs(vocabulary_path("word_bpe_49k.json"))
