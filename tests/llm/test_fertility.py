"""Tests for tokenizer fertility checks. All low-quality texts are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.comparison import assert_same_rows
from tests.llm.brute_force import split_words
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tillhouse.llm.fertility import check_fertility
from tillhouse.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCE_PIECE_FILE,
    BytePairs,
    SentencePieces,
    vocabulary_path,
)


@pytest.fixture(scope="module")
def vocabularies():
    return BytePairs(vocabulary_path(BYTE_BPE_FILE)), SentencePieces(
        vocabulary_path(SENTENCE_PIECE_FILE)
    )


def _expected_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force(spark, vocabularies):
    rows = [*EDGE_CASE_ROWS, (1, "a b c\n \na b c\n \nA b c #|\na b c \n")]
    rows += [(2, "go " * 60), (3, generate_text(1, 49)), (4, generate_text(1, 50))]
    result = check_fertility(
        documents(spark, rows, "kept", "language", "group"), *vocabularies, F.lit(None)
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    result = result.select("doc_id", *metric_columns, "kept", "language").collect()
    assert_same_rows(
        [row[:-2] for row in result], [_expected_counts(*row) for row in rows]
    )
    assert all(
        row.kept != row.base_failed and row.language == "theirs" for row in result
    )


def test_uses_per_language_thresholds_with_script_fallback(spark, vocabularies):
    clean_rows = [
        (seed, language, generate_text(seed, 300, language))
        for language in SYLLABLES
        for seed in range(20)
    ]
    clean_rows += [
        (20, None, generate_text(20, 300, "east")),
        (21, "rare", generate_text(21, 300, "east")),
    ]
    low_quality_rows = [
        (101, "north", generate_text(1, 300).replace(" ", " | ")),
        (
            102,
            "north",
            generate_text(2, 300).replace(".", " \N{LINEAR B SYLLABLE B008 A}"),
        ),
        (103, "north", generate_text(3, 300).upper()),
        (104, None, generate_text(4, 300, "east").replace(" ", "############ ")),
    ]
    docs = create_df(
        spark, "doc_id long, lang string, text string", clean_rows + low_quality_rows
    ).coalesce(2)
    rejected_df = check_fertility(docs, *vocabularies, F.col("lang")).where("NOT kept")
    reasons = dict(rejected_df.select("doc_id", "outside_bands").collect())
    assert sorted(reasons) == [101, 102, 103, 104]
    assert "token_entropy" in reasons[101] and "byte_fallback_share" in reasons[102]
    assert "chars_per_piece" in reasons[103]


def test_empty_input_returns_no_rows(spark, vocabularies):
    assert (
        check_fertility(documents(spark, []), *vocabularies, F.lit(None)).collect()
        == []
    )
