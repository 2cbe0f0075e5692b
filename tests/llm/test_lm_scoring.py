import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import split_words
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tillhouse.llm.lm_scoring import fit_language_model, score_texts
from tillhouse.llm.suffix_tree import END, RARE


def _generate_phrases(seed: int) -> str:
    """Generate text where the next word depends on two words of context after `x`, and on one word otherwise."""
    return (
        " ".join(Random(seed).choices(["a x b", "c x d", "e", "f"], k=40))
        + f" once{seed}"
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, [(seed, _generate_phrases(seed)) for seed in range(200)])
    )


def _listed(model) -> dict:
    """Return the suffix tree rows keyed by n-gram, using "" for the end token and "?" for any rare word."""
    word_by_symbol = {row.symbol: row.word for row in model.vocabulary.collect()} | {
        END: "",
        RARE: "?",
    }
    row_by_ngram, ngrams, size = {}, {0: ()}, model.tree.size
    for rows in (level.collect() for level in model.tree.levels):
        ngrams = {
            row.number: (*ngrams[row.key // size], word_by_symbol[row.key % size])
            for row in rows
        }
        row_by_ngram |= {ngrams[row.number]: row for row in rows}
    return row_by_ngram


def _probability(tree: dict, history, word: str) -> float:
    context = ("", *history)[-3:]
    probability = tree[word,].probability
    for suffix in (context[-length:] for length in range(1, len(context) + 1)):
        if suffix in tree and tree[suffix].backoff is not None:
            probability = (
                tree[*suffix, word].probability
                if (*suffix, word) in tree
                else probability * tree[suffix].backoff
            )
    return probability


def test_word_counts_match_brute_force(spark):
    training_rows = [
        *EDGE_CASE_ROWS,
        *((seed, generate_text(seed).title()) for seed in range(20)),
    ]
    counts = Counter(
        token
        for _, text in training_rows
        for token in [*split_words(text, lower=True), ""]
    )
    texts = [text for _, text in training_rows] + [generate_text(77, 50, "south")]
    model = fit_language_model(documents(spark, training_rows, "word", "n"))
    scored_rows = (
        score_texts(documents(spark, enumerate(texts), "score", "rare", "row"), model)
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(scored_rows, texts, strict=True):
        token_counts = [counts[token] for token in [*split_words(text, lower=True), ""]]
        expected = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert (
            row.base_score == pytest.approx(expected)
            and row.score < 0
            and row.rare == row.row == "theirs"
        )


def test_probabilities_are_positive_and_sum_to_one_for_each_context(model):
    rng, tree = Random(0), _listed(model)
    symbols = sorted(ngram[0] for ngram in tree if len(ngram) == 1)
    training_histories = [_generate_phrases(seed).split()[:seed] for seed in range(12)]
    for history in training_histories + [
        rng.choices(symbols[1:], k=4) for _ in range(12)
    ]:
        probabilities = np.array(
            [_probability(tree, history, symbol) for symbol in symbols]
        )
        assert probabilities.sum() == pytest.approx(1) and probabilities.min() > 0


def test_retains_only_contexts_more_informative_than_their_suffix(model):
    tree = _listed(model)
    retained_contexts = sorted(
        ngram for ngram, row in tree.items() if row.backoff is not None
    )
    assert [ngram for ngram in retained_contexts if len(ngram) == 2] == [
        ("a", "x"),
        ("c", "x"),
    ]
    assert len(model.tree.levels) == 4 and not any(
        len(ngram) == 3 for ngram in retained_contexts
    )
    assert _probability(tree, "fax", "b") > 0.99
    assert _probability(tree, "afx", "b") == pytest.approx(0.5, abs=0.05)


def test_learns_phrase_seen_eight_times_in_millions_of_tokens(spark):
    filler_df = spark.range(42).select(F.repeat(F.lit("a "), 100_000).alias("text"))
    phrases_df = documents(spark, [(1, "open sesame")] * 8 + [(2, "hocus pocus")] * 7)
    model = fit_language_model(filler_df.union(phrases_df.select("text")))
    scored_df = score_texts(
        documents(spark, enumerate(["open sesame", "sesame open"])), model
    )
    original_row, reversed_row = scored_df.orderBy("doc_id").collect()
    assert (
        original_row.train_tokens > 4_200_000
        and original_row.score > reversed_row.score + 5
    )
    assert ("hocus",) not in _listed(model)


def test_scores_use_longest_retained_suffix_across_shards(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr("tillhouse.llm.key_shards.KEYS_PER_SHARD", 3000)
    texts = [
        f"{_generate_phrases(seed)} {('p y z q', 'r y z s')[seed % 2]}"
        for seed in range(200)
    ]
    model = fit_language_model(documents(spark, enumerate(texts)))
    tree = _listed(model)
    texts = [*texts[:20], None, "p y z s unseen a x d", "x x"]
    assert tree["p", "y", "z"].backoff is not None
    scored_rows = (
        score_texts(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(scored_rows, texts, strict=True):
        words = [
            word if (word,) in tree else "?"
            for word in [*split_words(text, lower=True), ""]
        ]
        ratios = [
            _probability(tree, words[:position], word) / tree[word,].probability
            for position, word in enumerate(words)
        ]
        assert row.score - row.base_score == pytest.approx(np.log10(ratios).sum())


def test_held_out_text_scores_higher_than_reordered_text(spark, model):
    docs_df = documents(
        spark,
        [
            (1, _generate_phrases(500)),
            (2, " ".join(sorted(_generate_phrases(500).split()))),
        ],
    )
    original_row, reordered_row = (
        score_texts(docs_df, model).orderBy("doc_id").collect()
    )
    assert (
        original_row.score
        > original_row.base_score
        == pytest.approx(reordered_row.base_score)
    )
    assert reordered_row.base_score > reordered_row.score


def test_handles_empty_scoring_and_training_input(spark, model):
    assert score_texts(documents(spark, []), model).collect() == []
    untrained_model = fit_language_model(documents(spark, []))
    assert (
        score_texts(documents(spark, [(None, "a b")] * 2), untrained_model).collect()
        == [(None, 3, 0, 0, 0, 0)] * 2
    )
