import re
from collections import Counter

import pytest

from tests.builders import create_df
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tillhouse.llm.language_id import fit_profiles

TRAINING_ROWS = [
    (language, generate_text(seed, 80, language))
    for language in SYLLABLES
    for seed in range(10)
]
PROFILE_SIZE = 60


def _create_training_df(spark, rows=TRAINING_ROWS):
    return create_df(
        spark,
        "lang string, text string",
        [*rows, (None, generate_text(1)), ("mute", None)],
    ).coalesce(2)


def _rank_ngrams(text: str) -> dict[str, int]:
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    del counts[" "]
    sorted_ngrams = sorted(
        counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(sorted_ngrams[:PROFILE_SIZE])}


def test_scores_match_reference_out_of_place_distance(spark):
    profiles = {
        name: _rank_ngrams(
            " ".join(text for lang, text in TRAINING_ROWS if lang == name)
        )
        for name in sorted(SYLLABLES)
    }
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (1, "12 + 3!"), (2, generate_text(50, 5, "east").upper())],
        "score",
        "lang",
    )
    for row in (
        fit_profiles(_create_training_df(spark), PROFILE_SIZE, longest=3)
        .identify(docs_df)
        .collect()
    ):
        doc_ranks = _rank_ngrams(row.text or "")
        distances = {
            name: sum(
                abs(ranks[ngram] - rank) if ngram in ranks else PROFILE_SIZE
                for ngram, rank in doc_ranks.items()
            )
            for name, ranks in profiles.items()
        }
        nearest = min(distances, key=distances.get)
        expected = (
            (
                nearest,
                pytest.approx(1 - distances[nearest] / PROFILE_SIZE / len(doc_ranks)),
            )
            if doc_ranks
            else ("und", 0)
        )
        assert (row.lang_pred, row.score) == expected


def test_identifies_language_of_short_held_out_texts(spark):
    held_out_rows = [
        (language, generate_text(seed, 4, language))
        for language in SYLLABLES
        for seed in range(100, 200)
    ]
    predictions_df = fit_profiles(_create_training_df(spark)).identify(
        create_df(spark, "lang string, text string", held_out_rows).coalesce(2)
    )
    assert predictions_df.where("lang = lang_pred").count() >= 0.99 * len(held_out_rows)


def test_language_is_undetermined_without_training_data(spark):
    profiles = fit_profiles(_create_training_df(spark, []))
    assert profiles.identify(
        documents(spark, [(1, "word")]), keep_text=False
    ).collect() == [(1, "und", 0)]
    assert profiles.identify(documents(spark, [])).collect() == []
