"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tillhouse.llm.pii import tagger as tagging
from tillhouse.llm.pii.crf import viterbi_decode, is_forced_outside_tag
from tillhouse.llm.pii.detection import find_personal_data, fit_tagger, redact
from tillhouse.llm.pii.examples import generate_labelled_examples
from tillhouse.llm.pii.network import Weights, forward, init_weights
from tillhouse.llm.pii.patterns import find_pattern_spans


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        documents(
            spark,
            [*EDGE_CASE_ROWS, *((seed, generate_text(seed)) for seed in range(200))],
        )
    )


def _path_score(emissions: np.ndarray, transitions: np.ndarray, path) -> float:
    return (
        emissions[np.arange(len(path)), path].sum()
        + transitions[[0, *path], [*path, 0]].sum()
    )


def _find_pattern_matches(text: str) -> list[tuple[str, str]]:
    return [
        (pii_type, text[start:end]) for pii_type, start, end in find_pattern_spans(text)
    ]


def test_patterns_discard_invalid_matches_without_retrying():
    assert _find_pattern_matches("1.2.3.4.5 1.2.3.256 999.1.2.3.4 0001.2.3.4") == [
        ("ip", "1.2.3.4"),
        ("ip", "0001.2.3.4"),
    ]
    assert _find_pattern_matches(
        "4111 1111-1111 1111, 4111111111111112, 1 4111111111111111"
    ) == [("card", "4111 1111-1111 1111")]
    assert _find_pattern_matches("+1 (555) 010-0000. +1234 5678") == [
        ("phone", "+1 (555) 010-0000")
    ]
    assert (
        _find_pattern_matches(
            "1" * 500_000 + " @ " + "a" * 500_000 + " " + "9" * 5000 + ".1.1.1"
        )
        == []
    )


@trials(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(["a", "1", "1.", ".", "@", "_", " ", "b.c", "é"]), max_size=20
    ).map("".join)
)
def test_linear_time_patterns_match_reference_regexes(text):
    emails = re.findall(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text)
    ip_addresses = [
        ip
        for ip in re.findall(r"[0-9]+(?:\.[0-9]+){3}", text)
        if max(map(int, ip.split("."))) < 256
    ]
    assert [
        match
        for pii_type, match in _find_pattern_matches(text)
        if pii_type in ("email", "ip")
    ] == emails + ip_addresses


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(rng.normal(0, 0.5, param.shape) for param in init_weights(4, 2, 2, 3, rng))
    )
    characters = rng.integers(4, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))

    def compute_loss(params: Weights) -> float:
        total = 0
        for emissions, path in zip(
            forward(params, characters)[0].transpose(2, 0, 1), tags.T
        ):
            for transitions in (params.transitions, np.zeros((3, 3))):
                scores = [
                    _path_score(emissions, transitions, candidate)
                    for candidate in product(range(3), repeat=4)
                ]
                total += np.logaddexp.reduce(scores) - _path_score(
                    emissions, transitions, path
                )
        return total

    for name, gradient in (
        tagging.loss_gradients(weights, characters, tags)._asdict().items()
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(weights._replace(**{name: getattr(weights, name) + step}))
            for step in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.vdot(gradient, delta), rel=1e-4
        ), name


def test_viterbi_path_and_forced_outside_tags_match_brute_force():
    rng = np.random.default_rng(1)
    emissions = rng.normal(0, 3, (60, 3))
    transitions = rng.normal(0, 1, (3, 3))
    offsets = np.cumsum([0, *[1, 5, 2, 4, 3] * 4])
    expected = []
    for segment in np.split(emissions, offsets[1:-1]):
        scores = {
            path: _path_score(segment, transitions, path)
            for path in product(range(3), repeat=len(segment))
        }
        expected += max(scores, key=scores.get)
    assert viterbi_decode(emissions, offsets, transitions).tolist() == expected
    assert set(np.array(expected)[is_forced_outside_tag(emissions.T, transitions)]) == {
        0
    }


def test_exact_match_precision_and_recall_on_held_out_spans(tagger):
    texts, expected_spans = zip(
        *generate_labelled_examples(
            [generate_text(seed) for seed in range(500, 600)], 1000, seed=7
        )
    )
    predicted_spans = tagger.tag(texts)
    true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predicted_spans, expected_spans)
    )
    assert true_positives > 0.93 * max(
        sum(map(len, predicted_spans)), sum(map(len, expected_spans))
    )


def test_spans_are_not_split_at_window_boundaries(tagger):
    prefixes = [
        generate_text(1)[:length] + " "
        for length in range(tagging.CORE - 20, tagging.CORE + 2)
    ]
    predicted_spans = tagger.tag(
        [f"{prefix}(555) 010-4477 {generate_text(2)}" for prefix in prefixes]
    )
    assert predicted_spans == [
        [("phone", len(prefix), len(prefix) + 14)] for prefix in prefixes
    ]


def test_tagger_supplements_patterns_without_flagging_clean_text(spark, tagger):
    text = "\N{THUMBS UP SIGN} ther (555) 010-4477 oust ada@post.example whing"
    actual = find_personal_data(
        documents(spark, [(1, text), *EDGE_CASE_ROWS], "pii"), tagger
    ).collect()
    assert [list(map(tuple, row.pii)) for row in actual] == [
        [("email", 27, 43, True), ("phone", 7, 21, False)],
        *[[]] * len(EDGE_CASE_ROWS),
    ]


def test_redaction_replaces_overlapping_spans_once_and_preserves_other_data(
    spark, tagger
):
    rows = [
        (1, "ther ada@10.1.2.3 oust password=9f8e7d6c5b4a39281706 whing"),
        *EDGE_CASE_ROWS,
    ]
    expected = [(1, "ther <EMAIL> oust password=<SECRET> whing"), *EDGE_CASE_ROWS]
    assert_same_rows(
        redact(documents(spark, rows, "pii"), tagger).collect(),
        [(*row, "theirs") for row in expected],
    )


def test_detects_and_redacts_alphabetic_secret(spark, tagger):
    # This token is synthetic, not a real credential.
    docs_df = documents(spark, [(1, "ther token: qZxKvTbWmRpLsDfGhJcN whing")])
    assert find_personal_data(docs_df, tagger).first().pii == [
        ("secret", 12, 32, False)
    ]
    assert redact(docs_df, tagger).first().text == "ther token: <SECRET> whing"


def test_empty_input_returns_no_rows(spark, tagger):
    assert find_personal_data(documents(spark, []), tagger).collect() == []
