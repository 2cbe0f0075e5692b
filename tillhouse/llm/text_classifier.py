"""A lightweight, language-agnostic classifier for document flaws such as low quality or toxicity.

The model is a logistic regression on text statistics and the highest-scoring tokens. Tokens are words and word
prefixes, each scored by how much more often it occurs in flawed training texts than in the rest.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import column_to_bytes, segments, unique_counts
from tillhouse.llm.words import split_words, string_hashes

TOKEN_HASH_BUCKETS = 1 << 20
STEM_CHARS = 4
TOP_K_TOKENS = 3
# Smooth each token's counts with this many pseudo-documents at the base rate to downweight rare tokens.
TOKEN_PRIOR_COUNT = 10
L2_PENALTY = 0.3

_PUNCTUATION = ".,;:?\"'()"
_BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0x80, 0x100)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b"\n",
    _PUNCTUATION.encode(),
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)


def extract_features(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a matrix of text statistics, one row per text, and each text's distinct token hash buckets."""
    words = split_words(texts)
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.dictionary), _PUNCTUATION + _BYTE_CLASSES[-1].decode()
    )
    stems = pc.utf8_slice_codeunits(normalized, 0, STEM_CHARS)
    buckets = (
        np.column_stack([string_hashes(normalized), string_hashes(stems)])
        % TOKEN_HASH_BUCKETS
    ).astype(np.int32)
    class_masks = np.array(
        [np.isin(np.arange(256), list(byte_class)) for byte_class in _BYTE_CLASSES],
        float,
    )

    text_stats, token_buckets = [], []
    for data, codes in zip(
        segments(*column_to_bytes(texts)), segments(words.codes, words.offsets)
    ):
        n_words = max(len(codes), 1)
        word_counts = unique_counts(codes)[1]
        byte_features = np.sqrt(
            class_masks @ np.bincount(data, minlength=256) / max(len(data), 1)
        )
        repetition = np.array(
            [
                len(word_counts),
                word_counts.max(initial=0),
                np.count_nonzero(codes[1:] == codes[:-1]),
            ]
        )
        text_stats.append(
            [
                *byte_features,
                *repetition / n_words,
                np.log(n_words),
                n_words**-0.5,
                np.log1p(len(data) / n_words),
            ]
        )
        token_buckets.append(unique_counts(buckets[codes].ravel())[0])
    return np.array(text_stats), token_buckets


@dataclass(frozen=True)
class TokenStats:
    """Per-bucket document frequencies for one flaw, over positive (`flawed`) and all labeled (`judged`) texts."""

    flawed: np.ndarray
    judged: np.ndarray
    base_rate: float

    def strongest(
        self, buckets: np.ndarray, held_out_label: float | None = None
    ) -> np.ndarray:
        """Return a text's top-k log ratios to the base rate. Pass a training text's label for leave-one-out counts."""
        n_flawed = self.flawed[buckets] - (held_out_label or 0)
        n_labeled = self.judged[buckets] - (held_out_label is not None)
        ratios = (n_flawed / self.base_rate + TOKEN_PRIOR_COUNT) / (
            n_labeled + TOKEN_PRIOR_COUNT
        )
        return np.log(
            np.sort(np.append(ratios[ratios > 1], np.ones(TOP_K_TOKENS)))[
                -TOP_K_TOKENS:
            ]
        )


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model. Features are clipped to the training range to avoid extrapolation."""

    weights: np.ndarray
    intercept: float
    lowest: np.ndarray
    highest: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of a flaw for each row."""
        return features.clip(self.lowest, self.highest) @ self.weights + self.intercept


def fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> LogisticModel:
    """Fit by Newton's method on standardized features. An L2 penalty keeps the weights finite for separable classes."""
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 1e-6)
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        predicted = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = (
            design.T * (predicted * (1 - predicted))
        ) @ design + L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (predicted - labels) + L2_PENALTY * weights
        )
        weights -= step / max(np.abs(step).max() / 2, 1)
        if np.abs(step).max() < 1e-9:
            break
    coefs = weights[:-1] / scale
    return LogisticModel(
        coefs, weights[-1] - coefs @ mean, features.min(axis=0), features.max(axis=0)
    )
