"""Character-level BiLSTM-CRF tagger (Lample et al., "Neural architectures for named entity recognition", 2016).

The network processes text in overlapping windows. Each character takes its emission scores from the window in
which it has context on both sides. The CRF then decodes the whole text, so a span can cross any number of windows.
Tags use the BIO scheme: tag 0 is outside, and each PII kind has a begin tag and an inside tag.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, places, run_offsets
from tillhouse.llm.pii.crf import viterbi_decode, crf_gradients, is_forced_outside_tag
from tillhouse.llm.pii.network import Weights, backward, forward, init_weights
from tillhouse.llm.pii.patterns import PII_KINDS, Span
from tillhouse.llm.words import code_points

TRAINING_WINDOW = 80
PADDING = "\n"
# Each inference window scores CORE characters and reads CONTEXT extra characters on either side.
CORE, CONTEXT = 320, 24
WINDOWS_PER_BATCH = 512

# Each ASCII character has its own embedding; all others share one.
_NON_ASCII = 128
_NUM_TAGS = 1 + 2 * len(PII_KINDS)
# Clipped transitions and an auxiliary emission loss let most characters be tagged independently of their neighbours.
_MAX_TRANSITION = 1.5
_LEARNING_RATE = 0.03
_MOMENTUM_DECAY = 0.9
_VARIANCE_DECAY = 0.99
# Periodically concatenate training windows to the inference length, over which the cell state could otherwise drift.
_LONG_STEP_EVERY = 8

Example = tuple[str, Sequence[Span]]


def _encode_characters(text: str) -> np.ndarray:
    return np.minimum(code_points(text), _NON_ASCII).astype(np.uint8)


@dataclass(frozen=True)
class Tagger:
    """A trained BiLSTM-CRF PII tagger."""

    weights: Weights

    def _doubtful(
        self, char_ids: np.ndarray, starts: np.ndarray, remaining: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate span positions in the window cores, along with their emission scores."""
        windows = char_ids[starts + np.arange(-CONTEXT, CORE + CONTEXT)[:, None]]
        emissions = forward(self.weights, windows)[0][CONTEXT:-CONTEXT]
        is_candidate = ~is_forced_outside_tag(emissions, self.weights.transitions) & (
            np.arange(CORE)[:, None] < remaining
        )
        window_idx, step_idx = np.nonzero(is_candidate.T)
        return starts[window_idx] + step_idx, emissions[step_idx, :, window_idx]

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans for each full text, ordered by position."""
        spans_per_text: list[list[Span]] = [[] for _ in texts]
        lengths = np.array([len(text) for text in texts], np.int64)
        if not lengths.any():
            return spans_per_text
        # Concatenate the texts with enough padding that no window overlaps two of them.
        window_counts = -(-lengths // CORE)
        padded = [
            PADDING * CONTEXT + text.ljust(count * CORE, PADDING)
            for text, count in zip(texts, window_counts)
        ]
        char_ids = _encode_characters("".join(padded) + PADDING * CONTEXT)
        text_offsets = lengths_to_offsets(window_counts * CORE + CONTEXT)[:-1] + CONTEXT
        core_offsets = places(window_counts) * CORE
        starts = np.repeat(text_offsets, window_counts) + core_offsets
        remaining = np.repeat(lengths, window_counts) - core_offsets

        batches = np.array_split(
            np.arange(len(starts)), -(-len(starts) // WINDOWS_PER_BATCH)
        )
        candidates = [
            self._doubtful(char_ids, starts[batch], remaining[batch])
            for batch in batches
        ]
        positions, emissions = map(np.concatenate, zip(*candidates))
        segment_ids = positions - np.arange(len(positions))
        tags = viterbi_decode(
            emissions, run_offsets(segment_ids), self.weights.transitions
        ).astype(np.int64)

        kinds = (tags - 1) // 2
        is_start = (
            (tags % 2 == 1)
            | (np.diff(kinds, prepend=-1) != 0)
            | (np.diff(segment_ids, prepend=-1) != 0)
        )
        bounds = run_offsets(np.cumsum(is_start))
        is_span = kinds[bounds[:-1]] >= 0
        for first_idx, length in zip(
            bounds[:-1][is_span].tolist(), np.diff(bounds)[is_span].tolist()
        ):
            text_idx = np.searchsorted(text_offsets, positions[first_idx], "right") - 1
            start = int(positions[first_idx] - text_offsets[text_idx])
            spans_per_text[text_idx].append(
                Span(PII_KINDS[kinds[first_idx]], start, start + length)
            )
        return spans_per_text


def _build_training_windows(
    examples: Sequence[Example],
) -> tuple[np.ndarray, np.ndarray]:
    """Encode examples as character IDs and BIO tags, padding each to a whole number of training windows."""
    padded = [text + PADDING * (-len(text) % TRAINING_WINDOW) for text, _ in examples]
    char_ids = _encode_characters("".join(padded))
    tags = np.zeros(len(char_ids), np.uint8)
    for offset, (_, spans) in zip(
        lengths_to_offsets([len(text) for text in padded]), examples
    ):
        for kind, start, end in spans:
            tags[offset + start : offset + end] = 2 * PII_KINDS.index(kind) + 2
            tags[offset + start] -= 1
    return char_ids.reshape(-1, TRAINING_WINDOW), tags.reshape(-1, TRAINING_WINDOW)


def loss_gradients(weights: Weights, char_ids: np.ndarray, tags: np.ndarray) -> Weights:
    """Compute gradients of the training loss: CRF negative log-likelihood plus per-character cross-entropy."""
    emissions, cache = forward(weights, char_ids, remember=True)
    grad_emissions, grad_transitions = crf_gradients(
        emissions, tags, weights.transitions
    )
    exp_scores = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    grad_emissions += exp_scores / exp_scores.sum(axis=1, keepdims=True) - (
        tags[:, None] == np.arange(exp_scores.shape[1])[:, None]
    )
    return backward(weights, char_ids, cache, grad_emissions)._replace(
        transitions=grad_transitions
    )


def train_tagger(
    examples: Sequence[Example],
    num_steps: int = 900,
    batch_size: int = 48,
    hidden_dim: int = 12,
    embed_dim: int = 7,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on texts with labelled spans, using Adam with learning rate decay."""
    rng = np.random.default_rng(seed)
    char_ids, tags = _build_training_windows(examples)
    weights = init_weights(_NON_ASCII + 1, embed_dim, hidden_dim, _NUM_TAGS, rng)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step in range(1, num_steps + 1):
        windows_per_seq = 1 if step % _LONG_STEP_EVERY else CORE // TRAINING_WINDOW
        indices = rng.integers(
            len(char_ids), size=(-(-batch_size // windows_per_seq), windows_per_seq)
        )
        grads = loss_gradients(
            weights,
            *(array[indices].reshape(len(indices), -1).T for array in (char_ids, tags))
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / num_steps))
        learning_rate *= (1 - _VARIANCE_DECAY**step) ** 0.5 / (
            1 - _MOMENTUM_DECAY**step
        )
        grad_norm = max(sum(float(np.vdot(grad, grad)) for grad in grads) ** 0.5, 1e-9)
        for param, grad, (mean, variance) in zip(weights, grads, moments):
            mean += (1 - _MOMENTUM_DECAY) * (grad / grad_norm - mean)
            variance += (1 - _VARIANCE_DECAY) * ((grad / grad_norm) ** 2 - variance)
            param -= learning_rate * mean / (np.sqrt(variance) + 1e-8)
        weights.transitions.clip(
            -_MAX_TRANSITION, _MAX_TRANSITION, out=weights.transitions
        )
    return Tagger(weights)
