"""Linear-chain conditional random field (CRF). Tag 0 is the implicit start and end state of every sequence.

`transitions[a, b]` is the score of a transition from tag `a` to tag `b`.
"""

import numpy as np


def crf_gradients(
    emissions: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the emission and transition gradients of the negative log-likelihood using forward-backward.

    `emissions` has shape (time, tag, sequence) and `tags` has shape (time, sequence).
    """
    num_steps, num_tags, _ = emissions.shape
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    alpha = np.empty_like(exp_emissions)
    beta = np.empty_like(exp_emissions)
    fwd_message = exp_transitions[0, :, None]
    bwd_message = exp_transitions[:, :1]
    for i, j in zip(range(num_steps), reversed(range(num_steps))):
        alpha[i], beta[j] = fwd_message * exp_emissions[
            i
        ], bwd_message / bwd_message.sum(axis=0)
        alpha[i] /= alpha[i].sum(axis=0)
        fwd_message = exp_transitions.T @ alpha[i]
        bwd_message = exp_transitions @ (beta[j] * exp_emissions[j])

    marginals = alpha * beta
    marginals /= marginals.sum(axis=1, keepdims=True)
    weighted_beta = (beta * exp_emissions)[1:]
    weighted_beta /= ((exp_transitions.T @ alpha[:-1]) * weighted_beta).sum(
        axis=1, keepdims=True
    )
    one_hot = (tags[:, None] == np.arange(num_tags)[:, None]).astype(emissions.dtype)
    grad_emissions = marginals - one_hot

    def pair_sums(previous: np.ndarray, current: np.ndarray) -> np.ndarray:
        return (previous @ current.swapaxes(1, 2)).sum(axis=0)

    grad_transitions = pair_sums(
        alpha[:-1], weighted_beta
    ) * exp_transitions - pair_sums(one_hot[:-1], one_hot[1:])
    grad_transitions[0] += grad_emissions[0].sum(axis=1)
    grad_transitions[:, 0] += grad_emissions[-1].sum(axis=1)
    return grad_emissions, grad_transitions


def is_forced_outside_tag(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the best path must use tag 0, regardless of the neighbouring tags.

    Tags are on the second-to-last axis. These positions split a text into independently decodable segments.
    """
    max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
        transitions - transitions[:1]
    ).max(axis=1)
    return (emissions[..., 1:, :] + max_gain[1:, None]).max(axis=-2) < emissions[
        ..., 0, :
    ]


def viterbi_decode(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the Viterbi path for each non-empty segment of `emissions` rows, vectorised across segments."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    starts = offsets[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    ).tolist()
    scores = transitions[0] + emissions[starts]
    backpointers = np.zeros(emissions.shape, np.uint8)
    for step, count in enumerate(active_counts[1:], 1):
        candidate_scores = scores[:count, :, None] + transitions
        backpointers[starts[:count] + step] = candidate_scores.argmax(axis=1)
        scores[:count] = candidate_scores.max(axis=1) + emissions[starts[:count] + step]

    tags = np.empty(len(emissions), np.uint8)
    current_tags = (scores + transitions[:, 0]).argmax(axis=1)
    for step, count in reversed(list(enumerate(active_counts))):
        tags[starts[:count] + step] = current_tags[:count]
        current_tags[:count] = backpointers[starts[:count] + step, current_tags[:count]]
    return tags
