"""Forward and backward passes of a character-level bidirectional LSTM in NumPy.

Arrays are time-major with the batch axis last, so each time step is a few operations on contiguous rows.
Both directions are computed together, stacked along an axis of length two.
"""

from typing import NamedTuple

import numpy as np


class Weights(NamedTuple):
    """Model parameters or their gradients. `gates` stacks the input, forget and output gates and the cell candidate."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray


class ForwardCache(NamedTuple):
    """Activations saved for backpropagation. Per step, `inputs` holds the hidden state, embedding and a constant 1."""

    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray


def init_weights(
    vocab_size: int,
    embed_dim: int,
    hidden_dim: int,
    num_tags: int,
    rng: np.random.Generator,
) -> Weights:
    """Initialise random weights, with the forget gate bias set to 1."""
    gates = rng.normal(
        0,
        (hidden_dim + embed_dim) ** -0.5,
        (2, 4 * hidden_dim, hidden_dim + embed_dim + 1),
    )
    gates[:, hidden_dim : 2 * hidden_dim, -1] = 1
    embedding = rng.normal(0, 0.3, (embed_dim, vocab_size))
    output = rng.normal(0, hidden_dim**-0.5, (2, num_tags, hidden_dim))
    params = (
        embedding,
        gates,
        output,
        np.zeros((num_tags, 1)),
        np.zeros((num_tags, num_tags)),
    )
    return Weights(*(param.astype(np.float32) for param in params))


def forward(
    weights: Weights, char_ids: np.ndarray, remember: bool = False
) -> tuple[np.ndarray, ForwardCache]:
    """Compute emission scores for every tag and character. The returned cache is complete only if `remember` is set."""
    (num_steps, batch_size), hidden_dim, dtype = (
        char_ids.shape,
        weights.output.shape[-1],
        weights.gates.dtype,
    )
    inputs = np.empty((num_steps + 1, 2, weights.gates.shape[-1], batch_size), dtype)
    embedded = weights.embedding.take(char_ids, axis=1, mode="clip").swapaxes(0, 1)
    inputs[:-1, 0, hidden_dim:-1], inputs[:-1, 1, hidden_dim:-1] = (
        embedded,
        embedded[::-1],
    )
    inputs[0, :, :hidden_dim], inputs[:, :, -1] = 0, 1
    cache_len = num_steps + 1 if remember else 1
    all_gates = np.empty((cache_len, 2, 4 * hidden_dim, batch_size), dtype)
    cells = np.zeros((cache_len, 2, hidden_dim, batch_size), dtype)
    for step in range(num_steps):
        gates = all_gates[step % cache_len]
        cell = cells[(step + 1) % cache_len]
        np.tanh(np.matmul(weights.gates, inputs[step], out=gates), out=gates)
        # A sigmoid is a scaled and shifted tanh, so one tanh call covers all four activations.
        sigmoid_gates = gates[:, : 3 * hidden_dim]
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        input_gate, forget_gate, output_gate, candidate = gates.reshape(
            2, 4, hidden_dim, batch_size
        ).swapaxes(0, 1)
        np.multiply(forget_gate, cells[step % cache_len], out=cell)
        cell += input_gate * candidate
        np.multiply(output_gate, np.tanh(cell), out=inputs[step + 1, :, :hidden_dim])
    emissions = weights.output[0] @ inputs[1:, 0, :hidden_dim]
    emissions += weights.output[1] @ inputs[:0:-1, 1, :hidden_dim]
    emissions += weights.bias
    return emissions, ForwardCache(inputs, all_gates, cells)


def backward(
    weights: Weights,
    char_ids: np.ndarray,
    cache: ForwardCache,
    grad_emissions: np.ndarray,
) -> Weights:
    """Backpropagate the emission gradients through time. The transition gradients are left at zero."""
    (num_steps, batch_size), hidden_dim = char_ids.shape, weights.output.shape[-1]
    grad_output = np.stack([grad_emissions, grad_emissions[::-1]], axis=1)
    grad_hidden = weights.output.swapaxes(1, 2) @ grad_output
    input_gate, forget_gate, output_gate, candidate = np.split(
        cache.gates[:-1], 4, axis=2
    )
    cell_tanh = np.tanh(cache.cells[1:])
    dh_dc = output_gate * (1 - cell_tanh**2)
    gate_derivatives = (
        2 * input_gate * (1 - input_gate) * candidate,
        2 * forget_gate * (1 - forget_gate) * cache.cells[:-1],
        2 * output_gate * (1 - output_gate) * cell_tanh,
        (1 - candidate**2) * input_gate,
    )
    grad_gates = np.stack(gate_derivatives, axis=2)
    grad_inputs = np.zeros_like(cache.inputs)
    grad_cell = 0
    gate_weights_t = weights.gates.swapaxes(1, 2)
    for step in reversed(range(num_steps)):
        grad_state = grad_hidden[step] + grad_inputs[step + 1, :, :hidden_dim]
        grad_cell = grad_cell + grad_state * dh_dc[step]
        grad_gates[step] *= np.stack(
            [grad_cell, grad_cell, grad_state, grad_cell], axis=1
        )
        np.matmul(
            gate_weights_t,
            grad_gates[step].reshape(2, -1, batch_size),
            out=grad_inputs[step],
        )
        grad_cell *= forget_gate[step]

    grad_embedded = (
        grad_inputs[:-1, 0, hidden_dim:-1] + grad_inputs[-2::-1, 1, hidden_dim:-1]
    ).swapaxes(0, 1)
    return Weights(
        np.array(
            [
                np.bincount(char_ids.ravel(), row.ravel(), weights.embedding.shape[1])
                for row in grad_embedded
            ]
        ),
        (
            grad_gates.reshape(num_steps, 2, -1, batch_size)
            @ cache.inputs[:-1].swapaxes(2, 3)
        ).sum(axis=0),
        (grad_output @ cache.inputs[1:, :, :hidden_dim].swapaxes(2, 3)).sum(axis=0),
        grad_emissions.sum(axis=(0, 2))[:, None],
        np.zeros_like(weights.transitions),
    )
