"""A bidirectional GRU (Cho et al., 2014) that classifies every byte in a window.

Windows are batched as the columns of a symbol matrix, so each time step advances all of them.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding symbol for short windows. Its update gate is saturated, so the hidden state is unchanged.
PAD = 256
RESET, UPDATE, CANDIDATE = range(3)
DIRECTIONS = (slice(None), slice(None, None, -1))


class GruWeights(NamedTuple):
    """GRU parameters. The first axis of every array except `bias` is the direction."""

    inputs: np.ndarray  # gate, symbol, unit
    recurrent: np.ndarray  # gate, unit, unit
    outputs: np.ndarray  # label, unit
    bias: np.ndarray  # label, 1


class _StepActivations(NamedTuple):
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    after: np.ndarray


def init_weights(
    hidden_size: int, num_labels: int, rng: np.random.Generator
) -> GruWeights:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    inputs = sample_normal(0.3, 2, 3, PAD + 1, hidden_size)
    inputs[:, UPDATE, PAD] = 100
    std = hidden_size**-0.5
    return GruWeights(
        inputs,
        recurrent=sample_normal(std, 2, 3, hidden_size, hidden_size),
        outputs=sample_normal(std, 2, num_labels, hidden_size),
        bias=sample_normal(0, num_labels, 1),
    )


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _read(
    network: GruWeights, direction: int, symbols: np.ndarray
) -> Iterator[_StepActivations]:
    """Run one direction's recurrence over `symbols` (position, window)."""
    inputs = network.inputs[direction]
    recurrent = network.recurrent[direction]
    state = np.zeros((symbols.shape[1], inputs.shape[2]), inputs.dtype)
    for row in symbols[DIRECTIONS[direction]]:
        gates = inputs.take(row, axis=1, mode="clip")
        state_proj = state @ recurrent
        gates[:CANDIDATE] += state_proj[:CANDIDATE]
        _sigmoid_in_place(gates[:CANDIDATE])
        reset, update, candidate = gates
        candidate += reset * state_proj[CANDIDATE]
        np.tanh(candidate, out=candidate)
        step = _StepActivations(
            state,
            state_proj[CANDIDATE],
            gates,
            candidate + update * (state - candidate),
        )
        state = step.after
        yield step


def _probabilities(
    network: GruWeights, shape: tuple, activations: list[Iterable[_StepActivations]]
) -> np.ndarray:
    scores = np.tile(network.bias, (shape[0], 1, shape[1]))
    for order, outputs, steps in zip(DIRECTIONS, network.outputs, activations):
        for step_scores, step in zip(scores[order], steps):
            step_scores += outputs @ step.after.T
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def predict_position_probabilities(
    network: GruWeights, symbols: np.ndarray
) -> np.ndarray:
    """Return label probabilities (position, label, window) for `symbols` (position, window)."""
    return _probabilities(
        network, symbols.shape, [_read(network, d, symbols) for d in (0, 1)]
    )


def compute_gradients(
    network: GruWeights, symbols: np.ndarray, labels: np.ndarray
) -> GruWeights:
    """Backpropagate the mean cross-entropy loss through time, given one label per window."""
    activations = [list(_read(network, direction, symbols)) for direction in (0, 1)]
    d_logits = _probabilities(network, symbols.shape, activations)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= (symbols != PAD)[:, None] / np.count_nonzero(symbols != PAD)

    grads = GruWeights(*map(np.zeros_like, network))
    grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
    for direction, (order, steps) in enumerate(zip(DIRECTIONS, activations)):
        recurrent_transposed = network.recurrent[direction].transpose(0, 2, 1)
        d_state, d_inputs = 0, []
        for d_step_logits, step in zip(d_logits[order][::-1], steps[::-1]):
            reset, update, candidate = step.gates
            grads.outputs[direction] += d_step_logits @ step.after
            d_state = d_state + d_step_logits.T @ network.outputs[direction]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (step.before - candidate) * update * (1 - update)
            d_reset = d_candidate * step.recalled * reset * (1 - reset)
            d_inputs.append((d_reset, d_update, d_candidate))
            d_state_proj = np.stack([d_reset, d_update, d_candidate * reset])
            grads.recurrent[direction] += step.before.T @ d_state_proj
            d_state = d_state * update + (d_state_proj @ recurrent_transposed).sum(
                axis=0
            )
        symbol_ids = symbols[order][::-1].ravel().astype(np.intp)
        grads_by_unit = np.array(d_inputs).transpose(1, 3, 0, 2)
        for gate, unit in np.ndindex(grads_by_unit.shape[:2]):
            totals = np.bincount(symbol_ids, grads_by_unit[gate, unit].ravel(), PAD + 1)
            grads.inputs[direction, gate, :, unit] = totals
    return grads


def train(
    network: GruWeights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Update the weights in place with Adam, taking one step per batch and learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (lr, (symbols, labels)) in enumerate(
        zip(learning_rates, batches), start=1
    ):
        grads = compute_gradients(network, symbols, labels)
        norm = max(1.0, float(np.sqrt(sum(np.square(grad).sum() for grad in grads))))
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad / norm - m)
            v += 0.01 * (np.square(grad / norm) - v)
            weights -= (
                lr * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            )
