"""A bidirectional GRU with attention pooling, including its backward pass.

Array operations are vectorised over both directions and all three gates. These are the leading
axes: gate (reset, update, candidate), then direction (forward, backward).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Network(NamedTuple):
    """GRU parameters.

    ``of_input`` and ``of_state`` are the input and recurrent weights. ``heads`` projects a hidden
    state to its attention score and its logit for label 1.
    """

    of_input: np.ndarray
    of_state: np.ndarray
    gate_bias: np.ndarray
    heads: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> Network:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

        return cls(
            init_weights(3, 2, input_size, hidden_size),
            init_weights(3, 2, hidden_size, hidden_size),
            np.zeros((3, 2, 1, hidden_size), np.float32),
            init_weights(2, hidden_size, 2),
            np.zeros(1, np.float32),
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return one logit per sequence, for ``inputs`` of shape (steps, sequences, features)."""
        attention, step_logits = self._read(inputs)
        return (attention * step_logits).sum(axis=0) + self.bias

    def gradients(
        self, inputs: np.ndarray, d_logits: np.ndarray
    ) -> tuple[Network, np.ndarray]:
        """Backpropagate the gradient of :meth:`logits`; return the weight and input gradients."""
        cache: list[tuple] = []
        attention, step_logits = self._read(inputs, cache)
        pooled = (attention * step_logits).sum(axis=0)
        d_step_logits = d_logits * attention
        d_heads = _stack_directions(
            np.stack([d_step_logits * (step_logits - pooled), d_step_logits], axis=-1)
        )

        grads = Network(*map(np.zeros_like, self))
        grads.bias[:] = d_logits.sum()
        steps = _stack_directions(inputs)
        d_steps, d_state = np.empty_like(steps), 0
        for step in reversed(range(len(steps))):
            prev_state, reset, update, recurrent_candidate, candidate, state = cache[
                step
            ]
            d_state = d_state + d_heads[step] @ self.heads.mT
            d_candidate = d_state * update * (1 - candidate**2)
            d_reset = d_candidate * recurrent_candidate * reset * (1 - reset)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_input_proj = np.stack([d_reset, d_update, d_candidate])
            d_state_proj = np.stack([d_reset, d_update, d_candidate * reset])
            grads.heads[:] += state.mT @ d_heads[step]
            grads.of_input[:] += steps[step].mT @ d_input_proj
            grads.of_state[:] += prev_state.mT @ d_state_proj
            grads.gate_bias[:] += d_input_proj.sum(axis=2, keepdims=True)
            d_steps[step] = (d_input_proj @ self.of_input.mT).sum(axis=0)
            d_state = d_state * (1 - update) + (d_state_proj @ self.of_state.mT).sum(
                axis=0
            )
        return grads, _sum_directions(d_steps)

    def _read(
        self, inputs: np.ndarray, cache: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return each step's attention weight and logit.

        Pooling the per-step logits is equivalent to pooling the hidden states.
        """
        n_steps, n_sequences, _ = inputs.shape
        state = np.zeros((2, n_sequences, self.of_state.shape[-1]), inputs.dtype)
        outputs = np.empty((n_steps, 2, n_sequences, 2), inputs.dtype)
        for step, step_input in enumerate(_stack_directions(inputs)):
            input_proj = step_input @ self.of_input
            state_proj = state @ self.of_state
            input_proj += self.gate_bias
            reset, update = sigmoid(input_proj[:2] + state_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * state_proj[2])
            prev_state = state
            state = state + update * (candidate - state)
            outputs[step] = state @ self.heads
            if cache is not None:
                cache.append(
                    (prev_state, reset, update, state_proj[2], candidate, state)
                )
        attention_scores, step_logits = np.moveaxis(_sum_directions(outputs), -1, 0)
        weights = np.exp(attention_scores - attention_scores.max(axis=0))
        return weights / weights.sum(axis=0), step_logits


def _stack_directions(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def _sum_directions(stacked: np.ndarray) -> np.ndarray:
    return stacked[:, 0] + stacked[::-1, 1]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weight arrays in place."""

    def __init__(self, weights: Sequence[np.ndarray]):
        self._moments = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._n_steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._n_steps += 1
        learning_rate *= (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for (weights, first_moment, second_moment), gradient in zip(
            self._moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-5)
