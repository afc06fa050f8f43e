"""A bidirectional GRU for per-byte classification.

The cell follows Cho et al. (2014), but uses hard sigmoid gates and a softsign candidate activation,
which are much cheaper than sigmoid and tanh. Input bytes have shape ``[time, batch]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ledger_spark.llm.texts import PAD
from ledger_spark.llm.training import initial_weights

_DIRECTION_SLICES = slice(None), slice(None, None, -1)


class _GRUStep(NamedTuple):
    state: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class _GRULayer:
    """A unidirectional GRU layer, with weights stacked as update gate, reset gate and candidate."""

    def __init__(self, units: int, n_classes: int, rng: np.random.Generator):
        self.inputs = initial_weights(rng, 0.1, 3, 256, units)
        self.inputs[:2] += 0.5
        self.recurrent = initial_weights(rng, 0.3 / units**0.5, 3, units, units)
        self.outputs = initial_weights(rng, 1 / units**0.5, n_classes, units)

    def run(self, byte_ids: np.ndarray) -> Iterator[_GRUStep]:
        state = np.zeros((byte_ids.shape[1], self.inputs.shape[2]), self.inputs.dtype)
        for step_ids in byte_ids:
            input_proj = self.inputs.take(step_ids, axis=1)
            hidden_proj = state @ self.recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            gates.clip(0, 1, out=gates)
            candidate += gates[1] * hidden_proj[2]
            candidate /= 1 + np.abs(candidate)
            prev_state = state
            state = state + gates[0] * (candidate - state)
            yield _GRUStep(state, prev_state, gates, hidden_proj[2], candidate)

    def gradients(
        self, byte_ids: np.ndarray, steps: list[_GRUStep], d_logits: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate through time; ``d_x`` is the gradient of the loss with respect to ``x``."""
        d_recurrent = np.zeros_like(self.recurrent)
        d_outputs = np.zeros_like(self.outputs)
        d_state = np.zeros_like(steps[0].state)
        d_input_proj = np.empty((len(steps), 3, *d_state.shape), d_state.dtype)
        for t, step in reversed(list(enumerate(steps))):
            (update, reset), d_preact = step.gates, d_input_proj[t]
            d_outputs += d_logits[t] @ step.state
            d_state += d_logits[t].T @ self.outputs
            d_preact[2] = d_state * update * (1 - np.abs(step.candidate)) ** 2
            d_preact[1] = d_preact[2] * step.recalled
            d_preact[0] = d_state * (step.candidate - step.previous)
            d_preact[:2] *= (step.gates > 0) & (step.gates < 1)
            d_hidden_proj = d_preact.copy()
            d_hidden_proj[2] *= reset
            d_recurrent += step.previous.T @ d_hidden_proj
            d_state = d_state * (1 - update) + (d_hidden_proj @ self.recurrent.mT).sum(
                axis=0
            )
        flat_indices = (
            np.arange(self.inputs.size)
            .reshape(self.inputs.shape)[:, byte_ids]
            .swapaxes(0, 1)
        )
        d_inputs = np.bincount(
            flat_indices.ravel(), d_input_proj.ravel(), self.inputs.size
        )
        return [d_inputs.reshape(self.inputs.shape), d_recurrent, d_outputs]


class ByteTagger:
    """A bidirectional GRU with ``units`` hidden units per direction and a softmax per position."""

    def __init__(self, units: int, n_classes: int, rng: np.random.Generator):
        self._directions = [_GRULayer(units, n_classes, rng) for _ in _DIRECTION_SLICES]
        self._bias = initial_weights(rng, 0.01, n_classes, 1)

    @property
    def weights(self) -> list[np.ndarray]:
        """All trainable parameters, in the same order as ``gradients``."""
        layer_weights = [
            (layer.inputs, layer.recurrent, layer.outputs) for layer in self._directions
        ]
        return [self._bias, *(weight for group in layer_weights for weight in group)]

    def probabilities(self, byte_ids: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape ``[time, class, batch]``."""
        return self._softmax(byte_ids, self._runs(byte_ids))

    def gradients(self, byte_ids: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean cross-entropy gradients, applying each sequence's label to all its bytes."""
        layer_steps = [list(run) for run in self._runs(byte_ids)]
        d_logits = self._softmax(byte_ids, layer_steps)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        is_text = byte_ids != PAD
        d_logits *= is_text[:, None] / max(1, is_text.sum())
        gradients = [d_logits.sum(axis=(0, 2))[:, None]]
        for layer, order, steps in zip(
            self._directions, _DIRECTION_SLICES, layer_steps
        ):
            gradients += layer.gradients(byte_ids[order], steps, d_logits[order])
        return gradients

    def _runs(self, byte_ids: np.ndarray) -> list[Iterator[_GRUStep]]:
        return [
            layer.run(byte_ids[order])
            for layer, order in zip(self._directions, _DIRECTION_SLICES)
        ]

    def _softmax(self, byte_ids: np.ndarray, layer_steps: list) -> np.ndarray:
        logits = np.tile(self._bias, (byte_ids.shape[0], 1, byte_ids.shape[1]))
        for layer, order, steps in zip(
            self._directions, _DIRECTION_SLICES, layer_steps
        ):
            for step_logits, step in zip(logits[order], steps):
                step_logits += layer.outputs @ step.state.T
        logits -= logits.max(axis=1, keepdims=True)
        probs = np.exp(logits, out=logits)
        probs /= probs.sum(axis=1, keepdims=True)
        return probs
