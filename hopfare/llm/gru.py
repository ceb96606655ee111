"""A small bidirectional GRU that classifies every byte of a window.

Windows are rows of byte values, padded with ``PAD``. Both directions are computed in the same array
operations: arrays are indexed by gate (reset, update, candidate), direction, window and hidden unit.
"""

from typing import NamedTuple

import numpy as np

PAD = 256

_VOCAB_SIZE = PAD + 1
_UPDATE_GATE = 1
_SATURATED = 100.0
_BATCH_SIZE = 96
_LEARNING_RATE = 0.03


class ByteGRU(NamedTuple):
    inputs: np.ndarray
    """Input-to-hidden weights, with shape (gate, direction * byte, unit)."""

    recurrent: np.ndarray
    """Hidden-to-hidden weights, with shape (gate, direction, unit, unit)."""

    outputs: np.ndarray
    """Hidden-to-output weights, with shape (direction, class, unit)."""

    @classmethod
    def untrained(
        cls, num_classes: int, units: int, rng: np.random.Generator
    ) -> "ByteGRU":
        """Initialize a model. Input weights start at zero, so bytes unseen in training favor no class."""
        inputs = np.zeros((3, 2 * _VOCAB_SIZE, units), np.float32)
        # Mask padding: a saturated update gate leaves the hidden state unchanged and has zero gradient.
        inputs[_UPDATE_GATE, PAD::_VOCAB_SIZE] = _SATURATED
        shapes = [(3, 2, units, units), (2, num_classes, units)]
        return cls(
            inputs,
            *[rng.normal(0, units**-0.5, shape).astype(np.float32) for shape in shapes]
        )

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities with shape (class, position, window). Padded positions are zero."""
        return self._classify(self._run(_bidirectional_indices(windows)), windows)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGRU":
        """Compute the gradient of the mean per-byte cross-entropy by backpropagation through time."""
        input_ids = _bidirectional_indices(windows)
        cache = []
        states = self._run(input_ids, cache)
        d_logits = self._classify(states, windows)
        d_logits[labels, :, np.arange(len(windows))] -= windows != PAD
        d_logits /= np.count_nonzero(windows != PAD)
        d_logits = np.stack([d_logits, d_logits[:, ::-1]]).reshape(2, len(d_logits), -1)
        d_states = (d_logits.mT @ self.outputs).reshape(states.shape)

        d_input_proj, d_hidden_proj = np.empty((2, 3, *states.shape), states.dtype)
        d_state = 0
        recurrent_t = np.ascontiguousarray(self.recurrent.mT)
        for step, (prev_state, (reset, update), hidden_proj, candidate) in reversed(
            list(enumerate(cache))
        ):
            d_state = d_state + d_states[:, step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * 2 * update * (1 - update)
            d_input_proj[:, :, step] = d_reset, d_update, d_candidate
            d_hidden_proj[:, :, step] = d_reset, d_update, d_candidate * reset
            d_state = d_state * update + (d_hidden_proj[:, :, step] @ recurrent_t).sum(
                axis=0
            )

        units = states.shape[-1]
        d_inputs = np.zeros_like(self.inputs)
        for direction in range(2):
            flat_ids = input_ids[:, direction].ravel()
            unique_ids = np.unique(flat_ids)
            one_hot = (unique_ids[:, None] == flat_ids).astype(states.dtype)
            d_inputs[:, unique_ids] = one_hot @ d_input_proj[:, direction].reshape(
                3, -1, units
            )
        prev_states = states[:, :-1].reshape(2, -1, units)
        d_recurrent = prev_states.mT @ d_hidden_proj[:, :, 1:].reshape(3, 2, -1, units)
        return ByteGRU(d_inputs, d_recurrent, d_logits @ states.reshape(2, -1, units))

    def _run(self, input_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass and return hidden states with shape (direction, step, window, unit).

        If ``cache`` is given, each step's activations are appended to it for backpropagation.
        """
        seq_len, _, batch_size = input_ids.shape
        states = np.empty(
            (2, seq_len, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )
        state = np.zeros_like(states[:, 0])
        for step in range(seq_len):
            input_proj = self.inputs.take(input_ids[step], axis=1)
            hidden_proj = state @ self.recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2 to avoid overflow.
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[0] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            if cache is not None:
                cache.append((state, gates, hidden_proj[2], candidate))
            delta = state - candidate
            delta *= gates[_UPDATE_GATE]
            state = np.add(candidate, delta, out=states[:, step])
        return states

    def _classify(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = self.outputs @ states.reshape(2, -1, states.shape[-1]).mT
        forward, backward = logits.reshape(2, -1, *windows.T.shape)
        scores = forward + backward[:, ::-1]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= (windows.T != PAD) / scores.sum(axis=0)
        return scores


def train_gru(examples: list[np.ndarray], units: int, steps: int) -> ByteGRU:
    """Train a model with Adam on one array of windows per class, using class-balanced sampling."""
    rng = np.random.default_rng(0)
    model = ByteGRU.untrained(len(examples), units, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        labels = (step * _BATCH_SIZE + np.arange(_BATCH_SIZE)) % len(examples)
        windows = np.stack(
            [examples[label][rng.integers(len(examples[label]))] for label in labels]
        )
        grads = model.gradient(windows, labels)
        lr = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for weights, grad, m, v in zip(model, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (step, direction, window)."""
    forward = np.ascontiguousarray(windows.T, np.intp)
    return np.stack([forward, forward[::-1] + _VOCAB_SIZE], axis=1)
