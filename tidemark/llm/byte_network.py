"""A bidirectional gated recurrent network that labels every byte of a text.

Written with numpy: training by backpropagation through time, and prediction
over whole texts, cut into windows that are read side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bytes that are read in one go, and hidden units per direction.
WINDOW, HIDDEN = 64, 8
#: Windows computed side by side.
LANES = 2048


@dataclass
class ByteNetwork:
    """Weights by direction: ``inputs`` (2, 3H, 256) holds what each byte adds to the gates, biases included,
    ``states`` (2, 3H, H) what the hidden state adds; ``outputs`` (labels, 2H + 1) reads both directions.

    Windows lie along the last axis of all arrays, which keeps every step contiguous.
    """

    inputs: np.ndarray
    states: np.ndarray
    outputs: np.ndarray

    @classmethod
    def random(cls, labels: int, seed: int = 5) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        shapes = ((2, 3 * HIDDEN, 256), (2, 3 * HIDDEN, HIDDEN), (labels, 2 * HIDDEN + 1))
        return cls(*(draw.normal(0, scale, shape).astype(np.float32) for scale, shape in zip((0.3, 0.3, 0.1), shapes)))

    def _run(self, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (steps, 2H, lanes) for windows (lanes, steps); the second direction reads backwards."""
        lanes, steps = windows.shape
        half = self.inputs.dtype.type(0.5)
        hidden = np.empty((steps, 2 * HIDDEN, lanes), dtype=self.inputs.dtype)
        state = np.zeros((2, HIDDEN, lanes), dtype=self.inputs.dtype)
        columns = np.ascontiguousarray(windows.T).astype(np.intp)
        added = np.empty((2, 3 * HIDDEN, lanes), dtype=self.inputs.dtype)
        for t in range(steps):
            np.take(self.inputs[0], columns[t], axis=1, out=added[0], mode="clip")
            np.take(self.inputs[1], columns[-1 - t], axis=1, out=added[1], mode="clip")
            fed = np.matmul(self.states, state)
            gates = added[:, : 2 * HIDDEN] + fed[:, : 2 * HIDDEN]
            gates *= half
            np.tanh(gates, out=gates)
            gates *= half
            gates += half
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            fresh = reset * fed[:, 2 * HIDDEN :]
            fresh += added[:, 2 * HIDDEN :]
            np.tanh(fresh, out=fresh)
            if keep is not None:
                keep.append((state, update, reset, fresh, fed[:, 2 * HIDDEN :]))
            state = state - fresh
            state *= update
            state += fresh
            hidden[t, :HIDDEN], hidden[-1 - t, HIDDEN:] = state
        return hidden

    def _shares(self, hidden: np.ndarray) -> np.ndarray:
        """Probability of every label at every position: (steps, labels, lanes)."""
        shares = np.matmul(self.outputs[:, :-1], hidden)
        shares += self.outputs[:, -1:]
        shares -= shares.max(axis=1, keepdims=True)
        np.exp(shares, out=shares)
        shares /= shares.sum(axis=1, keepdims=True)
        return shares

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all positions and its gradient by weight, through all time steps."""
        kept: list = []
        hidden = self._run(windows, kept)
        steps, _, lanes = hidden.shape
        error = self._shares(hidden)
        loss = -np.log(error[:, labels, np.arange(lanes)] + 1e-9).mean()
        error[:, labels, np.arange(lanes)] -= 1
        error /= steps * lanes
        outputs = np.hstack([np.matmul(error, hidden.transpose(0, 2, 1)).sum(axis=0), error.sum(axis=(0, 2))[:, None]])
        above = np.matmul(self.outputs[:, :-1].T, error)
        inputs, states = np.zeros_like(self.inputs), np.zeros_like(self.states)
        later = np.zeros((2, HIDDEN, lanes), dtype=hidden.dtype)
        at_bytes = np.empty((2, 3 * HIDDEN, steps, lanes), dtype=hidden.dtype)
        for t in reversed(range(steps)):
            state, update, reset, fresh, fed = kept[t]
            later = later + np.stack([above[t, :HIDDEN], above[-1 - t, HIDDEN:]])
            d_fresh = later * (1 - update) * (1 - fresh**2)
            d_update = later * (state - fresh) * update * (1 - update)
            d_reset = d_fresh * fed * reset * (1 - reset)
            by_state = np.concatenate([d_update, d_reset, d_fresh * reset], axis=1)
            at_bytes[:, :, t] = np.concatenate([d_update, d_reset, d_fresh], axis=1)
            states += np.matmul(by_state, state.transpose(0, 2, 1))
            later = later * update + np.matmul(self.states.transpose(0, 2, 1), by_state)
        for way, order in enumerate((windows.T, windows.T[::-1])):
            seen = (order.reshape(-1, 1) == np.arange(256)).astype(hidden.dtype)
            inputs[way] = at_bytes[way].reshape(3 * HIDDEN, -1) @ seen
        return float(loss), [inputs, states, outputs]

    def train(self, windows: np.ndarray, labels: np.ndarray, rounds: int = 150, lanes: int = 128, rate: float = 0.03) -> float:
        """Fit by Adam on random batches of windows; returns the last loss."""
        draw, weights = np.random.default_rng(7), [self.inputs, self.states, self.outputs]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        loss = 0.0
        for step in range(1, rounds + 1):
            batch = draw.integers(0, len(windows), lanes)
            loss, slopes = self.gradients(windows[batch], labels[batch])
            pace = rate * min(1.0, 2 * (1 - step / (rounds + 1))) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for w, g, m, s in zip(weights, slopes, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= (pace * m / (np.sqrt(s) + 1e-7)).astype(np.float32)
        return loss

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Per text the labels' probabilities, the mean over all its positions; equal ones for an empty text."""
        n_labels = len(self.outputs)
        counts = np.array([-(-len(t) // WINDOW) for t in texts])
        sums = np.zeros((len(texts), n_labels))
        owner = np.repeat(np.arange(len(texts)), counts)
        data = np.frombuffer(b"".join(t.ljust(c * WINDOW) for t, c in zip(texts, counts)), dtype=np.uint8).reshape(-1, WINDOW)
        for start in range(0, len(data), LANES):
            shares = self._shares(self._run(data[start : start + LANES])).mean(axis=0)
            for label in range(n_labels):
                sums[:, label] += np.bincount(owner[start : start + LANES], shares[label], len(texts))
        return np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], 1 / max(n_labels, 1))
