"""A small bidirectional LSTM that labels every element of a sequence 0 or 1, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(steps, sequences, features), the same with each sequence reversed in place, and its indices."""
    lengths = np.array([len(s) for s in sequences])
    x = np.zeros((lengths.max(), len(sequences), sequences[0].shape[1]), np.float32)
    for k, s in enumerate(sequences):
        x[:len(s), k] = s
    step = np.arange(len(x))[:, None]
    turned = np.where(step < lengths, lengths - 1 - step, step)
    return x, x[turned, np.arange(len(sequences))], turned


class SequenceLabeller:
    """Reads a sequence in both directions, so each label can depend on all of it."""

    def __init__(self, features: int, hidden: int = 16, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        size = features + hidden + 1
        self.weights = [draw.normal(0, 0.15, (size, 4 * hidden)).astype(np.float32) for _ in range(2)]
        self.weights.append(draw.normal(0, 0.15, (2 * hidden + 1, 1)).astype(np.float32))

    def _read(self, x: np.ndarray, w: np.ndarray, keep: list | None = None) -> np.ndarray:
        n = self.hidden
        h = c = np.zeros((x.shape[1], n), np.float32)
        one, out = np.ones((x.shape[1], 1), np.float32), []
        for step in x:
            seen = np.hstack((step, h, one))
            z = seen @ w
            gates, new = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            before, c = c, gates[:, n:2 * n] * c + gates[:, :n] * new
            h = gates[:, 2 * n:] * np.tanh(c)
            out.append(h)
            if keep is not None:
                keep.append((seen, gates, new, before, c))
        return np.stack(out)

    def _learn_back(self, w: np.ndarray, kept: list, slope: np.ndarray) -> np.ndarray:
        n, total = self.hidden, np.zeros_like(w)
        dh = dc = np.zeros_like(slope[0])
        for (seen, gates, new, before, c), here in zip(reversed(kept), slope[::-1]):
            i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            dh, t = dh + here, np.tanh(c)
            dc = dc + dh * o * (1 - t * t)
            dz = np.hstack((dc * new * i * (1 - i), dc * before * f * (1 - f), dh * t * o * (1 - o), dc * i * (1 - new * new)))
            total += seen.T @ dz
            dh, dc = (dz @ w.T)[:, -n - 1:-1], dc * f
        return total

    def _both(self, sequences: list[np.ndarray], keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        x, back, turned = _padded(sequences)
        there = self._read(x, self.weights[0], keep and keep[0])
        home = self._read(back, self.weights[1], keep and keep[1])[turned, np.arange(len(sequences))]
        return np.concatenate((there, home, np.ones((*there.shape[:2], 1), np.float32)), 2), turned

    def scores(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The chance of label 1 for every element."""
        states, _ = self._both(sequences)
        p = _sigmoid(states @ self.weights[2])[:, :, 0]
        return [p[:len(s), k] for k, s in enumerate(sequences)]

    def fit(self, sequences: list[np.ndarray], labels: list[np.ndarray], steps: int = 250, batch: int = 32,
            seed: int = 3) -> None:
        """Adam steps on random batches of sequences."""
        draw = np.random.default_rng(seed)
        moment, scale = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            chosen = draw.choice(len(sequences), min(batch, len(sequences)), replace=False)
            kept: tuple[list, list] = ([], [])
            states, turned = self._both([sequences[k] for k in chosen], kept)
            error = _sigmoid(states @ self.weights[2])
            real = 0
            for column, k in enumerate(chosen):
                error[:len(labels[k]), column, 0] -= labels[k]
                error[len(labels[k]):, column] = 0
                real += len(labels[k])
            error /= real
            slope = error * self.weights[2][:, 0]
            n = self.hidden
            grads = [self._learn_back(self.weights[0], kept[0], slope[:, :, :n]),
                     self._learn_back(self.weights[1], kept[1], slope[:, :, n:2 * n][turned, np.arange(len(chosen))]),
                     np.einsum("tbh,tbo->ho", states, error)]
            for k, g in enumerate(grads):
                moment[k], scale[k] = 0.9 * moment[k] + 0.1 * g, 0.99 * scale[k] + 0.01 * g * g
                self.weights[k] -= 0.02 * moment[k] / (1 - 0.9 ** step) / (np.sqrt(scale[k] / (1 - 0.99 ** step)) + 1e-8)
