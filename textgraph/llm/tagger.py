"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Both directions run side by side as one batched step, and many windows at once, so that a
step is a few matrix operations. Inputs are small character classes, so the input weights are
a lookup table.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Labels each character of equally long windows with one of ``labels`` tags."""

    def __init__(self, classes: int, labels: int, hidden: int = 12, seed: int = 3):
        rng, h = np.random.default_rng(seed), hidden
        small = lambda *shape: rng.normal(scale=0.3, size=shape).astype(np.float32)
        self.hidden = h
        self.params = {
            "inputs": small(2, classes, 4 * h),
            "recurrent": small(2, h, 4 * h),
            "output": small(2, h, labels),
            "bias": np.zeros(labels, np.float32),
            "transitions": np.zeros((labels, labels), np.float32),
        }
        self.params["inputs"][:, :, h : 2 * h] += 0.5  # remember by default

    def _run(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states of both directions, each in reading order: (T, 2, N, H)."""
        p, h, steps = self.params, self.hidden, x.shape[1]
        state = cell = np.zeros((2, len(x), h), np.float32)
        out = np.empty((steps, 2, len(x), h), np.float32)
        for t in range(steps):
            read = np.stack([p["inputs"][0][x[:, t]], p["inputs"][1][x[:, -1 - t]]])
            gates = read + state @ p["recurrent"]
            open_ = _sigmoid(gates[..., : 3 * h])
            i, f, o = open_[..., :h], open_[..., h : 2 * h], open_[..., 2 * h :]
            g = np.tanh(gates[..., 3 * h :])
            before, old = cell, state
            cell = f * before + i * g
            bent = np.tanh(cell)
            state = out[t] = o * bent
            if keep is not None:
                keep.append((i, f, o, g, before, old, bent))
        return out

    def emissions(self, x: np.ndarray) -> np.ndarray:
        """Label scores of every character: (T, N, labels)."""
        out = self._run(x)
        return out[:, 0] @ self.params["output"][0] + out[::-1, 1] @ self.params["output"][1] + self.params["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best label sequence of every window: (N, T)."""
        scores, moves = self.emissions(x), self.params["transitions"]
        best, back = scores[0], []
        for t in range(1, len(scores)):
            paths = best[:, :, None] + moves
            back.append(paths.argmax(1))
            best = paths.max(1) + scores[t]
        tags = [best.argmax(1)]
        for steps in reversed(back):
            tags.append(np.take_along_axis(steps, tags[-1][:, None], 1)[:, 0])
        return np.stack(tags[::-1], axis=1)

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p, h, (n, steps) = self.params, self.hidden, x.shape
        kept: list = []
        out = self._run(x, kept)
        ahead, behind = out[:, 0], out[::-1, 1]
        scores = ahead @ p["output"][0] + behind @ p["output"][1] + p["bias"]
        moves = p["transitions"]
        left, right = np.empty_like(scores), np.zeros_like(scores)
        left[0] = scores[0]
        for t in range(1, steps):
            left[t] = _log_sum(left[t - 1][:, :, None] + moves, 1) + scores[t]
            s = steps - 1 - t
            right[s] = _log_sum(moves + (scores[s + 1] + right[s + 1])[:, None, :], 2)
        total = _log_sum(left[-1], 1)
        wrong = np.exp(left + right - total[None, :, None])
        wrong[np.arange(steps)[:, None], np.arange(n)[None], y.T] -= 1
        pair = left[:-1, :, :, None] + moves + (scores[1:] + right[1:])[:, :, None, :]
        d_moves = np.exp(pair - total[None, :, None, None]).sum((0, 1))
        np.subtract.at(d_moves, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
        grads = {
            "output": np.stack([np.einsum("tnh,tnk->hk", a, wrong) for a in (ahead, behind)]),
            "bias": wrong.sum((0, 1)),
            "transitions": d_moves,
            "inputs": np.zeros_like(p["inputs"]),
            "recurrent": np.zeros_like(p["recurrent"]),
        }
        d_out = np.stack([wrong @ p["output"][0].T, (wrong @ p["output"][1].T)[::-1]], axis=1)
        d_state = d_cell = np.zeros((2, n, h), np.float32)
        for t in reversed(range(steps)):
            i, f, o, g, before, old, bent = kept[t]
            d_state = d_state + d_out[t]
            d_cell = d_cell + d_state * o * (1 - bent * bent)
            d_gates = np.concatenate(
                [
                    d_cell * g * i * (1 - i),
                    d_cell * before * f * (1 - f),
                    d_state * bent * o * (1 - o),
                    d_cell * i * (1 - g * g),
                ],
                axis=-1,
            )
            grads["recurrent"] += old.transpose(0, 2, 1) @ d_gates
            np.add.at(grads["inputs"][0], x[:, t], d_gates[0])
            np.add.at(grads["inputs"][1], x[:, -1 - t], d_gates[1])
            d_state, d_cell = d_gates @ p["recurrent"].transpose(0, 2, 1), d_cell * f
        return {k: g / n for k, g in grads.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 220, batch: int = 48, rate: float = 0.03) -> Tagger:
        """Train with Adam on windows of classes ``x`` and labels ``y``, both (N, T)."""
        rng = np.random.default_rng(5)
        mean = {k: np.zeros_like(v) for k, v in self.params.items()}
        square = {k: np.zeros_like(v) for k, v in self.params.items()}
        for step in range(1, steps + 1):
            some = rng.integers(len(x), size=batch)
            pace = rate * (1 - 0.9 * step / steps)
            for k, g in self._gradients(x[some], y[some]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.98 * square[k] + 0.02 * g * g
                move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.98**step)) + 1e-8)
                self.params[k] = (self.params[k] - pace * move).astype(np.float32)
        return self
