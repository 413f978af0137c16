"""A character tagger: a bidirectional LSTM under a linear-chain CRF, in numpy.

It labels every character of fixed-width windows. Weights are a few thousand numbers, so
a trained model travels to the workers with the function that uses it.
"""

from __future__ import annotations

import numpy as np

PAD = 130
CHARS = PAD + 1


def encode(text: str, width: int) -> np.ndarray:
    """Character numbers of a window: ASCII as it is, one number for other letters and one for the rest, padded."""
    out = np.full(width, PAD, np.int16)
    out[: len(text)] = [ord(c) if c < "\x80" else 128 + (not c.isalpha()) for c in text]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    def __init__(self, tags: int, hidden: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
        self.hidden = hidden
        self.w = {"in": draw(2, CHARS, 4 * hidden), "state": draw(2, hidden, 4 * hidden), "out": draw(2 * hidden, tags)}
        self.w |= {"out_bias": np.zeros(tags, np.float32), "moves": draw(tags, tags)}

    def _run(self, chars: np.ndarray) -> tuple[np.ndarray, list]:
        """States of both directions, (time, window, unit), with what the way back needs.

        Both run in one loop: the second reads the windows from their end.
        """
        size, steps = self.hidden, chars.shape[1]
        h = c = np.zeros((2, len(chars), size), np.float32)
        entering = np.stack([self.w["in"][0][chars.T], self.w["in"][1][chars.T[::-1]]], axis=1)
        out, kept = np.empty((steps, len(chars), 2 * size), np.float32), []
        for t in range(steps):
            z = entering[t] + h @ self.w["state"]
            gates, new = _sigmoid(z[..., : 3 * size]), np.tanh(z[..., 3 * size :])
            before, c = c, gates[..., size : 2 * size] * c + gates[..., :size] * new
            squashed = np.tanh(c)
            kept.append((h, before, gates, new, squashed))
            h = gates[..., 2 * size :] * squashed
            out[t, :, :size], out[steps - 1 - t, :, size:] = h
        return out, kept

    def _learn(self, chars: np.ndarray, kept: list, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weights into and between states, given those of the states."""
        size, steps = self.hidden, chars.shape[1]
        dh = dc = np.zeros((2, len(chars), size), np.float32)
        moved, all_dz = np.zeros_like(self.w["state"]), np.empty((2, steps, len(chars), 4 * size), np.float32)
        for t in reversed(range(steps)):
            h, before, gates, new, squashed = kept[t]
            dh = dh + np.stack([wanted[t, :, :size], wanted[steps - 1 - t, :, size:]])
            enter, keep, leave = gates[..., :size], gates[..., size : 2 * size], gates[..., 2 * size :]
            dc = dc + dh * leave * (1 - squashed**2)
            dz = all_dz[:, t]
            dz[..., : 3 * size] = np.concatenate([dc * new, dc * before, dh * squashed], axis=2) * gates * (1 - gates)
            dz[..., 3 * size :] = dc * enter * (1 - new**2)
            moved += h.transpose(0, 2, 1) @ dz
            dh, dc = dz @ self.w["state"].transpose(0, 2, 1), dc * keep
        which = np.eye(CHARS, dtype=np.float32)
        entered = [which[c.ravel()].T @ dz.reshape(-1, 4 * size) for c, dz in zip((chars.T, chars.T[::-1]), all_dz, strict=True)]
        return {"in": np.stack(entered), "state": moved}

    def _scores(self, states: np.ndarray) -> np.ndarray:
        return states @ self.w["out"] + self.w["out_bias"]

    def _chances(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each tag's chance at each character, and the expected number of each move between tags."""
        moves, steps = self.w["moves"], len(scores)
        left, right = np.empty_like(scores), np.zeros_like(scores)
        left[0] = scores[0]
        for t in range(1, steps):
            left[t] = scores[t] + _log_sum(left[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            right[t] = _log_sum(moves + (scores[t + 1] + right[t + 1])[:, None, :], 2)
        total = _log_sum(left[-1], 1)
        pairs = np.exp(left[:-1, :, :, None] + moves + (scores[1:] + right[1:])[:, :, None, :] - total[None, :, None, None])
        return np.exp(left + right - total[None, :, None]), pairs.sum(axis=(0, 1))

    def fit(self, chars: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 32, rate: float = 0.02, seed: int = 0) -> Tagger:
        """Trains on windows and their tags by Adam, on the likelihood of the whole tag sequence."""
        rng = np.random.default_rng(seed)
        means, squares = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(chars), batch)
            x, y = chars[pick], tags[pick].T
            both, kept = self._run(x)
            scores = self._scores(both)
            chances, moves = self._chances(scores)
            np.subtract.at(moves, (y[:-1].ravel(), y[1:].ravel()), 1)
            off = chances - np.eye(scores.shape[2], dtype=np.float32)[y]
            grads = {"out": np.tensordot(both, off, ((0, 1), (0, 1))), "out_bias": off.sum(axis=(0, 1)), "moves": moves}
            grads |= self._learn(x, kept, off @ self.w["out"].T)
            for k, grad in grads.items():
                grad = np.clip(grad / batch, -1, 1)
                means[k] += 0.1 * (grad - means[k])
                squares[k] += 0.01 * (grad**2 - squares[k])
                pace = rate * (1 - step / (steps + 1))
                self.w[k] -= pace * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-6)
        return self

    def decode(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest tag sequence of each window, and each of its tags' chance."""
        scores = self._scores(self._run(chars)[0])
        chances, moves = self._chances(scores)[0], self.w["moves"]
        best, came = scores[0], []
        for step in scores[1:]:
            options = best[:, :, None] + moves
            came.append(options.argmax(axis=1))
            best = options.max(axis=1) + step
        path = [best.argmax(axis=1)]
        for back in reversed(came):
            path.append(np.take_along_axis(back, path[-1][:, None], 1)[:, 0])
        tags = np.stack(path[::-1], axis=1)
        return tags, np.take_along_axis(chances.transpose(1, 0, 2), tags[:, :, None], 2)[:, :, 0]
