"""A small character-level bidirectional LSTM with CRF transitions, in numpy.

It is trained on windows of characters with a tag for each, and decodes many
windows at once.  Characters are seen by kind: digits, lower and upper case
letters, white space, and each ASCII mark by itself.
"""

from __future__ import annotations

import numpy as np

KINDS = 64


def character_kinds(points: np.ndarray) -> np.ndarray:
    """The kind of each code point, from 1; 0 is padding."""
    table = np.full(129, 5, dtype=np.int64)
    table[:33] = 4
    table[ord("0") : ord("9") + 1] = 1
    table[ord("a") : ord("z") + 1] = 2
    table[ord("A") : ord("Z") + 1] = 3
    marks = [c for c in range(33, 127) if not chr(c).isalnum()]
    table[marks] = np.arange(6, 6 + len(marks))
    table[128] = 2  # letters beyond ASCII, mostly
    return table[np.minimum(points, 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Parameters and passes of the network; tag 0 means no entity."""

    def __init__(self, tags: int, hidden: int = 16, size: int = 12, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
        self.tags, self.hidden = tags, hidden
        self.p = {"embed": draw(KINDS, size), "out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32)}
        self.p |= {"moves": np.zeros((tags, tags), np.float32)}
        for side in "fb":
            self.p |= {f"w{side}": draw(size, 4 * hidden), f"u{side}": draw(hidden, 4 * hidden)}
            self.p[f"c{side}"] = np.zeros(4 * hidden, np.float32)
            self.p[f"c{side}"][hidden : 2 * hidden] = 1.0  # remember at first

    def _run(self, x: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        """Hidden states over time (time, batch, hidden) in the direction of ``side``."""
        steps, batch, _ = x.shape
        n, u = self.hidden, self.p[f"u{side}"]
        gates = x @ self.p[f"w{side}"] + self.p[f"c{side}"]
        h = c = np.zeros((batch, n), np.float32)
        out = np.empty((steps, batch, n), np.float32)
        for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
            z = gates[t] + h @ u
            i, f, o = _sigmoid(z[:, :n]), _sigmoid(z[:, n : 2 * n]), _sigmoid(z[:, 2 * n : 3 * n])
            g = np.tanh(z[:, 3 * n :])
            before, h_before = c, h
            c = f * c + i * g
            h = o * np.tanh(c)
            out[t] = h
            if keep is not None:
                keep.append((t, i, f, o, g, before, c, h_before))
        return out

    def emissions(self, kinds: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Tag scores (time, batch, tags) for windows of character kinds (batch, time)."""
        x = self.p["embed"][kinds.T]
        sides = {s: [] if keep is not None else None for s in "fb"}
        both = np.concatenate([self._run(x, s, sides[s]) for s in "fb"], axis=2)
        if keep is not None:
            keep |= {"x": x, "both": both, **sides}
        return both @ self.p["out"] + self.p["bias"]

    def decode(self, kinds: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window, by Viterbi."""
        e, moves = self.emissions(kinds), self.p["moves"]
        score, back = e[0], []
        for t in range(1, len(e)):
            ways = score[:, :, None] + moves
            back.append(ways.argmax(axis=1))
            score = ways.max(axis=1) + e[t]
        tag = score.argmax(axis=1)
        out, rows = [tag], np.arange(len(tag))
        for ways in reversed(back):
            tag = ways[rows, tag]
            out.append(tag)
        return np.stack(out[::-1], axis=1)

    def _crf(self, e: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean loss, and its gradients for emissions and transitions."""
        steps, batch, _ = e.shape
        moves, rows = self.p["moves"], np.arange(batch)
        a, b = np.empty_like(e), np.zeros_like(e)
        a[0] = e[0]
        for t in range(1, steps):
            a[t] = _logsumexp(a[t - 1][:, :, None] + moves, 1) + e[t]
        for t in range(steps - 2, -1, -1):
            b[t] = _logsumexp(moves + (e[t + 1] + b[t + 1])[:, None, :], 2)
        total = _logsumexp(a[-1], 1)
        d_e = np.exp(a + b - total[None, :, None])
        pairs = np.exp(
            a[:-1, :, :, None] + moves + (e[1:] + b[1:])[:, :, None, :] - total[None, :, None, None]
        ).sum(axis=(0, 1))
        gold = e[np.arange(steps)[:, None], rows, tags.T].sum() + moves[tags[:, :-1], tags[:, 1:]].sum()
        d_e[np.arange(steps)[:, None], rows, tags.T] -= 1
        np.subtract.at(pairs, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        return float(total.sum() - gold) / batch, d_e / batch, pairs / batch

    def gradients(self, kinds: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss of tagged windows and the gradient of every parameter."""
        keep: dict = {}
        loss, d_e, d_moves = self._crf(self.emissions(kinds, keep), tags)
        both, x, n = keep["both"], keep["x"], self.hidden
        grad = {"moves": d_moves, "bias": d_e.sum(axis=(0, 1)), "out": np.einsum("tbh,tbk->hk", both, d_e)}
        d_both, d_x = d_e @ self.p["out"].T, np.zeros_like(x)
        for s, part in (("f", d_both[:, :, :n]), ("b", d_both[:, :, n:])):
            u, w = self.p[f"u{s}"], self.p[f"w{s}"]
            d_u, d_h = np.zeros_like(u), np.zeros_like(part[0])
            d_c, d_z = np.zeros_like(d_h), np.empty((*part.shape[:2], 4 * n), np.float32)
            for t, i, f, o, g, before, c, h_before in reversed(keep[s]):
                d_h = d_h + part[t]
                tanh = np.tanh(c)
                d_c = d_c + d_h * o * (1 - tanh**2)
                z = np.concatenate(
                    [d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * tanh * o * (1 - o), d_c * i * (1 - g**2)], axis=1
                )
                d_z[t] = z
                d_u += h_before.T @ z
                d_h, d_c = z @ u.T, d_c * f
            grad |= {f"u{s}": d_u, f"w{s}": np.einsum("tbe,tbz->ez", x, d_z), f"c{s}": d_z.sum(axis=(0, 1))}
            d_x += d_z @ w.T
        grad["embed"] = np.zeros_like(self.p["embed"])
        np.add.at(grad["embed"], kinds.T, d_x)
        return loss, grad

    def fit(self, kinds: np.ndarray, tags: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.02, seed: int = 2) -> float:
        """Train by Adam on tagged windows; returns the last epoch's mean loss."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        step, losses = 0, [0.0]
        for epoch in range(epochs):
            order, losses = rng.permutation(len(kinds)), []
            for rows in np.array_split(order, max(1, len(order) // batch)):
                loss, grad = self.gradients(kinds[rows], tags[rows])
                losses.append(loss)
                step += 1
                now = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                for k, g in grad.items():
                    g = np.clip(g, -5, 5)
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    self.p[k] = (self.p[k] - now * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
        return float(np.mean(losses))
