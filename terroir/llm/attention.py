"""A small causal self-attention model in numpy, with its own backward pass."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Ids seen at once, and how many of them only serve as context in all but a text's first window.
WINDOW = 32
OVERLAP = 16
#: Scores stop here, so their exponentials stay finite.
LIMIT = np.float32(60)


class Attention:
    """One attention layer and one hidden layer that predict the class of the next token."""

    def __init__(self, tokens: int, classes: int, size: int = 16, hidden: int = 40, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {
            "now": (tokens, size), "last": (tokens, size), "place": (WINDOW, size), "query": (size, size), "key": (size, size),
            "value": (size, size), "direct": (size, hidden), "gathered": (size, hidden), "shift": (1, hidden),
            "out": (hidden, classes), "base": (1, classes),
        }
        self.weights = {k: (rng.normal(size=s) * (0.1 if k in ("now", "last", "place") else s[0] ** -0.5)).astype(np.float32) for k, s in shapes.items()}
        self.weights["base"] *= 0
        self.mask = np.tri(WINDOW, dtype=np.float32)

    def forward(self, now: np.ndarray, last: np.ndarray, counted: np.ndarray, prior: np.ndarray | float = 0) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Scores of the classes after each counted place of windows of ids.

        ``prior`` holds scores to start from, one row for each counted place. Returns the scores, the sum of their exponentials, and what the backward pass needs.
        """
        w = self.weights
        x = w["now"].take(now, axis=0)
        x += w["last"].take(last, axis=0)
        x += w["place"]
        flat = x.reshape(-1, x.shape[-1])
        q, k, v = ((flat @ w[n]).reshape(x.shape) for n in ("query", "key", "value"))
        q *= np.float32(x.shape[-1] ** -0.5)
        gathered, parts = np.zeros_like(x), []
        for some, own in gathering(counted):
            a = np.matmul(q[some, own], k[some].transpose(0, 2, 1))
            np.exp(limited(a), out=a)
            a *= self.mask[own]
            a /= a.sum(axis=2, keepdims=True)
            gathered[some, own] = np.matmul(a, v[some])
            parts.append((some, own, a))
        rows = np.flatnonzero(counted)
        z = gathered.reshape(flat.shape).take(rows, axis=0)
        h = flat.take(rows, axis=0) @ w["direct"] + z @ w["gathered"] + w["shift"]
        np.maximum(h, 0, out=h)
        y = h @ w["out"]
        y += w["base"]
        y += prior
        e = np.exp(limited(y))
        return y, e.sum(axis=1), (flat, q, k, v, parts, z, h, e, rows)

    def log_chance(self, now: np.ndarray, last: np.ndarray, target: np.ndarray, counted: np.ndarray, prior: np.ndarray | float = 0) -> np.ndarray:
        """Natural log probability of the target class at each counted place."""
        y, total, _ = self.forward(now, last, counted, prior)
        return y[np.arange(len(y)), target[counted]] - np.log(total)

    def gradient(self, now: np.ndarray, last: np.ndarray, target: np.ndarray, counted: np.ndarray, prior: np.ndarray | float = 0) -> dict[str, np.ndarray]:
        """Gradient of the mean surprise at the counted places."""
        _, total, (flat, q, k, v, parts, z, h, d, rows) = self.forward(now, last, counted, prior)
        w, scale = self.weights, np.float32(flat.shape[1] ** -0.5)
        d /= total[:, None]
        d[np.arange(len(d)), target[counted]] -= 1
        d /= np.float32(max(len(d), 1))
        g = {"out": h.T @ d, "base": d.sum(axis=0, keepdims=True)}
        d = (d @ w["out"].T) * (h > 0)
        g |= {"direct": flat.take(rows, axis=0).T @ d, "gathered": z.T @ d, "shift": d.sum(axis=0, keepdims=True)}
        dx, dz = np.zeros_like(flat), np.zeros_like(flat)
        dx[rows], dz[rows] = d @ w["direct"].T, d @ w["gathered"].T
        dz = dz.reshape(v.shape)
        slopes = {name: np.zeros_like(v) for name in ("query", "key", "value")}
        for some, own, a in parts:
            up = dz[some, own]
            da = np.matmul(up, v[some].transpose(0, 2, 1))
            da -= (da * a).sum(axis=2, keepdims=True)
            da *= a
            slopes["key"][some] = np.matmul(da.transpose(0, 2, 1), q[some, own])
            da *= scale
            slopes["query"][some, own] = np.matmul(da, k[some])
            slopes["value"][some] = np.matmul(a.transpose(0, 2, 1), up)
        for name, part in slopes.items():
            part = part.reshape(flat.shape)
            g[name] = flat.T @ part
            dx += part @ w[name].T
        g["place"] = dx.reshape(v.shape).sum(axis=0)
        for name, ids in (("now", now), ("last", last)):
            order = np.argsort(ids.ravel(), kind="stable")
            found = ids.ravel()[order]
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            g[name] = np.zeros_like(w[name])
            g[name][found[first]] = np.add.reduceat(dx.take(order, axis=0), first, axis=0)
        return g

    def train(self, now: np.ndarray, last: np.ndarray, target: np.ndarray, counted: np.ndarray, prior: Callable, steps: int, batch: int = 64, rate: float = 3e-3, seed: int = 0) -> None:
        """Go over the windows for a number of steps with Adam and a falling rate; ``prior`` gives the scores to start from for some of the windows."""
        # All weights lie in one array, so each step is a few operations on it.
        flat = np.concatenate([v.ravel() for v in self.weights.values()])
        ends = np.cumsum([v.size for v in self.weights.values()])
        self.weights = {k: part.reshape(v.shape) for (k, v), part in zip(self.weights.items(), np.split(flat, ends[:-1]))}
        m, s = np.zeros_like(flat), np.zeros_like(flat)
        rng, order = np.random.default_rng(seed), np.zeros(0, dtype=np.int64)
        for step in range(steps):
            if not len(order):
                order = rng.permutation(len(now))
            rows, order = order[:batch], order[batch:]
            speed = rate * min(1, (step + 1) / 50) * (1 - step / steps) ** 0.5
            slopes = self.gradient(now[rows], last[rows], target[rows], counted[rows], prior(rows))
            g = np.concatenate([slopes[k].ravel() for k in self.weights])
            change = g - m
            change *= 0.1
            m += change
            g *= g
            g -= s
            g *= 0.01
            s += g
            np.sqrt(np.divide(s, 1 - 0.99 ** (step + 1), out=g), out=g)
            g += 1e-8
            np.divide(m, 1 - 0.9 ** (step + 1), out=change)
            change *= speed
            change /= g
            flat -= change


def limited(scores: np.ndarray) -> np.ndarray:
    """Scores that stop at ``LIMIT``, in place; most are below it, and finding the largest is cheaper than writing them all."""
    return scores if scores.max(initial=0) <= LIMIT else np.minimum(scores, LIMIT, out=scores)


def gathering(counted: np.ndarray) -> list[tuple[np.ndarray | slice, slice]]:
    """Windows, and which of their places gather from the others: where the overlap is only context, it need not."""
    whole = counted[:, :OVERLAP].any(axis=1)
    parts = [(np.flatnonzero(~whole), slice(OVERLAP, None)), (np.flatnonzero(whole), slice(None))]
    return [(slice(None) if len(some) == len(counted) else some, own) for some, own in parts if len(some)]


def windows(ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into overlapping windows: places in ``ids`` (one row for each window), and which places count.

    Text t is ``ids[first[t]:first[t + 1]]``. Every place counts in exactly one window; places beyond a
    text's end repeat its last one and never count.
    """
    sizes, step = np.diff(first), WINDOW - OVERLAP
    number = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // step)), 0)
    text = np.repeat(np.arange(len(sizes)), number)
    nth = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    places = (nth * step)[:, None] + np.arange(WINDOW)
    counted = (places < sizes[text][:, None]) & ((np.arange(WINDOW) >= OVERLAP) | (nth == 0)[:, None])
    return first[text][:, None] + np.minimum(places, sizes[text][:, None] - 1), counted
