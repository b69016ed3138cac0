"""Gradient-boosted trees for two classes, on numpy arrays."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of fixed depth on binned features, fitted to logistic loss.  Each tree
    sees the first features, which are numbers, and a random share of the rest."""

    def __init__(self, numbers: int, share: float = 0.25, trees: int = 80, depth: int = 4, rate: float = 0.25, penalty: float = 1.0):
        self.numbers, self.share = numbers, share
        self.trees, self.depth, self.rate, self.penalty = trees, depth, rate, penalty
        self.edges, self.nodes, self.start = None, [], 0.0

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(self.edges)], axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(x.shape[1])]
        # An edge at the largest value parts nothing; one below it parts two values.
        self.edges = [np.unique(np.append(e[e < x[:, f].max()] + 1e-9, x[:, f].min() + 1e-9)) for f, e in enumerate(self.edges)]
        bins, rng = self._binned(x), np.random.default_rng(3)
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.start)
        for _ in range(self.trees):
            seen = np.flatnonzero((np.arange(x.shape[1]) < self.numbers) | (rng.random(x.shape[1]) < self.share))
            n_features = len(seen)
            flat = bins[:, seen] + np.arange(n_features) * BINS
            p = 1 / (1 + np.exp(-score))
            g, h = p - y, p * (1 - p)
            at = np.zeros(len(y), int)
            feature, cut = np.zeros(2 ** self.depth - 1, int), np.full(2 ** self.depth - 1, BINS)
            for node in range(2 ** self.depth - 1):
                own = np.flatnonzero(at == node)
                if len(own) > 4:
                    sums = [np.bincount(flat[own].ravel(), np.repeat(w[own], n_features), n_features * BINS).reshape(
                        n_features, BINS).cumsum(1) for w in (g, h)]
                    (gl, hl), (gt, ht) = sums, (g[own].sum(), h[own].sum())
                    gain = gl ** 2 / (hl + self.penalty) + (gt - gl) ** 2 / (ht - hl + self.penalty)
                    gain[(hl < 1e-2) | (ht - hl < 1e-2)] = 0
                    best = int(gain.argmax())
                    if gain.flat[best] > gt ** 2 / (ht + self.penalty) + 1e-6:
                        feature[node], cut[node] = seen[best // BINS], best % BINS
                at[own] = 2 * node + 1 + (bins[own, feature[node]] > cut[node])
            leaf = at - (2 ** self.depth - 1)
            g_sum, h_sum = (np.bincount(leaf, w, 2 ** self.depth) for w in (g, h))
            value = -self.rate * g_sum / (h_sum + self.penalty)
            self.nodes.append((feature, cut, value))
            score += value[leaf]
        return self

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Log odds of class 1."""
        bins, out = self._binned(x), np.full(len(x), self.start)
        for feature, cut, value in self.nodes:
            at = np.zeros(len(x), int)
            for _ in range(self.depth):
                at = 2 * at + 1 + (bins[np.arange(len(x)), feature[at]] > cut[at])
            out += value[at - (2 ** self.depth - 1)]
        return out
