"""Gradient-boosted trees for two classes, with numpy."""

from __future__ import annotations

import numpy as np

TREES = 80
DEPTH = 5
RATE = 0.15
BINS = 32
_LEAST_WEIGHT = 2.0
_PENALTY = 1.0


class BoostedTrees:
    """Trees of fixed depth over binned features; ``score`` gives log-odds."""

    def fit(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        n, width = features.shape
        self.cuts = [np.unique(np.quantile(features[:, k], np.linspace(0, 1, BINS + 1)[1:-1], method="lower"))
                     for k in range(width)]
        binned = self._bin(features)
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        score, self.trees = np.full(n, self.base), []
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-score))
            tree, leaf = self._grow(binned, labels - p, p * (1 - p))
            self.trees.append(tree)
            score += tree[2][leaf]
        return self

    def _bin(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, features[:, k]) for k, c in enumerate(self.cuts)], axis=1)

    def _grow(self, binned: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple:
        n, width = binned.shape
        node = np.zeros(n, np.int64)
        features, bins = [], []
        for depth in range(DEPTH):
            nodes = 1 << depth
            shape = (nodes, BINS + 1)
            best, feature, cut = np.zeros(nodes), np.zeros(nodes, np.int64), np.full(nodes, BINS)
            for k in range(width):
                at = node * (BINS + 1) + binned[:, k]
                g = np.bincount(at, gradient, shape[0] * shape[1]).reshape(shape).cumsum(axis=1)
                h = np.bincount(at, weight, shape[0] * shape[1]).reshape(shape).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = (g**2 / (h + _PENALTY) + (all_g - g)**2 / (all_h - h + _PENALTY) - all_g**2 / (all_h + _PENALTY))
                gain[(h < _LEAST_WEIGHT) | (all_h - h < _LEAST_WEIGHT)] = 0
                top = gain.argmax(axis=1)
                better = gain[np.arange(nodes), top] > best + 1e-9
                best[better] = gain[np.arange(nodes), top][better]
                feature[better], cut[better] = k, top[better]
            features.append(feature)
            bins.append(cut)
            node = 2 * node + (binned[np.arange(n), feature[node]] > cut[node])
        leaves = 1 << DEPTH
        value = RATE * np.bincount(node, gradient, leaves) / (np.bincount(node, weight, leaves) + _PENALTY)
        return (features, bins, value), node

    def score(self, features: np.ndarray) -> np.ndarray:
        """Log-odds that each row belongs to the class labelled 1."""
        binned = self._bin(features)
        total, rows = np.full(len(features), self.base), np.arange(len(features))
        for split, cut, value in self.trees:
            node = np.zeros(len(features), np.int64)
            for f, c in zip(split, cut):
                node = 2 * node + (binned[rows, f[node]] > c[node])
            total += value[node]
        return total
