"""Gradient-boosted trees on histograms, kept as flat arrays.

Features are cut into at most 64 bins by their quantiles. Every tree is complete, so node ``i`` has the
children ``2 i + 1`` and ``2 i + 2``, and all rows walk down together, one array step per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class BoostedTrees:
    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while inner and node.min(initial=inner) < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, smallest: float = 5.0) -> BoostedTrees:
    """Fit labels 0 and 1. Without both labels the result is their constant share (0.5 for no rows)."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    if not len(y) or y.min() == y.max():
        trees = 0
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T] if trees else []
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)]) if trees else None
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            best, gain = np.zeros((n, 2), np.int64), np.zeros(n)
            for f, bins in enumerate(binned):
                cell = (node - first) * BINS + bins
                g, h = (np.bincount(cell, v, n * BINS).reshape(n, BINS) for v in (gradient, weight))
                left_g, left_h = g.cumsum(1), h.cumsum(1)
                all_g, all_h = left_g[:, -1:], left_h[:, -1:]
                gains = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
                gains[(left_h < smallest / 4) | (all_h - left_h < smallest / 4)] = 0
                gains[:, len(cuts[f]):] = 0
                at = gains.argmax(1)
                own = gains[np.arange(n), at]
                better = own > gain + 1e-9
                gain[better], best[better] = own[better], np.stack([np.full(n, f), at], 1)[better]
            for i in np.flatnonzero(gain > 0):
                feature[t, first + i], threshold[t, first + i] = best[i, 0], cuts[best[i, 0]][best[i, 1]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        g, h = np.bincount(node - inner, gradient, inner + 1), np.bincount(node - inner, weight, inner + 1)
        leaf[t] = rate * g / (h + 1)
        total += leaf[t, node - inner]
    return BoostedTrees(base, feature, threshold, leaf)
