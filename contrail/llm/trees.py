"""Gradient-boosted trees on histograms, kept as arrays that numpy walks for all rows at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete trees of one depth in heap order: children of node ``n`` are ``2n + 1`` and ``2n + 2``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of features."""
        trees, inner = self.feature.shape
        node = np.zeros((len(rows), trees), dtype=int)
        tree, row = np.arange(trees), np.arange(len(rows))[:, None]
        for _ in range(inner.bit_length()):
            right = rows[row, self.feature[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-self.base - self.leaf[tree, node - inner].sum(axis=1)))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15, ridge: float = 5.0) -> Forest:
    """Boost ``trees`` trees for the log loss; splits are searched among ``bins`` quantiles per feature."""
    count, width = rows.shape
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T if count else np.zeros((width, bins - 1))
    cell = np.column_stack([np.searchsorted(edge, column) for edge, column in zip(edges, rows.T, strict=True)])
    mean = np.clip((labels.sum() + 1) / (count + 2), 1e-3, 1 - 1e-3)
    base, inner = float(np.log(mean / (1 - mean))), (1 << depth) - 1
    feature = np.zeros((trees, inner), dtype=int)
    threshold, leaf = np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    margin = np.full(count, base)
    for tree in range(trees if count else 0):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(count, dtype=int)
        for level in range(depth):
            nodes, first = 1 << level, (1 << level) - 1
            slot = ((node - first)[:, None] * width + np.arange(width)) * bins + cell
            shape = (nodes, width, bins)
            sums = [np.bincount(slot.ravel(), np.repeat(part, width), nodes * width * bins).reshape(shape).cumsum(axis=2) for part in (slope, curve)]
            left, all_left = sums[0][..., :-1], sums[1][..., :-1]
            right, all_right = sums[0][..., -1:] - left, sums[1][..., -1:] - all_left
            gain = left**2 / (all_left + ridge) + right**2 / (all_right + ridge)
            best = gain.reshape(nodes, -1).argmax(axis=1)
            chosen, cut = np.divmod(best, bins - 1)
            feature[tree, first : first + nodes] = chosen
            threshold[tree, first : first + nodes] = edges[chosen, cut]
            node = 2 * node + 1 + (cell[np.arange(count), feature[tree, node]] > cut[node - first])
        last = node - inner
        weight = np.bincount(last, slope, inner + 1) / (np.bincount(last, curve, inner + 1) + ridge)
        leaf[tree] = rate * weight
        margin += leaf[tree, last]
    return Forest(base, feature, threshold, leaf)
