"""Histogram gradient-boosted trees in numpy, stored flat for vectorised scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of equal depth as arrays of (tree, node); leaves follow the inner nodes."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row of ``x``."""
        inner = self.feature.shape[1]
        rows = np.arange(len(x))
        margin = np.full(len(x), self.base)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            margin += value[node - inner]
        return 1.0 / (1.0 + np.exp(-margin))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Midpoints between quantiles, so a split never falls on an observed value."""
    values = np.unique(np.quantile(column, np.linspace(0, 1, bins + 1), method="nearest"))
    return (values[1:] + values[:-1]) / 2


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 48, l2: float = 1.0
) -> BoostedTrees:
    """Fit on ``x`` (rows, features) and labels ``y`` in {0, 1} by logistic loss.

    Without rows, or with one class only, the model is the smoothed class share.
    """
    prior = (y.sum() + 1.0) / (len(y) + 2.0)
    base, inner = float(np.log(prior / (1 - prior))), 2**depth - 1
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if len(np.unique(y)) < 2:
        return BoostedTrees(base, feature[:0], threshold[:0], value[:0])
    edges = [_edges(c, bins) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)], axis=1)
    width, n_features = max(len(e) for e in edges) + 1, x.shape[1]
    flat = binned + width * np.arange(n_features)
    margin = np.full(len(y), base)
    for t in range(trees):
        p = 1.0 / (1.0 + np.exp(-margin))
        gradient, hessian = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, n_nodes = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (n_features * width) + flat).ravel()
            shape = (n_nodes, n_features, width)
            total = n_nodes * n_features * width
            g = np.bincount(cell, np.repeat(gradient, n_features), total).reshape(shape).cumsum(axis=2)
            h = np.bincount(cell, np.repeat(hessian, n_features), total).reshape(shape).cumsum(axis=2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + l2) + (g_all - g) ** 2 / (h_all - h + l2) - g_all**2 / (h_all + l2)
            for k in range(n_nodes):
                f, cut = np.unravel_index(np.argmax(gain[k]), gain[k].shape)
                if gain[k, f, cut] > 1e-6 and cut < len(edges[f]):
                    feature[t, first + k], threshold[t, first + k] = f, edges[f][cut]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, hessian, inner + 1) + l2)
        margin += value[t, leaf]
    return BoostedTrees(base, feature, threshold, value)
