"""Gradient-boosted decision trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete trees of one depth: each inner node asks whether a feature exceeds a limit."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        out, every = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, limit, value in zip(self.feature, self.limit, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            out += value[node - len(feature)]
        return out


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 30, depth: int = 3, rate: float = 0.3, bins: int = 32, least: float = 1.0) -> Trees:
    """Each tree follows the gradient of the logistic loss; limits are quantiles of each feature."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T, strict=True)], axis=1)
    share = np.clip(labels.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    odds, inner = np.full(len(rows), base), 2 ** depth - 1
    features, limits, values = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend, node = labels - chance, chance * (1 - chance), np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            best = np.full(count, 1e-9)
            for f, edge in enumerate(edges):
                cell = (node - first) * (bins + 1) + binned[:, f]
                s, b = (np.bincount(cell, w, count * (bins + 1)).reshape(count, -1) for w in (slope, bend))
                left_s, left_b, all_s, all_b = s.cumsum(1), b.cumsum(1), s.sum(1, keepdims=True), b.sum(1, keepdims=True)
                gain = left_s ** 2 / (left_b + least) + (all_s - left_s) ** 2 / (all_b - left_b + least) - all_s ** 2 / (all_b + least)
                cut = gain[:, :len(edge)].argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(count), cut] > best)
                best[better] = gain[better, cut[better]]
                features[tree, first + better], limits[tree, first + better] = f, edge[cut[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[tree][node]] > limits[tree][node])
        leaf = node - inner
        values[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + least)
        odds += values[tree][leaf]
    return Trees(features, limits, values, base)
