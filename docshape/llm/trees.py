"""Gradient-boosted decision trees for two classes in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete trees of equal depth: the feature and threshold of every inner node, and leaf values."""

    feature: np.ndarray  # tree x inner node
    threshold: np.ndarray
    leaf: np.ndarray  # tree x leaf
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), int)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return total


def train(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.3, bins: int = 16) -> Trees:
    """Boost trees on the log loss. Features are cut at their quantiles; each level is grown at once."""
    cuts = [np.unique(column)[:-1] if len(np.unique(column)) <= bins else np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1]))
            for column in x.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)], 1)
    varied = [f for f, c in enumerate(cuts) if len(c)]
    inner, total = 2 ** depth - 1, np.full(len(x), np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    start, features, thresholds, leaves = total[0], [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight, node = y - p, p * (1 - p) + 1e-9, np.zeros(len(x), int)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            for f in varied:
                key = (node - first) * (bins + 2) + binned[:, f]
                g, w = (np.bincount(key, v, width * (bins + 2)).reshape(width, -1).cumsum(1) for v in (gradient, weight))
                left, right = g ** 2 / (w + 1), (g[:, -1:] - g) ** 2 / (w[:, -1:] - w + 1)
                gain = (left + right - g[:, -1:] ** 2 / (w[:, -1:] + 1))[:, :len(cuts[f])]
                at = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(width), at] > best)
                best[better] = gain[better, at[better]]
                feature[first + better], threshold[first + better] = f, cuts[f][at[better]]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        total = total + value[leaf]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(value)
    return Trees(np.array(features), np.array(thresholds), np.array(leaves), float(start))
