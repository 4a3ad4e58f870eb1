"""Small gradient-boosted trees for a yes-or-no label, fitted on one machine from a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth; node i has children 2i+1 and 2i+2."""

    features: np.ndarray  # tree, inner node
    limits: np.ndarray  # tree, inner node: a value above it goes right
    leaves: np.ndarray  # tree, leaf
    start: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(features):
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            total += leaves[node - len(features)] if node.size else 0
        return total


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
    """Boost the logistic loss; each split takes the best of up to ``bins`` quantile limits."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T)], 1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    score = np.full(len(rows), np.log(share / (1 - share)))
    start, inner = float(score[0]), 2**depth - 1
    features, limits, leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = labels - chance, chance * (1 - chance)
        node, feature, limit = np.zeros(len(rows), np.int64), np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best = np.full(count, 1e-6)
            for f, cut in enumerate(cuts):
                place = (node - first) * bins + binned[:, f]
                g = np.bincount(place, slope, count * bins).reshape(count, bins).cumsum(1)
                h = np.bincount(place, curve, count * bins).reshape(count, bins).cumsum(1)
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = gain[:, : len(cut)]
                if not gain.size:
                    continue
                at = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(count), at] > best)
                best[better] = gain[better, at[better]]
                feature[first + better], limit[first + better] = f, cut[at[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > limit[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        score += value[leaf]
        features.append(feature), limits.append(limit), leaves.append(value)
    return BoostedTrees(np.array(features), np.array(limits), np.array(leaves), start)
