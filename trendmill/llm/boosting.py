"""Gradient-boosted trees for yes/no labels, small enough to ship to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: per tree and inner node a feature and its limit, per leaf a value."""

    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of the positive class for each row of features."""
        total = np.full(len(rows), self.start)
        depth = int(np.log2(self.leaves.shape[1]))
        every = np.arange(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            total += leaves[node - (leaves.size - 1)]
        return total


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 30, depth: int = 4, rate: float = 0.3, bins: int = 32, ridge: float = 1.0) -> BoostedTrees:
    """Fit trees to the gradients of the logistic loss; splits are searched over quantile bins."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    model = BoostedTrees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not len(rows):
        return model
    borders = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(b, column, side="left") for b, column in zip(borders, rows.T)])
    scores = np.full(len(rows), start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-scores))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, column in enumerate(binned):
                place = (node - first) * bins + column
                g = np.bincount(place, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(place, bend, width * bins).reshape(width, bins).cumsum(axis=1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
                cut = gain[:, : len(borders[f])]
                if not cut.size:
                    continue
                at = cut.argmax(axis=1)
                found = cut[np.arange(width), at]
                for i in np.flatnonzero(found > best):
                    best[i] = found[i]
                    model.features[t, first + i], model.limits[t, first + i] = f, borders[f][at[i]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), model.features[t, node]] > model.limits[t, node])
        leaf = node - inner
        weight = np.bincount(leaf, bend, inner + 1) + ridge
        model.leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / weight
        scores += model.leaves[t, leaf]
    return model
