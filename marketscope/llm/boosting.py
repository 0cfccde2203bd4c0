"""Small gradient-boosted trees in numpy, with monotonic features.

For models with a few dozen features, fitted on a bounded sample and sent to
every task as flat node arrays.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Binary classifier; ``monotonic`` gives -1, 0 or 1 for each feature.

    A feature marked 1 can only raise the score as it grows, one marked -1 only
    lower it. Nodes of all trees lie in flat arrays; node ``i`` of a tree has
    its children at ``2 i + 1`` and ``2 i + 2``.
    """

    monotonic: list[int]
    n_trees: int = 60
    depth: int = 3
    rate: float = 0.2
    n_bins: int = 64
    min_rows: int = 10
    smoothing: float = 1.0
    features: np.ndarray = field(default=None, repr=False)
    limits: np.ndarray = field(default=None, repr=False)
    values: np.ndarray = field(default=None, repr=False)
    base: float = 0.0

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        n_nodes = 2 ** (self.depth + 1) - 1
        self.features = np.zeros((self.n_trees, n_nodes), np.int64)
        self.limits = np.full((self.n_trees, n_nodes), np.inf)
        self.values = np.zeros((self.n_trees, n_nodes))
        share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        if len(np.unique(labels)) < 2:
            return self
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.n_bins + 1)[1:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T)], axis=1)
        score = np.full(len(labels), self.base)
        for tree in range(self.n_trees):
            chance = 1 / (1 + np.exp(-score))
            self._grow(tree, 0, np.arange(len(labels)), binned, cuts, labels - chance,
                       chance * (1 - chance), -np.inf, np.inf)
            score += self._tree_scores(tree, rows)
        return self

    def _grow(self, tree, node, rows, binned, cuts, slope, curve, low, high):
        """Split ``rows`` at the best allowed cut, down to the full depth."""
        leaf = lambda g, h: np.clip(g / (h + self.smoothing), low, high)
        total_g, total_h = slope[rows].sum(), curve[rows].sum()
        self.values[tree, node] = self.rate * leaf(total_g, total_h)
        if node >= 2 ** self.depth - 1:
            return
        best = (1e-6, None)
        for feature, direction in enumerate(self.monotonic):
            bins = binned[rows, feature]
            size = len(cuts[feature]) + 1
            count, g, h = (np.cumsum(np.bincount(bins, w, size))[:-1] for w in (None, slope[rows], curve[rows]))
            left, right = leaf(g, h), leaf(total_g - g, total_h - h)
            gain = self._gain(left, g, h) + self._gain(right, total_g - g, total_h - h)
            gain = gain - self._gain(leaf(total_g, total_h), total_g, total_h)
            allowed = (count >= self.min_rows) & (len(rows) - count >= self.min_rows) & (direction * (right - left) >= 0)
            gain = np.where(allowed, gain, 0)
            if len(gain) and gain.max() > best[0]:
                cut = int(gain.argmax())
                best = (gain[cut], (feature, cut, direction, (left[cut] + right[cut]) / 2))
        if best[1] is None:
            return
        feature, cut, direction, middle = best[1]
        self.features[tree, node], self.limits[tree, node] = feature, cuts[feature][cut]
        below = binned[rows, feature] <= cut
        # Beneath a split on a monotonic feature, no left leaf may pass a right one.
        limits = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
        for child, part, (lowest, highest) in zip((2 * node + 1, 2 * node + 2), (rows[below], rows[~below]), limits[direction]):
            self._grow(tree, child, part, binned, cuts, slope, curve, lowest, highest)

    def _gain(self, value, g, h):
        return 2 * g * value - (h + self.smoothing) * value ** 2

    def _tree_scores(self, tree: int, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), np.int64)
        for _ in range(self.depth):
            limit = self.limits[tree, node]
            goes_right = rows[np.arange(len(rows)), self.features[tree, node]] > limit
            node = np.where(np.isinf(limit), node, 2 * node + 1 + goes_right)
        return self.values[tree, node]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        score = np.full(len(rows), self.base)
        for tree in range(self.n_trees):
            score += self._tree_scores(tree, rows)
        return 1 / (1 + np.exp(-score))
