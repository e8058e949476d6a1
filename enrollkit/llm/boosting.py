"""Small gradient-boosted trees for a handful of dense features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Binary classifier: a sum of shallow trees, each fitted to the log-loss gradient of those before."""

    rounds: int = 60
    depth: int = 3
    rate: float = 0.3
    penalty: float = 1.0
    trees: list[list[tuple[int, float, float]]] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[1:-1])) for c in x.T]
        total = np.zeros(len(y))
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-total))
            tree = self._tree(x, p - y, p * (1 - p), cuts)
            self.trees.append(tree)
            total += self._values(tree, x)
        return self

    def _tree(self, x, g, h, cuts) -> list[tuple[int, float, float]]:
        """Nodes in heap order: (feature, cut, value); the feature of a leaf is -1."""
        nodes = [(-1, 0.0, 0.0)] * (2 ** (self.depth + 1) - 1)
        rows = {0: np.arange(len(g))}
        for k in range(len(nodes)):
            at = rows.get(k)
            if at is None:
                continue
            sg, sh = g[at].sum(), h[at].sum()
            nodes[k] = (-1, 0.0, float(-self.rate * sg / (sh + self.penalty)))
            best = (1e-6, -1, 0.0)
            for f, values in enumerate(cuts if 2 * k + 2 < len(nodes) else []):
                bins = np.searchsorted(values, x[at, f], side="left")
                lg = np.cumsum(np.bincount(bins, g[at], len(values) + 1))[:-1]
                lh = np.cumsum(np.bincount(bins, h[at], len(values) + 1))[:-1]
                gain = lg**2 / (lh + self.penalty) + (sg - lg) ** 2 / (sh - lh + self.penalty) - sg**2 / (sh + self.penalty)
                if len(gain) and gain.max() > best[0]:
                    best = float(gain.max()), f, float(values[gain.argmax()])
            if best[1] >= 0:
                nodes[k] = best[1], best[2], nodes[k][2]
                left = x[at, best[1]] <= best[2]
                rows[2 * k + 1], rows[2 * k + 2] = at[left], at[~left]
        return nodes

    @staticmethod
    def _values(tree, x: np.ndarray) -> np.ndarray:
        feature, cut, value = (np.array(c) for c in zip(*tree))
        at = np.zeros(len(x), int)
        while (inner := feature[at] >= 0).any():
            i = np.flatnonzero(inner)
            at[i] = 2 * at[i] + 1 + (x[i, feature[at[i]]] > cut[at[i]])
        return value[at]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of class 1."""
        total = np.zeros(len(x))
        for tree in self.trees:
            total += self._values(tree, x)
        return 1 / (1 + np.exp(-total))
