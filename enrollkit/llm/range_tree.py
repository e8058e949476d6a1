"""A multiway tree of vectors whose split points know the distances to every subtree beside them."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Children of an inner node, and sampled rows that one needs at least for each.
WAYS, LEAST = 8, 4


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of ``a`` and those of ``b``."""
    square = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


@dataclass
class Node:
    points: np.ndarray
    children: list[int]
    #: [i, j]: smallest and largest distance from split point i to the rows below child j.
    low: np.ndarray = field(init=False)
    high: np.ndarray = field(init=False)

    def __post_init__(self):
        n = len(self.points)
        self.low, self.high = np.full((n, n), np.inf), np.full((n, n), -np.inf)


class RangeTree:
    """Splits space by nearest split points, chosen far apart from ``sample``.

    Children that would hold ``leaf_share`` of the sample or less are leaves. The
    tree holds no rows: ``place`` gives each row's leaf, ``measure`` the distance
    ranges of a batch, ``widen`` takes in the ranges of all of them, and ``reach``
    then tells which leaves can hold rows in a window of inner products.
    """

    def __init__(self, sample: np.ndarray, leaf_share: float):
        self.nodes: list[Node | None] = []
        self.leaves = 0
        self.squares = np.array([np.inf, -np.inf])
        self._least = max(leaf_share * len(sample), WAYS * LEAST)
        self.root = self._grow(sample)

    def _grow(self, rows: np.ndarray) -> int:
        """The number of a new node over ``rows``; leaves count down from -1."""
        if len(rows) > self._least:
            chosen, gap = [0], distances(rows, rows[:1])[:, 0]
            while len(chosen) < WAYS and gap.max() > 0:
                chosen.append(int(gap.argmax()))
                gap = np.minimum(gap, distances(rows, rows[chosen[-1:]])[:, 0])
            if len(chosen) > 1:
                number, points = len(self.nodes), rows[chosen]
                self.nodes.append(None)
                nearest = distances(rows, points).argmin(1)
                self.nodes[number] = Node(points, [self._grow(rows[nearest == i]) for i in range(len(points))])
                return number
        self.leaves += 1
        return -self.leaves

    def measure(self, rows: np.ndarray) -> tuple[np.ndarray, dict[tuple[int, int, int], tuple[float, float]]]:
        """(leaf of each row, {(node, split point, child): distance range})."""
        leaf, ranges = np.zeros(len(rows), np.int64), {}
        open_nodes = [(self.root, np.arange(len(rows)))]
        while open_nodes:
            number, own = open_nodes.pop()
            if number < 0 or not len(own):
                leaf[own] = -number - 1
                continue
            gap = distances(rows[own], self.nodes[number].points)
            nearest = gap.argmin(1)
            for j, child in enumerate(self.nodes[number].children):
                part = nearest == j
                if part.any():
                    for i, (low, high) in enumerate(zip(gap[part].min(0), gap[part].max(0))):
                        ranges[number, i, j] = low, high
                    open_nodes.append((child, own[part]))
        return leaf, ranges

    def widen(self, number: int, i: int, j: int, low: float, high: float) -> None:
        node = self.nodes[number]
        node.low[i, j], node.high[i, j] = min(node.low[i, j], low), max(node.high[i, j], high)

    def reach(self, queries: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, leaf) such that the leaf may hold a row whose inner product with the query lies in [least, most].

        With the squared lengths of all rows known to lie in ``squares``, the window
        is a ring around the query; a child is left out if its distances to some
        split point and the query's own allow no row inside the ring.
        """
        own_square = (queries * queries).sum(1)
        inner = np.sqrt(np.maximum(own_square + self.squares[0] - 2 * most, 0))
        outer_square = own_square + self.squares[1] - 2 * least
        outer = np.where(outer_square < 0, -np.inf, np.sqrt(np.maximum(outer_square, 0)))
        slack = 1e-6 * (1 + np.sqrt(own_square + max(self.squares[1], 0)))
        found, open_nodes = [], [(self.root, np.arange(len(queries)))]
        while open_nodes:
            number, own = open_nodes.pop()
            if number < 0:
                found.append((own, np.full(len(own), -number - 1)))
                continue
            node = self.nodes[number]
            gap = distances(queries[own], node.points)[:, :, None]
            nearest_possible = np.maximum(gap - node.high, node.low - gap).max(1)
            furthest_possible = (gap + node.high).min(1)
            alive = (nearest_possible <= (outer + slack)[own, None]) & (furthest_possible >= (inner - slack)[own, None])
            for j, child in enumerate(node.children):
                if alive[:, j].any():
                    open_nodes.append((child, own[alive[:, j]]))
        return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
