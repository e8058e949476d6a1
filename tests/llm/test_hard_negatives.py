"""Hard negatives against a comparison of each anchor with all rows."""

import os

import numpy as np
import pytest

from enrollkit.llm import hard_negatives as mining
from enrollkit.llm.range_tree import RangeTree

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, anchor string"


def plain(rows, anchors):
    """By the rules alone; ``rows`` are (id, vector, label)."""
    grid = {i: (np.floor(np.float32(v).astype(float) * 256), label) for i, v, label in rows}
    out = set()
    for a in anchors & set(grid):
        scored = sorted((-int(grid[a][0] @ v), i, label) for i, (v, label) in grid.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == grid[a][1]][:5]:
            near = [s for s in scored if s[2] != grid[a][1] and -80 * p <= -100 * s[0] <= -100 * p][:5]
            out |= {(a, i, rank, j, -p, -s) for rank, (s, j, _) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("tile", [4000, 60])
def test_equal_to_comparing_all(spark, monkeypatch, tile):
    monkeypatch.setattr(mining, "TILE_ROWS", tile)
    monkeypatch.setattr(mining, "TILE_ANCHORS", tile // 4)
    pick = np.random.default_rng(tile)
    centres = pick.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + pick.normal(size=6) * 0.3).tolist(), int(pick.integers(0, 4))) for i in range(900)]
    rows += [(900 + i, [0.25] * 6, i % 3) for i in range(150)]
    odd = [(2000, None, 1), (2001, [None] * 6, 1), (2002, [float("nan")] * 6, 1), (2003, [float("inf")] * 6, 1), (2010, [1.0] * 6, None), (None, [1.0] * 6, 1)]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows + odd + rows[:20]], SCHEMA)
    found = [tuple(r) for r in mining.hard_negatives(df, mining.F.col("vec_id") % 10 == 0).collect()]
    want = plain(rows, set(range(0, 3000, 10)))
    assert len(found) == len(set(found)) and set(found) == want and len(want) > 100


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 1, "", ""), (1, [1.0], 1, "", ""), (2, [0.9, 0.0], 2, "", ""), (3, [], 2, "", "")], SCHEMA)
    found = mining.hard_negatives(df, mining.F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert mining.hard_negatives(df.limit(0), mining.F.lit(True)).count() == 0
    assert mining.hard_negatives(df, mining.F.lit(None).cast("boolean")).count() == 0


def test_leaves_outside_the_window_are_left_out():
    pick = np.random.default_rng(1)
    rows = np.repeat(pick.normal(size=(20, 5)) * 100, 200, axis=0) + pick.normal(size=(4000, 5))
    tree = RangeTree(rows[::7], 0.05)
    leaf, ranges = tree.measure(rows)
    tree.squares = np.array([f((rows * rows).sum(1)) for f in (np.min, np.max)])
    for key, ends in ranges.items():
        tree.widen(*key, *ends)
    score = rows[:50] @ rows.T
    least, most = np.sort(score, axis=1)[:, -20], np.full(50, np.inf)
    visits = set(zip(*(x.tolist() for x in tree.reach(rows[:50], least, most))))
    assert {(i, leaf[j]) for i, j in zip(*np.nonzero(score >= least[:, None]))} <= visits
    assert len(visits) < 0.8 * 50 * tree.leaves
