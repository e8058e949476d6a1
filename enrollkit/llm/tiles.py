"""Comparing all rows of a group pairwise in tasks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tiled(rows: DataFrame, chunks: str, by: str) -> DataFrame:
    """``rows`` repeated once per tile they belong to, with ``tile`` and ``side``.

    A group of n rows is cut into ``chunks`` (a column, the same for the whole
    group) by the hash of ``by``; a tile (i, j), i <= j, compares chunk i with
    chunk j, so every pair of rows meets in exactly one tile and no task holds
    more than two chunks. ``side`` is 0 for rows of chunk i and 1 for those of j.
    """
    own = F.pmod(F.xxhash64(by, F.lit(7)), F.col(chunks)).cast("int")
    return (rows.withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col(chunks).cast("int") - 1)))
            .withColumn("tile", F.struct(F.least("_own", "_other").alias("i"), F.greatest("_own", "_other").alias("j")))
            .withColumn("side", (F.col("_own") > F.col("_other")).cast("int")).drop("_own", "_other"))


def heads(n: int, a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For rows 0..n-1 linked by pairs (a, b): the smallest id that each can reach."""
    head = ids.copy()
    while True:
        low = np.minimum(head[a], head[b])
        new = head.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        if (new == head).all():
            return head
        head = new
