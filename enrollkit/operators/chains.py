"""Greedy chains over sorted intervals without gathering a group into memory.

Walking intervals sorted by start and keeping one whenever it starts after
the end of the last kept one is sequential. For a group of any size the kept
set can still be found exactly with distributed steps:

* each interval's successor is the first later interval that starts after
  its end, found by a running count over start and end events;
* the kept intervals are the successor chain of the first interval, found by
  doubling jumps (each round one equi-join keyed by (group, rank), so no
  single key lands in one task);
* each row's anchor is the kept interval with its running kept-count, joined
  by (group, count).

Ranks and counts use segment scans, so no step holds a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scan import ordered_scan


def kept_chain(df: DataFrame, group: str, order: Sequence[str], start: str, end: str,
               floor, max_rounds: int = 64) -> DataFrame:
    """Add ``_rank`` (1-based, in ``order``) and ``_kept``: the greedy chain that starts at the
    first row starting after ``floor`` and keeps every row starting after the last kept end.
    """
    ranked = ordered_scan(df, [group], order, counts=[(F.lit(True), "_rank")], large=True)
    n = ranked.groupBy(group).agg(F.max("_rank").alias("_n"))
    # successor: first rank j > i with start_j > end_i = max(i + 1, #{starts <= end_i} + 1)
    events = (ranked.select(group, F.col(start).alias("_d"), F.lit(0).alias("_kind"), "_rank")
              .unionByName(ranked.select(group, F.col(end).alias("_d"), F.lit(1).alias("_kind"), "_rank")))
    counted = ordered_scan(events, [group], ["_d", "_kind", "_rank"],
                           counts=[(F.col("_kind") == 0, "_starts")], large=True)
    succ = (counted.where(F.col("_kind") == 1)
            .select(group, "_rank", F.greatest(F.col("_rank") + 1, F.col("_starts") + 1).alias("_to"))
            .join(n, group)
            .where(F.col("_to") <= F.col("_n"))
            .select(group, F.col("_rank").alias("_from"), "_to"))
    jumps = succ
    # kept holds the chain nodes within distance < 2^k of the first node;
    # jumps holds the 2^k-th successor of every node.
    kept = (ranked.where(F.col(start) > F.lit(floor)).groupBy(group)
            .agg(F.min("_rank").alias("_node")).checkpoint(eager=True))
    size = kept.count()
    for _ in range(max_rounds):
        k, j = kept.alias("k"), jumps.alias("j")
        reached = (k.join(j, (F.col(f"k.{group}") == F.col(f"j.{group}")) & (F.col("k._node") == F.col("j._from")))
                   .select(F.col(f"k.{group}").alias(group), F.col("j._to").alias("_node")))
        kept = kept.unionByName(reached).distinct().checkpoint(eager=True)
        grown = kept.count()
        a, b = jumps.alias("a"), jumps.alias("b")
        jumps = (a.join(b, (F.col(f"a.{group}") == F.col(f"b.{group}")) & (F.col("a._to") == F.col("b._from")))
                 .select(F.col(f"a.{group}").alias(group), F.col("a._from").alias("_from"),
                         F.col("b._to").alias("_to"))
                 .checkpoint(eager=True))
        if grown == size or jumps.isEmpty():
            break
        size = grown
    flags = kept.select(group, F.col("_node").alias("_rank"), F.lit(True).alias("_kept"))
    return (ranked.join(flags, [group, "_rank"], "left")
            .withColumn("_kept", F.coalesce("_kept", F.lit(False))))
