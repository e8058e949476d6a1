"""Dense row numbers over a global order without a single-task window.

A window with no PARTITION BY (or one partitioned by a handful of values such
as extract dates) runs in one task. Here the rows are range-partitioned and
sorted, each partition numbers its own rows, and a tiny table of per-partition
counts gives every partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .spread import spread

#: Rows that one task sorts and numbers.
TASK_ROWS = 250_000


def dense_row_index(df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = (),
                    out: str = "row_id") -> DataFrame:
    """Add ``out`` = 1..N within each ``group_by`` group, in ``order_by`` order.

    Ties in ``order_by`` are numbered in an arbitrary but fixed order: the
    numbered rows are checkpointed, so a lost executor cannot renumber them.
    The offset table has at most (partitions + groups) rows, which bounds the
    broadcast.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [*group_by, *order_by]
    # The input is read by the count, the range sampling and the checkpoint
    # write; keep it so the plan above it runs once.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = spread(source, keys, source.count(), TASK_ROWS, ranges=True).sortWithinPartitions(*keys)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    source.unpersist()
    pid = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid") - F.shiftleft(pid, 33)
    tagged = tagged.withColumn("_pid", pid).withColumn("_local", local)
    stats = tagged.groupBy("_pid", *group_by).agg(F.min("_local").alias("_lo"),
                                                   F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*group_by).orderBy("_pid")
              .rowsBetween(Window.unboundedPreceding, -1)) if group_by else \
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # at most (partitions + groups) rows: each range partition holds a
    # contiguous key range, so it meets few groups
    joined = tagged.join(F.broadcast(stats), on=["_pid", *group_by], how="inner")
    return (joined.withColumn(out, (F.col("_off") + F.col("_local") - F.col("_lo") + 1).cast("bigint"))
            .drop("_mid", "_pid", "_local", "_lo", "_off"))
