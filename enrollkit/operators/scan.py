"""Lag, lead and running counts within ordered groups, for groups of any size.

Windows keep a whole group in one task. ``ordered_scan`` instead
range-partitions the rows on (group, order), computes each value inside its
partition segment, and repairs the first and last row of every segment from
a small carry table of segment boundaries (the last values of the previous
segment, the first values of the next one, and the counts before it). No
group is ever held by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_scan(df: DataFrame, group: Sequence[str], order: Sequence[str],
                 lags: Sequence[tuple[str, str]] = (), leads: Sequence[tuple[str, str]] = (),
                 counts: Sequence[tuple[Column, str]] = (), large: bool = False) -> DataFrame:
    """Add ``lags`` (column, output), ``leads`` (column, output) and running ``counts`` of true
    flags (flag, output; inclusive of the row) within ``group`` in ``order``.

    ``order`` must make rows unique within a group. With ``large=False`` this
    is plain window functions; with ``large=True`` it is the segment scan.
    """
    if not large:
        w = Window.partitionBy(*group).orderBy(*order)
        running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = df
        for c, name in lags:
            out = out.withColumn(name, F.lag(c).over(w))
        for c, name in leads:
            out = out.withColumn(name, F.lead(c).over(w))
        for flag, name in counts:
            out = out.withColumn(name, F.sum(F.when(flag, 1).otherwise(0)).over(running).cast("int"))
        return out
    return _segment_scan(df, group, order, lags, leads, counts)


def _segment_scan(df, group, order, lags, leads, counts):
    # one non-null key per group (struct equality treats NULL fields as equal)
    base = df.withColumn("_g", F.struct(*[F.col(c) for c in group]))
    flags = [f"_f{i}" for i in range(len(counts))]
    for name, (flag, _) in zip(flags, counts):
        base = base.withColumn(name, F.when(flag, 1).otherwise(0))
    keys = ["_g", *order]
    # The rows are read twice (values and segment boundaries); checkpointing
    # them once pins the range boundaries and row positions for both reads.
    t = (base.repartitionByRange(*keys).sortWithinPartitions(*keys)
         .withColumn("_mid", F.monotonically_increasing_id())
         .withColumn("_pid", F.shiftright("_mid", 33))
         .checkpoint(eager=True))
    seg = Window.partitionBy("_pid", "_g").orderBy("_mid")
    seg_running = seg.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c, name in lags:
        t = t.withColumn(f"_l_{name}", F.lag(c).over(seg))
    for c, name in leads:
        t = t.withColumn(f"_n_{name}", F.lead(c).over(seg))
    for flag_col, (_, name) in zip(flags, counts):
        t = t.withColumn(f"_c_{name}", F.sum(flag_col).over(seg_running))
    stats = t.groupBy("_pid", "_g").agg(
        F.min("_mid").alias("_first"), F.max("_mid").alias("_last"),
        *[F.max_by(c, "_mid").alias(f"_lv_{name}") for c, name in lags],
        *[F.min_by(c, "_mid").alias(f"_fv_{name}") for c, name in leads],
        *[F.sum(flag_col).alias(f"_s_{name}") for flag_col, (_, name) in zip(flags, counts)])
    across = Window.partitionBy("_g").orderBy("_pid")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    carry = stats.select(
        "_pid", "_g", "_first", "_last",
        *[F.lag(f"_lv_{name}").over(across).alias(f"_cl_{name}") for _, name in lags],
        *[F.lead(f"_fv_{name}").over(across).alias(f"_cn_{name}") for _, name in leads],
        *[F.coalesce(F.sum(f"_s_{name}").over(before), F.lit(0)).alias(f"_co_{name}") for _, name in counts])
    j = t.join(carry, ["_pid", "_g"])
    for _, name in lags:
        j = j.withColumn(name, F.when(F.col("_mid") == F.col("_first"), F.col(f"_cl_{name}"))
                         .otherwise(F.col(f"_l_{name}")))
    for _, name in leads:
        j = j.withColumn(name, F.when(F.col("_mid") == F.col("_last"), F.col(f"_cn_{name}"))
                         .otherwise(F.col(f"_n_{name}")))
    for _, name in counts:
        j = j.withColumn(name, (F.col(f"_c_{name}") + F.col(f"_co_{name}")).cast("int"))
    return j.select(*df.columns, *[n for _, n in lags], *[n for _, n in leads], *[n for _, n in counts])
