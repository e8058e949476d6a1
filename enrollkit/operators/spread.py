"""Partitioning with a bounded number of rows per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def spread(df: DataFrame, keys: Sequence[str], rows: int, most: int, ranges: bool = False) -> DataFrame:
    """``df`` partitioned by the hash (or ``ranges``) of ``keys``, about ``most`` of its ``rows`` rows in each task.

    Adaptive execution sizes tasks by the bytes that were shuffled. Where the steps up to
    the next shuffle multiply the rows or sort them several times, a task needs many times
    that memory, so beyond ``most`` rows the number of tasks is fixed here and grows with the table.
    """
    deal = df.repartitionByRange if ranges else df.repartition
    if rows <= most:
        return deal(*keys)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return deal(max(usual, -(-rows // most)), *keys)
