"""Interval splitting and point-in-interval helpers as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.dates import month_boundaries


def stepped_starts(begin: Column, end: Column, step_months: int) -> Column:
    """Array of piece starts: ``begin``, then repeated ``step_months`` steps while before ``end``.

    Each step adds months to the previous start, so a day clamped at a short
    month's end stays clamped. The candidate count comes from the month
    distance, so no recursion is needed: one pass over each row.
    """
    n = (F.floor(month_boundaries(begin, end) / step_months) + 1).cast("int")
    candidates = F.aggregate(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))), F.array(begin),
        lambda acc, _: F.concat(acc, F.array(F.add_months(F.element_at(acc, -1), step_months))))
    return F.filter(candidates, lambda s: s < end)
