"""Date parsing and calendar arithmetic as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_ymd(c: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; blank, malformed or impossible dates give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    s = F.trim(c)
    return F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))


def is_bad_ymd(c: Column | str) -> Column:
    """True for non-blank text that is not a valid ``yyyyMMdd`` date."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.trim(c) != "") & parse_ymd(c).isNull()


def month_boundaries(start: Column, end: Column) -> Column:
    """Calendar months between two dates: 12·Δyear + Δmonth, ignoring days."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_year(c: Column) -> Column:
    """English month abbreviation and year, e.g. ``Aug 2024``."""
    return F.date_format(c, "MMM yyyy")
