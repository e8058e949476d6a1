"""Lenient number parsing for hand-entered text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_number(c: Column | str, kind: str = "float") -> Column:
    """Parse ``int``, ``float`` or ``percent`` text; text that does not parse is NULL.

    Thousands separators and surrounding spaces are ignored; a percent is
    returned as a fraction (``'45%'`` and ``'45'`` both give 0.45).
    """
    c = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(F.trim(c), ",", "")
    if kind == "int":
        return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint"))
    if kind == "percent":
        return F.regexp_replace(s, "%$", "").try_cast("double") / 100.0
    return s.try_cast("double")
