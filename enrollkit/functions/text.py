"""Text keys and clean-up as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL, empty or only white space."""
    c = _c(c)
    return c.isNull() | (F.trim(c) == "")


def not_blank(c: Column | str) -> Column:
    c = _c(c)
    return c.isNotNull() & (F.trim(c) != "")


def clean_text(c: Column | str) -> Column:
    """Strip surrounding white space; empty text becomes NULL."""
    stripped = F.regexp_replace(_c(c), r"^\s+|\s+$", "")
    return F.when(stripped != "", stripped)


def drop_last_char(c: Column | str) -> Column:
    """Student key of an extract line: the identifier without its last character."""
    c = _c(c)
    return c.substr(F.lit(1), F.length(c) - 1)


def drop_trailing_underscore(c: Column | str) -> Column:
    """The identifier without a trailing ``_``; other values stay as they are."""
    c = _c(c)
    return F.when(c.endswith("_"), drop_last_char(c)).otherwise(c)


_CODE_PATTERN = r"^[0-9]{6}-[0-9]{2}$"


def branch_key(code: Column | str) -> Column:
    """``001650-01`` → ``165001``: the eight digits as an integer, as text; NULL if malformed."""
    code = _c(code)
    digits = F.concat(code.substr(1, 6), code.substr(8, 2))
    return F.when(code.rlike(_CODE_PATTERN), digits.try_cast("bigint").cast("string"))


def main_key(code: Column | str) -> Column:
    """``001650-01`` → ``165000``: the main-campus key of a college code."""
    code = _c(code)
    digits = F.concat(code.substr(1, 6), F.lit("00"))
    return F.when(code.rlike(_CODE_PATTERN), digits.try_cast("bigint").cast("string"))


def title_case(c: Column | str) -> Column:
    """Capital after every non-letter, lower case elsewhere (Unicode letters).

    The text is cut after each non-letter; ``initcap`` of each piece then
    capitalises exactly the letters that start the text or follow a non-letter.
    ``O'BRIEN-SMITH JR`` → ``O'Brien-Smith Jr``.
    """
    pieces = F.split(_c(c), r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def safe_name(c: Column | str, default: str = "Unknown") -> Column:
    """Folder-safe text: characters other than letters, digits, '-' and '_' become '_'."""
    c = _c(c)
    return F.when(c.isNull(), F.lit(default)).otherwise(F.regexp_replace(c, r"[^\p{L}\p{N}_-]", "_"))
