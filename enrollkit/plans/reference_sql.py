"""DuckDB statements that state, independently of Spark, what some jobs return.

Each ``sql/<name>.sql`` file reads the input tables as views named after them
and returns the rows of the job of the same name. Tests run both and compare.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def text(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def all_sql() -> dict[str, str]:
    return {n: text(n) for n in names()}
