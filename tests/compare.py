"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = (
    "enrollment_detail", "college_list", "degree_list", "crm_accounts", "crm_contacts",
    "crm_enrollments", "hs_graduates", "student_history", "site_history",
    "admission_results", "odds_cases",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> str:
    """Empty string when both sides hold the same multiset of rows, else a report."""
    cols, expected = duckdb_rows(data_dir, sql)
    got_cols = spark_df.columns
    if list(cols) != list(got_cols):
        return f"columns differ: spark {got_cols} duckdb {cols}"
    got = Counter(tuple(_norm(x) for x in r) for r in spark_df.collect())
    exp = Counter(tuple(_norm(x) for x in r) for r in expected)
    if got == exp:
        return ""
    extra = list((got - exp).elements())[:limit]
    missing = list((exp - got).elements())[:limit]
    return (f"spark rows {sum(got.values())}, duckdb rows {sum(exp.values())}\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}")
