"""The typed raw table of extract lines, one partition per extract date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_ymd
from ..functions.text import clean_text, drop_trailing_underscore
from ..sources.sinks import replace_partitions
from ..sources.tables import EXTRACT_FIELDS

RAW_COLUMNS = ["as_of", "src_file", "src_row", "student_id", *EXTRACT_FIELDS,
               "begin_date", "end_date", "award_date"]


def typed_lines(detail: DataFrame) -> DataFrame:
    """Every line, repeats kept: text fields stripped (empty → NULL), dates parsed."""
    cleaned = detail.select("as_of", F.col("extract_file").alias("src_file"),
                            F.col("line_no").alias("src_row"),
                            *[clean_text(c).alias(c) for c in EXTRACT_FIELDS])
    return cleaned.select(
        "as_of", "src_file", "src_row",
        drop_trailing_underscore("your_unique_identifier").alias("student_id"),
        *EXTRACT_FIELDS,
        parse_ymd("enrollment_begin").alias("begin_date"),
        parse_ymd("enrollment_end").alias("end_date"),
        parse_ymd("graduation_date").alias("award_date"))


def load_snapshots(detail: DataFrame, path: str) -> None:
    """Write the typed lines partitioned by as_of, replacing only the dates being loaded.

    A rerun after a stop rewrites the same dates, so each is loaded exactly once.
    """
    replace_partitions(typed_lines(detail), path, "as_of")


def newest_as_of(detail: DataFrame):
    """The greatest extract date (one scalar; only the as_of column is read)."""
    return detail.agg(F.max("as_of")).first()[0]


def newest(detail: DataFrame) -> DataFrame:
    """Lines of the newest extract.

    The date is read first and applied as a literal, so the filter reaches
    the Parquet scan (and prunes to one folder of a table partitioned by
    as_of) instead of scanning every extract.
    """
    return detail.where(F.col("as_of") == F.lit(newest_as_of(detail)))
