"""Line-level views of the enrollment extract shared by the spell builders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_ymd
from ..functions.text import drop_last_char, not_blank
from ..operators.spread import spread

GAP_DAYS = 131
#: Extract lines in one task; the spell chain keeps several sorted copies of them at a time.
TASK_LINES = 250_000


def event_interval(graduated: Column, begin: Column, end: Column, award: Column) -> tuple[Column, Column]:
    """A term spans [begin, end]; an award is the point [award, award]; anything else has no dates."""
    b = F.when(graduated == "Y", award).when(graduated == "N", begin)
    e = F.when(graduated == "Y", award).when(graduated == "N", end)
    return b, e


def dated_lines(detail: DataFrame) -> DataFrame:
    """Found lines with a college code, each with a begin and end date, hash-partitioned by
    (as_of, student).

    Award lines become a point at the graduation date; lines without both
    dates are dropped. The rows are shuffled on (as_of, student) before the
    dates are parsed, so parsing runs spread over the shuffle partitions even
    when the input file cannot be split. Every later step of the spell chain
    groups on a superset of that key and reuses the partitioning; keying on
    the extract date as well spreads a much-repeated student over the
    extracts that report them. The number of tasks grows with the lines.
    """
    kept = (detail
            .where((F.col("record_found_y_n") == "Y") & not_blank("college_code_branch"))
            .select("extract_file", "line_no", "as_of",
                    drop_last_char("your_unique_identifier").alias("student_id"),
                    "your_unique_identifier", "college_code_branch", "college_name",
                    "public_private", "_2_year_4_year", "degree_title", "major",
                    "enrollment_status", "graduated", "first_name", "last_name",
                    "high_school_grad_date", "enrollment_begin", "enrollment_end",
                    "graduation_date"))
    b, e = event_interval(F.col("graduated"), parse_ymd("enrollment_begin"),
                       parse_ymd("enrollment_end"), parse_ymd("graduation_date"))
    return (spread(kept, ["as_of", "student_id"], detail.count(), TASK_LINES)
            .withColumn("begin", b).withColumn("end", e)
            .drop("enrollment_begin", "enrollment_end", "graduation_date")
            .where(F.col("begin").isNotNull() & F.col("end").isNotNull()))
