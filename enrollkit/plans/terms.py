"""Semester pieces of term records and the warehouse's student-by-term table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_boundaries, parse_ymd
from ..functions.labels import academic_year, term_label, term_of_month, term_of_span
from ..functions.text import drop_trailing_underscore
from ..operators.intervals import stepped_starts
from ..operators.spread import spread
from .lines import TASK_LINES

STEP_MONTHS = 5
SHORT_MONTHS = 6


def term_records(detail: DataFrame) -> DataFrame:
    """Distinct (student, college, begin, end) of found term lines with both dates."""
    return (detail.where((F.col("graduated") == "N") & (F.col("record_found_y_n") == "Y"))
            .select(drop_trailing_underscore("your_unique_identifier").alias("student_id"),
                    "college_code_branch",
                    parse_ymd("enrollment_begin").alias("begin"),
                    parse_ymd("enrollment_end").alias("end"))
            .where(F.col("begin").isNotNull() & F.col("end").isNotNull())
            .distinct())


def split_records(records: DataFrame, step_months: int = STEP_MONTHS,
                  short_months: int = SHORT_MONTHS) -> DataFrame:
    """Cut each record into semester pieces.

    Short records (under ``short_months`` calendar months) are one piece
    labelled by both ends; long ones are cut every ``step_months`` months and
    each piece is labelled by its start month and ends one step later.
    """
    months = month_boundaries(F.col("begin"), F.col("end"))
    short = months < short_months
    starts = F.when(short, F.array("begin")).otherwise(
        stepped_starts(F.col("begin"), F.col("end"), step_months))
    pieces = records.select("*", F.posexplode(starts).alias("piece", "piece_start"))
    piece_end = F.when(short, F.col("end")).otherwise(F.add_months("piece_start", step_months))
    term = F.when(short, term_of_span(F.col("begin"), F.col("end"))).otherwise(
        term_of_month(F.month("piece_start")))
    return (pieces.withColumn("piece", F.col("piece").cast("int"))
            .withColumn("piece_end", piece_end)
            .withColumn("term", term)
            .withColumn("academic_year", academic_year(F.col("term"), F.col("piece_start")))
            .withColumn("label", term_label(F.col("term"), F.col("academic_year"))))


def split_terms(detail: DataFrame) -> DataFrame:
    return split_records(term_records(detail)).select(
        "student_id", "college_code_branch", "begin", "end", "piece", "piece_start", "piece_end",
        "term", "academic_year", "label")


TRANSFER_OR_GRADUATED = ["Graduated", "Transferred Within 131 days", "Transferred After 131 days"]
NO_DETAIL = "Enrolled (No Detail)"


def distinct_spells(detail: DataFrame) -> DataFrame:
    """Clean spells of every extract, deduplicated across extracts (as_of: the last that has it)."""
    from .spells import merged_spells
    s = merged_spells(detail)
    # One shuffle on the term's student key serves the dedupe, the rollup,
    # the final-status window and the demographics join.
    shaped = s.select(drop_trailing_underscore("your_unique_identifier").alias("student_id"),
                      "college_code_branch", F.col("college_name"), "_2_year_4_year", "public_private",
                      F.col("start_date").alias("begin"), F.col("end_date").alias("end"),
                      "status", F.col("last_island_latest.major").alias("major"), "as_of")
    return (spread(shaped, ["student_id"], detail.count(), TASK_LINES)
            .groupBy("student_id", "college_code_branch", "college_name", "_2_year_4_year", "public_private",
                     "begin", "end", "status", "major")
            .agg(F.max("as_of").alias("as_of")))


def term_rollup(pieces: DataFrame) -> DataFrame:
    """One row per (student, term label): earliest start, latest end, maxima of the rest."""
    return (pieces.groupBy("student_id", "label", "term", "academic_year")
            .agg(F.min("piece_start").alias("term_start"), F.max("piece_end").alias("term_end"),
                 F.max("college_code_branch").alias("college_code_branch"),
                 F.max("college_name").alias("college_name"),
                 F.max("_2_year_4_year").alias("_2_year_4_year"),
                 F.max("public_private").alias("public_private"),
                 F.max("status").alias("status"), F.max("major").alias("major"),
                 F.max("as_of").alias("as_of")))


def final_term_status(terms: DataFrame) -> DataFrame:
    """Graduated and Transferred stay only on a student's last term at a college."""
    w = Window.partitionBy("student_id", "college_code_branch")
    last = F.row_number().over(w.orderBy("term_start", "label")) == F.count(F.lit(1)).over(w)
    return terms.withColumn(
        "final_status",
        F.when(F.col("status").isin(TRANSFER_OR_GRADUATED) & ~last, F.lit(NO_DETAIL))
        .otherwise(F.col("status")))


def term_enrollments(detail: DataFrame, graduates: DataFrame, history: DataFrame) -> DataFrame:
    """Student-by-term table: spells split into semesters, rolled up, statuses fixed, demographics added.

    The fact's own student id is kept; graduate attributes join on the left so
    students missing from the graduate list keep their terms (a student listed
    twice takes the record of the latest graduation).
    """
    from .graduates import graduates_with_info
    pieces = split_records(distinct_spells(detail))
    terms = final_term_status(term_rollup(pieces))
    latest = F.max(F.struct("graduation_date", "graduation_year", "site_short_name", "gender", "federal_race",
                            "site_id", "first_name", "last_name", "is_sed", "is_ell", "has_iep"))
    students = graduates_with_info(graduates, history).withColumn("student_id", F.col("student_id").cast("string"))
    info = (spread(students, ["student_id"], graduates.count(), TASK_LINES)
            .groupBy("student_id").agg(latest.alias("g"))
            .select("student_id", F.col("g.graduation_year").alias("graduation_year"),
                    F.col("g.site_short_name").alias("site_short_name"),
                    F.col("g.gender").alias("gender"), F.col("g.federal_race").alias("federal_race"),
                    F.col("g.site_id").alias("site_id"), F.col("g.first_name").alias("first_name"),
                    F.col("g.last_name").alias("last_name"), F.col("g.is_sed").alias("was_sed"),
                    F.col("g.is_ell").alias("was_ell"), F.col("g.has_iep").alias("had_iep")))
    return terms.join(info, "student_id", "left")
