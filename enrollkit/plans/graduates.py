"""Graduate-side jobs: attributes on the graduation date, degrees, the request file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_ymd
from ..functions.labels import race_code, warehouse_degree_type, yes_no
from ..functions.text import drop_trailing_underscore
from ..operators.spread import spread
from .lines import TASK_LINES

INFO_COLUMNS = ["student_id", "graduation_date", "graduation_year", "site_id", "site_short_name",
                "first_name", "last_name", "birth_date", "gender", "federal_race", "is_sed",
                "is_ell", "has_iep"]


def graduates_with_info(graduates: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct graduates with the student record of their exact graduation date.

    The number of tasks grows with the tables.
    """
    key, rows = ["student_id", "graduation_date"], graduates.count() + history.count()
    g = spread(graduates, key, rows, TASK_LINES).distinct()
    h = spread(history.withColumnRenamed("school_date", "graduation_date"), key, rows, TASK_LINES)
    return g.join(h, key).select(*INFO_COLUMNS)


DEGREE_COLUMNS = ["student_id", "college_code_branch", "degree_title", "college_name",
                  "_2_year_4_year", "major", "graduation_date", "degree_type", "graduation_year",
                  "site_short_name", "gender", "federal_race"]


def degree_table(detail: DataFrame, graduates: DataFrame, history: DataFrame) -> DataFrame:
    """One row per (student, college, title) earned, with degree class and graduate attributes."""
    lines = (detail.where(F.col("graduated") == "Y")
             .select(drop_trailing_underscore("your_unique_identifier").try_cast("bigint").alias("student_id"),
                     "college_code_branch", "degree_title", "college_name", "_2_year_4_year", "major",
                     parse_ymd("graduation_date").alias("graduation_date")))
    awards = (spread(lines, ["student_id", "college_code_branch"], lines.count(), TASK_LINES)
              .groupBy("student_id", "college_code_branch", "degree_title")
              .agg(F.max("college_name").alias("college_name"),
                   F.max("_2_year_4_year").alias("_2_year_4_year"),
                   F.max("major").alias("major"),
                   F.max("graduation_date").alias("graduation_date")))
    siblings = F.count(F.lit(1)).over(Window.partitionBy("student_id", "college_code_branch"))
    kept = (awards.withColumn("_n", siblings)
            .where(~(F.col("degree_title").isNull() & F.col("major").isNull() & (F.col("_n") > 1)))
            .withColumn("degree_type", warehouse_degree_type("degree_title", "_2_year_4_year")))
    attributes = F.max(F.struct("graduation_year", "site_short_name", "gender", "federal_race")).alias("a")
    info = (spread(graduates_with_info(graduates, history), ["student_id"], graduates.count(), TASK_LINES)
            .groupBy("student_id").agg(attributes)  # a student can have several rows
            .select("student_id", "a.*"))
    return kept.join(info, "student_id").select(*DEGREE_COLUMNS)


SUBMISSION_COLUMNS = [
    "record_type", "ssn", "first_name", "middle_name", "last_name", "name_suffix",
    "previous_last_name", "previous_first_name", "birth_date", "student_id", "diploma_type",
    "graduation_date", "col13", "site_name", "ceeb_code", "gender", "race_code",
    "econ_disadvantaged", "col19", "col20", "col21", "col22", "english_learner", "col24",
    "col25", "disability", "col27", "program_code",
]


def submission_records(graduates: DataFrame, history: DataFrame, sites: DataFrame, max_year: int) -> DataFrame:
    """Recent graduates with the fields of their student record and site that the request file is made from."""
    g = graduates.distinct().where(F.col("graduation_year") >= max_year - 7).alias("g")
    h = history.alias("h")
    s = sites.alias("s")
    return (g.join(h, (F.col("g.student_id") == F.col("h.student_id"))
                   & (F.col("g.graduation_date") == F.col("h.school_date")), "left")
            .join(s, (F.col("g.site_id") == F.col("s.site_id"))
                  & (F.col("g.graduation_year") == F.col("s.academic_year")), "left")
            .select("g.student_id", "g.graduation_date", "h.first_name", "h.middle_name", "h.last_name",
                    "h.legal_first_name", "h.legal_middle_name", "h.legal_last_name", "h.birth_date", "h.gender",
                    "h.federal_race", "h.is_sed", "h.is_ell", "h.has_iep", "s.site_name", "s.ceeb_code"))


def submission_rows(records: DataFrame) -> DataFrame:
    """Rows of the request file: legal names, coded demographics and fixed literals."""
    null = F.lit(None).cast("string")
    return records.select(
        F.lit("PD3").alias("record_type"), F.lit("NO SSN").alias("ssn"),
        F.coalesce("legal_first_name", "first_name").alias("first_name"),
        F.coalesce("legal_middle_name", "middle_name").alias("middle_name"),
        F.coalesce("legal_last_name", "last_name").alias("last_name"),
        null.alias("name_suffix"),
        F.col("last_name").alias("previous_last_name"),
        F.col("first_name").alias("previous_first_name"),
        F.date_format("birth_date", "yyyyMMdd").alias("birth_date"),
        F.col("student_id").cast("string").alias("student_id"),
        F.lit("Regular Diploma").alias("diploma_type"),
        F.date_format("graduation_date", "yyyyMMdd").alias("graduation_date"),
        F.lit("N").alias("col13"),
        "site_name", "ceeb_code",
        F.when(F.col("gender") != "X", F.col("gender")).alias("gender"),
        race_code(F.col("federal_race")).alias("race_code"),
        yes_no(F.col("is_sed")).alias("econ_disadvantaged"),
        null.alias("col19"), null.alias("col20"), null.alias("col21"), null.alias("col22"),
        yes_no(F.col("is_ell")).alias("english_learner"),
        null.alias("col24"), null.alias("col25"),
        yes_no(F.col("has_iep")).alias("disability"),
        null.alias("col27"), F.lit("ED").alias("program_code"))


def submission_file(graduates: DataFrame, history: DataFrame, sites: DataFrame,
                    max_year: int) -> DataFrame:
    """The clearinghouse request file: recent graduates with legal names and coded fields."""
    return submission_rows(submission_records(graduates, history, sites, max_year))


def refresh_warehouse(detail: DataFrame, graduates: DataFrame, history: DataFrame,
                      path: str) -> DataFrame:
    """Rebuild the warehouse: spells per as_of (only rebuilt dates replaced), then terms and degrees.

    Returns one row per table written with its row count, read back from storage.
    """
    import os

    from ..sources.sinks import replace_partitions, replace_table
    from .spells import clean_spells
    from .terms import term_enrollments
    spark = detail.sparkSession
    spells_path = os.path.join(path, "spells")
    replace_partitions(clean_spells(detail), spells_path, "as_of")
    replace_table(term_enrollments(detail, graduates, history), os.path.join(path, "terms"))
    replace_table(degree_table(detail, graduates, history), os.path.join(path, "degrees"))
    counts = [(name, spark.read.parquet(os.path.join(path, name)).count())
              for name in ("spells", "terms", "degrees")]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def write_submission_file(graduates: DataFrame, history: DataFrame, sites: DataFrame,
                          max_year: int, folder: str, file_name: str) -> str:
    """Write the request file as one header CSV."""
    from ..sources.sinks import write_single_csv
    return write_single_csv(submission_records(graduates, history, sites, max_year), folder, file_name,
                            shape=submission_rows)
