"""Load the input tables by name from a data folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The 23 text fields of an extract line, in file order.
EXTRACT_FIELDS = [
    "your_unique_identifier", "first_name", "middle_name", "last_name", "name_suffix",
    "requester_return_field", "record_found_y_n", "high_school_code", "high_school_grad_date",
    "college_code_branch", "college_name", "college_state", "_2_year_4_year", "public_private",
    "enrollment_begin", "enrollment_end", "enrollment_status", "graduated", "graduation_date",
    "degree_title", "major", "college_sequence", "program_code",
]

TABLES = (
    "enrollment_detail", "college_list", "degree_list", "crm_accounts", "crm_contacts",
    "crm_enrollments", "hs_graduates", "student_history", "site_history",
    "admission_results", "odds_cases", "degree_overrides",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).crm_contacts``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return load(self.spark, self.data_dir, name)


def scan(spark: SparkSession, data_dir: str, name: str, fields: list[str] | None = None,
         where=None) -> DataFrame:
    """Chosen (or all) fields of a table with an optional restriction.

    Written as a filter and a projection on the Parquet read, so both reach
    the scan (pushed filters, pruned columns).
    """
    df = load(spark, data_dir, name)
    if where is not None:
        df = df.where(where)
    return df.select(*fields) if fields else df
