"""Jobs over the alumni CRM tables: sectors, rates, corrections, cohorts and copies."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.dates import month_year
from ..functions.labels import check_degree_crm_only, is_aah, race_code, simple_college_type
from ..functions.text import safe_name
from ..sources.sinks import CSV, replace_table, upsert, write_split

RATE_COLUMNS = {
    "retention": "x1st_year_retention_rate__c",
    "completion": "x6_yr_completion_rate__c",
    "minority_completion": "x6_yr_minority_completion_rate__c",
    "transfer": "x6_yr_transfer_rate__c",
    "minority_transfer": "x6_yr_minority_transfer_rate__c",
}


def simple_college_types(accounts: DataFrame) -> DataFrame:
    return accounts.select("id", "college_type__c",
                           simple_college_type("college_type__c").alias("simple_type"))


def account_rates(accounts: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Percentage rates as fractions; NULL stays NULL and 0 stays 0."""
    return accounts.select("id", *keep,
                           *[(F.col(src) / 100.0).alias(dst) for dst, src in RATE_COLUMNS.items()])


def subgroup_codes(contacts: DataFrame, history: DataFrame) -> DataFrame:
    """Subgroup test for contacts and two-letter race codes for student records."""
    c = contacts.select(F.lit("contact").alias("source"), F.col("id").alias("key"),
                        is_aah("ethnicity__c").alias("is_aah"),
                        F.lit(None).cast("string").alias("race_code"))
    s = (history.select("student_id", "school_date", "federal_race")
         .dropDuplicates(["student_id", "school_date"])
         .select(F.lit("student").alias("source"),
                 F.concat_ws("|", F.col("student_id").cast("string"),
                             F.date_format("school_date", "yyyy-MM-dd")).alias("key"),
                 F.lit(None).cast("boolean").alias("is_aah"),
                 race_code("federal_race").alias("race_code")))
    return c.unionByName(s)


def class_years(contacts: DataFrame) -> DataFrame:
    """Class years present per high school, with the earliest and latest."""
    return (contacts.where(F.col("hs_class__c").isNotNull())
            .groupBy("high_school__c")
            .agg(F.array_sort(F.collect_set("hs_class__c")).alias("classes"),
                 F.min("hs_class__c").alias("min_class"), F.max("hs_class__c").alias("max_class"),
                 F.count(F.lit(1)).alias("contacts")))


def attending_by_college(enrollments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attending CRM enrollments per college with its simple sector type."""
    per = (enrollments.where(F.col("status__c") == "Attending")
           .groupBy(F.col("college__c").alias("account_id"))
           .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("student__c").alias("students")))
    acc = accounts.select(F.col("id").alias("account_id"), "name",
                          simple_college_type("college_type__c").alias("simple_type"))
    return per.join(acc, "account_id").select("account_id", "name", "simple_type", "records", "students")


def with_college_type(enrollments: DataFrame, accounts: DataFrame) -> DataFrame:
    acc = accounts.select(F.col("id").alias("college__c"), "college_type__c")
    return enrollments.join(acc, "college__c", "left")


def degree_check(enrollments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sector-based correction of CRM degree types, as applied to CRM-only enrollments."""
    e = with_college_type(enrollments, accounts)
    checked = check_degree_crm_only("degree_type__c", "college_type__c")
    return e.select("id", "degree_type__c", "college_type__c", checked.alias("checked"),
                    (~checked.eqNullSafe(F.col("degree_type__c"))).alias("changed"))


def warning_parts(degree: str, checked, as_of: str) -> list:
    """Warning texts for a badly formed CRM enrollment, in report order."""
    status = F.col("status__c")
    blank = lambda c: F.col(c).isNull() | (F.col(c) == "")
    return [
        F.when(~checked.eqNullSafe(F.col(degree)),
               F.concat(F.lit("Changed Degree Type from "),
                        F.when(blank(degree), F.lit("<blank>")).otherwise(F.col(degree)),
                        F.lit(" to "), F.coalesce(checked, F.lit("")))),
        F.when(F.col("date_last_verified__c").isNull(), F.lit("Missing Date Last Verified")),
        F.when(blank("status__c"), F.lit("Missing Status")),
        F.when((status == "Matriculating") & (F.col("start_date__c") < F.lit(as_of).cast("date")),
               F.concat(F.lit("Matriculating enrollment set to start in the past ("),
                        month_year(F.col("start_date__c")), F.lit(")"))),
        F.when((status == "Matriculating") & F.col("start_date__c").isNull(), F.lit("Missing Start Date")),
        F.when(blank("data_source__c"), F.lit("Missing Data Source")),
    ]


def warning_text(parts: list):
    joined = F.concat_ws(", ", *parts)
    return F.when(joined != "", F.concat(F.lit("<Warning>"), joined))


def quality_warnings(enrollments: DataFrame, accounts: DataFrame, as_of: str) -> DataFrame:
    """Warnings for CRM enrollments with a corrected degree type or missing fields."""
    e = with_college_type(enrollments, accounts)
    checked = check_degree_crm_only("degree_type__c", "college_type__c")
    w = warning_text(warning_parts("degree_type__c", checked, as_of))
    return e.select("id", w.alias("warning")).where(F.col("warning").isNotNull())


def fix_currently_enrolled_at(contacts: DataFrame, enrollments: DataFrame,
                              accounts: DataFrame) -> DataFrame:
    """Each contact's Attending colleges, joined by '; ', against the stored value."""
    attending = (enrollments.where(F.col("status__c") == "Attending")
                 .join(accounts.select(F.col("id").alias("college__c"), F.col("name").alias("_name")),
                       "college__c", "left")
                 .groupBy(F.col("student__c").alias("id"))
                 .agg(F.count(F.lit(1)).alias("enrollment_count"),
                      F.array_sort(F.collect_list("_name")).alias("_names")))
    new_value = F.when(F.size("_names") > 0, F.array_join("_names", "; "))
    out = (contacts.select("id", "currently_enrolled_at__c").join(attending, "id", "left")
           .select("id", "currently_enrolled_at__c",
                   F.coalesce("enrollment_count", F.lit(0)).cast("bigint").alias("enrollment_count"),
                   new_value.alias("new_enrolled_at")))
    return out.withColumn(
        "change_status",
        F.when(F.col("new_enrolled_at").eqNullSafe(F.col("currently_enrolled_at__c")), "NO CHANGE")
        .otherwise("CHANGE"))


def apply_currently_enrolled_at(contacts: DataFrame, fixes: DataFrame) -> DataFrame:
    """Contacts with ``currently_enrolled_at__c`` replaced on CHANGE rows (NULL included)."""
    changes = (fixes.where(F.col("change_status") == "CHANGE")
               .select("id", F.col("new_enrolled_at").alias("currently_enrolled_at__c")))
    return upsert(contacts, changes, "id")


def restrict_cohort(contacts: DataFrame, enrollments: DataFrame, accounts: DataFrame,
                    first_class: int, last_class: int, schools: list[str] | None = None
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Contacts of the chosen classes (and schools), their enrollments, and the colleges those use."""
    cond = F.col("hs_class__c").between(first_class, last_class)
    if schools:
        cond = cond & F.col("high_school__c").isin(schools)
    c = contacts.where(cond)
    e = enrollments.join(c.select(F.col("id").alias("student__c")), "student__c", "left_semi")
    a = accounts.join(e.select(F.col("college__c").alias("id")), "id", "left_semi")
    return c, e, a


def cohort_members(contacts: DataFrame, enrollments: DataFrame, accounts: DataFrame,
                   first_class: int, last_class: int, schools: list[str] | None = None) -> DataFrame:
    c, e, a = restrict_cohort(contacts, enrollments, accounts, first_class, last_class, schools)
    tag = lambda df, name: df.select(F.lit(name).alias("source_table"), "id")
    return tag(c, "crm_contacts").unionByName(tag(e, "crm_enrollments")).unionByName(tag(a, "crm_accounts"))


def export_by_school(contacts: DataFrame) -> DataFrame:
    return contacts.select("id", "high_school__c", "lastname", "firstname",
                           safe_name("high_school__c").alias("part_name"))


def write_by_school(contacts: DataFrame, path: str) -> None:
    """One CSV folder per school, rows sorted by (lastname, firstname, id) inside it."""
    write_split(contacts.withColumn("part_name", safe_name("high_school__c")), path,
                "part_name", ["lastname", "firstname", "id"])


#: Options under which a CSV file brings back every value: text is quoted, NULL is a mark that text doesn't have.
BACKUP = {**CSV, "quoteAll": True, "nullValue": "\x01NULL"}


def backup_tables(tables: dict[str, DataFrame], path: str, run_date: str) -> DataFrame:
    """Write each table as gzip CSV under ``<path>/<table>/run_date=<date>``; report row counts.

    Only that run date's folder is replaced, so a rerun for the same date
    leaves other dates alone. The counts are read back from the copies.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        target = os.path.join(path, name)
        (df.withColumn("run_date", F.lit(run_date).cast("date"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .options(**BACKUP).option("compression", "gzip")
         .partitionBy("run_date").csv(target))
        copied = (spark.read.options(**BACKUP).option("multiLine", True)
                  .csv(os.path.join(target, f"run_date={run_date}")))
        rows.append((name, copied.count()))
    return (spark.createDataFrame(rows, "table_name string, rows bigint")
            .select("table_name", F.lit(run_date).cast("date").alias("run_date"), "rows"))


def read_backup(spark: SparkSession, path: str, name: str, run_date: str, schema: StructType) -> DataFrame:
    """Table ``name`` as ``backup_tables`` copied it on ``run_date``, with the columns and types of ``schema``."""
    return (spark.read.schema(schema).options(**BACKUP).option("multiLine", True).option("mode", "FAILFAST")
            .csv(os.path.join(path, name, f"run_date={run_date}")))


def restore_tables(spark: SparkSession, path: str, run_date: str, schemas: dict[str, StructType], target: str) -> None:
    """Replace the tables under ``target`` by their copies of ``run_date``: changed, deleted and added rows are undone."""
    for name, schema in schemas.items():
        replace_table(read_backup(spark, path, name, run_date, schema), os.path.join(target, f"{name}.parquet"))
