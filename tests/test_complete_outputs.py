"""Every CRM row has an outcome, and written files hold every value as it was."""

import datetime as dt
import glob
import os
import tempfile

from enrollkit import jobs
from enrollkit.plans import cohorts, crm, graduates, reconcile
from enrollkit.sources.sinks import CSV, replace_partitions, write_single_csv
from enrollkit.sources.tables import Tables


def test_every_crm_enrollment_is_matched_or_classified(spark, small_dir):
    rows = jobs.reconcile_enrollments(spark, small_dir).cache()
    crm_ids = sorted(r["id"] for r in Tables(spark, small_dir).crm_enrollments.select("id").collect())
    assert sorted(r["id"] for r in rows.where("kind IN ('match', 'crm_only')").select("id").collect()) == crm_ids
    counted = {r["rule"]: r["n"] for r in rows.where("kind = 'rule_count'").collect()}
    seen = rows.where("kind IN ('match', 'insert', 'unmatched_incoming', 'crm_only')").groupBy("rule").count()
    assert counted == {r["rule"]: r["count"] for r in seen.collect()}
    assert rows.where("kind = 'insert' AND (student__c = 'N/A' OR college__c = 'N/A')").count() == 0


def test_flags_follow_the_matching_order(spark):
    flags = spark.createDataFrame(
        [("s", "c", "a", 1, "s|x|2"), ("s", "c", "b", 1, "s|x|10"), ("s", "c", "z", 25, "id9")],
        "student_id string, student__c string, flag string, rule int, in_row string")
    assert reconcile.rollup_flags(flags).first()["flags"] == "b; a; z"


def test_csv_keeps_white_space(spark):
    rows = [(" Ann ", 'say "x"'), ("Bo\t", "a,b"), ("C", " ")]
    df = spark.createDataFrame(rows, "name string, note string")
    folder = tempfile.mkdtemp(prefix="csv-")
    path = write_single_csv(df, folder, "names.csv", ["name"])
    assert sorted(map(tuple, spark.read.options(**CSV).csv(path).collect())) == sorted(rows)
    assert os.listdir(folder).count("names.csv") == 1
    contacts = df.selectExpr("name AS lastname", "note AS firstname", "'1' AS id", "'High  One' AS high_school__c")
    crm.write_by_school(contacts, os.path.join(folder, "schools"))
    back = spark.read.options(**CSV).csv(os.path.join(folder, "schools"))
    assert sorted((r["lastname"], r["firstname"]) for r in back.collect()) == sorted(rows)
    crm.backup_tables({"people": df}, os.path.join(folder, "backup"), "2024-01-02")
    back = spark.read.options(**CSV).csv(os.path.join(folder, "backup", "people", "run_date=2024-01-02"))
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_large_partition_is_written_by_several_tasks(spark):
    df = spark.range(200_000).selectExpr("id", "sha2(string(id), 256) AS t", "date'2024-01-01' AS as_of")
    path = os.path.join(tempfile.mkdtemp(prefix="parts-"), "t")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        replace_partitions(df, path, "as_of")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(glob.glob(f"{path}/as_of=2024-01-01/part-*")) > 1
    assert spark.read.parquet(path).count() == 200_000


def test_one_degree_row_for_a_student_listed_twice(spark):
    day = dt.date(2015, 6, 1)
    detail = spark.createDataFrame(
        [("7_", "000001-00", "BA", "X", "4-year", None, "20190601", "Y")],
        "your_unique_identifier string, college_code_branch string, degree_title string, college_name string, "
        "_2_year_4_year string, major string, graduation_date string, graduated string")
    grads = spark.createDataFrame([(7, day, 2015, 1, "A"), (7, day, 2015, 2, "B")],
                                  "student_id long, graduation_date date, graduation_year int, site_id long, site_short_name string")
    history = spark.createDataFrame([(7, day)], "student_id long, school_date date")
    for name, kind in [(n, "string") for n in ("first_name", "middle_name", "last_name", "legal_first_name", "legal_middle_name",
                                               "legal_last_name", "gender", "federal_race")] + [
            ("birth_date", "date"), ("is_sed", "boolean"), ("is_ell", "boolean"), ("has_iep", "boolean")]:
        history = history.selectExpr("*", f"CAST(NULL AS {kind}) AS {name}")
    assert graduates.degree_table(detail, grads, history).count() == 1


def test_current_status_is_that_of_the_last_check_even_in_august(spark):
    checks = [(0, dt.date(2019, 10, 15), "Attending 4yr"), (1, dt.date(2020, 8, 31), "Not enrolled")]
    panel = spark.createDataFrame([("c", 2019, "H", i, d, "F19", s, None) for i, d, s in checks],
                                  "contact_id string, hs_class__c int, high_school__c string, check_idx int, check_date date, "
                                  "semester string, status string, degree_status string")
    rates = spark.createDataFrame([(0, "X", "12", "4 yr", 0.5, 0.6), (1, None, None, None, None, None)],
                                  "check_idx int, college_name string, college_nces string, college_type string, pgr double, irr double")
    streaks = spark.createDataFrame([("c", 1, 0)], "contact_id string, persist_semesters int, ba_semester int")
    row = cohorts.cohort_detail(panel.join(rates, "check_idx"), streaks).first()
    assert (row["persist_semesters"], row["ba_semester"]) == (1, 0)
    assert row["first_college_type"] == row["terms"][0]["college_type"] == "4 yr"
    assert row["current_status"] == "Not enrolled" and len(row["terms"]) == 1 and row["first_college"] == "X"
