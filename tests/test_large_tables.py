"""Plans stay within the memory of one task and of the driver as the tables grow."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from enrollkit.operators import rowid
from enrollkit.plans import cohorts, graduates, lines, outcomes, persistence, spells
from enrollkit.sources import sinks
from enrollkit.sources.tables import EXTRACT_FIELDS

AS_OF = "2018-09-01"


@pytest.fixture
def crm(spark):
    """Ten made-up contacts of one class, two schools; c0 to c3 enter a four-year college in the first fall."""
    contacts = [(f"c{i}", 2017, "North" if i % 2 else "South", "White") for i in range(10)]
    enrolled = [(f"e{i}", f"c{i}", "col", dt.date(2017, 9, 1), None, "Attending", "Bachelor's") for i in range(4)]
    return (spark.createDataFrame(contacts, "id string, hs_class__c int, high_school__c string, ethnicity__c string"),
            spark.createDataFrame(enrolled, "id string, student__c string, college__c string, start_date__c date, "
                                            "end_date__c date, status__c string, degree_type__c string"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_status_sends_no_table_to_every_executor(crm):
    panel = persistence.attainment_panel(*crm, AS_OF)
    assert "Broadcast" not in _plan(panel)
    rows = {(r.high_school__c, r.check_idx): (r.students, r.enrolled_4yr) for r in cohorts.cohort_status(panel).collect()}
    assert rows == {(s, i): (n, 0.4) for i in range(3) for s, n in (("North", 5), ("South", 5), ("All", 10))}


def test_persistence_overview_merges_the_contacts(crm):
    panel = persistence.attainment_panel(*crm, AS_OF)
    assert "Broadcast" not in _plan(panel.select("contact_id", "high_school__c", "in_college"))
    rows = {(r.high_school__c, r.check_idx): (r.students, r.in_college_or_graduated) for r in cohorts.persistence_overview(panel).collect()}
    assert rows == {(s, i): (n, 0.4) for i in range(2) for s, n in (("North", 5), ("South", 5), ("All", 10))}


def test_streaks_use_more_tasks_for_more_contacts(crm, monkeypatch):
    monkeypatch.setattr(persistence, "TASK_CONTACTS", 1)
    streaks = persistence.persistence_streak(persistence.attainment_panel(*crm, AS_OF))
    assert re.search(r"hashpartitioning\(id#\d+, 10\), REPARTITION_BY_NUM", _plan(streaks))
    assert {r.contact_id: r.persist_semesters for r in streaks.collect()} == {f"c{i}": 2 if i < 4 else 0 for i in range(10)}


def test_college_choice_merges_the_contacts(spark, crm):
    people = spark.range(10).select(F.concat(F.lit("c"), "id").alias("id"), F.lit(2017).alias("hs_class__c"),
                                    F.col("id").cast("string").alias("network_student_id__c"))
    accounts = spark.createDataFrame([("col", "College", 40.0), ("top", "Top", 90.0)], "id string, name string, x6_yr_completion_rate__c double")
    results = spark.createDataFrame([(i, "Top", 1.0) for i in range(6)], "student_id long, college string, y double")
    choice = outcomes.college_choice(results, accounts, people, crm[1], AS_OF)
    assert len(re.findall(r"SortMergeJoin \[contact_id#\d+\], \[contact_id#\d+\], Inner", _plan(choice))) == 2
    assert {(r.student_id, r.best_college, r.attended_college) for r in choice.collect()} == {(i, "top", "col" if i < 4 else None) for i in range(6)}


@pytest.fixture
def detail(spark):
    """Twenty made-up extract lines: a fall term of each of twenty students."""
    dates = {"enrollment_begin": "20170901", "enrollment_end": "20171215", "record_found_y_n": "Y", "graduated": "N", "college_code_branch": "001234-00"}
    return spark.range(20).select(
        F.lit("a.csv").alias("extract_file"), F.col("id").cast("int").alias("line_no"), F.date_add(F.lit(dt.date(2018, 1, 1)), F.col("id").cast("int") % 2).alias("as_of"),
        F.concat(F.col("id").cast("string"), F.lit("_")).alias("your_unique_identifier"),
        *[F.lit(dates.get(c)).cast("string").alias(c) for c in EXTRACT_FIELDS if c != "your_unique_identifier"])


def test_islands_use_more_tasks_for_more_lines(detail, monkeypatch):
    monkeypatch.setattr(lines, "TASK_LINES", 1)
    islands = spells.gap_islands(detail)
    assert re.search(r"hashpartitioning\(as_of#\d+, student_id#\d+, 20\), REPARTITION_BY_NUM", _plan(islands))
    assert sorted((int(r.student_id), r.island_no) for r in islands.collect()) == [(i, 0) for i in range(20)]


def test_row_numbers_use_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(rowid, "TASK_ROWS", 1)
    numbered = rowid.dense_row_index(spark.range(40).select("id", (F.col("id") % 2).alias("g")), ["id"], ["g"])
    rows = numbered.withColumn("task", F.spark_partition_id()).collect()
    assert {(r.id, r.row_id) for r in rows} == {(i, i // 2 + 1) for i in range(40)} and len(rows) == 40
    assert len({r.task for r in rows}) > 8


def test_degrees_use_more_tasks_for_more_students(spark, detail, monkeypatch):
    """Twenty made-up graduates, each with two student records and one award."""
    monkeypatch.setattr(graduates, "TASK_LINES", 1)
    day = F.lit(dt.date(2017, 6, 1))
    pupils = spark.range(20).select(F.col("id").alias("student_id"), day.alias("graduation_date"), F.lit(2017).alias("graduation_year"),
                                    F.lit(1).alias("site_id"), F.lit("North").alias("site_short_name"))
    history = spark.range(40).select((F.col("id") % 20).alias("student_id"), F.date_sub(day, (F.col("id") / 20).cast("int")).alias("school_date"),
                                     *[F.lit("x").alias(c) for c in ("first_name", "last_name", "gender", "federal_race")], day.alias("birth_date"),
                                     *[F.lit(True).alias(c) for c in ("is_sed", "is_ell", "has_iep")])
    awards = detail.withColumns({"graduated": F.lit("Y"), "graduation_date": F.lit("20210601"), "college_code_branch": F.col("your_unique_identifier")})
    degrees = graduates.degree_table(awards, pupils, history)
    for keys in (r"student_id#\d+L, 20", r"student_id#\d+L, graduation_date#\d+, 60", r"student_id#\d+L, college_code_branch#\d+, 20"):
        assert re.search(rf"hashpartitioning\({keys}\), REPARTITION_BY_NUM", _plan(degrees))
    assert sorted((r.student_id, r.site_short_name, r.graduation_date) for r in degrees.collect()) == [(i, "North", dt.date(2021, 6, 1)) for i in range(20)]


def test_request_file_gathers_only_fields_that_vary(spark, monkeypatch):
    written = []
    monkeypatch.setattr(sinks, "write_single_csv", lambda df, folder, name, shape=lambda rows: rows: written.append((df, shape(df))))
    pupils = spark.createDataFrame([], "student_id long, graduation_date date, graduation_year int, site_id int")
    history = spark.createDataFrame([], "student_id long, school_date date, first_name string, middle_name string, last_name string, "
                                        "legal_first_name string, legal_middle_name string, legal_last_name string, birth_date date, "
                                        "gender string, federal_race string, is_sed boolean, is_ell boolean, has_iep boolean")
    sites = spark.createDataFrame([], "site_id int, academic_year int, site_name string, ceeb_code string")
    graduates.write_submission_file(pupils, history, sites, 2022, "folder", "file.csv")
    [(gathered, rows)] = written
    assert rows.columns == graduates.SUBMISSION_COLUMNS
    assert not {"record_type", "ssn", "diploma_type", "program_code", "col13", "col19"} & set(gathered.columns)
