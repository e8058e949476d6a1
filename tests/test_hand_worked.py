"""Whole tables worked out by hand for a few students (all rows made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from enrollkit.functions.labels import crm_spell_status
from enrollkit.plans import cohorts, spells, terms
from test_spell_boundaries import lines

GRADUATES = "student_id long, graduation_date date, graduation_year int, site_id long, site_short_name string"
HISTORY = ("student_id long, school_date date, first_name string, middle_name string, last_name string, legal_first_name string, "
           "legal_middle_name string, legal_last_name string, birth_date date, gender string, federal_race string, is_sed boolean, "
           "is_ell boolean, has_iep boolean")


def test_terms_of_a_student_with_two_colleges(spark):
    detail = lines(spark, [(2, "000100-00", "20190820", "20191210", "N", "F", None), (3, "000100-00", "20200110", "20200510", "N", "F", None),
                           (4, "000200-00", "20200820", "20201210", "N", "H", None)])
    day = dt.date(2019, 6, 1)
    graduates = spark.createDataFrame([(100, day, 2019, 1, "North")], GRADUATES)
    history = spark.createDataFrame([(100, day, "Ann", None, "Lee", None, None, None, None, "F", "Asian", True, False, None)], HISTORY)
    found = terms.term_enrollments(detail, graduates, history).orderBy("term_start").collect()
    assert [(r.label, r.college_code_branch, r.status, r.final_status, r.term_start, r.term_end) for r in found] == [
        ("Semester 1 2020", "000100-00", "Transferred Within 131 days", "Enrolled (No Detail)", dt.date(2019, 8, 20), dt.date(2020, 1, 20)),
        ("Semester 2 2020", "000100-00", "Transferred Within 131 days", "Transferred Within 131 days", dt.date(2020, 1, 20), dt.date(2020, 6, 20)),
        ("Semester 1 2021", "000200-00", "Enrolled Half-time", "Enrolled Half-time", dt.date(2020, 8, 20), dt.date(2020, 12, 10))]
    assert {(r.site_short_name, r.gender, r.federal_race, r.was_sed, r.first_name) for r in found} == {("North", "F", "Asian", True, "Ann")}


def test_terms_with_the_same_label_become_one(spark):
    piece = ("7", "Semester 1 2020", "Semester 1", 2020)
    rows = [(*piece, dt.date(2019, 9, 1), dt.date(2019, 12, 1), "a", "A", "2-year", "Public", "Enrolled Full-time", "Art", dt.date(2020, 1, 1)),
            (*piece, dt.date(2019, 8, 20), dt.date(2019, 11, 1), "b", "B", "4-year", "Private", "Withdrew", None, dt.date(2021, 1, 1))]
    r, = terms.term_rollup(spark.createDataFrame(
        rows, "student_id string, label string, term string, academic_year int, piece_start date, piece_end date, college_code_branch string, "
              "college_name string, _2_year_4_year string, public_private string, status string, major string, as_of date")).collect()
    assert tuple(r)[4:] == (dt.date(2019, 8, 20), dt.date(2019, 12, 1), "b", "B", "4-year", "Public", "Withdrew", "Art", dt.date(2021, 1, 1))


@pytest.mark.parametrize("graduated, code, next_college, days, status", [
    (True, "W", "b", 10, "Graduated"), (False, "W", "b", 10, "Withdrew"), (False, "F", "b", 130, "Transferred Within 131 days"),
    (False, "F", "b", 131, "Enrolled Full-time"), (False, "F", "b", 132, "Transferred After 131 days"), (False, "F", "a", 200, "Transferred After 131 days"),
    (False, "F", None, None, "Withdrew"), (False, "Q", "a", 10, "Enrolled Three Quarter-time"), (False, "A", "a", 10, "On Leave"),
    (False, None, "a", 10, "Enrolled (No Detail)")])
def test_status_of_crm_spells(spark, graduated, code, next_college, days, status):
    row = spark.createDataFrame([(graduated, code, "a", None if days is None else dt.date(2020, 1, 1), next_college, days)],
                                "graduated boolean, code string, college string, next_start date, next_college string, days int")
    assert row.select(crm_spell_status(*map(F.col, row.columns))).first()[0] == status


def test_crm_spells_of_a_student(spark):
    detail = lines(spark, [(2, "000100-00", "20190820", "20191210", "N", "F", None), (3, "000200-00", "20200820", "20201210", "N", "F", None)])
    found = spells.crm_spells(detail).orderBy("start_date__c").collect()
    assert [(r.college_code_branch, r.status__c, r.daysgap) for r in found] == [
        ("000100-00", "Transferred After 131 days", 254), ("000200-00", "Withdrew", None)]


def test_shares_of_a_cohort(spark):
    october, august = dt.date(2020, 10, 15), dt.date(2021, 8, 31)
    rows = [("1", "N", october, 0, True, True), ("2", "N", october, 0, True, False), ("3", "S", october, 0, False, False), ("4", None, october, 0, True, True),
            ("1", "N", august, 2, True, True)]
    panel = spark.createDataFrame([(2020, *r, 1) for r in rows], "hs_class__c int, contact_id string, high_school__c string, check_date date, check_idx int, "
                                                                 "in_college boolean, in_college_4yr boolean, semester int")
    found = {r.high_school__c: (r.students, r.in_college_or_graduated, r.in_4yr_or_graduated) for r in cohorts.persistence_overview(panel).collect()}
    assert found == {"N": (2, 1.0, 0.5), "S": (1, 0.0, 0.0), None: (1, 1.0, 1.0), "All": (4, 0.75, 0.5)}
    single = cohorts.persistence_overview(panel.where("high_school__c = 'N'")).collect()
    assert [r.high_school__c for r in single] == ["N"]


def test_short_statuses(spark):
    want = {("Master's", "Grad Degree"): "Has grad degree", ("Master's", "4yr Degree"): "Has 4yr, persuing grad", ("4yr Degree", "4yr Degree"): "Has 4yr",
            ("Bachelor's", "2yr Degree"): "Has 2yr, pursuing 4yr", ("2yr Degree", "2yr Degree"): "Has 2yr", ("Bachelor's", "Trade Degree"): "Has trade, pursuing 4yr",
            ("Associate's", "Trade Degree"): "Has trade, pursuing 2yr", ("Trade Degree", "Trade Degree"): "Has trade", ("Bachelor's", None): "Pursuing 4yr",
            ("Associate's", None): "Pursuing 2yr", ("Trade/Vocational", None): "Pursuing trade", (None, None): "No college"}
    df = spark.createDataFrame([(*k, v) for k, v in want.items()], "s string, d string, want string")
    assert df.where(~cohorts.short_status(F.col("s"), F.col("d")).eqNullSafe(F.col("want"))).count() == 0
