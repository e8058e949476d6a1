"""Merging duplicate contacts, linking students to contacts, and restoring the CRM from a backup."""

import itertools
import os
import unicodedata

import pytest

from enrollkit import jobs
from enrollkit.plans import contacts, crm
from enrollkit.sources.sinks import replace_table

# Names and ids below are made up for the tests.
CONTACT = "id string, lastname string, firstname string, network_student_id__c string, hs_class__c int, gpa double"


def test_blanks_are_filled_from_the_contact_with_the_greatest_id(spark):
    rows = [("1", "Old", "Ann", "7", 2015, 3.0), ("2", "", "Bea", "7", None, None), ("3", None, "", "7", None, None),
            ("4", "Solo", None, " ", 2016, None), ("5", "Sole", None, " ", None, 1.0), ("6", None, None, None, None, None)]
    df = spark.createDataFrame(rows, CONTACT)
    merged, merges = contacts.merge_duplicates(df)
    found = {r.id: tuple(r)[1:] for r in merged.collect()}
    assert found == {"3": ("Old", "Bea", "7", 2015, 3.0, 3), "4": ("Solo", None, " ", 2016, None, 1),
                     "5": ("Sole", None, " ", None, 1.0, 1), "6": (None, None, None, None, None, 1)}
    assert sorted(map(tuple, merges.collect())) == [("1", "3"), ("2", "3")]
    again, none = contacts.merge_duplicates(merged.drop("merged_contacts"))
    assert none.count() == 0 and sorted(map(tuple, again.drop("merged_contacts").collect())) == sorted(
        map(tuple, merged.drop("merged_contacts").collect()))
    enrollments = spark.createDataFrame([("a", "1"), ("b", "3"), ("c", "4"), ("d", "gone"), ("e", None)], "id string, student__c string")
    moved = contacts.move_enrollments(enrollments, merges)
    assert {r.id: r.student__c for r in moved.collect()} == {"a": "3", "b": "3", "c": "4", "d": "gone", "e": None}


def test_merging_writes_all_three_outputs(spark, odd_dir, tmp_path):
    result = jobs.merge_duplicate_contacts(spark, odd_dir, str(tmp_path / "out")).collect()
    read = lambda name: spark.read.parquet(str(tmp_path / "out" / name))
    source = spark.read.parquet(os.path.join(odd_dir, "crm_contacts.parquet"))
    assert sum(r.merged_contacts for r in result) == source.count() == read("contacts").count() + read("merges").count()
    assert read("contacts").columns == source.columns
    assert sum(r.enrollments for r in result) <= read("enrollments").count() == spark.read.parquet(os.path.join(odd_dir, "crm_enrollments.parquet")).count()


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    return a == b or any(a == b[:i] + b[i + 1:] for i in range(len(b))) or (
        len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def test_links_need_one_candidate_on_both_sides(spark):
    students = [("s1", "ANN", "O'NEIL", 2015), ("s2", "JOSÉ", "DE LA CRUZ", 2015), ("s3", "LI", "WU", 2016), ("s4", "LI", "WUU", 2016),
                ("s5", None, None, 2015), ("s6", "ANN", "ONEIL", None), ("s7", "KIM", "PARKS", 2017), ("s8", "ÅSA", "ØST", 2017)]
    people = [("c1", "Oneill", "Ann", None, 2015, 0.0), ("c2", "dela-Cruz", "Jose", "", 2015, 0.0), ("c3", "Wu", "Li", None, 2016, 0.0),
              ("c4", "Park", "Kim", None, 2017, 0.0), ("c5", "Parkes", "Kim", None, 2017, 0.0), ("c6", "Oneil", "Ann", "9", 2015, 0.0),
              ("c7", None, "x", None, 2015, 0.0), ("c8", "Øst", "Asa", None, 2017, 0.0)]
    found = contacts.link_students(spark.createDataFrame(students, "student_id string, first_name string, last_name string, hs_class int"),
                                   spark.createDataFrame(people, CONTACT)).collect()
    key = lambda *p: "".join(c for c in unicodedata.normalize("NFD", "".join(x or "" for x in p)) if c.isalpha()).upper()
    pairs = {(s[0], c[0]) for s, c in itertools.product(students, people)
             if not (c[3] or "").strip() and s[3] == c[4] and _near(key(*s[1:3]), key(c[2], c[1]))}
    for r in found:
        own = [c for s, c in pairs if s == r.student_id]
        alone = len(own) == 1 and sum(c == own[0] for _, c in pairs) == 1
        assert (r.candidates, r.contact_id) == (len(own), own[0] if alone else None), r
    assert {r.student_id: r.contact_id for r in found}["s1"] == "c1" and len(pairs) > 6


def test_restore_brings_back_every_value(spark, tmp_path):
    values = [None, "", " ", " a ", 'say "hi"', '"', "a\\b", "\\", "x\ny", "x\r\ny", "\r", "a,b", "é漢👍", "NULL", "\\N", "#", "''"]
    rows = [(str(i), v, values[-i]) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "id string, a string, b string").selectExpr("*", "date'2020-02-29' AS d", "0.1D + id AS x")
    backup, live = str(tmp_path / "backup"), str(tmp_path / "live")
    crm.backup_tables({"people": table}, backup, "2024-08-21")
    replace_table(table.where("id > 5").withColumn("a", table.b), os.path.join(live, "people.parquet"))
    for _ in range(2):
        crm.restore_tables(spark, backup, "2024-08-21", {"people": table.schema}, live)
        back = spark.read.parquet(os.path.join(live, "people.parquet"))
        assert back.dtypes == table.dtypes and sorted(back.collect(), key=str) == sorted(table.collect(), key=str)


def test_restored_enrollments_equal_the_source(spark, odd_dir):
    source = spark.read.parquet(os.path.join(odd_dir, "crm_enrollments.parquet"))
    assert sorted(jobs.restore_crm_backup(spark, odd_dir).collect(), key=str) == sorted(source.collect(), key=str)


def test_a_failed_rebuild_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    assert replace_table(spark.range(5), path) is None
    with pytest.raises(Exception, match="no such row"):
        replace_table(spark.range(9).selectExpr("IF(id = 8, raise_error('no such row'), id) AS id"), path)
    assert spark.read.parquet(path).count() == 5
    old = replace_table(spark.range(7), path)
    assert spark.read.parquet(path).count() == 7 and spark.read.parquet(old).count() == 5
