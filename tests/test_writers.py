"""Writing steps: partition replacement, validated import, single CSV files."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from enrollkit import jobs
from enrollkit.plans import crm, graduates, importer, raw, spells
from enrollkit.sources.tables import Tables


def test_raw_and_spell_partitions_are_replaced_not_appended(spark, small_dir):
    t = Tables(spark, small_dir)
    base = tempfile.mkdtemp(prefix="tables-")
    raw_path, spell_path = os.path.join(base, "raw"), os.path.join(base, "spells")
    raw.load_snapshots(t.enrollment_detail, raw_path)
    spells.write_clean_spells(t.enrollment_detail, spell_path)
    before_raw = spark.read.parquet(raw_path).groupBy("as_of").count().collect()
    before_spells = spark.read.parquet(spell_path).groupBy("as_of").count().collect()
    newest = raw.newest_as_of(t.enrollment_detail)
    # reload only the newest extract: its partition is replaced, the others stay
    only_newest = t.enrollment_detail.where(F.col("as_of") == newest)
    raw.load_snapshots(only_newest, raw_path)
    spells.write_clean_spells(only_newest, spell_path)
    assert sorted(spark.read.parquet(raw_path).groupBy("as_of").count().collect()) == sorted(before_raw)
    assert sorted(spark.read.parquet(spell_path).groupBy("as_of").count().collect()) == sorted(before_spells)


def test_import_stops_on_lookup_gaps_then_writes(spark, small_dir):
    t = Tables(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="import-")
    n_titles, n_codes = importer.write_lookup_gaps(t.enrollment_detail, t.college_list, t.degree_list, folder)
    assert os.path.exists(os.path.join(folder, "missing_degree_titles.csv"))
    if n_titles or n_codes:
        with pytest.raises(importer.IncompleteLookup):
            importer.write_import(t.enrollment_detail, t.college_list, t.degree_list, t.crm_contacts,
                                  t.crm_accounts, folder, "2024-08-21")
        assert not glob.glob(os.path.join(folder, "import_*.csv"))
    # complete the lookups with the guesses and the codes themselves, then the import writes
    titles = importer.missing_degree_titles(t.enrollment_detail, t.degree_list)
    degrees = t.degree_list.unionByName(titles.select(
        F.col("degree_title").alias("update_degree"), F.col("guess").alias("degree_type"),
        F.lit(10 ** 6).alias("line_no")))
    codes = importer.missing_colleges(t.enrollment_detail, t.college_list)
    colleges = t.college_list.unionByName(codes.select(
        "opeid", "ncesid", F.col("college_name").alias("name"), F.lit(10 ** 6).alias("line_no")))
    path = importer.write_import(t.enrollment_detail, colleges, degrees, t.crm_contacts, t.crm_accounts,
                                 folder, "2024-08-21")
    assert os.path.basename(path) == "import_2024-08-21.csv"
    written = spark.read.option("header", True).csv(path)
    assert written.count() == importer.import_extract(
        t.enrollment_detail, colleges, degrees, t.crm_contacts, t.crm_accounts).count()


def test_submission_file_and_contact_fix(spark, small_dir):
    t = Tables(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="submission-")
    path = graduates.write_submission_file(t.hs_graduates, t.student_history, t.site_history, 2022,
                                           folder, "graduates.csv")
    assert spark.read.option("header", True).csv(path).count() == \
        graduates.submission_file(t.hs_graduates, t.student_history, t.site_history, 2022).count()
    fixes = crm.fix_currently_enrolled_at(t.crm_contacts, t.crm_enrollments, t.crm_accounts)
    fixed = crm.apply_currently_enrolled_at(t.crm_contacts, fixes)
    assert fixed.count() == t.crm_contacts.count()
    again = crm.fix_currently_enrolled_at(fixed, t.crm_enrollments, t.crm_accounts)
    assert again.where(F.col("change_status") == "CHANGE").count() == 0


def test_jobs_write_where_they_are_told(spark, small_dir):
    base = tempfile.mkdtemp(prefix="jobs-")
    for job in (jobs.ingest_extract_snapshots, jobs.degree_table):
        assert job(spark, small_dir, os.path.join(base, job.__name__)).count() == job(spark, small_dir).count()
    for job, name in ((jobs.missing_colleges, "missing_colleges.csv"), (jobs.missing_degree_titles, "missing_degree_titles.csv"),
                      (jobs.graduate_submission_file, "graduates_2024-08-21.csv"), (jobs.export_by_school, "")):
        rows = job(spark, small_dir, os.path.join(base, job.__name__)).count()
        assert spark.read.option("header", True).csv(os.path.join(base, job.__name__, name)).count() == rows
    jobs.fix_currently_enrolled_at(spark, small_dir, os.path.join(base, "contacts"))
    assert spark.read.parquet(os.path.join(base, "contacts")).count() == Tables(spark, small_dir).crm_contacts.count()


def test_terms_carry_extract_date_and_student_record(spark, small_dir):
    terms = jobs.term_enrollments(spark, small_dir).cache()
    assert terms.where("as_of IS NULL").count() == 0 and terms.groupBy("student_id", "label").count().where("count > 1").count() == 0
    known = terms.where("graduation_year IS NOT NULL")
    assert known.where("last_name IS NOT NULL AND was_sed IS NOT NULL AND site_id IS NOT NULL").count() > 0.9 * known.count() > 0
