"""One function per job, each taking (spark, data_dir) and returning a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. The functions only
bind tables to the plans; the plans do the work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .plans import (audits, cohorts, contacts, crm, graduates, importer, odds, outcomes, persistence, raw,
                    reconcile, spells, terms)
from .session import scratch_path
from .sources.sinks import PART, replace_table, start_parts, write_single_csv
from .sources.tables import Tables


def clean_spells(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Continuous enrollment spells per extract with the ten-way status; ``out_path`` gets them by extract date."""
    detail = Tables(spark, data_dir).enrollment_detail
    if out_path is None:
        return spells.clean_spells(detail)
    spells.write_clean_spells(detail, out_path)
    return spark.read.parquet(out_path)


def crm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM-shaped spells with the CRM degree type and departure statuses."""
    t = Tables(spark, data_dir)
    return spells.crm_spells(t.enrollment_detail, t.degree_overrides)


def gap_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Island number of every dated extract line."""
    return spells.gap_islands(Tables(spark, data_dir).enrollment_detail).select(
        "extract_file", "line_no", "as_of", "student_id", "college_name", "begin", "end",
        "previous_end", "island_no")


def merge_overlapping_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Islands folded into spells per student and college code."""
    return spells.merge_overlapping_islands(Tables(spark, data_dir).enrollment_detail)


def latest_row_per_island(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status code and major from the latest line of each island."""
    return spells.latest_row_per_island(Tables(spark, data_dir).enrollment_detail)


def spell_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next start, next and previous college and days to the next spell."""
    return spells.spell_neighbors(Tables(spark, data_dir).enrollment_detail)


def warehouse_spell_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-way warehouse status of each spell."""
    return spells.warehouse_spell_status_table(Tables(spark, data_dir).enrollment_detail)


# ---------------------------------------------------------------- raw table and audits

def ingest_extract_snapshots(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed raw lines of every extract, one row per line; ``out_path`` gets them by extract date."""
    detail = Tables(spark, data_dir).enrollment_detail
    if out_path is None:
        return raw.typed_lines(detail)
    raw.load_snapshots(detail, out_path)
    return spark.read.parquet(out_path)


def latest_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.latest_extract_lines(Tables(spark, data_dir).enrollment_detail)


def row_trace_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.row_trace_ids(Tables(spark, data_dir).enrollment_detail)


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.distinct_records(Tables(spark, data_dir).enrollment_detail)


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_line_audit(Tables(spark, data_dir).enrollment_detail)


def extract_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return audits.extract_quality_summary(t.enrollment_detail, t.college_list)


def term_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.term_labels(Tables(spark, data_dir).enrollment_detail)


def college_term_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.college_term_headcount(Tables(spark, data_dir).enrollment_detail)


def title_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.title_case_names(Tables(spark, data_dir).enrollment_detail)


def degree_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.degree_types(Tables(spark, data_dir).enrollment_detail)


def crm_degree_type(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F
    from .functions.labels import crm_degree_type as crm_type
    d = Tables(spark, data_dir).enrollment_detail
    return (d.where(F.col("record_found_y_n") == "Y")
            .select("degree_title", "_2_year_4_year", "graduated").distinct()
            .withColumn("degree_type", crm_type("degree_title", "_2_year_4_year", "graduated")))


def split_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.split_terms(Tables(spark, data_dir).enrollment_detail)


def time_to_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.time_to_degree(Tables(spark, data_dir).enrollment_detail)


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.transfer_flows(Tables(spark, data_dir).enrollment_detail)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.snapshot_changes(Tables(spark, data_dir).enrollment_detail)


def late_reported_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_reported_records(Tables(spark, data_dir).enrollment_detail)


def crm_extract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return audits.crm_extract_coverage(t.enrollment_detail, t.crm_contacts, t.hs_graduates)


def approx_students_per_college(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.approx_students_per_college(Tables(spark, data_dir).enrollment_detail)


# ---------------------------------------------------------------- import

def resolve_college(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return importer.resolve_college(t.enrollment_detail, t.college_list)


def missing_colleges(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """College codes of the newest extract that the lookup lacks; ``out_path`` gets the list as a CSV file."""
    t = Tables(spark, data_dir)
    missing = importer.missing_colleges(t.enrollment_detail, t.college_list)
    if out_path is not None:
        write_single_csv(missing, out_path, "missing_colleges.csv", ["college_code_branch"])
    return missing


def missing_degree_titles(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Degree titles of the newest extract that the lookup lacks; ``out_path`` gets the list as a CSV file."""
    t = Tables(spark, data_dir)
    missing = importer.missing_degree_titles(t.enrollment_detail, t.degree_list)
    if out_path is not None:
        write_single_csv(missing, out_path, "missing_degree_titles.csv", ["degree_title"])
    return missing


def found_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return importer.found_records(Tables(spark, data_dir).enrollment_detail).select(
        "extract_file", "line_no", "as_of", "your_unique_identifier", "record_found_y_n")


def normalize_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return importer.normalize_detail(Tables(spark, data_dir).enrollment_detail)


def contiguous_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return importer.contiguous_spells(t.enrollment_detail, t.college_list)


def import_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return importer.import_status(t.enrollment_detail, t.college_list, t.degree_list)


def resolve_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return importer.resolve_departures(t.enrollment_detail, t.college_list, t.degree_list)


def crm_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return importer.crm_id_lookup(t.enrollment_detail, t.crm_contacts, t.crm_accounts, t.college_list)


def import_extract(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """CRM-shaped spells of the newest extract; ``out_path`` gets the import file, once the lookups are complete."""
    t = Tables(spark, data_dir)
    tables = t.enrollment_detail, t.college_list, t.degree_list, t.crm_contacts, t.crm_accounts
    if out_path is not None:
        importer.write_import(*tables, out_path, RUN_DATE)
    return importer.import_extract(*tables)


# ---------------------------------------------------------------- CRM

QUALITY_AS_OF = "2024-08-20"
COHORT_CLASSES = (2016, 2019)
SUBMISSION_MAX_YEAR = 2022
RUN_DATE = "2024-08-21"


def simple_college_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return crm.simple_college_types(Tables(spark, data_dir).crm_accounts)


def account_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return crm.account_rates(Tables(spark, data_dir).crm_accounts)


def subgroup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return crm.subgroup_codes(t.crm_contacts, t.student_history)


def class_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return crm.class_years(Tables(spark, data_dir).crm_contacts)


def attending_by_college(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return crm.attending_by_college(t.crm_enrollments, t.crm_accounts)


def degree_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return crm.degree_check(t.crm_enrollments, t.crm_accounts)


def quality_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return crm.quality_warnings(t.crm_enrollments, t.crm_accounts, QUALITY_AS_OF)


def fix_currently_enrolled_at(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Stored college texts that differ from the enrollments; ``out_path`` gets the corrected contacts."""
    t = Tables(spark, data_dir)
    fixes = crm.fix_currently_enrolled_at(t.crm_contacts, t.crm_enrollments, t.crm_accounts)
    if out_path is not None:
        replace_table(crm.apply_currently_enrolled_at(t.crm_contacts, fixes), out_path)
    return fixes


def restrict_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return crm.cohort_members(t.crm_contacts, t.crm_enrollments, t.crm_accounts, *COHORT_CLASSES)


def export_by_school(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every contact with the name of its school's part; ``out_path`` gets one CSV folder per school."""
    contacts = Tables(spark, data_dir).crm_contacts
    if out_path is not None:
        crm.write_by_school(contacts, out_path)
    return crm.export_by_school(contacts)


def crm_backup_snapshot(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Dated gzip CSV copy of the three CRM tables (under the shared checkpoint folder by default)."""
    t = Tables(spark, data_dir)
    path = out_path or scratch_path(spark, "crm_backup")
    return crm.backup_tables({"crm_contacts": t.crm_contacts, "crm_accounts": t.crm_accounts,
                              "crm_enrollments": t.crm_enrollments}, path, RUN_DATE)


def restore_crm_backup(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Back up the CRM tables, then bring them back from that copy under ``out_path``; returns the restored enrollments."""
    t = Tables(spark, data_dir)
    tables = {"crm_contacts": t.crm_contacts, "crm_accounts": t.crm_accounts, "crm_enrollments": t.crm_enrollments}
    backup, target = scratch_path(spark, "crm_backup"), out_path or scratch_path(spark, "crm_restored")
    crm.backup_tables(tables, backup, RUN_DATE)
    crm.restore_tables(spark, backup, RUN_DATE, {name: df.schema for name, df in tables.items()}, target)
    return Tables(spark, target).crm_enrollments


def merge_duplicate_contacts(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """CRM contacts with one row per student.

    Writes the merged ``contacts``, the ``enrollments`` with their new contact ids and the
    ``merges`` under ``out_path`` (a fresh folder under the checkpoint folder by default).
    """
    t = Tables(spark, data_dir)
    path = out_path or scratch_path(spark, "merged_contacts")
    merged, merges = contacts.merge_duplicates(t.crm_contacts)
    replace_table(merges, os.path.join(path, "merges"))
    merges = spark.read.parquet(os.path.join(path, "merges"))
    replace_table(contacts.move_enrollments(t.crm_enrollments, merges), os.path.join(path, "enrollments"))
    replace_table(merged.drop("merged_contacts"), os.path.join(path, "contacts"))
    return contacts.with_enrollment_counts(merged, spark.read.parquet(os.path.join(path, "enrollments")))


def link_unmatched_students(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """CRM contacts of students that the import can't link, found by name and class year.

    Writes the student ids to add to the linked contacts as ``student_ids`` under
    ``out_path`` (a fresh folder under the checkpoint folder by default).
    """
    t = Tables(spark, data_dir)
    path = os.path.join(out_path or scratch_path(spark, "linked_students"), "student_ids")
    linked = contacts.link_students(importer.unlinked_students(t.enrollment_detail, t.crm_contacts), t.crm_contacts).checkpoint()
    replace_table(linked.where("contact_id IS NOT NULL").selectExpr("contact_id AS id", "student_id AS network_student_id__c"), path)
    return linked


# ---------------------------------------------------------------- outcomes

def college_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return and graduation of each college's own entrants beside its published rates."""
    t = Tables(spark, data_dir)
    return outcomes.college_outcomes(t.enrollment_detail, t.college_list, t.crm_accounts)


def transfer_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many entrants of each two-year college went on to graduate from a four-year one."""
    t = Tables(spark, data_dir)
    return outcomes.transfer_success(t.enrollment_detail, t.college_list, t.crm_accounts)


def stopped_out_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students who left college without an award and have not come back."""
    t = Tables(spark, data_dir)
    return outcomes.stopped_out_students(t.enrollment_detail, t.crm_contacts)


def college_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best college that admitted each student beside the one they attended."""
    t = Tables(spark, data_dir)
    return outcomes.college_choice(t.admission_results, t.crm_accounts, t.crm_contacts, t.crm_enrollments, REPORT_AS_OF)


def second_year_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each current first-year student returns for a second year of college."""
    t = Tables(spark, data_dir)
    return outcomes.second_year_return(t.crm_contacts, t.crm_enrollments, REPORT_AS_OF)


# ---------------------------------------------------------------- graduates

def graduates_with_info(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return graduates.graduates_with_info(t.hs_graduates, t.student_history)


def degree_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One row per student, college and degree title; ``out_path`` gets the table."""
    t = Tables(spark, data_dir)
    degrees = graduates.degree_table(t.enrollment_detail, t.hs_graduates, t.student_history)
    if out_path is None:
        return degrees
    replace_table(degrees, out_path)
    return spark.read.parquet(out_path)


def graduate_submission_file(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Rows of the clearinghouse request file; ``out_path`` gets the file."""
    t = Tables(spark, data_dir)
    tables = t.hs_graduates, t.student_history, t.site_history
    if out_path is not None:
        graduates.write_submission_file(*tables, SUBMISSION_MAX_YEAR, out_path, f"graduates_{RUN_DATE}.csv")
    return graduates.submission_file(*tables, SUBMISSION_MAX_YEAR)


# ---------------------------------------------------------------- admission odds

def read_odds_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.read_cases(Tables(spark, data_dir).odds_cases)


def odds_case_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return odds.case_slices(t.admission_results, odds.read_cases(t.odds_cases))


def odds_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.odds_features(Tables(spark, data_dir).admission_results)


def admission_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of admission on GPA and ACT per named case."""
    t = Tables(spark, data_dir)
    return odds.admission_odds(t.admission_results, t.odds_cases, "none")


def admission_odds_vs_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """As admission_odds, with ACT relative to the college's median score."""
    t = Tables(spark, data_dir)
    return odds.admission_odds(t.admission_results, t.odds_cases, "act50")


def predict_admission_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return odds.predict_admission(t.admission_results, t.odds_cases)


def approx_gpa_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.approx_gpa_quantiles(Tables(spark, data_dir).admission_results)


# ---------------------------------------------------------------- persistence

REPORT_AS_OF = "2024-08-20"


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return persistence.attainment_panel(t.crm_contacts, t.crm_enrollments, REPORT_AS_OF)


def check_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return persistence.check_dates(Tables(spark, data_dir).crm_contacts, REPORT_AS_OF)


def enrolled_on(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    checks = persistence.check_dates(t.crm_contacts, REPORT_AS_OF)
    return persistence.enrolled_on(checks, t.crm_enrollments).select(
        "contact_id", "check_idx", "check_date", "enrolled_count", "trade", "two_year", "four_year",
        "masters")


def graduated_by(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    checks = persistence.check_dates(t.crm_contacts, REPORT_AS_OF)
    return persistence.graduated_by(checks, t.crm_enrollments).select(
        "contact_id", "check_idx", "check_date", "trade", "two_year", "four_year", "masters")


def attainment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel(spark, data_dir).select(*persistence.PANEL_COLUMNS)


def persistence_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    return persistence.persistence_streak(_panel(spark, data_dir))


def projected_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return persistence.projected_rates(_panel(spark, data_dir), Tables(spark, data_dir).crm_accounts)


def persistence_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.persistence_overview(_panel(spark, data_dir))


def cohort_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_status(_panel(spark, data_dir))


def graduation_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.graduation_milestones(_panel(spark, data_dir))


def cohort_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _panel(spark, data_dir).checkpoint()
    rated = persistence.projected_rates(panel, Tables(spark, data_dir).crm_accounts, cohorts.RATED_COLUMNS)
    return cohorts.cohort_detail(rated, persistence.persistence_streak(panel))


def short_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.short_statuses(_panel(spark, data_dir))


# ---------------------------------------------------------------- reconciliation

def _reconcile(spark: SparkSession, data_dir: str) -> dict:
    t = Tables(spark, data_dir)
    imported = importer.import_extract(t.enrollment_detail, t.college_list, t.degree_list,
                                       t.crm_contacts, t.crm_accounts)
    return reconcile.reconcile(imported, t.crm_enrollments, t.crm_accounts, QUALITY_AS_OF)


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reconcile(spark, data_dir)["pairs"]


def greedy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reconcile(spark, data_dir)["matches"]


def survivorship(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reconcile(spark, data_dir)["updates"]


def classify_crm_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reconcile(spark, data_dir)["crm_only"]


def review_flag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.rollup_flags(_reconcile(spark, data_dir)["flags"])


def rule_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reconcile(spark, data_dir)["rule_counts"]


def apply_reconciliation_changes(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The CRM enrollments after the reconciliation; a divided table at ``out_path`` is made if missing, then changed in place."""
    r = _reconcile(spark, data_dir)
    enrollments = Tables(spark, data_dir).crm_enrollments
    changes = r["updates"], r["crm_updates"], r["inserts"]
    if out_path is None:
        return reconcile.apply_changes(enrollments, *changes)
    start_parts(enrollments, out_path, "id")
    reconcile.apply_changes_to(out_path, *changes)
    return spark.read.parquet(out_path).drop(PART)


def attach_enrollment_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _reconcile(spark, data_dir)
    return reconcile.attach_intensity(r["updates"], r["inserts"], r["incoming"])


def reconcile_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outcome of the reconciliation: updates, inserts, unmatched rows of both sides, flags and counts."""
    return reconcile.decisions(_reconcile(spark, data_dir))


# ---------------------------------------------------------------- warehouse terms

def term_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return terms.term_enrollments(t.enrollment_detail, t.hs_graduates, t.student_history)


def final_term_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return terms.term_enrollments(t.enrollment_detail, t.hs_graduates, t.student_history).select(
        "student_id", "college_code_branch", "label", "term_start", "status", "final_status")


def warehouse_refresh(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Rebuild spells, terms and degrees under ``out_path`` (the shared checkpoint folder by default)."""
    t = Tables(spark, data_dir)
    path = out_path or scratch_path(spark, "warehouse")
    return graduates.refresh_warehouse(t.enrollment_detail, t.hs_graduates, t.student_history, path)


def persistence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students per check date, then cohort overviews, status shares, milestones and projected rates, long form."""
    panel = _panel(spark, data_dir).checkpoint()  # every section reads the stored panel
    rated = persistence.projected_rates(panel, Tables(spark, data_dir).crm_accounts, cohorts.RATED_COLUMNS)
    return cohorts.persistence_report(panel, rated.checkpoint())


# ---------------------------------------------------------------- streaming

def streaming_student_first_seen(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Per student first and last report, computed by a checkpointed streaming aggregate."""
    from .streaming import extract_stream
    lines, scratch = extract_stream.streamed_table(spark, data_dir, "enrollment_detail", "first_seen")
    base = out_path or scratch
    output = os.path.join(base, "result")
    extract_stream.run_student_first_seen(lines, output, os.path.join(base, "checkpoint"))
    return extract_stream.student_first_seen(spark, output)


def streaming_extract_validation(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Invalid extract lines with their first failing reason, from the streaming loader."""
    from .streaming import extract_stream
    lines, scratch = extract_stream.streamed_table(spark, data_dir, "enrollment_detail", "validation")
    base = out_path or scratch
    quarantine = os.path.join(base, "quarantine")
    extract_stream.run_validation(lines, os.path.join(base, "raw"), quarantine,
                                  os.path.join(base, "checkpoint"))
    from pyspark.sql.utils import AnalysisException
    try:
        return spark.read.parquet(quarantine).select("extract_file", "line_no", "reason")
    except AnalysisException:
        return spark.createDataFrame([], "extract_file string, line_no int, reason string")


# ---------------------------------------------------------------- jobs that write to a fresh folder

def _written(job, name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return job(spark, data_dir, scratch_path(spark, name))


def write_clean_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """``clean_spells``, written by extract date."""
    return _written(clean_spells, "clean_spells", spark, data_dir)


def write_extract_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ingest_extract_snapshots``, written by extract date."""
    return _written(ingest_extract_snapshots, "extract_snapshots", spark, data_dir)


def write_missing_colleges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``missing_colleges``, written as a CSV file for the owners of the lookup."""
    return _written(missing_colleges, "missing_colleges", spark, data_dir)


def write_missing_degree_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``missing_degree_titles``, written as a CSV file for the owners of the lookup."""
    return _written(missing_degree_titles, "missing_degree_titles", spark, data_dir)


def write_import_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """``import_extract``; the import file is written only if the lookups are complete, the spells are returned either way."""
    try:
        return _written(import_extract, "import", spark, data_dir)
    except importer.IncompleteLookup:
        return import_extract(spark, data_dir)


def write_currently_enrolled_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """``fix_currently_enrolled_at``, with the corrected contacts written."""
    return _written(fix_currently_enrolled_at, "contacts", spark, data_dir)


def write_export_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """``export_by_school``, with one CSV folder written per school."""
    return _written(export_by_school, "export_by_school", spark, data_dir)


def write_degree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``degree_table``, written in full."""
    return _written(degree_table, "degree_table", spark, data_dir)


def write_graduate_submission_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``graduate_submission_file``, written as one CSV file."""
    return _written(graduate_submission_file, "submission", spark, data_dir)
