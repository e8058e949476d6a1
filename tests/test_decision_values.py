"""What the reconciliation decides per rule: fields that win, review texts and classes of unmatched records (rows made up for the tests)."""

import datetime as dt

import pytest

from enrollkit.plans import reconcile
from test_reconcile import DB_SCHEMA, IN_SCHEMA

START, END, VERIFIED = dt.date(2020, 8, 20), dt.date(2022, 5, 10), dt.date(2024, 8, 20)
OLD_END, OLD_VERIFIED = dt.date(2021, 5, 1), dt.date(2021, 6, 1)
FAR = dt.date(2018, 8, 20)
COLLEGE = "(Aug 2020 start)"


def outcome(spark, status, old_status, old_start=START, end=END, old_end=OLD_END, degree="Bachelor's", source="Coordinator", old_text="old"):
    """The update and the flag of one spell and one CRM record of the same student and college."""
    new = [("s1", "n1", "c1", "a1", START, end, VERIFIED, status, "Bachelor's", "NSC", "BA", None, "F")]
    old = [("e1", "c1", "a1", old_start, old_end, OLD_VERIFIED, old_status, degree, source, old_text, "Art")]
    accounts = spark.createDataFrame([("a1", "State", "Public, 4-year or above")], "id string, name string, college_type__c string")
    incoming, existing = reconcile.incoming_rows(spark.createDataFrame(new, IN_SCHEMA)), spark.createDataFrame(old, DB_SCHEMA)
    frame = reconcile.matched_frame(reconcile.greedy_match(reconcile.candidate_pairs(incoming, existing)), incoming, existing, accounts)
    flags = [r["flag"] for r in reconcile.review_flags(frame).collect()]
    return reconcile.survivorship(frame).first(), flags[0] if flags else None


SPELL_WINS = (START, END, VERIFIED, "NSC")
RECORD_WINS = (START, OLD_END, OLD_VERIFIED, "Coordinator Verified")
DATES = "Database has 08/20/18-05/01/21 and NSC has 08/20/20-05/10/22"


@pytest.mark.parametrize("rule, status, old_status, extra, fields, flag", [
    (1, "Graduated", "Graduated", {"old_end": END}, SPELL_WINS, None),
    (3, "Graduated", "Graduated", {}, SPELL_WINS, None),
    (4, "Graduated", "Attending", {}, SPELL_WINS, "<Changed>New unreported graduation (was Attending): State (May 2022)"),
    (5, "Attending", "Attending", {}, SPELL_WINS, None),
    (6, "Withdrew", "Transferred out", {}, SPELL_WINS, None),
    (7, "Attending", "Matriculating", {}, RECORD_WINS, f"<Not changed>NSC indicates actually enrolled (currently Matriculating): State {COLLEGE}"),
    (8, "Attending", "Graduated", {}, RECORD_WINS, f"<Not changed>Graduation not confirmed (Attending in NSC): State {COLLEGE}"),
    (9, "Attending", "Withdrew", {}, RECORD_WINS,
     "<Not changed>NSC indicates still attending (currently Withdrew): State (Aug 2020 start currently 05/01/2021 end)"),
    (10, "Withdrew", "Graduated", {}, (START, END, OLD_VERIFIED, "Coordinator Verified"),
     f"<Not changed>Graduation not confirmed (Withdrew in NSC): State {COLLEGE}"),
    (11, "Withdrew", "Attending", {}, SPELL_WINS, f"<Changed>New unreported left college: State {COLLEGE}"),
    (12, "Withdrew", "Did not matriculate", {}, RECORD_WINS,
     f"<Not changed>NSC indicates actually enrolled then withdrew (currently Did not matriculate): State {COLLEGE}"),
    (14, "Attending", "Attending", {"old_start": FAR}, (FAR, END, VERIFIED, "NSC"), f"<Changed>Date discrepancy ({DATES}): State"),
    (15, "Withdrew", "Graduated", {"old_start": FAR, "source": "Transcript/Grade Report"}, (FAR, OLD_END, OLD_VERIFIED, "Transcript/Grade Report"),
     f"<Not changed>Graduation not confirmed (NSC has Withdrew) and date discrepancy ({DATES}): State"),
    (16, "Graduated", "Attending", {"old_start": FAR}, (FAR, END, VERIFIED, "NSC"),
     f"<Changed>New unreported graduation (was Attending) and date discrepancy ({DATES}): State"),
    (17, "Withdrew", "Attending", {"old_start": FAR}, (FAR, END, VERIFIED, "NSC"),
     "<Changed>Discrepancies (Database has Attending 08/20/18-05/01/21 and NSC has Withdrew 08/20/20-05/10/22): State"),
])
def test_each_rule(spark, rule, status, old_status, extra, fields, flag):
    update, text = outcome(spark, status, old_status, **extra)
    record_status = fields[3] != "NSC"
    assert update["rule"] == rule and text == flag
    assert (update["start_date__c"], update["end_date__c"], update["date_last_verified__c"], update["data_source__c"]) == fields
    assert update["status__c"] == (old_status if record_status else status)
    assert (update["degree_text__c"], update["major_text__c"]) == ("BA", "Art")


def test_changed_degree_type_is_flagged(spark):
    update, text = outcome(spark, "Attending", "Attending", degree="Master's")
    assert update["degree_type__c"] == "Master's" and text is None
    assert outcome(spark, "Attending", "Attending", degree=None)[0]["degree_type__c"] == "Bachelor's"


def test_records_without_a_spell(spark):
    rows = [("1", "Attending", "Employment"), ("2", "Attending", "Trade/Vocational"), ("3", "Graduated", "Certificate"), ("4", "Attending", "Bachelor's"),
            ("5", "Withdrew", "Bachelor's"), ("6", "Transferred out", None), ("7", "Graduated", "Master's"), ("8", "Matriculating", "Bachelor's"),
            ("9", None, "Bachelor's"), ("10", "Did not matriculate", None), ("11", "Leave", "Bachelor's")]
    existing = spark.createDataFrame([(i, "c1", "a1", START, None, VERIFIED, s, d, "Coordinator", None, None) for i, s, d in rows], DB_SCHEMA)
    accounts = spark.createDataFrame([("a1", "State", "Public, 4-year or above")], "id string, name string, college_type__c string")
    matches = spark.createDataFrame([], "student__c string, college__c string, rule int, in_row string, db_id string")
    found = {r["id"]: r for r in reconcile.classify_crm_only(existing, matches, accounts, "2024-08-20").collect()}
    assert [found[i]["rule"] for i, _, _ in rows] == list(range(22, 33))
    assert [found[i]["flag"] for i in ("1", "2", "3", "10", "11")] == [None] * 5
    assert found["4"]["flag"] == f"<Warning>Attending enrollment not confirmed by NSC: State {COLLEGE}"
    assert found["6"]["checked_degree_type"] == "Bachelor's" and found["10"]["checked_degree_type"] is None
    assert found["6"]["flag"] == ("<Warning>Transferred out enrollment not confirmed by NSC and Changed Degree Type from <blank> to Bachelor's: "
                                  f"State {COLLEGE}")
    assert found["8"]["flag"] == f"<Warning>Matriculating enrollment set to start in the past (Aug 2020): State {COLLEGE}"
    assert found["9"]["flag"] == f"<Warning>Missing Status: State {COLLEGE}"


def test_updates_hold_corrected_records_with_all_fields(spark, small_dir):
    from enrollkit import jobs
    run = jobs._reconcile(spark, small_dir)
    table = reconcile.decisions(run)
    updates = table.where("kind = 'update'")
    assert updates.count() == run["updates"].count() + run["crm_updates"].count()
    fixed = {r["id"]: r for r in run["crm_updates"].collect()}
    before = {r["id"]: r for r in reconcile.existing_rows(spark.read.parquet(f"{small_dir}/crm_enrollments.parquet")).collect()}
    assert fixed
    for r in updates.where("rule > 21").collect():
        assert r["degree_type__c"] == fixed[r["id"]]["degree_type__c"] != before[r["id"]]["degree_type__c"]
        for c in set(reconcile.UPDATED) - {"degree_type__c"}:
            assert r[c] == before[r["id"]][c]
