"""Reconciliation rules and one-to-one assignment (rows made up for the tests)."""

import datetime as dt

from enrollkit import jobs
from enrollkit.plans import reconcile

IN_SCHEMA = ("student_id string, college_nces_id string, student__c string, college__c string, "
             "start_date__c date, end_date__c date, date_last_verified__c date, status__c string, "
             "degree_type__c string, data_source__c string, degree_text__c string, "
             "major_text__c string, enrollment_status__c string")
DB_SCHEMA = ("id string, student__c string, college__c string, start_date__c date, end_date__c date, "
             "date_last_verified__c date, status__c string, degree_type__c string, "
             "data_source__c string, degree_text__c string, major_text__c string")
START = dt.date(2020, 8, 20)


def incoming(spark, rows):
    full = [("s1", "n1", "c1", "a1", start, end, dt.date(2024, 8, 20), status, "Bachelor's", "NSC",
             None, None, "F") for start, end, status in rows]
    return reconcile.incoming_rows(spark.createDataFrame(full, IN_SCHEMA))


def existing(spark, rows):
    full = [(i, "c1", "a1", start, end, None, status, "Bachelor's", "Coordinator", None, None)
            for i, start, end, status in rows]
    return spark.createDataFrame(full, DB_SCHEMA)


def test_start_band_rules(spark):
    for offset, rule in [(-60, 14), (-59, 2), (0, 1), (130, 2), (131, 14)]:
        inc = incoming(spark, [(START, None, "Attending")])
        db = existing(spark, [("e1", START + dt.timedelta(days=offset), None, "Attending")])
        got = reconcile.candidate_pairs(inc, db).first()["rule"]
        assert got == rule, (offset, got)


def test_near_start_with_unknown_crm_status(spark):
    db = existing(spark, [("e1", START, dt.date(2021, 5, 1), None)])
    assert reconcile.candidate_pairs(incoming(spark, [(START, None, "Attending")]), db).first()["rule"] == 13
    assert reconcile.candidate_pairs(incoming(spark, [(START, None, "Graduated")]), db).first()["rule"] == 4


def test_later_of_two_identical_rows_matches(spark):
    inc = incoming(spark, [(START, None, "Attending"), (START, None, "Attending")])
    db = existing(spark, [("e1", START, None, "Attending")])
    m = reconcile.greedy_match(reconcile.candidate_pairs(inc, db)).collect()
    assert len(m) == 1 and m[0]["in_row"].endswith("|2")
    inserts = reconcile.new_enrollments(inc, reconcile.greedy_match(reconcile.candidate_pairs(inc, db)))
    assert [r["in_row"] for r in inserts.collect()] == ["s1|n1|1"]


def test_guarded_start(spark):
    acc = spark.createDataFrame([("a1", "College", "Public, 4-year or above")],
                                "id string, name string, college_type__c string")
    for days, keep_crm in [(180, False), (181, True)]:
        crm_start = START - dt.timedelta(days=days)
        inc = incoming(spark, [(START, None, "Attending")])
        db = existing(spark, [("e1", crm_start, None, "Attending")])
        m = reconcile.greedy_match(reconcile.candidate_pairs(inc, db))
        upd = reconcile.survivorship(reconcile.matched_frame(m, inc, db, acc)).first()
        assert upd["rule"] == 14
        assert upd["start_date__c"] == (crm_start if keep_crm else START)


def _greedy_model(pairs):
    """Rule by rule, later incoming rows first, later CRM rows first; take free pairs."""
    taken, used_in, used_db = [], set(), set()
    for p in sorted(pairs, key=lambda p: (p["rule"], -p["in_rank"], _desc(p["db_id"]))):
        if p["in_row"] not in used_in and p["db_id"] not in used_db:
            used_in.add(p["in_row"])
            used_db.add(p["db_id"])
            taken.append((p["rule"], p["in_row"], p["db_id"]))
    return taken


def _desc(text):
    return tuple(-ord(ch) for ch in text) + (1,)


def test_greedy_matches_loop_model(spark, odd_dir, small_dir):
    for d in (small_dir, odd_dir):
        r = jobs._reconcile(spark, d)
        pairs = r["pairs"].collect()
        blocks = {}
        for p in pairs:
            blocks.setdefault((p["student__c"], p["college__c"]), []).append(p)
        expected = sorted(t for block in blocks.values() for t in _greedy_model(block))
        got = sorted((m["rule"], m["in_row"], m["db_id"]) for m in r["matches"].collect())
        assert got == expected


TW = {"Transferred out", "Withdrew"}
MATRIC = {"Matriculating", "Did not matriculate"}


def _rule_model(i, d):
    """The seventeen rules, first match wins."""
    ist, dst = i["status__c"], d["status__c"]
    near = d["start_date__c"] is not None and -60 < (d["start_date__c"] - i["start_date__c"]).days < 131
    same_end = i["end_date__c"] == d["end_date__c"]
    if i["start_date__c"] == d["start_date__c"] and same_end and ist == dst:
        return 1
    if near:
        if same_end and ist == dst:
            return 2
        if ist == "Graduated":
            return 3 if dst == "Graduated" else 4
        table = {("Attending", "Attending"): 5, ("Attending", "M"): 7, ("Attending", "Graduated"): 8,
                 ("Attending", "TW"): 9, ("TW", "TW"): 6, ("TW", "Graduated"): 10,
                 ("TW", "Attending"): 11, ("TW", "M"): 12}
        key = ("TW" if ist in TW else ist, "TW" if dst in TW else "M" if dst in MATRIC else dst)
        return table.get(key, 13)
    if dst is not None and ist == dst:
        return 14
    if dst == "Graduated":
        return 15
    if ist == "Graduated":
        return 16
    return 17


def test_rules_match_model(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        r = jobs._reconcile(spark, d)
        inc = {x["in_row"]: x for x in r["incoming"].collect()}
        db = {x["id"]: x for x in reconcile.existing_rows(
            spark.read.parquet(f"{d}/crm_enrollments.parquet")).collect()}
        for p in r["pairs"].collect():
            assert p["rule"] == _rule_model(inc[p["in_row"]], db[p["db_id"]]), p


def test_distributed_rounds_equal_fold(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        pairs = jobs._reconcile(spark, d)["pairs"]
        fold = reconcile.greedy_match(pairs)
        rounds = reconcile.greedy_match(pairs, block_limit=0, walk_limit=0)
        walk = reconcile.greedy_match(pairs, block_limit=0)
        cols = ["rule", "in_row", "db_id"]
        assert sorted(tuple(r) for r in fold.select(*cols).collect()) == \
            sorted(tuple(r) for r in rounds.select(*cols).collect()) == \
            sorted(tuple(r) for r in walk.select(*cols).collect())


def test_rounds_on_one_large_block(spark):
    import random
    rng = random.Random(5)
    pairs = [{"student__c": "c1", "college__c": "a1", "in_row": f"i{i}", "in_rank": i,
              "db_id": f"d{j:03d}", "rule": rng.randrange(1, 18)}
             for i in range(1, 41) for j in range(30) if rng.random() < 0.5]
    df = spark.createDataFrame(pairs, "student__c string, college__c string, in_row string, in_rank int, "
                                      "db_id string, rule int")
    got = sorted(tuple(r) for r in reconcile.greedy_match(df, block_limit=0, walk_limit=0)
                 .select("rule", "in_row", "db_id").collect())
    assert got == sorted(_greedy_model(pairs))


def test_alike_rows_of_a_large_block_match_at_once(spark, monkeypatch):
    pairs = [{"student__c": "c1", "college__c": "a1", "in_row": f"i{i}", "in_rank": i, "db_id": f"d{j:03d}",
              "rule": 14 if i % 2 == j % 2 else 17} for i in range(1, 121) for j in range(90)]
    df = spark.createDataFrame(pairs, "student__c string, college__c string, in_row string, in_rank int, "
                                      "db_id string, rule int")
    checkpoints = []
    write = type(df).checkpoint
    monkeypatch.setattr(type(df), "checkpoint", lambda self, eager=True: checkpoints.append(1) or write(self, eager))
    got = sorted(tuple(r) for r in reconcile.greedy_match(df, block_limit=0, walk_limit=0)
                 .select("rule", "in_row", "db_id").collect())
    assert got == sorted(_greedy_model(pairs))
    assert len(checkpoints) <= 4


def test_a_large_block_with_shifted_starts_is_one_pass(spark):
    """1,200 spells and records whose dates partly overlap: each spell is near about a fifth of the records."""
    n = 1200
    pairs = (spark.range(n).selectExpr("id AS i").crossJoin(spark.range(n).selectExpr("id AS j"))
             .selectExpr("'c1' AS student__c", "'a1' AS college__c", "concat('i', lpad(i, 4, '0')) AS in_row", "int(i) AS in_rank",
                         "concat('d', lpad(j * 7 % 1200, 4, '0')) AS db_id", "int(CASE WHEN abs(i - j) < 60 THEN 5 WHEN (i + j) % 3 = 0 THEN 14 ELSE 17 END) AS rule"))
    rows = pairs.toPandas().sort_values(["rule", "in_rank", "db_id"], ascending=[True, False, False])
    taken, used = [], set()
    for rule, row, record in zip(rows.rule, rows.in_row, rows.db_id):
        if row not in used and record not in used:
            used |= {row, record}
            taken.append((rule, row, record))
    got = reconcile.greedy_match(pairs).select("rule", "in_row", "db_id").collect()
    assert len(got) == n and sorted(map(tuple, got)) == sorted(taken)


def test_one_changed_enrollment_rewrites_one_part(spark, small_dir, tmp_path):
    import glob
    import os
    from enrollkit.sources.sinks import PART, start_parts, upsert, upsert_parts
    crm = spark.read.parquet(f"{small_dir}/crm_enrollments.parquet")
    path = str(tmp_path / "enrollments")
    start_parts(crm, path, "id")
    files = lambda: set(glob.glob(f"{path}/{PART}=*/*.parquet"))
    before = files()
    change = crm.orderBy("id").limit(1).selectExpr("id", "'Graduated' AS status__c", "CAST(NULL AS date) AS end_date__c")
    upsert_parts(path, change, "id")
    assert len({os.path.dirname(f) for f in before - files()}) == 1
    changed = spark.read.parquet(path).drop(PART).select(crm.columns)
    assert sorted(changed.collect(), key=str) == sorted(upsert(crm, change, "id").collect(), key=str)
    first = jobs.apply_reconciliation_changes(spark, small_dir, str(tmp_path / "applied"))
    assert sorted(first.select(crm.columns).collect(), key=str) == sorted(
        jobs.apply_reconciliation_changes(spark, small_dir).select(crm.columns).collect(), key=str)


def test_apply_changes_and_intensity(spark, small_dir):
    from pyspark.sql import functions as F
    r = jobs._reconcile(spark, small_dir)
    crm = spark.read.parquet(f"{small_dir}/crm_enrollments.parquet")
    merged = reconcile.apply_changes(crm, r["updates"], r["crm_updates"], r["inserts"])
    assert merged.count() == crm.count() + r["inserts"].count()
    assert merged.select("id").distinct().count() == merged.count()
    updated = {u["id"]: u for u in r["updates"].collect()}
    crm_fixed = {u["id"]: u["degree_type__c"] for u in r["crm_updates"].collect()}
    before = {row["id"]: row for row in crm.collect()}
    for row in merged.where(~F.col("id").startswith("new:")).collect():
        if row["id"] in updated:
            u = updated[row["id"]]
            for c in ("start_date__c", "end_date__c", "status__c", "data_source__c"):
                assert row[c] == u[c], (row["id"], c)
        elif row["id"] in crm_fixed:
            assert row["degree_type__c"] == crm_fixed[row["id"]]
        else:
            assert row.asDict() == before[row["id"]].asDict()
    codes = {i["in_row"]: i["enrollment_status__c"] for i in r["incoming"].collect()}
    for a in reconcile.attach_intensity(r["updates"], r["inserts"], r["incoming"]).collect():
        assert a["enrollment_status__c"] == codes[a["in_row"]]
