"""The persistence panel and cohort reports against plain pandas loops over the same rows."""

import pytest

from enrollkit.plans import cohorts, persistence
from enrollkit.sources.tables import Tables

AS_OF = "2024-08-20"
NULL = "<NULL>"


@pytest.fixture(scope="module", params=["small", "odd"])
def panel(request, spark, small_dir, data_root):
    import os
    d = small_dir if request.param == "small" else os.path.join(data_root, "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd-rows copy of the tables")
    t = Tables(spark, d)
    p = persistence.attainment_panel(t.crm_contacts, t.crm_enrollments, AS_OF)
    return p, p.toPandas(), d


def _cohorts(df):
    out = []
    for cls, g in df.groupby("hs_class__c"):
        key = g.high_school__c.fillna(NULL)
        for school, gg in g.groupby(key):
            out.append((cls, None if school == NULL else school, gg))
        if key.nunique() != 1:
            out.append((cls, "All", g))
    return out


def test_top_status_and_degree(panel):
    _, p, _ = panel
    for _, r in p.iterrows():
        present = [(rank, label, r[tier] if kind == "enrolled" else r[f"grad_{tier}"])
                   for rank, label, tier, kind in persistence.RANKS]
        present = [x for x in present if x[2] is not None]
        top = max(present) if present else (None, None, None)
        degrees = [x for x in present if x[0] % 2 == 0]
        top_degree = max(degrees) if degrees else (None, None, None)
        assert (r.status, r.college) == (top[1], top[2])
        assert (r.degree_status, r.degree_college) == (top_degree[1], top_degree[2])
        assert bool(r.in_college) == (top[0] is not None and top[0] >= 3)


def test_cohort_status_shares(panel):
    spark_panel, p, _ = panel
    expected = {}
    for cls, school, g in _cohorts(p):
        for idx, gg in g.groupby("check_idx"):
            expected[(cls, school, idx)] = (len(gg), round((gg.status == "Bachelor's").mean(), 9),
                                            round(gg.status.isna().mean(), 9))
    got = {(r.hs_class__c, r.high_school__c, r.check_idx):
           (r.students, round(r.enrolled_4yr, 9), round(r.no_attainment, 9))
           for r in cohorts.cohort_status(spark_panel).collect()}
    assert got == expected


def test_graduation_milestones(panel):
    spark_panel, p, _ = panel
    expected = {}
    for cls, school, g in _cohorts(p):
        last = g.check_idx.max()
        points = [("3", 8), ("4", 11), ("5", 14), ("6", 17)] + ([("6+", last)] if last + 1 >= 19 else [])
        for label, idx in points:
            gg = g[g.check_idx == idx]
            if len(gg):
                expected[(cls, school, label)] = (len(gg), round((gg.degree_status == "4yr Degree").mean(), 9))
    got = {(r.hs_class__c, r.high_school__c, r.years_out): (r.students, round(r.grad_4yr, 9))
           for r in cohorts.graduation_milestones(spark_panel).collect()}
    assert got == expected


def _through(idx):
    return 0 if idx < 0 else (idx // 3) * 2 + (1 if idx % 3 == 0 else 2)


def test_persistence_streak(panel):
    spark_panel, p, _ = panel
    got = {r["contact_id"]: (r["first_college"], r["persist_semesters"], r["ba_semester"])
           for r in persistence.persistence_streak(spark_panel).collect()}
    for cid, g in p.sort_values("check_idx").groupby("contact_id"):
        rows = list(g.itertuples())
        col = None
        through, streaking, first_ba = -1, True, -1
        for r in rows:
            i = r.check_idx
            if r.grad_four_year is not None:
                if streaking:
                    streaking = False
                    if r.grad_four_year == col:
                        through = i
                if first_ba == -1:
                    first_ba = i
            if i == 0:
                if r.college is not None:
                    col, through = r.college, 0
                else:
                    streaking = False
            elif streaking:
                if r.college == col:
                    through = i
                else:
                    streaking = False
        assert got[cid] == (col, _through(through), _through(first_ba)), cid


def _rates(college, degree_college, aah, acc):
    if college is None:
        return None, None
    if degree_college == college:
        return 1.0, 1.0
    a = acc.get(college)
    kind = a["type"] if a else None
    if kind not in ("4 yr", "2 yr"):
        return 0.0, 0.0
    comp, mcomp, tr, mtr, ret = a["completion"], a["minority_completion"], a["transfer"], \
        a["minority_transfer"], a["retention"]
    if not aah:
        pgr = comp
        if kind == "2 yr" and tr:
            pgr = (pgr + tr / 2.0) if pgr else tr / 2.0
        return pgr, ret
    pgr = mcomp
    if comp and mcomp and ret and (comp - mcomp) / 2 < ret and comp - mcomp > 0:
        irr = ret - (comp - mcomp) / 2
    else:
        irr = ret
    if kind == "2 yr" and mtr:
        pgr = (pgr or 0.0) + mtr / 2.0
    return pgr, irr


def test_projected_rates(panel):
    import os

    from enrollkit.functions.labels import SIMPLE_COLLEGE_TYPES
    spark_panel, p, d = panel
    accounts = spark_panel.sparkSession.read.parquet(os.path.join(d, "crm_accounts.parquet"))
    acc = {}
    for r in accounts.collect():
        acc[r["id"]] = {"type": SIMPLE_COLLEGE_TYPES.get(r["college_type__c"], "Unknown"),
                        "retention": _pct(r["x1st_year_retention_rate__c"]),
                        "completion": _pct(r["x6_yr_completion_rate__c"]),
                        "minority_completion": _pct(r["x6_yr_minority_completion_rate__c"]),
                        "transfer": _pct(r["x6_yr_transfer_rate__c"]),
                        "minority_transfer": _pct(r["x6_yr_minority_transfer_rate__c"])}
    got = {(r["contact_id"], r["check_idx"]): (r["pgr"], r["irr"])
           for r in persistence.projected_rates(spark_panel, accounts).collect()}
    for r in p.itertuples():
        want = _rates(r.college, r.degree_college, r.is_aah, acc)
        have = got[(r.contact_id, r.check_idx)]
        for w, h in zip(want, have):
            assert (w is None and h is None) or (w is not None and h is not None and abs(w - h) < 1e-12), \
                (r.contact_id, r.check_idx, want, have)


def _pct(v):
    return None if v is None else v / 100.0


def test_report_sections_are_consistent(panel):
    import tempfile

    from pyspark.sql import functions as F
    spark_panel, _, _ = panel
    rated = spark_panel.withColumns({"pgr": F.lit(0.5), "irr": F.lit(None).cast("double")})
    report = cohorts.persistence_report(spark_panel, rated)
    assert report.where("section = 'student'").select("contact_id", "point").distinct().count() == spark_panel.count()
    means = report.where("section = 'projected'").select("measure", "share").distinct().collect()
    assert sorted(map(tuple, means)) == [("mean_irr", 0.0), ("mean_pgr", 0.5)]
    status = report.where(F.col("section") == "status")
    # the shares of the ranked statuses and "no attainment" cover every student
    parts = ["grad_4yr", "grad_2yr", "enrolled_4yr", "enrolled_2yr", "enrolled_trade",
             "enrolled_masters", "grad_degree", "grad_trade", "no_attainment"]
    sums = (status.where(F.col("measure").isin(parts))
            .groupBy("hs_class__c", "high_school__c", "point").agg(F.sum("share").alias("s")))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0
    folder = tempfile.mkdtemp(prefix="report-")
    cohorts.write_persistence_report(spark_panel, rated, folder)
    assert spark_panel.sparkSession.read.option("header", True).csv(folder).count() == report.count()
