"""Admission odds, approximations, persistence rules and reconciliation invariants."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from enrollkit import jobs
from enrollkit.operators.logistic import fit_logistic_by_group
from enrollkit.operators.rowid import dense_row_index
from enrollkit.plans import crm, odds, persistence


def test_logistic_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x1, x2 = rng.normal(3, 0.5, 400), rng.normal(20, 4, 400)
    p = 1 / (1 + np.exp(-(-8 + 1.2 * x1 + 0.2 * x2)))
    y = (rng.random(400) < p).astype(float)
    pdf = pd.DataFrame({"g": "a", "x1": x1, "x2": x2, "y": y})
    # made-up separable group: outcome is exactly x1 > 3
    sep = pd.DataFrame({"g": "sep", "x1": x1[:50], "x2": x2[:50], "y": (x1[:50] > 3).astype(float)})
    df = spark.createDataFrame(pd.concat([pdf, sep])).cache()
    out = {r["g"]: r for r in fit_logistic_by_group(df, "g").collect()}
    X = np.c_[np.ones(400), x1, x2]
    b = np.zeros(3)
    for _ in range(50):
        q = 1 / (1 + np.exp(-X @ b))
        b += np.linalg.solve((X * (q * (1 - q))[:, None]).T @ X, X.T @ (y - q))
    assert out["a"]["finite"]
    assert np.allclose([out["a"]["intercept"], out["a"]["coef1"], out["a"]["coef2"]], b, atol=1e-6)
    assert not out["sep"]["finite"]


def test_unfinished_fit_is_an_error(spark):
    rows = [("a", float(i % 7), float(i % 5), float(i % 3 == 0)) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, x1 double, x2 double, y double")
    with pytest.raises(ArithmeticError):
        fit_logistic_by_group(df, "g", max_iter=1).collect()
    assert fit_logistic_by_group(df, "g").first()["finite"]


def test_case_conditions(spark):
    results = spark.createDataFrame([(1, "A", 3.0), (2, None, 3.0), (3, "B", None)], "application_id long, school string, gpa double")
    lines = spark.createDataFrame(
        [(1, "everyone"), (2, "a,school,A"), (3, "both,school,A,gpa,3.0"), (4, "unknown column,x,1")], "line_no int, line string")
    got = sorted(tuple(r) for r in odds.case_slices(results, odds.read_cases(lines)).collect())
    assert got == [("a", 1), ("both", 1), ("everyone", 1), ("everyone", 2), ("everyone", 3)]


def test_odds_cases_and_slices(spark, small_dir):
    cases = {r["case_name"]: r for r in jobs.read_odds_cases(spark, small_dir).collect()}
    assert "Hispanic, Roselan" in cases
    assert [tuple(c) for c in cases["Hispanic, Roselan"]["conditions"]] == \
        [("ethnicity", "Hispanic"), ("high_school", "Roselan")]
    assert cases["All Students"]["conditions"] == []
    assert not any(n.startswith("#") for n in cases)
    slices = jobs.odds_case_slices(spark, small_dir)
    n_all = spark.read.parquet(f"{small_dir}/admission_results.parquet").count()
    assert slices.where(F.col("case_name") == "All Students").count() == n_all


def test_approximations_within_tolerance(spark, small_dir):
    est = {r[0]: r[1] for r in jobs.approx_students_per_college(spark, small_dir).collect()}
    d = spark.read.parquet(f"{small_dir}/enrollment_detail.parquet")
    exact = {r[0]: r[1] for r in d.where("record_found_y_n = 'Y' AND college_code_branch IS NOT NULL")
             .groupBy("college_code_branch").agg(F.countDistinct("your_unique_identifier")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    q = jobs.approx_gpa_quantiles(spark, small_dir).collect()
    assert all(r["q1"] <= r["median"] <= r["q3"] for r in q)


def test_check_dates_laws(spark):
    contacts = spark.createDataFrame([("a", 2018), ("b", 2019), ("c", None)], "id string, hs_class__c int")
    got = persistence.check_dates(contacts, "2019-10-15").orderBy("contact_id", "check_idx").collect()
    assert [(r["contact_id"], r["check_date"], r["semester"]) for r in got] == [
        ("a", dt.date(2018, 10, 15), 1), ("a", dt.date(2019, 1, 20), 2),
        ("a", dt.date(2019, 8, 31), 2), ("a", dt.date(2019, 10, 15), 3),
        ("b", dt.date(2019, 10, 15), 1)]
    day_before = persistence.check_dates(contacts, "2019-10-14")
    assert day_before.where("contact_id = 'b'").count() == 0


def test_projected_rates_examples(spark):
    acc = spark.createDataFrame(
        [("two", "x", None, "Public, 2-year", 50.0, 20.0, 10.0, 30.0, 0.0),
         ("four", "y", None, "Public, 4-year or above", 80.0, 60.0, 50.0, 0.0, 0.0)],
        "id string, name string, ncesid__c string, college_type__c string, "
        "x1st_year_retention_rate__c double, x6_yr_completion_rate__c double, "
        "x6_yr_minority_completion_rate__c double, x6_yr_transfer_rate__c double, "
        "x6_yr_minority_transfer_rate__c double")
    panel = spark.createDataFrame(
        [("p", 0, dt.date(2020, 10, 15), "two", None, False), ("q", 0, dt.date(2020, 10, 15), "four", None, True)],
        "contact_id string, check_idx int, check_date date, college string, degree_college string, is_aah boolean")
    got = {r["contact_id"]: r for r in persistence.projected_rates(panel, acc).collect()}
    assert got["p"]["pgr"] == pytest.approx(0.35)
    assert (got["q"]["pgr"], got["q"]["irr"]) == (pytest.approx(0.50), pytest.approx(0.75))


def test_no_attending_contact(spark):
    contacts = spark.createDataFrame([("c1", None)], "id string, currently_enrolled_at__c string")
    enr = spark.createDataFrame([("e1", "c1", "a1", "Withdrew")],
                                "id string, student__c string, college__c string, status__c string")
    acc = spark.createDataFrame([("a1", "A")], "id string, name string")
    r = crm.fix_currently_enrolled_at(contacts, enr, acc).first()
    assert (r["enrollment_count"], r["new_enrolled_at"], r["change_status"]) == (0, None, "NO CHANGE")


def test_row_index_dense_under_repartitioning(spark):
    df = spark.range(0, 5000).withColumn("g", (F.col("id") % 3).cast("int")).repartition(17)
    out = dense_row_index(df, ["id"], ["g"]).collect()
    for g in range(3):
        ids = sorted((r["id"], r["row_id"]) for r in out if r["g"] == g)
        assert [x[1] for x in ids] == list(range(1, len(ids) + 1))


def test_reconciliation_is_one_to_one(spark, small_dir):
    m = jobs.greedy_match(spark, small_dir)
    assert m.count() == m.select("in_row").distinct().count() == m.select("db_id").distinct().count()
    rules = jobs.rule_frequency(spark, small_dir).collect()
    assert all(1 <= r["rule"] <= 32 for r in rules)


def test_admission_odds_match_independent_fit(spark, small_dir):
    import csv

    res = pd.read_parquet(f"{small_dir}/admission_results.parquet")
    lines = pd.read_parquet(f"{small_dir}/odds_cases.parquet").sort_values("line_no")
    cases = {}
    for line in lines["line"]:
        if not line or not line.strip(" ") or line.startswith("#"):
            continue
        fields = next(csv.reader([line]))
        cases[fields[0]] = list(zip(fields[1::2], fields[2::2]))
    got = {r["case_name"]: r for r in jobs.admission_odds(spark, small_dir).collect()}

    def text(v):
        if v is None or (isinstance(v, float) and np.isnan(v)):
            return None
        return str(float(v)) if isinstance(v, float) else str(v)

    for name, conds in cases.items():
        mask = np.ones(len(res), bool)
        for col, val in conds:
            mask &= (res[col].map(text) == val).values if col in res else False
        s = res[mask].dropna(subset=["gpa", "act", "y"])
        if len(s) < 2 or s.y.nunique() < 2:
            assert name not in got
            continue
        X = np.c_[np.ones(len(s)), s.gpa, s.act]
        y = s.y.values
        b = np.zeros(3)
        for _ in range(100):
            p = 1 / (1 + np.exp(-X @ b))
            step = np.linalg.solve((X * (p * (1 - p))[:, None]).T @ X, X.T @ (y - p))
            b += step
            if np.abs(step).max() < 1e-12:
                break
        if np.abs(b).max() > 50:
            continue  # no finite optimum in practice; the job may leave it out
        r = got[name]
        assert r["n"] == int(mask.sum())
        assert np.allclose([r["intercept"], r["gpa_coef"], r["act_coef"]], b, atol=1e-6)
        p = 1 / (1 + np.exp(-X @ b))
        assert r["score"] == pytest.approx(((p >= 0.5) == (y == 1)).mean())
        assert r["loss"] == pytest.approx(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean(), rel=1e-6)
