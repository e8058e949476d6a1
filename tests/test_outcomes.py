"""College outcomes on a few hand-made students, and the return model against a plain fit (all rows made up for the tests)."""

import datetime as dt

import numpy as np

from enrollkit.plans import outcomes

LINE = ("your_unique_identifier string, as_of date, record_found_y_n string, college_code_branch string, _2_year_4_year string, graduated string, "
        "enrollment_begin string, enrollment_end string, graduation_date string, degree_title string")


def line(student, begin=None, end=None, award=None, code="000001-00", as_of=dt.date(2024, 8, 20), level="4-year", title=None):
    return (f"{student}_", as_of, "Y", code, level, "Y" if award else "N", begin, end, award, title)


def lookups(spark):
    colleges = spark.createDataFrame([("100", "n1", "A", 1), ("200", "n2", "B", 2)], "opeid string, ncesid string, name string, line_no int")
    rates = ["x1st_year_retention_rate__c", "x6_yr_completion_rate__c", "x6_yr_minority_completion_rate__c", "x6_yr_transfer_rate__c", "x6_yr_minority_transfer_rate__c"]
    accounts = spark.createDataFrame([("a1", "A", "n1", "Public, 4-year or above", 90.0, 0.0, None, None, None), ("a2", "B", "n2", "Public, 2-year", None, 30.0, None, 20.0, None)],
                                     "id string, name string, ncesid__c string, college_type__c string, " + ", ".join(f"{r} double" for r in rates))
    return colleges, accounts


def test_return_and_graduation_count_only_students_seen_long_enough(spark):
    early = dt.date(2016, 12, 30)
    rows = [line("1", "20150820", "20151210"), line("1", "20160820", "20161210"), line("1", award="20190831"),
            line("2", "20150820", "20151210"), line("2", award="20210901"),
            line("3", "20150820", "20151210", as_of=early),
            line("4", "20160110", "20160501"), line("4", "20160820", "20161210"),
            line("5", "20150820", "20151210", code="000002-00"), line("5", "20160820", "20161210")]
    found = outcomes.college_outcomes(spark.createDataFrame(rows + rows[:3], LINE), *lookups(spark)).collect()
    assert {r.account_id: tuple(r)[2:] for r in found} == {
        "a1": (3, 2, 0.5, 0.9, 2, 0.5, None), "a2": (1, 1, 0.0, None, 1, 0.0, 0.3)}


def test_transfers_need_a_later_term_and_a_bachelors(spark):
    two = {"code": "000002-00", "level": "2-year"}
    rows = [line("1", "20150820", "20151210", **two), line("1", "20170820", "20171210"), line("1", award="20190501", title="BA"),
            line("2", "20150820", "20151210", **two), line("2", "20170820", "20171210"), line("2", award="20190501", title="CERT"),
            line("3", "20150820", "20151210", **two), line("3", "20210901", "20211210"),
            line("4", "20150820", "20151210")]
    r, = outcomes.transfer_success(spark.createDataFrame(rows, LINE), *lookups(spark)).collect()
    assert tuple(r) == ("a2", "B", 3, 2, 1, 2 / 3, 0.5, 0.2)


def test_stopped_out_after_more_than_131_days(spark):
    as_of = dt.date(2024, 8, 20)
    day = lambda n: (as_of - dt.timedelta(days=n)).strftime("%Y%m%d")
    rows = [line("1", "20230820", day(131)), line("2", "20230820", day(132)), line("3", "20230820", day(400)), line("3", award="20231201"),
            line("4", "20230820", day(300), as_of=dt.date(2024, 1, 1)), line("4", "20240110", day(10))]
    contacts = spark.createDataFrame([("c1", "2", "X"), ("c2", "2", "Y")], "id string, network_student_id__c string, high_school__c string")
    found = outcomes.stopped_out_students(spark.createDataFrame(rows, LINE), contacts).collect()
    assert [(r.student_id, r.days_out, r.semesters, r.contact_id, r.high_school) for r in found] == [("2", 132, 1, "c2", "Y")]


def test_return_model_equals_a_plain_fit(spark):
    pick = np.random.default_rng(4)
    people, records = [], []
    for i in range(600):
        year, gpa, act, four = int(pick.choice([2020, 2021, 2023])), round(float(pick.normal(3, 0.5)), 1), float(pick.integers(14, 34)), bool(pick.random() < 0.6)
        stays = pick.random() < 1 / (1 + np.exp(-(-6 + gpa + 0.1 * act + four)))
        people.append((f"c{i}", year, "H", gpa, act if i % 50 else None))
        end = None if stays or year == 2023 else dt.date(year + 1, 5, 1)
        records.append((f"e{i}", f"c{i}", "a", dt.date(year, 8, 20), end, "Attending" if end is None else "Withdrew", "Bachelor's" if four else "Associate's"))
    contacts = spark.createDataFrame(people, "id string, hs_class__c int, high_school__c string, hs_final_gpa__c double, highest_act_score__c double")
    enrollments = spark.createDataFrame(records, "id string, student__c string, college__c string, start_date__c date, end_date__c date, status__c string, degree_type__c string")
    found = {r.contact_id: r.p_return for r in outcomes.second_year_return(contacts, enrollments, "2024-08-20").collect()}
    usable = [(p, r) for p, r in zip(people, records) if p[4] is not None]
    features = lambda p, r: [1, p[3], p[4], r[6] == "Bachelor's"]
    x = np.array([features(p, r) for p, r in usable if p[1] < 2023], float)
    y = np.array([r[4] is None for p, r in usable if p[1] < 2023], float)
    beta = np.zeros(4)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    want = {p[0]: 1 / (1 + np.exp(-np.array(features(p, r), float) @ beta)) for p, r in usable if p[1] == 2023}
    assert set(found) == set(want) and all(abs(found[k] - v) < 1e-9 for k, v in want.items())
    assert outcomes.second_year_return(contacts, enrollments.where("end_date__c IS NULL"), "2024-08-20").count() == 0
