"""Scalar rules on hand-picked values (made-up inputs)."""

import datetime as dt



from enrollkit.functions.labels import warehouse_degree_type
from enrollkit.functions.text import branch_key, main_key, title_case
from enrollkit.plans.terms import split_records


def test_title_case(spark):
    df = spark.createDataFrame([("O'BRIEN-SMITH JR",), ("ÉMILE ÑANDÚ",), ("mary  ann ",)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["O'Brien-Smith Jr", "Émile Ñandú", "Mary  Ann "]
    again = [r[0] for r in df.select(title_case(title_case("s"))).collect()]
    assert again == got


def test_college_keys(spark):
    df = spark.createDataFrame([("001650-01",), ("1650-01",), (None,)], "c string")
    got = [(r[0], r[1]) for r in df.select(branch_key("c"), main_key("c")).collect()]
    assert got == [("165001", "165000"), (None, None), (None, None)]


def test_degree_types(spark):
    rows = [("GRADUATE CERTIFICATE", "4-year"), ("BS", "4-year"), ("MBA", "4-year"), ("AS", "4-year"),
            (None, "4-year"), ("Bachelor of Science", "4-year"), ("bachelor", "4-year")]
    df = spark.createDataFrame(rows, "t string, lv string")
    got = [r[0] for r in df.select(warehouse_degree_type("t", "lv")).collect()]
    assert got == ["Certificate", "Bachelors", "Masters", "Some Other Post-Secondary Education",
                   "Bachelors", "Bachelors", "Some Other Post-Secondary Education"]


def _pieces(spark, begin, end):
    df = spark.createDataFrame([("s", "c", begin, end)], "student_id string, college_code_branch string, "
                               "begin date, end date")
    return [(r["label"], r["piece_start"]) for r in split_records(df).orderBy("piece").collect()]


def test_split_terms(spark):
    assert [p[0] for p in _pieces(spark, dt.date(2018, 8, 20), dt.date(2019, 5, 10))] == \
        ["Semester 1 2019", "Semester 2 2019"]
    assert [p[0] for p in _pieces(spark, dt.date(2018, 12, 10), dt.date(2019, 1, 20))] == ["Summer 2018"]
    six = _pieces(spark, dt.date(2019, 1, 15), dt.date(2019, 7, 1))
    assert [p[0] for p in six] == ["Semester 2 2019", "Semester 2 2019"]
    # a start clamped at a month end stays clamped
    clamped = _pieces(spark, dt.date(2019, 9, 30), dt.date(2021, 1, 1))
    assert [p[1] for p in clamped] == [dt.date(2019, 9, 30), dt.date(2020, 2, 29),
                                       dt.date(2020, 7, 29), dt.date(2020, 12, 29)]


def test_split_terms_matches_brute_force(spark, small_dir):
    from enrollkit import jobs
    got = jobs.split_terms(spark, small_dir).collect()
    by_record = {}
    for r in got:
        by_record.setdefault((r["student_id"], r["college_code_branch"], r["begin"], r["end"]), []).append(r)

    def add_months(d, n):
        import calendar
        m = d.month - 1 + n
        y, m = d.year + m // 12, m % 12 + 1
        return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))

    for (s, c, b, e), rows in by_record.items():
        months = 12 * (e.year - b.year) + e.month - b.month
        if months < 6:
            starts = [b]
        else:
            starts, cur = [], b
            while cur < e:
                starts.append(cur)
                cur = add_months(cur, 5)
        assert sorted(r["piece_start"] for r in rows) == starts

