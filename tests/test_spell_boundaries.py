"""Hand-worked boundary cases of the spell builders (all rows made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from enrollkit.plans import importer, spells
from enrollkit.sources.tables import EXTRACT_FIELDS

AS_OF = dt.date(2021, 6, 1)


def lines(spark, rows):
    """rows: (line_no, code, begin, end, graduated, status, grad_date)."""
    out = []
    for line_no, code, begin, end, graduated, status, grad in rows:
        r = {f: None for f in EXTRACT_FIELDS}
        r.update(your_unique_identifier="100_", record_found_y_n="Y", college_code_branch=code,
                 college_name=f"COLLEGE {code}", enrollment_begin=begin, enrollment_end=end,
                 graduated=graduated, enrollment_status=status, graduation_date=grad,
                 _2_year_4_year="4-year")
        out.append({"extract_file": "f.csv", "line_no": line_no, "as_of": AS_OF, **r})
    schema = ("extract_file string, line_no int, as_of date, "
              + ", ".join(f"{f} string" for f in EXTRACT_FIELDS))
    return spark.createDataFrame(out, schema)


def count_spells(df):
    return df.count()


def test_gap_thresholds(spark):
    # 2019-05-01 to 2019-09-08/09/10 is 130, 131, 132 days
    expected_warehouse = {"20190908": 1, "20190909": 2, "20190910": 2}
    expected_import = {"20190908": 1, "20190909": 1, "20190910": 2}
    for nxt in expected_warehouse:
        d = lines(spark, [(2, "000100-00", "20190101", "20190501", "N", "F", None),
                          (3, "000100-00", nxt, "20191215", "N", "F", None)])
        assert spells.merge_overlapping_islands(d).count() == expected_warehouse[nxt]
        numbered = importer.number_contiguous(importer.college_lines(d, spark.createDataFrame(
            [], "opeid string, ncesid string, name string, line_no int")))
        assert numbered.agg({"spell_no": "max"}).first()[0] == expected_import[nxt]


def test_award_then_term(spark):
    d = lines(spark, [(2, "000100-00", None, None, "Y", None, "20190520"),
                      (3, "000100-00", "20190820", "20191215", "N", "F", None)])
    assert spells.merge_overlapping_islands(d).count() == 1
    empty = spark.createDataFrame([], "opeid string, ncesid string, name string, line_no int")
    numbered = importer.number_contiguous(importer.college_lines(d, empty))
    assert numbered.agg({"spell_no": "max"}).first()[0] == 2


def test_chain_of_islands_merges_whole(spark):
    # each island contains the end of the one before; gaps of ≥131 days open islands
    d = lines(spark, [(2, "000100-00", "20150101", "20150601", "N", "F", None),
                      (3, "000100-00", "20150501", "20160601", "N", "F", None),
                      (4, "000100-00", "20160501", "20170601", "N", "F", None)])
    isl = spells.islands(spells.gap_islands(d))
    merged = spells.merge_islands(isl)
    assert merged.count() == 1


def test_transfer_thresholds(spark):
    # code F; the next college starts 130, 131 or 132 days after the end
    want = {"20190908": "Transferred Within 131 days", "20190909": "Enrolled Full-time",
            "20190910": "Transferred After 131 days"}
    for nxt, status in want.items():
        d = lines(spark, [(2, "000100-00", "20190101", "20190501", "N", "F", None),
                          (3, "000200-00", nxt, "20191215", "N", "F", None)])
        rows = spells.warehouse_spell_status_table(d).where("college_code_branch = '000100-00'").collect()
        assert rows[0]["status"] == status


def test_departure_with_enclosing_spell(spark):
    # College A 2018-08-20..2020-05-10, B 2019-06-10..2019-07-31, as_of 2021-06-01
    d = lines(spark, [(2, "000100-00", "20180820", "20200510", "N", "F", None),
                      (3, "000200-00", "20190610", "20190731", "N", "F", None)])
    empty_c = spark.createDataFrame([], "opeid string, ncesid string, name string, line_no int")
    empty_d = spark.createDataFrame([], "update_degree string, degree_type string, line_no int")
    out = importer.resolve_departures(d, empty_c, empty_d).collect()
    assert sorted(r["status"] for r in out) == ["Transferred out", "Transferred out"]
    alone = lines(spark, [(2, "000100-00", "20180820", "20200510", "N", "F", None)])
    assert importer.resolve_departures(alone, empty_c, empty_d).first()["status"] == "Withdrew"


def test_last_code_drives_status_but_output_keeps_max(spark):
    d = lines(spark, [(2, "000100-00", "20210101", "20210301", "N", "W", None),
                      (3, "000100-00", "20210302", "20210520", "N", "F", None)])
    empty_c = spark.createDataFrame([], "opeid string, ncesid string, name string, line_no int")
    empty_d = spark.createDataFrame([], "update_degree string, degree_type string, line_no int")
    r = importer.import_status(d, empty_c, empty_d).first()
    assert (r["status"], r["status_code"]) == ("Attending", "W")


def test_crm_degree_override(spark):
    # an award without a title at a college of unknown level, at a listed college
    d = lines(spark, [(2, "000100-00", None, None, "Y", None, "20190520")])
    d = d.withColumn("_2_year_4_year", F.lit("L")).withColumn("college_name", F.lit("Pine College"))
    listed = spark.createDataFrame([("PINE COLLEGE", "Bachelors"), ("ELM COLLEGE", "Associates")], "college_name string, degree_type string")
    assert spells.crm_spells(d, listed).first()["degree_type__c"] == "Bachelors"
    assert spells.crm_spells(d, listed.where("college_name != 'PINE COLLEGE'")).first()["degree_type__c"] == ""
    assert spells.crm_spells(d).first()["degree_type__c"] == ""


def test_departure_chain_path_equals_fold(spark, small_dir, odd_dir):
    from enrollkit.sources.tables import Tables
    for d in (small_dir, odd_dir):
        t = Tables(spark, d)
        spells = importer.newest_spells(t.enrollment_detail, t.college_list, t.degree_list)
        cols = ["student_id", "college", "spell_no", "status"]
        fold = importer.resolve_departures_of(spells).select(*cols)
        chain = importer.resolve_departures_of(spells, fold_limit=0).select(*cols)
        assert fold.exceptAll(chain).count() == 0 and chain.exceptAll(fold).count() == 0
        assert chain.count() == spells.count()


def test_departure_chain_on_one_large_group(spark):
    import random
    rng = random.Random(11)
    rows = []
    for k in range(300):
        start = dt.date(2010, 1, 1) + dt.timedelta(days=rng.randrange(0, 4000))
        end = start + dt.timedelta(days=rng.randrange(-20, 400))
        rows.append(("one", f"c{rng.randrange(3)}", k + 1, start, end, rng.choice(["T/W", "Attending", "T/W"])))
    df = spark.createDataFrame(rows, "student_id string, college string, spell_no int, start_date date, "
                                     "end_date date, status string")
    walk = sorted(rows, key=lambda r: (r[3], r[1], r[2]))
    anchor, want = dt.date(1901, 1, 1), {}
    for i, (_, college, no, start, end, status) in enumerate(walk):
        if start > anchor:
            anchor = end
        nxt = walk[i + 1][3] if i + 1 < len(walk) else None
        if status == "T/W":
            left = (nxt is None or (nxt - end).days > 131) and end >= anchor
            status = "Withdrew" if left else "Transferred out"
        want[(college, no)] = status
    got = {(r["college"], r["spell_no"]): r["status"]
           for r in importer.resolve_departures_of(df, fold_limit=0).collect()}
    assert got == want
    folded = {(r["college"], r["spell_no"]): r["status"] for r in importer.resolve_departures_of(df).collect()}
    assert folded == want
