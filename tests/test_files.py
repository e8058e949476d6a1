"""Readers of delivered files: exact round trips through CSV."""

import datetime as dt
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from enrollkit.functions.numbers import to_number
from enrollkit.sources.files import clean_header, csv_records, read_extract, read_table, stack_snapshots
from enrollkit.sources.tables import EXTRACT_FIELDS

DELIVERED_HEADERS = [
    "YOUR_UNIQUE_IDENTIFIER", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "NAME_SUFFIX",
    "REQUESTER_RETURN_FIELD", "RECORD_FOUND_Y/N", "HIGH_SCHOOL_CODE", "HIGH_SCHOOL_GRAD_DATE",
    "COLLEGE_CODE/BRANCH", "COLLEGE_NAME", "COLLEGE_STATE", "2-YEAR/4-YEAR", "PUBLIC/PRIVATE",
    "ENROLLMENT_BEGIN", "ENROLLMENT_END", "ENROLLMENT_STATUS", "GRADUATED", "GRADUATION_DATE",
    "DEGREE_TITLE", "MAJOR", "COLLEGE_SEQUENCE", "PROGRAM_CODE",
]


def test_header_names():
    assert [clean_header(h) for h in DELIVERED_HEADERS] == EXTRACT_FIELDS


def test_extract_csv_round_trip(spark, small_dir):
    src = pd.read_parquet(os.path.join(small_dir, "enrollment_detail.parquet"))
    newest = src[src.as_of == src.as_of.max()].sort_values("line_no")
    folder = tempfile.mkdtemp(prefix="extract-")
    body = newest[EXTRACT_FIELDS].copy()
    body.columns = DELIVERED_HEADERS
    body.to_csv(os.path.join(folder, "detail.csv"), index=False, encoding="latin-1")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = read_extract(spark, folder, str(newest.as_of.max())).toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got.line_no) == list(range(2, len(newest) + 2))
    got = got.sort_values("line_no").reset_index(drop=True)
    # a CSV cannot tell '' from a missing value; both read back as NULL
    expected = body.set_axis(EXTRACT_FIELDS, axis=1).replace("", None).reset_index(drop=True)
    for c in EXTRACT_FIELDS:
        assert list(got[c].where(got[c].notna(), None)) == list(expected[c].where(expected[c].notna(), None)), c
    assert set(got.as_of) == {newest.as_of.max()}


def test_read_table_casts_and_renames(spark):
    folder = tempfile.mkdtemp(prefix="table-")
    # made-up rows for the test, including an unparseable number
    with open(os.path.join(folder, "t.csv"), "w") as fh:
        fh.write("Id,HS_Class__c,Score,When\n1,2019,3.5,2020-01-02\n2,abc,,2020-13-40\n")
    schema = StructType([StructField("id", StringType()), StructField("hs_class", IntegerType()),
                         StructField("score", DoubleType()), StructField("when", DateType()),
                         StructField("missing", StringType())])
    rows = read_table(spark, folder, schema, {"Id": "id", "HS_Class__c": "hs_class", "Score": "score",
                                              "When": "when"}).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("1", 2019, 3.5, dt.date(2020, 1, 2), None),
                                        ("2", None, None, None, None)]


def test_scan_pushes_filter_and_prunes(spark, small_dir):
    from enrollkit.sources.tables import scan
    df = scan(spark, small_dir, "crm_contacts", ["id", "hs_class__c"], F.col("hs_class__c") >= 2020)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(hs_class__c), GreaterThanOrEqual(hs_class__c,2020)]" in plan
    assert "ReadSchema: struct<id:string,hs_class__c:int>" in plan
    assert df.where(F.col("hs_class__c") < 2020).count() == 0


def test_numbers_and_stacked_snapshots(spark):
    df = spark.createDataFrame([(" 1,200 ", "45%", "x"), ("7", "12.5", "3.25")], "a string, b string, c string")
    got = df.select(to_number("a", "int"), to_number("b", "percent"), to_number("c")).collect()
    assert [tuple(r) for r in got] == [(1200, 0.45, None), (7, 0.125, 3.25)]
    t = spark.createDataFrame([("s1", 2019, 1), ("s1", 2019, 2), ("s2", 2015, 5)], "k string, y int, v int")
    stacked = stack_snapshots({"2020-01-01": t, "2021-01-01": t.drop("y")})
    assert stacked.count() == 6 and stacked.where(F.col("y").isNull()).count() == 3


def test_values_with_line_breaks_over_several_splits(spark, tmp_path):
    values = ["plain", 'a "b" c', "one\ntwo", "one\r\ntwo\r\n", "\n\n", '"\n"', "x" * 900, " padded ", "é, ß", '",\n"', None]
    rows = [(i, values[i % len(values)], values[i * 7 % len(values)]) for i in range(400)]
    names = ["number", "first text", "second"]
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    for k, end in enumerate(("\n", "\r\n")):
        part = [",".join([str(i), quoted(a), quoted(b)]) for i, a, b in rows[k::2]]
        (tmp_path / f"part{k}.csv").write_bytes((end.join([",".join(names), *part]) + end).encode())
    schema = StructType([StructField("number", IntegerType()), StructField("text", StringType()), StructField("second", StringType()),
                         StructField("missing", StringType())])
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, "2000")
    try:
        table = read_table(spark, str(tmp_path), schema, {"first text": "text"})
        assert csv_records(spark, str(tmp_path)).select("block").distinct().count() > 10
        assert sorted(map(tuple, table.collect()), key=str) == sorted(((*r, None) for r in rows), key=str)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
