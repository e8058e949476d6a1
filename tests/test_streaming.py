"""Streaming jobs give the batch answer, and a rerun on the same checkpoint changes nothing."""

import datetime as dt
import glob
import os
import re
import tempfile

import pandas as pd

from enrollkit import jobs
from enrollkit.streaming import extract_stream
from enrollkit.sources.sinks import PART
from enrollkit.sources.tables import load


def _stream(spark, data_dir):
    schema = load(spark, data_dir, "enrollment_detail").schema
    return extract_stream.read_lines(spark, data_dir, "enrollment_detail.parquet", schema)


def test_first_seen_equals_batch_and_survives_rerun(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="first-seen-")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    extract_stream.run_student_first_seen(_stream(spark, odd_dir), out, ckpt)
    first = extract_stream.student_first_seen(spark, out)
    batch = extract_stream.first_seen_aggregate(load(spark, odd_dir, "enrollment_detail"))
    assert first.exceptAll(batch).count() == 0 and batch.exceptAll(first).count() == 0
    # a restart with nothing new keeps the same result
    extract_stream.run_student_first_seen(_stream(spark, odd_dir), out, ckpt)
    again = extract_stream.student_first_seen(spark, out)
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0


def test_a_batch_rewrites_only_the_parts_of_its_students(spark, small_dir, tmp_path):
    lines = load(spark, small_dir, "enrollment_detail")
    source, out, progress = (str(tmp_path / name) for name in ("in", "out", "progress"))
    known = lines.select("your_unique_identifier").distinct().orderBy("your_unique_identifier").limit(2)
    parts = lambda: {f for f in glob.glob(f"{out}/{PART}=*/*.parquet")}
    lines.write.parquet(source)
    run = lambda: extract_stream.run_student_first_seen(extract_stream.read_lines(spark, source, "*.parquet", lines.schema), out, progress)
    run()
    before = parts()
    again = lines.join(known, "your_unique_identifier", "left_semi").select(lines.columns)
    again.write.mode("append").parquet(source)
    run()
    folders = lambda files: {os.path.dirname(f) for f in files}
    assert len(folders(before)) > 10 and 1 <= len(folders(before - parts())) <= 2
    want = extract_stream.first_seen_aggregate(spark.read.parquet(source))
    found = extract_stream.student_first_seen(spark, out)
    assert sorted(found.collect()) == sorted(want.collect())


def _valid_date(s):
    if s is None or not re.fullmatch(r"[0-9]{8}", s.strip()):
        return None
    try:
        return dt.datetime.strptime(s.strip(), "%Y%m%d").date()
    except ValueError:
        return None


def _reason(r):
    if r.record_found_y_n not in ("Y", "N"):
        return "found_flag"
    if r.record_found_y_n == "N":
        return None
    if r.college_code_branch is None or not re.fullmatch(r"[0-9]{6}-[0-9]{2}", r.college_code_branch):
        return "college_code"
    if r.graduated == "N":
        b, e = _valid_date(r.enrollment_begin), _valid_date(r.enrollment_end)
        if b is None or e is None or e < b:
            return "term_dates"
    if r.graduated == "Y" and _valid_date(r.graduation_date) is None:
        return "award_date"
    if r.graduated not in ("Y", "N"):
        return "graduated_flag"
    return None


def test_validation_quarantines_with_first_reason(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="validate-")
    raw, quarantine, ckpt = (os.path.join(base, n) for n in ("raw", "quarantine", "ckpt"))
    extract_stream.run_validation(_stream(spark, odd_dir), raw, quarantine, ckpt)
    got = {(r.extract_file, r.line_no): r.reason
           for r in spark.read.parquet(quarantine).select("extract_file", "line_no", "reason").collect()}
    pdf = pd.read_parquet(os.path.join(odd_dir, "enrollment_detail.parquet"))
    pdf = pdf.astype(object).where(pdf.notna(), None)
    expected = {}
    for r in pdf.itertuples():
        reason = _reason(r)
        if reason:
            expected[(r.extract_file, r.line_no)] = reason
    assert got == expected
    valid = spark.read.parquet(raw).count()
    assert valid + len(got) == len(pdf)
    # replaying after a stop adds nothing
    extract_stream.run_validation(_stream(spark, odd_dir), raw, quarantine, ckpt)
    assert spark.read.parquet(raw).count() == valid


def test_a_table_in_a_folder_of_files_is_streamed(spark, tmp_path):
    rows = [("a.csv", 1, dt.date(2020, 1, 1), "7_", "Y"), ("a.csv", 2, dt.date(2020, 1, 1), "8_", "N"), ("b.csv", 1, dt.date(2021, 1, 1), "7_", "N")]
    schema = "extract_file string, line_no int, as_of date, your_unique_identifier string, record_found_y_n string"
    spark.createDataFrame(rows, schema).repartition(2).write.parquet(str(tmp_path / "enrollment_detail.parquet"))
    found = jobs.streaming_student_first_seen(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [("7_", dt.date(2020, 1, 1), dt.date(2021, 1, 1), 2, True),
                                         ("8_", dt.date(2020, 1, 1), dt.date(2020, 1, 1), 1, False)]
