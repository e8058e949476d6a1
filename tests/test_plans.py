"""Physical plans: no row-at-a-time Python, no pairing of every row with every row, one
shuffle for the spell chain."""

import inspect
import re

import pytest

from enrollkit import jobs

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF"]
# jobs that write files or run streams as part of building their result
SKIP = {"crm_backup_snapshot", "warehouse_refresh", "streaming_student_first_seen",
        "streaming_extract_validation"}
NAMES = [n for n, f in vars(jobs).items()
         if inspect.isfunction(f) and f.__module__ == "enrollkit.jobs" and not n.startswith("_")
         and n not in SKIP]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_or_cross_products(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_spell_chain_shuffles_once(spark, small_dir):
    plan = _plan(jobs.merge_overlapping_islands(spark, small_dir))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.gap_islands(spark, small_dir))
    assert "PushedFilters: [IsNotNull(record_found_y_n), EqualTo(record_found_y_n,Y)" in plan
    assert "requester_return_field" not in plan.split("ReadSchema:")[1].split("\n")[0]
