"""Each job with a reference statement returns the same rows as DuckDB does."""

import pytest

from compare import diff
from enrollkit import jobs
from enrollkit.plans import reference_sql

NAMES = reference_sql.names()


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_dir, name):
    assert diff(getattr(jobs, name)(spark, small_dir), small_dir, reference_sql.text(name)) == ""


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, name):
    assert diff(getattr(jobs, name)(spark, odd_dir), odd_dir, reference_sql.text(name)) == ""
