"""Tests that each job with a SQL definition matches its output, including on edge-case rows."""

import pytest

from tests.comparing import assert_same_rows, run_sql
from voltape.catalog import all_jobs, sql_definition, sql_files

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in sql_files()]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(spark, odd_dir, name):
    expected = run_sql(odd_dir, sql_definition(name))
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, odd_dir), expected)


@pytest.mark.parametrize(
    "name", ["momentum_signal", "trailing_time_vwap", "price_spike_trades"]
)
def test_splitting_large_groups_preserves_results(spark, data_root, group_limit, name):
    group_limit(100)
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(data_dir, sql_definition(name))
    )
