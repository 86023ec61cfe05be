"""Tests comparing jobs with their reference SQL definitions and running every job on empty tables."""

import pytest

from gridmatch.catalog import get_batch_jobs
from gridmatch.definitions import load_sql_definitions
from tests.support.results import assert_same_rows, run_sql, run_jobs_concurrently

JOBS = get_batch_jobs()
DEFINITIONS = load_sql_definitions()


def _make_job_runner(spark, data_dir):
    return lambda job: JOBS[job](spark, data_dir).toArrow()


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, sample_dir):
    yield from run_jobs_concurrently(request, _make_job_runner(spark, sample_dir))


@pytest.fixture(scope="module")
def on_odd_tables(request, shuffling_spark, odd_dir):
    yield from run_jobs_concurrently(
        request, _make_job_runner(shuffling_spark, odd_dir)
    )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    yield from run_jobs_concurrently(request, _make_job_runner(spark, empty_dir))


@pytest.mark.parametrize("job", DEFINITIONS)
def test_job_matches_sql_on_sample_tables(job, on_sample_tables, sample_dir):
    expected = run_sql(DEFINITIONS[job], sample_dir)
    assert len(expected)
    assert_same_rows(on_sample_tables[job].result(), expected)


@pytest.mark.parametrize("job", DEFINITIONS)
def test_job_matches_sql_on_edge_cases_without_broadcasts(job, on_odd_tables, odd_dir):
    expected = run_sql(DEFINITIONS[job], odd_dir)
    assert len(expected)
    assert_same_rows(on_odd_tables[job].result(), expected)


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_empty_tables(job, on_empty_tables):
    fixed_row_counts = {"match_summary": 1, "center_index_recall": 12}
    assert len(on_empty_tables[job].result()) == fixed_row_counts.get(job, 0)
