"""Helpers to run jobs concurrently, execute their SQL definitions and compare the results."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

_MAX_CONCURRENT_JOBS = 4


def run_jobs_concurrently(
    request, run_job: Callable[[str], pa.Table]
) -> Iterator[dict[str, Future]]:
    """Submit the ``job`` parameter of each selected test that uses the calling fixture.

    Yields futures keyed by job name. A job on small tables leaves most cores idle, so several
    run concurrently.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    job_names = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize_value(value):
        return (
            value.timestamp().as_integer_ratio()
            if isinstance(value, datetime)
            else value
        )

    def sort_key(row: tuple) -> tuple:
        exact_values = [value for value in row if not isinstance(value, float)]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    columns = (map(normalize_value, column.to_pylist()) for column in table.columns)
    return sorted(zip(*columns), key=sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order and floating-point rounding errors."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        approx_row = tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"
