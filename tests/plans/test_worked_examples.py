"""Tests comparing job output with hand-computed results on a small example dataset.

The dataset has four grids in a row from west to east: A, B, C and D, each one degree wide.
"""

from datetime import UTC, date, datetime, timedelta

import pytest

from gridmatch.catalog import get_batch_jobs
from tests.support.frames import (
    location_text,
    square_ring,
    text_grid,
    typed_grid,
    write_tables,
)
from tests.support.results import run_jobs_concurrently

GRID_RINGS = {code: square_ring(0, column, 1) for column, code in enumerate("ABCD")}
GRID_CENTERS = {code: (0.5, column + 0.5) for column, code in enumerate("ABCD")} | {
    "-": (9.0, 9.0)
}


def _timestamp_on_day(month, day=1):
    return datetime(2024, month, day, tzinfo=UTC)


def _timestamp_at_minute(minutes):
    return _timestamp_on_day(12) + timedelta(minutes=minutes)


def _make_store(store_id, grid_code, **columns):
    return {
        "store_id": store_id,
        "location": location_text(GRID_CENTERS[grid_code]),
        **columns,
    }


def _make_device_point(point_id, device_id, minutes, grid_code):
    event_time, (y, x) = _timestamp_at_minute(minutes), GRID_CENTERS[grid_code]
    return dict(point_id=point_id, device_id=device_id, x=x, y=y, event_time=event_time)


EXAMPLE_TABLES = {
    "store_grids": [
        text_grid(code, GRID_RINGS[code], GRID_CENTERS[code]) for code in GRID_RINGS
    ],
    "poi_grids": [
        typed_grid(c, GRID_RINGS[c], 1 if c in "AB" else 2, GRID_CENTERS[c])
        for c in GRID_RINGS
    ],
    "pois": [
        {"poi_id": poi_id, "location": location}
        for poi_id, location in enumerate(
            [GRID_CENTERS["A"], (0.5, 1.1), GRID_CENTERS["-"]]
        )
    ],
    "stores": [
        _make_store(
            1,
            "A",
            brand_id=1,
            city_code="x",
            on_date=_timestamp_on_day(4),
            off_date=_timestamp_on_day(10),
        ),
        _make_store(
            2, "A", brand_id=1, city_code="x", on_date=_timestamp_on_day(9, 30)
        ),
        _make_store(3, "A", brand_id=2, city_code="x"),
        _make_store(4, "B", brand_id=1, city_code="x"),
    ],
    "store_updates": [
        _make_store(
            4,
            grid_code,
            update_id=month,
            update_time=_timestamp_on_day(month),
            deleted=month == 3,
        )
        for month, grid_code in enumerate("BCCC", 1)
    ],
    "grid_updates": [
        {
            "revision_id": 7,
            "grid_code": "B",
            "retired": True,
            "valid_from": _timestamp_at_minute(30),
        },
        text_grid("E", GRID_RINGS["B"])
        | {"revision_id": 8, "retired": False, "valid_from": _timestamp_at_minute(60)},
    ],
    "raw_points": [
        _make_device_point(1, 1, 0, "A"),
        *[_make_device_point(2, 1, 10, "A")] * 2,
        _make_device_point(3, 1, 20, "B"),
        _make_device_point(4, 1, 60, "B"),
        _make_device_point(5, 2, 0, "A"),
        _make_device_point(6, 2, 30, "B"),
        _make_device_point(7, 2, 31, "-"),
    ],
    "trade_zones": [{"zone_id": 1, "store_id": 4, "ring": GRID_RINGS["B"]}],
}

EXPECTED_ROWS = {
    # The counts are 3, 1, 0, 0, with mean 1 and variance 1.5.
    "grid_hotspots": [
        ("A", 3, pytest.approx(2 / 2**0.5), False),
        ("B", 1, pytest.approx(1 / 1.5**0.5), False),
        ("C", 0, pytest.approx(-2 / 1.5**0.5), False),
        ("D", 0, pytest.approx(-2 / 2**0.5), False),
    ],
    "brand_colocation": [(1, 2, 1, 2, 1, 1.0)],
    "brand_grid_coverage": [("x", 1, 3, 2, 1, 1.0), ("x", 2, 1, 1, 0, 0.5)],
    "open_stores_by_grid_quarter": [
        ("A", date(2024, 4, 1), 1, 0, 1),
        ("A", date(2024, 7, 1), 1, 0, 2),
        ("A", date(2024, 10, 1), 0, 1, 1),
    ],
    "grid_visits": [
        (1, 1, "A", _timestamp_at_minute(0), _timestamp_at_minute(10), 2),
        (1, 2, "B", _timestamp_at_minute(20), _timestamp_at_minute(20), 1),
        (1, 3, "B", _timestamp_at_minute(60), _timestamp_at_minute(60), 1),
        (2, 1, "A", _timestamp_at_minute(0), _timestamp_at_minute(0), 1),
        (2, 2, "B", _timestamp_at_minute(30), _timestamp_at_minute(30), 1),
    ],
    "grid_flows": [("A", "B", 2, 2, (600 + 1800) / 2)],
    "store_grid_history": [
        *((store_id, 1, "A", None, None) for store_id in (1, 2, 3)),
        (4, 1, "B", None, _timestamp_on_day(2)),
        (4, 2, "C", _timestamp_on_day(2), _timestamp_on_day(3)),
        (4, 3, "C", _timestamp_on_day(4), None),
    ],
    "points_match_as_of": [
        (1, _timestamp_at_minute(0), "A", None),
        (2, _timestamp_at_minute(10), "A", None),
        (3, _timestamp_at_minute(20), "B", None),
        (4, _timestamp_at_minute(60), "E", 8),
        (5, _timestamp_at_minute(0), "A", None),
        (6, _timestamp_at_minute(30), "", None),
        (7, _timestamp_at_minute(31), "", None),
    ],
    # Geohash cells at precisions 1-3 are 45, 11.25 and 1.40625 degrees wide.
    # From precision 3, B's POI and B's center fall in different cells.
    "center_index_recall": [
        (1, 12, 2, 2, 1.0),
        (2, 8, 2, 2, 1.0),
        (3, 2, 1, 2, 0.5),
        *((precision, 1, 1, 2, 0.5) for precision in range(4, 13)),
    ],
    "zone_footfall": [(1, 4, date(2024, 12, 1), 3, 2)],
    "district_portrait": [(1, 2, 2, 4, 0.5), (2, 2, 0, 0, None)],
}


@pytest.fixture(scope="module")
def in_the_town(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("town"), **EXAMPLE_TABLES)
    yield from run_jobs_concurrently(
        request, lambda job: get_batch_jobs()[job](spark, data_dir).toArrow()
    )


@pytest.mark.parametrize("job", EXPECTED_ROWS)
def test_job_returns_expected_rows(job, in_the_town):
    rows = in_the_town[job].result().to_pylist()
    assert sorted(tuple(row.values()) for row in rows) == EXPECTED_ROWS[job]
