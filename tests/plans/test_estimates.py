"""Test that sketches and samples stay within their documented error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import desc

from gridmatch.catalog import get_batch_jobs
from gridmatch.definitions import prepend_shared_ctes
from gridmatch.plans.audit.sampling import sample_per_grid
from gridmatch.plans.geohashes import load
from gridmatch.plans.movement import presence
from gridmatch.sources.tables import POI_GRIDS, POIS, RAW_POINTS, STORE_GRIDS, read
from tests.support import brute_force
from tests.support.frames import collect_by_key, frame, square_ring, text_grid
from tests.support.odd_tables import START_TIME
from tests.support.results import run_sql

JOBS = get_batch_jobs()


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _run_exact_sql(sql, data_dir):
    return [
        tuple(row.values())
        for row in run_sql(prepend_shared_ctes(sql), data_dir).to_pylist()
    ]


@pytest.fixture(scope="module", params=["odd rows", "more cells than counters"])
def places(request, odd):
    if request.param == "odd rows":
        return [poi["location"] for poi in odd["pois"]]
    rng = Random(0)
    scattered = [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(60_000)]
    duplicates = [
        position
        for copies, position in enumerate(scattered[:150])
        for _ in range(copies)
    ]
    return (
        rng.sample(scattered + duplicates, len(scattered) + len(duplicates))
        + [(1.0, 1.0)] * 30_000
    )


def _make_pois_and_geohash_counts(spark, positions, precision):
    pois = frame(
        spark, POIS.ddl, [{"poi_id": i, "location": p} for i, p in enumerate(positions)]
    )
    valid_positions = filter(brute_force.is_valid, positions)
    return pois, Counter(
        brute_force.geohash(position, precision) for position in valid_positions
    )


def test_hot_cell_estimates_are_within_error_bounds(spark, places):
    pois, counts = _make_pois_and_geohash_counts(spark, places, 7)
    estimates = collect_by_key(load.find_hot_cells(pois), "geohash", "row_estimate")
    total = counts.total()
    assert estimates.keys() >= {
        cell for cell, count in counts.items() if count >= total / 1000
    }
    for cell, estimate in estimates.items():
        assert counts[cell] >= total / 2000 >= abs(estimate - counts[cell])


def test_geohash_ranges_are_contiguous_and_balanced(spark, places):
    pois, counts = _make_pois_and_geohash_counts(spark, places, 12)
    range_ids, lower_bounds, upper_bounds, sizes = zip(
        *sorted(load.compute_balanced_ranges(pois).collect())
    )
    assert range_ids == tuple(range(len(range_ids))) and len(range_ids) <= 32
    assert (None, *upper_bounds) == (*lower_bounds, None)
    for lower, upper, size in zip(lower_bounds, upper_bounds, sizes):
        cell_counts = [
            count
            for cell, count in counts.items()
            if (lower or "") <= cell < (upper or "~")
        ]
        assert size == sum(cell_counts)
        assert size - max(cell_counts) <= 1.25 * counts.total() / 32


def test_load_percentiles_are_within_rank_error(spark, data_dir):
    poi_counts = [
        count
        for (count,) in _run_exact_sql("SELECT poi_count FROM typed_loads", data_dir)
    ]
    rows = sorted(JOBS["approx_grid_load_quantiles"](spark, data_dir).collect())
    assert [row.p for row in rows] == list(range(1, 100))
    for percentile, value, grid_count in rows:
        assert value in poi_counts and grid_count == len(poi_counts)
        assert 100 * sum(count < value for count in poi_counts) <= (
            percentile + 0.5
        ) * len(poi_counts)
        assert 100 * sum(count <= value for count in poi_counts) >= (
            percentile - 0.5
        ) * len(poi_counts)


def test_distinct_device_estimates_are_within_error_bounds(spark, data_dir):
    sql = """
        SELECT grid_code, count(DISTINCT event_time::DATE), count(DISTINCT device_id)
        FROM track_steps WHERE grid_code IS NOT NULL GROUP BY grid_code"""
    estimates = JOBS["approx_devices_per_grid"](spark, data_dir)
    assert collect_by_key(estimates, "grid_code", "day_count", "device_estimate") == {
        code: (day_count, pytest.approx(device_count, rel=0.05, abs=2))
        for code, day_count, device_count in _run_exact_sql(sql, data_dir)
    }


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    rows = [(i, i, 0.5, 0.5, None, START_TIME, START_TIME) for i in range(100_000)]
    grids = frame(spark, STORE_GRIDS.ddl, [text_grid("G", square_ring(0, 0, 1))])
    sketches = presence.build_daily_device_sketches(
        frame(spark, RAW_POINTS.ddl, rows), grids
    )
    assert len(sketches.first().devices) < 10_000
    assert presence.estimate_distinct_devices(sketches).first() == (
        "G",
        1,
        pytest.approx(1e5, rel=0.05),
    )


def test_samples_are_uniform_weighted_and_deterministic(spark, data_dir):
    poi_ids_by_grid = defaultdict(list)
    sql = "SELECT grid_code, poi_id FROM poi_points JOIN typed_homes USING (place)"
    for code, poi_id in sorted(_run_exact_sql(sql, data_dir)):
        poi_ids_by_grid[code].append(poi_id)
    sample = sorted(JOBS["sample_pois_per_grid"](spark, data_dir).collect())
    assert [(code, number, weight) for code, number, _, weight in sample] == [
        (code, number + 1, len(ids) / len(ids[:3]))
        for code, ids in poi_ids_by_grid.items()
        for number in range(len(ids[:3]))
    ]
    assert len({row.poi_id for row in sample}) == len(sample)
    downsampled = [
        (poi_ids_by_grid[code], poi_id)
        for code, _, poi_id, weight in sample
        if weight > 1
    ]
    ranks = [(ids.index(poi_id) + 0.5) / len(ids) for ids, poi_id in downsampled]
    assert sum(ranks) / len(ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(ranks))
    )

    pois, grids = read(spark, data_dir, POIS, POI_GRIDS)
    assert (
        sorted(sample_per_grid(pois.orderBy(desc("address")), grids).collect())
        == sample
    )
