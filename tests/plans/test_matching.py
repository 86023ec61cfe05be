"""Tests for the output and query plans of the matching jobs."""

import csv
import re

import pytest

from gridmatch.catalog import get_batch_jobs
from gridmatch.plans.districts.queries import district_partitioned_write
from gridmatch.plans.ingest.queries import (
    raw_points_to_geometry,
    store_location_validation,
)
from gridmatch.plans.lookups.build import cover_index, store_lookup
from gridmatch.plans.matching.first_match import SearchStrategy
from gridmatch.plans.matching.reports import build_match_report, write_report
from gridmatch.plans.matching.resumable import ResumableMatch
from gridmatch.plans.matching.stores import enrich_stores
from gridmatch.plans.movement.presence import match_area_hashes
from gridmatch.sources.tables import (
    POI_GRIDS,
    POIS,
    RAW_POINTS,
    STORE_GRIDS,
    STORE_LISTINGS,
    STORES,
    read,
)
from tests.support import brute_force
from tests.support.frames import (
    collect_by_key,
    frame,
    square_ring,
    text_grid,
    typed_grid,
)
from tests.support.odd_tables import START_TIME
from tests.support.results import assert_same_rows


def _make_single_poi_report(spark, strategy, precision):
    pois = frame(spark, POIS.ddl, [(1, 'a, "b"\nc', (42.605, -5.603), 7)])
    grids = frame(
        spark, POI_GRIDS.ddl, [typed_grid("G", square_ring(42, -6, 1), 9, (42.5, -5.5))]
    )
    return build_match_report(pois, grids, strategy, precision)


def test_report_is_written_as_single_csv_without_header(spark, tmp_path):
    report = _make_single_poi_report(spark, SearchStrategy.COMPLETE, 5)
    write_report(report, str(tmp_path / "report"), single_file=True)
    [file] = tmp_path.glob("report/*.csv")
    polygon = "POLYGON ((-6 43, -6 42, -5 42, -5 43, -6 43))"
    assert list(csv.reader(file.read_text().splitlines(keepends=True))) == [
        ["ezs42", 'a, "b"\nc', "POINT (-5.603 42.605)", polygon, "42.5,-5.5", "9"]
    ]
    with pytest.raises(FileExistsError):
        write_report(report, str(tmp_path / "report"))


def test_empty_report_is_logged_and_not_written(spark, tmp_path, caplog):
    report = _make_single_poi_report(spark, SearchStrategy.CENTER, 5)
    assert write_report(report, str(tmp_path / "report")).isEmpty()
    assert "No POI lies in any grid" in caplog.text
    assert not (tmp_path / "report").exists()


def test_enriches_stores_without_ids_in_lon_first_order(spark):
    locations = ["121.5,31.5", "121.5,31.5", "31.5,121.5"]
    stores = frame(
        spark, STORE_LISTINGS.ddl, [{"location": text} for text in locations]
    )
    grids = frame(spark, STORE_GRIDS.ddl, [text_grid("G", square_ring(121, 31, 1))])
    enriched = enrich_stores(stores, grids, unmatched_value="none", lon_first=True)
    assert enriched.columns == [*STORE_LISTINGS.columns, "grid_code"]
    assert sorted(row.grid_code for row in enriched.collect()) == ["G", "G", "none"]


def test_store_lookup_deduplicates_by_latest_update_time(spark):
    update_times = {1: START_TIME, 2: START_TIME, 3: None}
    stores = [
        {"store_id": i, "location": "1,2", "update_time": time}
        for i, time in update_times.items()
    ]
    lookup = store_lookup(frame(spark, STORES.ddl, stores), last_by=["update_time"])
    assert lookup.select("store_id", "store_count").collect() == [(2, 3)]


def test_matches_geohash_only_readings_at_every_precision(either_spark):
    rings = {
        "B": square_ring(0, 0, 1),
        "A": square_ring(0, 0, 1),
        "C": square_ring(1, 0, 2),
    }
    grids = frame(
        either_spark, STORE_GRIDS.ddl, [text_grid(*grid) for grid in rings.items()]
    )
    readings = [
        {"point_id": -1, "area_hash": "s0000000", "x": 1.0, "y": 1.0},
        {"point_id": -2},
    ]
    readings += [
        {"point_id": -3, "area_hash": "not a hash"},
        {"point_id": -4, "area_hash": "zz"},
    ]
    readings += [
        {"point_id": n, "area_hash": " S" + "0" * (n - 1)} for n in range(1, 13)
    ] * 2
    matched = match_area_hashes(frame(either_spark, RAW_POINTS.ddl, readings), grids)
    assert collect_by_key(
        matched, "point_id", "grid_code", "cell_share", "grid_count", "problem"
    ) == {
        -3: ("", 0, 0, "invalid_geohash"),
        -4: ("", 0, 0, "no_grid"),
        1: ("C", pytest.approx(4 / 45**2), 3, None),
        2: ("C", pytest.approx(4 / (11.25 * 5.625)), 3, None),
        3: ("A", pytest.approx(1 / 1.40625**2), 3, None),
        **dict.fromkeys(range(4, 13), ("A", pytest.approx(1), 2, None)),
    }


@pytest.mark.parametrize(
    ("job", "lookups"),
    [
        ("enrich_stores_center_index", {"grid_buckets": "grid_buckets_build"}),
        ("enrich_stores_complete", {"cover_index": "grid_cover_index"}),
        (
            "points_through_lookups",
            {"store_lookup": "store_lookup_build", "grid_lookup": "grid_lookup_build"},
        ),
    ],
)
def test_stored_lookups_give_same_result_as_direct_match(
    either_spark, odd_dir, tmp_path, job, lookups
):
    jobs = get_batch_jobs()
    paths = {option: str(tmp_path / option) for option in lookups}
    for option, build_job in lookups.items():
        jobs[build_job](either_spark, odd_dir, paths[option])
    expected = jobs[job](either_spark, odd_dir).toArrow()
    assert_same_rows(jobs[job](either_spark, odd_dir, **paths).toArrow(), expected)


def test_cover_index_of_large_grid_is_spread_across_partitions(spark):
    index_df = cover_index(
        frame(spark, STORE_GRIDS.ddl, [text_grid("G", square_ring(0, 0, 30))]), 5
    )
    partition_sizes = (
        index_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert len(partition_sizes) == 8 and max(n for _, n in partition_sizes) < 683**2 / 5


def test_summary_logs_when_nothing_matches(spark, empty_dir, caplog):
    assert set(get_batch_jobs()["match_summary"](spark, empty_dir).first()) == {0}
    assert "No POI lies in any grid" in caplog.text


def test_match_resumes_after_interruption(spark, odd, odd_dir, tmp_path, monkeypatch):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    def simulate_crash(*_):
        raise InterruptedError

    tables = read(spark, odd_dir, POIS, POI_GRIDS)
    ResumableMatch(spark, str(tmp_path)).run(*tables, steps=3, stop_after=1)
    failing_match = ResumableMatch(spark, str(tmp_path))
    first_step_count = failing_match.published().count()
    first_step_mtimes = get_file_mtimes()
    assert 0 < first_step_count < len({poi["poi_id"] for poi in odd["pois"]})

    monkeypatch.setattr(failing_match.ledger, "commit", simulate_crash)
    with pytest.raises(InterruptedError):
        failing_match.run(*tables)
    assert failing_match.published().count() == first_step_count

    resumed_match = ResumableMatch(spark, str(tmp_path))
    resumed_match.run(*tables, steps=2)
    grid_by_poi = brute_force.match_pois_to_grids(odd["pois"], odd["poi_grids"])
    expected = {
        poi["poi_id"]: grid_by_poi.get(poi["poi_id"], "") for poi in odd["pois"]
    }
    assert collect_by_key(resumed_match.published(), "poi_id", "grid_code") == expected

    final_mtimes = get_file_mtimes()
    resumed_match.run(*tables)
    assert first_step_mtimes.items() < final_mtimes.items() == get_file_mtimes().items()


def test_readings_are_either_stored_or_quarantined(spark, odd, odd_dir, tmp_path):
    points = raw_points_to_geometry(spark, odd_dir, str(tmp_path)).select("point_id")
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).select("point_id")
    ids = sorted(point_id for (point_id,) in points.union(quarantine).collect())
    assert ids == sorted({reading["point_id"] for reading in odd["raw_points"]})


def test_rejected_stores_are_quarantined_with_all_columns(spark, odd_dir, tmp_path):
    validation_df = store_location_validation(spark, odd_dir, str(tmp_path))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantine.count() == validation_df.where("problem IS NOT NULL").count() > 0
    assert quarantine.drop("problem").exceptAll(STORES.read(spark, odd_dir)).isEmpty()


def test_pois_and_grids_are_partitioned_by_bucket(spark, odd_dir, tmp_path):
    counts = district_partitioned_write(spark, odd_dir, str(tmp_path)).collect()
    for table, count_column in (("pois", "poi_rows"), ("poi_grids", "grid_rows")):
        partitions = {
            directory.name for directory in tmp_path.glob(f"{table}/bucket=*")
        }
        assert partitions == {
            f"bucket={district.bucket}" for district in counts if district[count_column]
        }


def _plan(spark, job, data_dir, capsys):
    get_batch_jobs()[job](spark, data_dir).explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job", ["match_by_district", "enrich_stores_complete", "unmatched_pois"]
)
def test_matching_uses_equi_joins_without_python_udfs(
    either_spark, odd_dir, capsys, job
):
    plan = _plan(either_spark, job, odd_dir, capsys)
    assert not re.search("NestedLoop|Cartesian|EvalPython|InPandas", plan)


def test_small_grid_layer_avoids_shuffling_points(spark, odd_dir, capsys):
    assert "hashpartitioning" not in _plan(
        spark, "enrich_stores_complete", odd_dir, capsys
    )


def test_unused_columns_are_pruned(spark, odd_dir, capsys):
    assert "address" not in _plan(spark, "match_all_containing_grids", odd_dir, capsys)


def test_polygon_wkt_is_built_after_join_and_not_stored_in_index(spark, capsys):
    _make_single_poi_report(spark, SearchStrategy.COMPLETE, 5).explain("formatted")
    *before_last_join, after_last_join = capsys.readouterr().out.split("Join type")
    assert "POLYGON" in after_last_join and "grid_location" not in "".join(
        before_last_join
    )
