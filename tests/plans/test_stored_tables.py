"""Tests for the stored grid lookup, the readings archive and incremental merges into the POI table."""

from datetime import timedelta

import pytest

from gridmatch.cli import main
from gridmatch.plans.changes.pois import PoiTable
from gridmatch.plans.lookups.stored import StoredLookup, write_lookup
from gridmatch.plans.matching.first_match import SearchStrategy
from gridmatch.plans.matching.stores import enrich_stores
from gridmatch.plans.movement.archive import MapWindow, search_archive
from gridmatch.sources.csv_files import POI_HEADER
from gridmatch.sources.tables import (
    POI_GRIDS,
    POI_LINES,
    POIS,
    RAW_POINTS,
    STORE_GRIDS,
    STORES,
)
from tests.support.frames import (
    collect_by_key,
    frame,
    square_ring,
    text_grid,
    typed_grid,
    write_parquet_file,
)
from tests.support.odd_tables import START_TIME


@pytest.mark.parametrize("precision", [1, 7, 12])
def test_stored_lookup_agrees_with_direct_match_at_any_precision(
    spark, odd_dir, tmp_path, precision
):
    stores = STORES.read(spark, odd_dir)
    grids = STORE_GRIDS.read(spark, odd_dir)
    write_lookup(grids, f"{tmp_path}/lookup", precision)
    matched = StoredLookup(spark, f"{tmp_path}/lookup").match(
        stores, "store_id", ["location"]
    )
    complete_matches, center_matches = (
        collect_by_key(
            enrich_stores(stores, grids, strategy, precision), "store_id", "grid_code"
        )
        for strategy in (SearchStrategy.COMPLETE, SearchStrategy.CENTER)
    )
    expected = {
        store_id: (complete_matches[store_id], center_matches[store_id])
        for store_id in complete_matches
    }
    assert (
        collect_by_key(matched, "record_id", "grid_code", "center_grid_code")
        == expected
    )
    with pytest.raises(ValueError, match="precision"):
        write_lookup(grids, f"{tmp_path}/other", 13)


@pytest.mark.parametrize(
    ("table", "grid"), [(STORE_GRIDS, text_grid), (POI_GRIDS, typed_grid)]
)
def test_lookup_commands_support_lon_first(spark, tmp_path, table, grid):
    write_parquet_file(
        tmp_path / "grids",
        table,
        [grid("G", square_ring(121, 31, 1), center=(121.5, 31.5))],
    )
    write_parquet_file(
        tmp_path / "stores", STORES, [{"store_id": 1, "location": "121.5,31.5"}]
    )
    for command in (
        "build-lookup --grids {0}/grids --precision 3 --lon-first --output {0}/lookup",
        "match-lookup --lookup {0}/lookup --points {0}/stores --key store_id"
        " --coordinates location --lon-first --output {0}/out",
    ):
        main([arg.format(tmp_path) for arg in command.split()])
    assert spark.read.parquet(f"{tmp_path}/out").collect() == [(1, "wtw", "G", "G")]


def test_archive_search_respects_bounds_and_prunes_partitions(spark, tmp_path):
    hour = timedelta(hours=1)
    points = [
        (1, -0.0, 1.0, 0),
        (1, -0.0, 1.0, 0),
        (2, 0.5, 0.5, 1),
        (3, 0.5, 180.0, 0),
    ]
    points += [
        (4, 0.5, -179.0, 0),
        (5, 0.5, 100.0, 0),
        (6, 0.5, 0.5, 72),
        (7, 95.0, 0.5, 0),
    ]
    readings = [
        dict(point_id=i, y=y, x=x, event_time=START_TIME + n * hour)
        for i, y, x, n in points
    ]
    write_parquet_file(tmp_path / "readings", RAW_POINTS, readings)
    main(
        [
            "archive",
            "--readings",
            f"{tmp_path}/readings",
            "--output",
            f"{tmp_path}/archive",
        ]
    )

    # Deliberately corrupt files in partitions that should be pruned, so opening them fails the search.
    *_, last_day_dir = sorted(tmp_path.glob("archive/day=*"))
    for partition_dir in (last_day_dir, *tmp_path.rglob("region_x=2")):
        next(partition_dir.rglob("*.parquet")).write_text("not Parquet")
    windows = [MapWindow(0, 1, 0, 1, START_TIME, START_TIME + n * hour) for n in (1, 2)]
    windows.append(MapWindow(0, 1, 170, -170, START_TIME, START_TIME + hour))
    result = search_archive(spark, f"{tmp_path}/archive", windows).select(
        "window_no", "point_id"
    )
    assert sorted(result.collect()) == [(1, 1), (2, 1), (2, 2), (3, 3), (3, 4)]

    window_arg = "--window=-1,1,179,180,2025-03-03,2025-03-03T01:00"
    main(
        [
            "search",
            "--archive",
            f"{tmp_path}/archive",
            window_arg,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert [
        row.point_id for row in spark.read.parquet(f"{tmp_path}/out").collect()
    ] == [3]


@pytest.mark.parametrize("greatest_id", [9, 2**63 - 1])
def test_merge_inserts_each_new_poi_exactly_once(
    spark, tmp_path, monkeypatch, greatest_id
):
    # Synthetic test data. A step of 0.0004 degrees is 44 meters.
    expected_outcomes = {
        "  élm   ROAD ,0.5004,0.5,1": ("known", 7, None, "G"),
        "élm road,0.5008,0.5,": ("added", None, 1, "G"),
        "Élm Road,0.5016,0.5,": ("repeat", None, 1, "G"),
        "élm road,0.5012,0.5,": ("repeat", None, 1, "G"),
        "elm road,0.5,0.5,4": ("added", None, 4, "G"),
        " ,-0.0,5,": ("known", 8, None, ""),
        ",0.00001,5,": ("added", None, 6, ""),
        '"",1e-5,5,': ("repeat", None, 6, ""),
    }
    raw_lines = [*expected_outcomes, POI_HEADER, "broken"]
    lines = frame(
        spark,
        POI_LINES.ddl,
        [(n, f"{n % 2}.csv", line) for n, line in enumerate(raw_lines)],
    )
    grids = frame(spark, POI_GRIDS.ddl, [typed_grid("G", square_ring(0, 0, 1))])
    existing = [
        (greatest_id, "Élm Road", (0.5, 0.5)),
        (7, "élm road", (0.5, 0.5)),
        (8, None, (0, 5)),
    ]
    table = PoiTable(spark, str(tmp_path))
    table.load(frame(spark, POIS.ddl, existing))
    with monkeypatch.context() as patch:
        patch.setattr(table, "_add_last_batch", lambda: None)
        table.merge(lines, grids)

    for _ in range(2):
        outcomes = table.merge(lines, grids)
        assert collect_by_key(outcomes, *outcomes.columns) == dict(
            enumerate(expected_outcomes.values())
        )
        pois = collect_by_key(
            table.read(), "poi_id", "address", "district_code", "grid_code"
        )
        inserted = [
            pois[poi_id] for poi_id in sorted(pois.keys() - {greatest_id, 7, 8})
        ]
        assert inserted == [
            ("élm road", None, "G"),
            ("elm road", 4, "G"),
            (None, None, ""),
        ]
