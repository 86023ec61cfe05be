"""Tests comparing overlaps, outlines and repairs with an exact geometry reference."""

from itertools import combinations, product
from random import Random

import pyarrow as pa
import pytest

from gridmatch.kernels import outlines
from gridmatch.plans.districts.extent import dissolve_districts
from gridmatch.plans.districts.queries import district_outlines
from gridmatch.plans.shapes import queries
from gridmatch.plans.shapes.repair import repair_layer
from gridmatch.sources.tables import POI_GRIDS
from tests.support import brute_force
from tests.support.frames import collect_by_key, frame, square_ring, typed_grid
from tests.support.odd_tables import CELL_SIZE


@pytest.fixture(scope="module")
def simple_grids(odd):
    rings = brute_force.get_valid_rings(odd["poi_grids"])
    return {code: ring for code, ring in rings.items() if brute_force.is_simple(ring)}


@pytest.fixture(scope="module")
def simple_zones(odd):
    rings = {
        zone["zone_id"]: zone["ring"] for zone in odd["trade_zones"] if zone["ring"]
    }
    valid_rings = {
        key: ring for key, ring in rings.items() if all(map(brute_force.is_valid, ring))
    }
    return {
        key: ring for key, ring in valid_rings.items() if brute_force.is_simple(ring)
    }


@pytest.fixture(scope="module")
def probes():
    rng = Random(0)
    return [
        (rng.uniform(-6, 8) * CELL_SIZE, rng.uniform(-6, 6) * CELL_SIZE)
        for _ in range(800)
    ]


def _get_overlap_ratios(pairs):
    """Map the keys of each overlapping pair to its intersection area as a fraction of each ring's area."""
    ratios_by_pair = {}
    for (a, ring_a), (b, ring_b) in pairs:
        overlap_area = brute_force.intersection_area(ring_a, ring_b)
        ratios = [
            overlap_area and overlap_area / abs(brute_force.signed_area(r))
            for r in (ring_a, ring_b)
        ]
        if max(ratios) >= 0.001:
            ratios_by_pair[a, b] = pytest.approx(
                list(map(float, ratios)), rel=1e-6, abs=0
            )
    return ratios_by_pair


def _found(pairs_df):
    return {(a, b): ratios for a, b, *ratios in pairs_df.collect()}


def test_overlap_pairs(either_spark, odd_dir, simple_grids):
    expected = _get_overlap_ratios(combinations(sorted(simple_grids.items()), 2))
    assert _found(queries.grid_overlap_pairs(either_spark, odd_dir)) == expected


def test_crosswalk(spark, odd_dir, simple_grids):
    expected = _get_overlap_ratios(product(simple_grids.items(), repeat=2))
    assert _found(queries.grid_crosswalk(spark, odd_dir)) == expected


def test_zone_coverage(spark, odd_dir, simple_zones, simple_grids):
    coverage = queries.zone_grid_coverage(spark, odd_dir)
    expected = _get_overlap_ratios(product(simple_zones.items(), simple_grids.items()))
    assert (
        _found(coverage.select("zone_id", "grid_code", "zone_share", "grid_share"))
        == expected
    )


def test_district_outline_equals_union_of_its_grids(
    either_spark, odd, odd_dir, simple_grids, probes
):
    districts = {grid["grid_code"]: grid["district_code"] for grid in odd["poi_grids"]}
    rows = district_outlines(either_spark, odd_dir).collect()
    assert {row.district_code for row in rows} == {
        districts[c] for c in simple_grids
    } - {None}
    for district, grid_count, area, outline in rows:
        members = {
            code: ring
            for code, ring in simple_grids.items()
            if districts[code] == district
        }
        polygons = brute_force.parse_multipolygon(outline)
        enclosed_area = sum(
            brute_force.signed_area(ring) for polygon in polygons for ring in polygon
        )
        assert (grid_count, area) == (len(members), pytest.approx(float(enclosed_area)))
        for point in probes:
            is_covered = bool(brute_force.containing(members, point))
            assert brute_force.multipolygon_contains(polygons, point) == is_covered


def test_clean_tiling_across_many_tiles_dissolves_without_edge_clipping(
    spark, monkeypatch
):
    def fail_if_called(*_: pa.Array) -> pa.Array:
        raise AssertionError("an edge went to Python")

    monkeypatch.setattr(outlines, "exposed_pieces", fail_if_called)
    cells = set(product(range(3), repeat=2)) - {(1, 1)}
    grids = [typed_grid(f"{y} {x}", square_ring(y, x, 1), district=1) for y, x in cells]
    [dissolved] = dissolve_districts(frame(spark, POI_GRIDS.ddl, grids)).collect()
    [polygon] = brute_force.parse_multipolygon(dissolved.outline)
    assert (dissolved.area, [brute_force.signed_area(ring) for ring in polygon]) == (
        8,
        [9, -1],
    )


def test_repaired_layer_preserves_coverage_without_overlaps(
    spark, odd_dir, simple_grids, probes
):
    repaired = collect_by_key(
        queries.grid_layer_repair(spark, odd_dir), "grid_code", "repairs", "outline"
    )
    cells = [
        brute_force.parse_multipolygon(outline)
        for _, outline in repaired.values()
        if outline
    ]
    restored_codes = {
        code for code, (repairs, _) in repaired.items() if "restored" in repairs
    }
    reference_rings = {
        code: ring for code, ring in simple_grids.items() if code not in restored_codes
    }
    for point in probes:
        match_count = sum(
            brute_force.multipolygon_contains(cell, point) for cell in cells
        )
        assert (
            match_count == 1
            if brute_force.containing(reference_rings, point)
            else match_count <= 1
        )


def test_each_defect_type_is_repaired_and_labeled(spark):
    cells = {
        (y, x): square_ring(y * CELL_SIZE, 100 + x * CELL_SIZE, CELL_SIZE)
        for y in range(3)
        for x in range(12)
    }
    rings = {
        f"sound {y} {x}": ring for (y, x), ring in cells.items() if y != 1 or x % 2 == 0
    }
    a, b, c, d = cells[1, 1]
    rings["unswapped"] = [a[::-1], b, c, d]
    a, b, c, d = cells[1, 3]
    rings["untangled"] = [a, c, b, d]
    a, b, c, d = cells[1, 5]
    rings["welded"] = [(a[0] + 2e-6, a[1] + 2e-6), b, c, d]
    a, b, c, d = cells[1, 7]
    rings["restored"] = [a, b, None, d]
    rings["trimmed"] = square_ring(2.5 * CELL_SIZE, 100 + CELL_SIZE / 2, CELL_SIZE)
    rings["covered"] = square_ring(CELL_SIZE / 4, 100 + CELL_SIZE / 4, CELL_SIZE)
    rings["beyond_repair"] = [None] * 4

    grids = frame(
        spark, POI_GRIDS.ddl, [typed_grid(code, ring) for code, ring in rings.items()]
    )
    expected = {
        code: ([] if code.startswith("sound") else [code], CELL_SIZE**2)
        for code in rings
    }
    expected |= {code: ([code], None) for code in ("covered", "beyond_repair")}
    expected["trimmed"] = (["trimmed"], CELL_SIZE**2 / 2)
    assert (
        collect_by_key(repair_layer(grids), "grid_code", "repairs", "area") == expected
    )


def test_repair_realigns_shifted_cell_and_preserves_intentional_gap(spark):
    columns = 0, 1, 2, 4, 5
    rings = {
        f"{y} {x}": square_ring(y * CELL_SIZE, x * CELL_SIZE, CELL_SIZE)
        for y in range(3)
        for x in columns
    }
    rings["1 1"] = square_ring(1.1 * CELL_SIZE, 1.1 * CELL_SIZE, CELL_SIZE)
    grids = frame(
        spark, POI_GRIDS.ddl, [typed_grid(code, ring) for code, ring in rings.items()]
    )
    expected = dict.fromkeys(rings, ([], CELL_SIZE**2)) | {
        "1 1": (["realigned"], CELL_SIZE**2)
    }
    assert (
        collect_by_key(repair_layer(grids), "grid_code", "repairs", "area") == expected
    )
