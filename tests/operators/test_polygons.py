"""Test polygon simplicity, overlap, union and difference on rings with shared edges and vertices."""

from itertools import combinations, product
from random import Random

import pytest

from gridmatch.functions.rings import RING_TYPE
from gridmatch.operators.dissolve import dissolve, subtract
from gridmatch.operators.overlap import compute_overlap_shares
from gridmatch.operators.validity import get_simple_grids, get_simple_zones
from tests.support import brute_force
from tests.support.frames import collect_by_key, frame, square_ring

PROBE_POINTS = [
    (y / 3 + 0.0123, x / 3 + 0.0456) for y, x in product(range(-1, 16), repeat=2)
]


def _random_lattice_rings(count, vertex_counts=(4,)):
    rng = Random(0)
    lattice_points = list(product(range(5), repeat=2))
    return {
        i: rng.choices(lattice_points, k=rng.choice(vertex_counts))
        for i in range(count)
    }


def _filter_simple_rings(rings):
    return {i: ring for i, ring in rings.items() if brute_force.is_simple(ring)}


def _grids(spark, rings):
    return get_simple_grids(
        frame(spark, f"grid_code int, ring {RING_TYPE}", rings.items())
    )


def _assert_outline_matches(area, outline, should_contain):
    polygons = brute_force.parse_multipolygon(outline) if outline else []
    outline_area = sum(
        brute_force.signed_area(ring) for polygon in polygons for ring in polygon
    )
    assert area == pytest.approx(float(outline_area))
    for probe in PROBE_POINTS:
        assert brute_force.multipolygon_contains(polygons, probe) == should_contain(
            probe
        )


def test_simple_grids_match_brute_force(spark):
    rings = _random_lattice_rings(1500)
    areas = {
        i: abs(brute_force.signed_area(ring))
        for i, ring in _filter_simple_rings(rings).items()
    }
    assert collect_by_key(_grids(spark, rings), "grid_code", "area") == areas


def test_simple_zones_match_brute_force(spark):
    rings = _random_lattice_rings(1500, vertex_counts=range(3, 8))
    zones = get_simple_zones(
        frame(spark, f"zone_id int, ring {RING_TYPE}", rings.items())
    )
    areas = {
        i: abs(brute_force.signed_area(ring))
        for i, ring in _filter_simple_rings(rings).items()
    }
    assert collect_by_key(zones, "zone_id", "area") == areas


def test_overlap_shares_match_brute_force(spark):
    rings = _filter_simple_rings(_random_lattice_rings(80))
    expected = {
        (a, b): pytest.approx(
            [overlap_area / abs(brute_force.signed_area(rings[i])) for i in (a, b)]
        )
        for a, b in combinations(rings, 2)
        if (overlap_area := float(brute_force.intersection_area(rings[a], rings[b])))
    }
    pairs = compute_overlap_shares(_grids(spark, rings), None, min_share=1e-9).collect()
    assert {(a, b): shares for a, b, *shares in pairs} == expected


def test_dissolve_returns_union_per_key(spark):
    rings = _filter_simple_rings(_random_lattice_rings(120))
    border_squares = [
        square_ring(y, x, 1) for y, x in product(range(5), repeat=2) if {y, x} & {0, 4}
    ]
    rings |= dict(
        enumerate(
            [*border_squares, square_ring(2, 2, 1), square_ring(1, 1, 1)], start=1200
        )
    )
    groups = {i: i % 12 if i < 1200 else -1 for i in rings}
    keys = frame(spark, "grid_code int, key int", groups.items())
    dissolved = dissolve(_grids(spark, rings).join(keys, "grid_code"), "key")
    unions = collect_by_key(dissolved, "key", "area", "outline")
    assert unions.keys() == set(groups.values())
    for key, (area, outline) in unions.items():
        group_rings = {i: ring for i, ring in rings.items() if groups[i] == key}
        _assert_outline_matches(
            area,
            outline,
            lambda probe: bool(brute_force.containing(group_rings, probe)),
        )


def test_subtract_returns_difference_per_key(spark):
    rings = dict(enumerate(_filter_simple_rings(_random_lattice_rings(150)).values()))
    group_keys = range(len(rings) // 3)
    grids = _grids(spark, rings).selectExpr("*", "grid_code DIV 3 AS key")
    grids = grids.where(grids.key < len(group_keys))
    subtracted = subtract(
        grids.where("grid_code % 3 = 0"), grids.where("grid_code % 3 > 0"), "key"
    )
    differences = collect_by_key(subtracted, "key", "area", "outline")
    for key in group_keys:
        group_rings = {i: rings[3 * key + i] for i in range(3)}
        area, outline = differences.get(key, (0, None))
        _assert_outline_matches(
            area,
            outline,
            lambda probe: brute_force.containing(group_rings, probe) == [0],
        )
