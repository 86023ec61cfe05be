from collections import Counter
from random import Random

import pytest

from gridmatch.functions.positions import POSITION_TYPE
from gridmatch.functions.rings import RING_TYPE
from gridmatch.operators.cells import plan_tiers
from gridmatch.operators.containment import GridIndex, GridAssignmentIndex, ZoneIndex
from tests.support import brute_force
from tests.support.frames import collect_by_key, frame, square_ring


@pytest.fixture(scope="module")
def layer():
    """Return overlapping squares from metres to thousands of km wide, and positions at each scale."""
    rng = Random(0)
    side_lengths = (2.0**-14, 2.0**-2, 32.0)
    scales = [side for side in side_lengths for _ in range(12)]

    def sample_near_origin(side):
        return tuple(rng.randint(-6, 6) * side / 4 for _ in range(2))

    codes = map(str, rng.sample(range(100), len(scales)))
    rings = {
        code: square_ring(*sample_near_origin(side), side)
        for code, side in zip(codes, scales)
    }
    positions = [
        None,
        (-90.0, 180.0),
        *(sample_near_origin(side) for side in scales * 6),
    ]
    return rings, dict(enumerate(positions))


def _make_rings_and_points(spark, layer, key="grid_code"):
    rings, positions = layer
    points = frame(spark, f"id int, position {POSITION_TYPE}", positions.items())
    return frame(spark, f"{key} string, ring {RING_TYPE}", rings.items()), points


def _expected_pairs(layer):
    rings, positions = layer
    return [
        (i, code)
        for i in positions
        for code in brute_force.containing(rings, positions[i])
    ]


def test_grid_index_finds_containing_grids_at_all_scales(either_spark, layer):
    grids, points = _make_rings_and_points(either_spark, layer)
    pairs = GridIndex(grids).containing(points).select("id", "grid_code")
    assert sorted(pairs.collect()) == _expected_pairs(layer)


def test_zone_index_finds_containing_zones_at_all_scales(spark, layer):
    zones, points = _make_rings_and_points(spark, layer, key="zone_id")
    pairs = ZoneIndex(zones).containing(points).select("id", "zone_id")
    assert sorted(pairs.collect()) == _expected_pairs(layer)


def test_assigns_one_grid_per_row_with_duplicates_on_both_sides(either_spark, layer):
    grids, points = _make_rings_and_points(either_spark, layer)
    assignments = (
        GridAssignmentIndex(grids.union(grids))
        .assign(points.union(points))
        .select("id", "grid_code")
    )
    min_code_by_id = dict.fromkeys(layer[1]) | dict(reversed(_expected_pairs(layer)))
    assert Counter(assignments.collect()) == dict.fromkeys(min_code_by_id.items(), 2)


def test_unmatched_points_distinguish_boundary_from_exterior(spark, layer):
    (rings, positions), (grids, points) = layer, _make_rings_and_points(spark, layer)
    relations_by_id = {
        i: {brute_force.relation(ring, position) for ring in rings.values() if position}
        for i, position in positions.items()
    }
    expected = {
        i: "boundary" in relations
        for i, relations in relations_by_id.items()
        if "inside" not in relations
    }
    assert (
        collect_by_key(
            GridIndex(grids.select("ring")).misses(points), "id", "on_boundary"
        )
        == expected
    )


def test_plans_one_tier_for_typical_layer_and_extra_tier_for_large_outlier():
    scale_counts = Counter({-8: 10**6, -9: 10**4, -5: 10**3})
    assert [tier.scale for tier in plan_tiers(scale_counts)] == [-8]
    assert [tier.scale for tier in plan_tiers(scale_counts + Counter({7: 1}))] == [
        -8,
        7,
    ]
