"""Tests for containment, area and centroid, as column functions and SQL functions."""

from itertools import product
from random import Random

import pytest

from gridmatch.functions import quads, rings
from gridmatch.functions.positions import POSITION_TYPE, Point
from gridmatch.functions.sql import register_spatial_functions
from tests.support import brute_force
from tests.support.frames import frame

RELATION_CODES = {
    "inside": rings.INSIDE,
    "boundary": rings.BOUNDARY,
    "outside": rings.OUTSIDE,
}
RING_AND_POSITION_DDL = f"ring {rings.RING_TYPE}, place {POSITION_TYPE}"


def _generate_lattice_cases(vertex_counts):
    """Pair random, mostly degenerate rings on a small lattice with all its nodes and midpoints."""
    rng = Random(0)
    nodes = list(product(range(4), repeat=2))
    shapes = [rng.choices(nodes, k=rng.choice(vertex_counts)) for _ in range(80)]
    return [
        (ring, (y / 2, x / 2))
        for ring in shapes
        for y, x in product(range(7), repeat=2)
    ]


def test_point_in_quad_follows_even_odd_rule(spark):
    cases = _generate_lattice_cases([4])
    corners_df = frame(spark, RING_AND_POSITION_DDL, cases).selectExpr(
        "place", *quads.corners("ring")
    )
    relations = [
        relation
        for (relation,) in corners_df.select(quads.side(Point.of("place"))).collect()
    ]
    assert relations == [RELATION_CODES[brute_force.relation(*case)] for case in cases]


def test_ring_contains_only_interior_points_for_any_vertex_count(spark):
    cases = _generate_lattice_cases(range(3, 9))
    rows = (
        frame(spark, RING_AND_POSITION_DDL, cases)
        .select(rings.contains("ring", "place"))
        .collect()
    )
    assert [is_inside for (is_inside,) in rows] == [
        brute_force.relation(*c) == "inside" for c in cases
    ]


def test_point_on_shared_diagonal_edge_matches_at_most_one_grid(spark):
    rng = Random(0)
    start = (31.103059, 121.366733)
    end = (31.105381, 121.369436)
    west_ring = [(start[0], 121.36), start, end, (end[0], 121.36)]
    east_ring = [start, (start[0], 121.38), (end[0], 121.38), end]
    fractions = [rng.random() for _ in range(500)]
    edge_points = [
        tuple(a + fraction * (b - a) for a, b in zip(start, end))
        for fraction in fractions
    ]
    cases_df = frame(
        spark, RING_AND_POSITION_DDL, product([west_ring, east_ring], edge_points)
    )
    matched_points = [
        row.place for row in cases_df.where(rings.contains("ring", "place")).collect()
    ]
    assert len(matched_points) == len(set(matched_points)) > 400


@pytest.mark.parametrize("direction", [1, -1])
def test_area_and_centroid_are_accurate_for_small_ring_far_from_origin(
    spark, direction
):
    ring = [
        (31.103059, 121.366733),
        (31.103063, 121.369435),
        (31.105381, 121.369436),
        (31.105378, 121.366733),
    ][::direction]
    shape_df = frame(spark, RING_AND_POSITION_DDL, [(ring,)]).selectExpr(
        "ring", *quads.corners("ring")
    )
    measures = (
        rings.centroid("ring"),
        quads.centroid(),
        rings.signed_area("ring"),
        quads.area(),
    )
    *centroids, signed_area, area = shape_df.select(*measures).first()
    assert (
        centroids
        == [pytest.approx((31.10422032138192, 121.36808415275421), abs=1e-12)] * 2
    )
    assert signed_area == pytest.approx(
        float(brute_force.signed_area(ring)), rel=1e-12, abs=0
    )
    assert area == pytest.approx(abs(signed_area), rel=1e-12, abs=0)


TRIANGLE_SQL = (
    "st_makePolygon(array(st_makePoint(0, 0), st_makePoint(6, 0), st_makePoint(0, 3)))"
)
EXPECTED_SQL_RESULTS = {
    "st_asText(st_makePoint(100, 1e-7))": "POINT (100 0.0000001)",
    "st_asText(st_pointFromLocation('31.5, 121'))": "POINT (121 31.5)",
    f"st_polygonAsText({TRIANGLE_SQL})": "POLYGON ((0 0, 6 0, 0 3, 0 0))",
    f"st_polygonAsText(st_makePolygon({TRIANGLE_SQL}))": "POLYGON ((0 0, 6 0, 0 3, 0 0))",
    f"st_asText(st_centroid({TRIANGLE_SQL}))": "POINT (2 1)",
    f"st_contains({TRIANGLE_SQL}, st_makePoint(1, 1))": True,
    f"st_contains({TRIANGLE_SQL}, st_makePoint(2, 2))": False,
    "st_geoHash(st_makePoint(-5.603, 42.605), 5)": "ezs42",
    "st_polygonAsText(st_geomFromGeoHash('S'))": "POLYGON ((0 0, 45 0, 45 45, 0 45, 0 0))",
    "st_geomFromGeoHash('not a geohash')": None,
    "st_makePoint(0, 91)": None,
    "st_makePoint(NULL, 1)": None,
    "st_makePolygon(NULL)": None,
    "st_makePolygon(array(st_makePoint(0, 0), st_makePoint(1, 1)))": None,
    "st_contains(NULL, st_makePoint(1, 1))": None,
    f"st_contains({TRIANGLE_SQL}, NULL)": None,
    "st_centroid(NULL)": None,
    "st_geoHash(NULL, 5)": None,
    "st_geoHash(st_makePoint(1, 1), NULL)": None,
    "st_asText(NULL)": None,
    "st_polygonAsText(NULL)": None,
}


def test_sql_functions(spark):
    register_spatial_functions(spark)
    results = {
        expr: spark.sql(f"SELECT {expr}").first()[0] for expr in EXPECTED_SQL_RESULTS
    }
    assert results == EXPECTED_SQL_RESULTS
