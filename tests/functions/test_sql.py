"""Tests for the spatial SQL functions on real-world coordinates and invalid input."""

import math

import pytest

from gridmatch.functions.rings import RING_TYPE
from gridmatch.functions.sql import register_spatial_functions
from gridmatch.sources.tables import POIS, TRADE_ZONES, read
from tests.support.frames import frame, square_ring

# Three grid cells in Shanghai as (ring, point, expected containment). Coordinates are (lat, lon),
# and each ring starts at its south-west corner.
GRID_CELL_CASES = [
    (
        [(31.103059, 121.366733), (31.103063, 121.369435)]
        + [(31.105381, 121.369436), (31.105378, 121.366733)],
        (31.103366, 121.367369),
        True,
    ),
    (
        [(30.931237, 121.825066), (30.931231, 121.827758)]
        + [(30.93355, 121.827758), (30.933555, 121.825066)],
        (31.256097, 121.527017),
        False,
    ),
    (
        [(31.239887, 121.39106), (31.239889, 121.39376)]
        + [(31.242207, 121.39376), (31.242206, 121.39106)],
        (31.240912, 121.392350),
        True,
    ),
]
RING_POINT_DDL = f"ring {RING_TYPE}, point struct<lat: double, lon: double>"


@pytest.fixture(scope="module", autouse=True)
def functions(spark):
    register_spatial_functions(spark)


def test_containment_in_real_cells(spark):
    result_df = frame(spark, RING_POINT_DDL, GRID_CELL_CASES).selectExpr(
        "st_contains(st_makePolygon(ring), point)"
    )
    assert [is_inside for (is_inside,) in result_df.collect()] == [
        is_inside for *_, is_inside in GRID_CELL_CASES
    ]


def test_decoded_geohash_contains_original_point(spark):
    point_sql = "st_makePoint(121.82914948336449D, 31.48883550703687D)"
    cell_sql = f"st_geomFromGeoHash(st_geoHash({point_sql}, 12))"
    result_df = spark.sql(
        f"SELECT st_geoHash({point_sql}, 12), st_contains({cell_sql}, {point_sql})"
    )
    assert result_df.first() == ("wtwehk37bbqh", True)


def test_invalid_arguments_return_null(spark):
    invalid_points = [
        (math.nan, 0.5),
        (0.5, math.inf),
        (200.0, 0.5),
        (0.5, -1e300),
        (None, 0.5),
        None,
    ]
    points_df = frame(
        spark,
        RING_POINT_DDL,
        [(square_ring(0, 0, 1), point) for point in invalid_points],
    )
    invalid_rings = [
        *([*square_ring(0, 0, 1), point] for point in invalid_points),
        [],
        square_ring(0, 0, 1)[:2],
        None,
    ]
    rings_df = frame(
        spark, RING_POINT_DDL, [(ring, (0.5, 0.5)) for ring in invalid_rings]
    )
    result_dfs = [
        points_df.selectExpr(
            "st_contains(ring, point)", "st_asText(point)", "st_geoHash(point, 5)"
        ),
        rings_df.selectExpr(
            "st_contains(ring, point)", "st_polygonAsText(ring)", "st_centroid(ring)"
        ),
    ]
    assert {value for df in result_dfs for row in df.collect() for value in row} == {
        None
    }


def test_functions_do_not_fail_on_raw_columns(spark, sample_dir):
    pois_df, zones_df = read(spark, sample_dir, POIS, TRADE_ZONES)
    ring_exprs = "st_polygonAsText(ring)", "st_contains(ring, st_makePoint(0, 0))"
    for result_df in (
        pois_df.selectExpr("st_asText(location)", "st_geoHash(location, 12)"),
        zones_df.selectExpr(
            *ring_exprs, "st_makePolygon(ring)", "st_centroid(ring) AS centroid"
        ),
    ):
        non_null_mask = (
            result_df.toPandas().drop(columns="centroid", errors="ignore").notna()
        )
        assert (
            0 < non_null_mask.any(axis=1).mean() == non_null_mask.all(axis=1).mean() < 1
        )
