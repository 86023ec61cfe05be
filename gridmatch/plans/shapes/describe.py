"""Geometric properties of individual grids and zones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridmatch.functions import geohash, quads, rings, wkt
from gridmatch.functions.positions import Point
from gridmatch.operators.frames import with_columns_evaluated_once
from gridmatch.operators.validity import (
    get_simple_grids,
    get_simple_zones,
    with_quad_properties,
)
from gridmatch.plans.homes import DEFAULT_PRECISION
from gridmatch.sources import layers


def polygons(grids: DataFrame) -> DataFrame:
    """Return each grid row's unrepaired WKT polygon and bounding box, or nulls if unusable."""
    geometry_columns = {
        "polygon": wkt.polygon_text(wkt.closed.sql("ring")),
        **rings.bbox_columns("ring"),
    }
    return (
        layers.parse_grid_shapes(grids)
        .withColumns(geometry_columns)
        .select("grid_code", *geometry_columns)
    )


def compute_centroids(
    grids: DataFrame, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Compute each simple grid's centroid and area, and check its declared centre."""
    with_geohashes = with_columns_evaluated_once(
        get_simple_grids(layers.distinct_grids(grids)),
        centroid_geohash=geohash.encode("centroid", precision),
        center_geohash=geohash.encode("center", precision),
    )
    is_inside = f"{quads.side.sql(Point.of('center'))} = {rings.INSIDE}"
    return with_geohashes.selectExpr("*", *quads.corners("ring")).selectExpr(
        "grid_code",
        "centroid.lat AS centroid_lat",
        "centroid.lon AS centroid_lon",
        "area",
        "centroid_geohash",
        "center_geohash",
        f"nvl2(center, {is_inside}, NULL) AS holds_center",
    )


def classify_grids(grids: DataFrame) -> DataFrame:
    """Classify grids as unusable, flat, crossed, concave or convex.

    Concave and convex grids also get their winding order.
    """
    return with_quad_properties(layers.distinct_grids(grids)).select(
        "grid_code", "shape", "clockwise"
    )


def classify_zones(zones: DataFrame) -> DataFrame:
    """Classify zones as unusable, degenerate or simple, and compute the area of simple zones.

    A degenerate ring is flat, self-intersecting or self-touching; area-based jobs skip it.
    """
    shapes = layers.parse_zone_shapes(zones)
    areas = get_simple_zones(shapes.select("zone_id", "ring")).select("zone_id", "area")
    shape_sql = "nvl2(area, 'simple', nvl2(ring, 'degenerate', 'unusable')) AS shape"
    return shapes.join(areas, "zone_id", "left").selectExpr(
        "zone_id", "store_id", shape_sql, "area"
    )
