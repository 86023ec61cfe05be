"""Spatial SQL UDFs. Spark inlines their bodies, so no Python runs per row.

A point is ``struct<lat, lon>`` and a polygon is a closed array of vertices. Every function
returns null for null or invalid input.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from gridmatch.functions import geohash, positions, rings, wkt
from gridmatch.functions.positions import POSITION_TYPE
from gridmatch.functions.rings import RING_TYPE


class _SqlFunction(NamedTuple):
    signature: str
    returns: str
    comment: str
    body: str


# Validated arguments: the formulas expect invalid input to be replaced with null.
_POINT = positions.checked.sql("point")
_POLYGON = rings.if_usable.sql("polygon")


def _guard_null_polygon(body: str) -> str:
    return f"IF({_POLYGON} IS NULL, NULL, {body})"


_SQL_FUNCTIONS = (
    _SqlFunction(
        "st_makePoint(x double, y double)",
        POSITION_TYPE,
        "The point at longitude x and latitude y",
        positions.position.sql("y", "x"),
    ),
    _SqlFunction(
        "st_pointFromLocation(text string)",
        POSITION_TYPE,
        'The point written as "lat,lon"',
        positions.parse_location.sql("text"),
    ),
    _SqlFunction(
        f"st_makePolygon(points {RING_TYPE})",
        RING_TYPE,
        "The polygon through three or more valid points, closed if it is not yet",
        rings.closed_if_usable.sql("points"),
    ),
    _SqlFunction(
        f"st_contains(polygon {RING_TYPE}, point {POSITION_TYPE})",
        "boolean",
        "Whether the point is strictly inside the polygon by the even-odd rule",
        _guard_null_polygon(rings.contains.sql("polygon", _POINT)),
    ),
    _SqlFunction(
        f"st_centroid(polygon {RING_TYPE})",
        POSITION_TYPE,
        "The planar centroid weighted by signed area, unless that is zero or it is out of range",
        _guard_null_polygon(rings.centroid.sql("polygon")),
    ),
    _SqlFunction(
        f"st_geoHash(point {POSITION_TYPE}, chars int)",
        "string",
        "The geohash of a point, 1 to 12 characters long",
        f"""IF(
            {positions.in_range.sql("point.lat", "point.lon")}
                AND chars BETWEEN 1 AND {geohash.MAX_PRECISION},
            {geohash.encode.sql("point", "chars")},
            NULL)""",
    ),
    _SqlFunction(
        "st_geomFromGeoHash(text string)",
        RING_TYPE,
        "The rectangle that a geohash names",
        f"""transform(
            array({geohash.decode.sql(geohash.normalize.sql("text"))}),
            cell -> {geohash.outline.sql("cell", "length(trim(text))")})[0]""",
    ),
    _SqlFunction(
        f"st_asText(point {POSITION_TYPE})",
        "string",
        "A point as well-known text",
        wkt.point_text.sql(_POINT),
    ),
    _SqlFunction(
        f"st_polygonAsText(polygon {RING_TYPE})",
        "string",
        "A polygon as well-known text",
        wkt.polygon_text.sql(rings.closed_if_usable.sql("polygon")),
    ),
)


def register_spatial_functions(spark: SparkSession) -> None:
    """Register the ``st_`` functions as temporary SQL functions in the session."""
    for function in _SQL_FUNCTIONS:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {function.signature}"
            f" RETURNS {function.returns} COMMENT '{function.comment}' RETURN {function.body}"
        )
