"""Polygon validation. A simple ring has non-zero area and neither crosses nor touches itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmatch.functions import quads, rings
from gridmatch.functions.positions import AXES
from gridmatch.operators.frames import spread, with_columns_evaluated_once
from gridmatch.session import materialize

# A ring is convex if all turns have the same direction (including triangles), and concave if they
# split three to one. Any other combination means that it crosses or touches itself.
_QUAD_SHAPE_SQL = """CASE
    WHEN ring IS NULL THEN 'unusable'
    WHEN _left + _right = 0 THEN 'flat'
    WHEN _left * _right = 0 THEN 'convex'
    WHEN _left * _right = 3 THEN 'concave'
    ELSE 'crossed'
END"""


def with_quad_properties(grids: DataFrame) -> DataFrame:
    """Add the geometric properties derived from each grid's ring.

    ``shape`` is unusable, flat, crossed, concave or convex, and ``bends`` counts the corners at
    which the ring turns. ``clockwise``, ``area`` and ``centroid`` are null unless it is simple.
    """
    turn_counts = {"_left": quads.turn_count(1), "_right": quads.turn_count(-1)}
    with_turns = grids.selectExpr("*", *quads.corners("ring")).withColumns(turn_counts)

    def null_unless_simple(expr: str) -> str:
        return f"IF({_QUAD_SHAPE_SQL} IN ('convex', 'concave'), {expr}, NULL)"

    property_exprs = {
        "shape": _QUAD_SHAPE_SQL,
        "bends": "_left + _right",
        "clockwise": null_unless_simple("_right > _left"),
        "area": null_unless_simple(quads.area.sql()),
        "centroid": null_unless_simple(quads.centroid.sql()),
    }
    with_properties = with_columns_evaluated_once(
        with_turns, **{name: F.expr(sql) for name, sql in property_exprs.items()}
    )
    return with_properties.drop(*turn_counts, *quads.CORNER_COLUMNS)


def get_simple_grids(grids: DataFrame) -> DataFrame:
    """Return grids with a simple ring, oriented counter-clockwise, with ``area`` and ``centroid``."""
    simple_grids = with_quad_properties(grids).where("clockwise IS NOT NULL")
    oriented = simple_grids.withColumn(
        "ring", F.expr("IF(clockwise, reverse(ring), ring)")
    )
    return oriented.drop("shape", "bends", "clockwise")


def _may_intersect_sql(edge: str, other: str) -> str:
    """Return a SQL predicate that holds for both argument orders iff the two edges intersect."""
    start, end = rings.ends(other)
    orientation_product = " * ".join(
        f"signum({rings.cross.sql(start, end, endpoint)})"
        for endpoint in rings.ends(edge)
    )
    bbox_conditions = (
        f"greatest({edge}.{axis}1, {edge}.{axis}2) >= least({other}.{axis}1, {other}.{axis}2)"
        for axis in AXES
    )
    return " AND ".join([*bbox_conditions, f"{orientation_product} <= 0"])


def _find_self_intersecting_zones(zones: DataFrame) -> DataFrame:
    """Return the ``zone_id`` of each ring in which two non-adjacent edges intersect.

    The bounding box of a ring with n edges is split into about n / 8 tiles, and only edges that
    share a tile are compared.
    """
    edges = zones.withColumns(rings.bbox_columns("ring")).selectExpr(
        "zone_id",
        *rings.BBOX_COLUMNS,
        "size(ring) AS length",
        f"posexplode({rings.edges.sql('ring')}) AS (number, edge)",
    )
    for axis in AXES:
        tiles_per_degree = f"try_divide(sqrt(length / 8), max_{axis} - min_{axis})"
        first_tile, last_tile = (
            f"floor((edge.{axis}{i} - min_{axis}) * {tiles_per_degree})" for i in "12"
        )
        edges = edges.selectExpr(
            "*", f"explode(sequence({first_tile}, {last_tile})) AS tile_{axis}"
        )
    join_keys = ["zone_id", "tile_lat", "tile_lon"]
    other_edges = edges.selectExpr(
        *join_keys, "number AS other_number", "edge AS other"
    )
    intersections = edges.join(other_edges.hint("merge"), join_keys).where(
        "other_number - number BETWEEN 2 AND length - 2"
        f" AND {_may_intersect_sql('edge', 'other')} AND {_may_intersect_sql('other', 'edge')}"
    )
    return intersections.select("zone_id").distinct()


def get_simple_zones(zones: DataFrame) -> DataFrame:
    """Return simple zones with their ``area``, counter-clockwise and without repeated vertices."""
    deduplicated = with_columns_evaluated_once(
        spread(zones), ring=rings.without_repeats("ring")
    )
    with_area = materialize(
        with_columns_evaluated_once(deduplicated, area=rings.signed_area("ring")).where(
            "area != 0"
        )
    )
    oriented_cols = {
        "ring": F.expr("IF(area < 0, reverse(ring), ring)"),
        "area": F.abs("area"),
    }
    return with_area.join(
        _find_self_intersecting_zones(with_area), "zone_id", "anti"
    ).withColumns(oriented_cols)
