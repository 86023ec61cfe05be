"""Polygon union and difference of grids, computed per edge to scale to groups of any size.

Edges shared by two grids cancel out in an aggregation, which removes nearly all edges of a tiling.
Each remaining edge is joined to the grids that touch it, and is sent to a Python UDF for clipping
only if one of them may cover part of it. The resulting segments are merged into chains per tile.
Only those chains, which make up the output row itself, are collected into a single task.

All rings must be simple and counter-clockwise; see :mod:`gridmatch.operators.validity`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    reverse,
    sort_array,
    when,
)

from gridmatch.functions import rings
from gridmatch.functions.positions import Point
from gridmatch.kernels import outlines
from gridmatch.operators.containment import deduplicate_grids
from gridmatch.operators.frames import union_all, with_columns_evaluated_once
from gridmatch.operators.lookup import lookup_join
from gridmatch.operators.overlap import join_on_bounding_boxes
from gridmatch.session import materialize

# Exceeds the rounding error of any cross product of positions, so the sign is reliable beyond it.
_SEPARATION_TOLERANCE = 1e-10
_TILES_PER_DEGREE = 8


def _to_coordinate_arrays(ring: str) -> Column:
    return expr(f"transform({ring}, vertex -> array(vertex.lon, vertex.lat))")


def _deduplicate_rings(grids: DataFrame, key: str) -> DataFrame:
    deduplicated = deduplicate_grids(
        grids, [key], F.min("grid_code").alias("grid_code")
    )
    return materialize(deduplicated.withColumn("ring", array_distinct("ring")))


def _explode_edges(shapes: DataFrame) -> DataFrame:
    """Explode shapes into one row per edge, replacing ``ring`` with ``start`` and ``stop``."""
    return shapes.selectExpr(
        "* EXCEPT (ring)", f"inline({rings.edges.sql('ring')})"
    ).selectExpr(
        f"* EXCEPT ({', '.join(rings.EDGE_FIELDS)})",
        "struct(lat1 AS lat, lon1 AS lon) AS start",
        "struct(lat2 AS lat, lon2 AS lon) AS stop",
    )


def _find_unshared_edges(shapes: DataFrame, key: str) -> DataFrame:
    """Return each distinct edge that no other ring traverses in reverse, as a 2-vertex ``ring``."""
    endpoints = least("start", "stop").alias("low"), greatest("start", "stop").alias(
        "high"
    )
    segments = _explode_edges(shapes).groupBy(key, *endpoints)
    directed = segments.agg(
        F.min("grid_code").alias("grid_code"),
        expr("bool_or(start < stop) AS up"),
        expr("bool_or(start > stop) AS down"),
    )
    ring = "IF(up, array(low, high), array(high, low)) AS ring"
    return directed.where("up != down").selectExpr(key, "grid_code", ring)


def _separated_by_line_sql(start: str, end: str, left: str, right: str) -> str:
    """Return SQL testing that the ``left`` and ``right`` vertices lie on those sides of a segment.

    Vertices equal to an endpoint of the segment also pass.
    """
    cross_product = rings.cross.sql(*map(Point.of, (start, end, "_vertex")))
    is_endpoint = f"_vertex = {start} OR _vertex = {end}"
    return " AND ".join(
        f"forall({vertices}, _vertex -> {is_endpoint} OR {sign}{cross_product} > {_SEPARATION_TOLERANCE}D)"
        for vertices, sign in ((left, ""), (right, "-"))
    )


def _no_overlap_sql() -> str:
    """Return a conservative SQL test that ring ``b`` covers no part of edge ``a``.

    It looks for a separating line along either the edge or one of the ring's edges. The test may
    miss some non-overlapping rings, but has no false positives.
    """
    empty_array = "slice(a.ring, 1, 0)"
    next_vertex = "b.ring[(_i + 1) % size(b.ring)]"
    edge_tests = (
        _separated_by_line_sql(
            f"a.ring[{i}]", f"a.ring[{1 - i}]", "b.ring", empty_array
        )
        for i in (0, 1)
    )
    ring_test = _separated_by_line_sql("b.ring[_i]", next_vertex, "b.ring", "a.ring")
    is_separated = f"{' OR '.join(edge_tests)} OR exists(sequence(0, size(b.ring) - 1), _i -> {ring_test})"
    has_both_endpoints = (
        "array_contains(b.ring, a.ring[0]) AND array_contains(b.ring, a.ring[1])"
    )
    is_frame_or_self = "b.grid_code IS NULL OR b.grid_code <=> a.grid_code"
    return f"{is_frame_or_self} OR NOT ({has_both_endpoints}) AND ({is_separated})"


def _compute_boundary_segments(
    edges: DataFrame, shapes: DataFrame, key: str
) -> DataFrame:
    """Return ``key`` and ``piece`` for each edge segment not covered by a shape with that key."""
    has_smaller_code = expr("(b.grid_code < a.grid_code) IS TRUE")
    clip_ring = when(~expr(_no_overlap_sql()), _to_coordinate_arrays("b.ring"))
    edges_with_clips = materialize(
        with_columns_evaluated_once(
            join_on_bounding_boxes(edges, shapes, by=[key]), cutter=clip_ring
        )
        .groupBy("a")
        .agg(
            collect_list(when(has_smaller_code, col("cutter"))).alias("earlier"),
            collect_list(when(~has_smaller_code, col("cutter"))).alias("later"),
        )
    )
    is_unclipped = expr("size(earlier) + size(later) = 0 AND a.frame IS NULL")
    unclipped = edges_with_clips.where(is_unclipped).select(
        f"a.{key}", _to_coordinate_arrays("a.ring").alias("piece")
    )
    clip_udf = arrow_udf(outlines.exposed_pieces, "array<array<array<double>>>")
    segments = clip_udf(
        _to_coordinate_arrays("a.ring"),
        "earlier",
        "later",
        _to_coordinate_arrays("a.frame"),
    )
    return unclipped.union(
        edges_with_clips.where(~is_unclipped).select(f"a.{key}", explode(segments))
    )


def _stitch_outlines(segments: DataFrame, key: str) -> DataFrame:
    chain_udf = arrow_udf(
        outlines.chains, "array<struct<points: array<double>, text: string>>"
    )
    stitch_udf = arrow_udf(outlines.multipolygons, "struct<area: double, text: string>")
    tile_keys = (floor(col("piece")[0][axis] * _TILES_PER_DEGREE) for axis in (0, 1))
    tiles = segments.groupBy(key, *tile_keys).agg(collect_list("piece").alias("pieces"))
    chains = tiles.select(key, explode(chain_udf("pieces")).alias("chain"))
    chains_by_key = chains.groupBy(key).agg(
        sort_array(collect_list("chain")).alias("chains")
    )
    stitched = chains_by_key.select(key, stitch_udf("chains").alias("polygons"))
    return stitched.select(key, "polygons.area", col("polygons.text").alias("outline"))


def dissolve(grids: DataFrame, key: str) -> DataFrame:
    """Union the grids of each non-null ``key`` into an ``area`` and a MULTIPOLYGON ``outline``."""
    shapes = _deduplicate_rings(grids, key)
    null_frame = lit(None).cast(shapes.schema["ring"].dataType)
    edges = _find_unshared_edges(shapes, key).withColumn("frame", null_frame)
    return _stitch_outlines(_compute_boundary_segments(edges, shapes, key), key)


def subtract(frames: DataFrame, clip_grids: DataFrame, key: str) -> DataFrame:
    """Return the ``area`` and ``outline`` of each frame minus its clip grids, omitting empty ones.

    The difference is computed as the hole in the union of the clip grids and the frame's exterior.

    :param frames: polygons to subtract from, one ``ring`` per ``key``.
    :param clip_grids: grids to subtract, with ``key``, ``grid_code`` and ``ring``.
    """
    shapes = _deduplicate_rings(clip_grids, key)
    frames = frames.select(key, array_distinct("ring").alias("ring"))
    clip_edges = lookup_join(
        _find_unshared_edges(shapes, key), frames.toDF(key, "frame"), [key]
    )
    frame_edges = _explode_edges(frames).selectExpr(key, "array(stop, start) AS ring")
    edges = union_all([clip_edges, frame_edges])
    # Frames have no grid code, so they clip nothing. Include them so their edges survive the join.
    segments = _compute_boundary_segments(edges, union_all([shapes, frames]), key)
    return _stitch_outlines(segments.withColumn("piece", reverse("piece")), key)
