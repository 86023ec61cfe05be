"""Layer repair steps that modify grid corners.

Each step returns ``grid_code``, ``district_code``, four nullable ``corners``, the ``ring`` (if no
corner is null), and the names of the ``repairs`` applied so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    map_from_entries,
    max_by,
    struct,
    xxhash64,
)

from gridmatch.functions import quads, sphere
from gridmatch.functions.positions import AXES, Point, checked, position
from gridmatch.operators.containment import GridIndex
from gridmatch.operators.frames import first_per_group, with_columns_evaluated_once
from gridmatch.operators.lookup import lookup_join, with_group_aggregates
from gridmatch.operators.nearest import with_nearest_site
from gridmatch.operators.neighbours import with_is_isolated
from gridmatch.operators.overlap import join_on_bounding_boxes
from gridmatch.operators.proximity import with_cluster_id
from gridmatch.operators.validity import with_quad_properties
from gridmatch.session import materialize
from gridmatch.sources.tables import TYPED_CORNERS

_IS_VALID_QUAD_SQL = "(shape = 'convex' AND bends = 4)"


def fix_swapped_axes(grids: DataFrame) -> DataFrame:
    """Parse a typed grid table, swapping lat and lon for corners that are only valid swapped."""
    original_corners = array(*map(checked, TYPED_CORNERS))
    fixed_corners = (
        coalesce(checked(c), position(f"{c}.lon", f"{c}.lat")) for c in TYPED_CORNERS
    )
    parsed = grids.withColumns(
        {"corners": original_corners, "repairs": array().cast("array<string>")}
    )
    return _replace_corners(parsed, "unswapped", array(*fixed_corners))


def fix_self_intersections(grids: DataFrame) -> DataFrame:
    """Sort the corners of each self-intersecting ring by their angle around its centre."""
    angle_sql = "atan2(corner.lat - middle.lat, corner.lon - middle.lon)"
    sorted_sql = (
        f"sort_array(transform(ring, corner -> struct({angle_sql}, corner AS corner)))"
    )
    classified = with_quad_properties(grids).withColumn("middle", quads.middle("ring"))
    sorted_corners = expr(f"IF(shape = 'crossed', {sorted_sql}.corner, NULL)")
    return _replace_corners(classified, "untangled", sorted_corners)


def snap_corners(grids: DataFrame, tolerance_m: float) -> DataFrame:
    """Cluster nearby corners and snap each cluster to its most frequently used position."""
    corners = _explode_numbered_corners(grids, "grid_code")
    position_counts = materialize(
        corners.groupBy("position").count().withColumn("id", xxhash64("position"))
    )
    clusters = with_cluster_id(position_counts, "id", tolerance_m, "clump")
    most_frequent = max_by("position", struct("count", "position"))
    targets = with_group_aggregates(
        clusters, ["clump"], min_rows=2, target=most_frequent
    )
    snap_lookup = targets.where("target != position").select("position", "target")

    target_by_index = map_from_entries(collect_list(struct("number", "target"))).alias(
        "moved"
    )
    updates = (
        lookup_join(corners, snap_lookup, ["position"])
        .groupBy("grid_code")
        .agg(target_by_index)
    )
    snapped_corners = array(
        *(expr(f"coalesce(moved[{i}], corners[{i}])") for i in range(4))
    )
    return _replace_corners(
        grids.join(updates, "grid_code", "left"), "welded", snapped_corners
    )


def reconstruct_damaged_cells(grids: DataFrame, tolerance_m: float) -> DataFrame:
    """Rebuild each damaged cell from the candidate ring with the smallest sum of diagonals.

    A candidate qualifies only if each new corner is within ``tolerance_m`` of a valid grid's corner.
    """
    classified = with_quad_properties(grids)
    candidates = classified.where(f"NOT {_IS_VALID_QUAD_SQL}").selectExpr(
        "grid_code",
        "corners AS known",
        f"posexplode(array({', '.join(_candidate_rings_sql())})) AS (guess, corners)",
    )
    candidate_corners = materialize(
        _explode_numbered_corners(candidates, "grid_code", "guess", "known")
    )
    anchors = _explode_numbered_corners(
        classified.where(_IS_VALID_QUAD_SQL)
    ).withColumn("anchor", col("position"))
    with_anchors = with_nearest_site(candidate_corners, anchors, "anchor", tolerance_m)

    corner_sql = (
        "struct(number, IF(known[number] = position, position, anchor) AS corner)"
    )
    ring = expr(f"array_compact(sort_array(collect_list({corner_sql})).corner) AS ring")
    rebuilt = (
        with_anchors.groupBy("grid_code", "guess").agg(ring).where("size(ring) = 4")
    )
    valid_candidates = with_quad_properties(rebuilt).where(_IS_VALID_QUAD_SQL)
    diagonal_sum = " + ".join(
        sphere.distance_m.sql(f"ring[{i}]", f"ring[{i + 2}]") for i in (0, 1)
    )
    best_candidates = first_per_group(
        valid_candidates, ["grid_code"], f"{diagonal_sum}, guess"
    )
    joined = grids.join(
        best_candidates.selectExpr("grid_code", "ring AS restored"), "grid_code", "left"
    )
    return _replace_corners(joined, "restored", col("restored"))


def realign_shifted_cells(grids: DataFrame, max_shift: float) -> DataFrame:
    """Snap each shifted cell back into its gap in the tiling.

    A cell counts as shifted if it shares no corner with another cell. Each of its corners snaps to
    the nearest corner of an aligned cell of similar area, provided that all four have a match and
    no aligned cell already occupies the target gap.

    :param max_shift: maximum corner displacement, as a fraction of the cell's side length.
    """
    valid_grids = (
        with_quad_properties(grids)
        .where(_IS_VALID_QUAD_SQL)
        .select("grid_code", "ring", "area")
    )
    cells = materialize(with_is_isolated(valid_grids))
    isolated = cells.where("is_isolated")
    aligned = cells.where("NOT is_isolated")

    radius_sql = f"{max_shift}D * sqrt(area)"
    bbox_min, bbox_max = (
        ", ".join(
            f"array_{bound}(ring.{axis}) {sign} {radius_sql} AS {axis}" for axis in AXES
        )
        for bound, sign in (("min", "-"), ("max", "+"))
    )
    padded_bbox = f"array(struct({bbox_min}), struct({bbox_max})) AS ring"
    search_boxes = isolated.selectExpr(
        "grid_code", "area", f"{radius_sql} AS reach", "ring AS corners", padded_bbox
    )
    candidates = (
        join_on_bounding_boxes(aligned, search_boxes)
        .where("a.area BETWEEN b.area / 2 AND b.area * 2")
        .selectExpr("b.*", "explode(a.ring) AS anchor")
        .selectExpr("*", "posexplode(corners) AS (number, corner)")
        .selectExpr(
            "*", "hypot(anchor.lat - corner.lat, anchor.lon - corner.lon) AS shift"
        )
        .where("shift <= reach")
    )
    nearest_anchors = (
        f"min(IF(number = {i}, struct(shift, anchor), NULL)).anchor" for i in range(4)
    )
    snapped = candidates.groupBy("grid_code").agg(
        quads.if_usable(*nearest_anchors).alias("ring")
    )
    gaps = with_quad_properties(snapped).where(_IS_VALID_QUAD_SQL)
    gap_centers = gaps.selectExpr(
        "grid_code", "ring AS gap", f"{quads.middle.sql('ring')} AS position"
    )
    unoccupied_gaps = GridIndex(aligned.select("ring")).misses(materialize(gap_centers))
    return _replace_corners(
        grids.join(unoccupied_gaps, "grid_code", "left"), "realigned", col("gap")
    )


def _candidate_rings_sql() -> list[str]:
    """Return SQL expressions for the candidate rings of a damaged cell.

    Four candidates each complete a parallelogram from three corners. The fifth, used only if the
    cell has exactly two distinct corners, is the square built on its first edge.
    """
    corners = quads.vertex_exprs("corners")
    parallelograms = []
    for i in range(4):
        next_corner, opposite, prev_corner = (
            Point.of(corners[(i + offset) % 4]) for offset in (1, 2, 3)
        )
        inferred = position.sql(
            *(f"{a} + {b} - {c}" for a, b, c in zip(next_corner, prev_corner, opposite))
        )
        parallelograms.append(
            f"array({', '.join([*corners[:i], inferred, *corners[i + 1 :]])})"
        )

    a, b = Point.of(corners[0]), Point.of(corners[1])
    lat_offset = f"({b.lon} - {a.lon}) * cos(radians({a.lat}))"
    lon_offset = f"({a.lat} - {b.lat}) / cos(radians({a.lat}))"
    opposite_edge = [
        position.sql(f"{p.lat} + {lat_offset}", f"{p.lon} + {lon_offset}")
        for p in (b, a)
    ]
    square = f"array({', '.join(corners[:2] + opposite_edge)})"
    has_two_corners = "size(array_distinct(array_compact(corners))) = 2"
    return [*parallelograms, f"IF({has_two_corners}, {square}, NULL)"]


def _explode_numbered_corners(grids: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null corner, with its index (``number``) and ``position``."""
    corners = grids.selectExpr(*columns, "posexplode(corners) AS (number, position)")
    return corners.where("position IS NOT NULL")


def _replace_corners(
    grids: DataFrame, repair_name: str, new_corners: Column
) -> DataFrame:
    """Apply ``new_corners`` where non-null and record ``repair_name`` on the grids that change."""
    repaired = with_columns_evaluated_once(grids, offered=new_corners).selectExpr(
        "grid_code",
        "district_code",
        "coalesce(offered, corners) AS corners",
        f"IF(offered != corners, array_append(repairs, '{repair_name}'), repairs) AS repairs",
    )
    return repaired.withColumn("ring", quads.if_usable(*quads.vertex_exprs("corners")))
