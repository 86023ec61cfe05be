"""The final layer repair step, which assigns each overlapping area to exactly one grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, struct

from gridmatch.functions import wkt
from gridmatch.functions.positions import AXES
from gridmatch.operators.containment import deduplicate_grids
from gridmatch.operators.dissolve import subtract
from gridmatch.operators.frames import union_all
from gridmatch.operators.lookup import with_group_aggregates
from gridmatch.operators.neighbours import explode_corners
from gridmatch.operators.overlap import compute_overlap_shares
from gridmatch.session import materialize

# Overlaps below this fraction of a grid are floating-point noise along a shared edge.
_SHARE_TOLERANCE = 1e-9

# Highest priority sorts first: most shared corners, then fewest repairs, then smallest area.
_PRIORITY_SQL = "struct(-shared_corners, size(repairs), area, grid_code)"


def trim_overlaps(grids: DataFrame) -> DataFrame:
    """Return ``area``, ``outline`` and ``is_trimmed`` for each grid with area left after trimming.

    :param grids: simple grids with their ``repairs``.
    """
    unique_grids = materialize(_deduplicate_rings(grids))
    ranked_pairs = materialize(_rank_overlapping_pairs(unique_grids))
    grids_to_trim = ranked_pairs.selectExpr(
        "lost.grid_code", "lost.ring"
    ).dropDuplicates(["grid_code"])
    clip_shapes = ranked_pairs.selectExpr(
        "lost.grid_code AS loser", "won.grid_code", "won.ring"
    )
    trimmed = subtract(
        grids_to_trim.toDF("loser", "ring"), clip_shapes, "loser"
    ).selectExpr("loser AS grid_code", "area", "outline", "true AS is_trimmed")
    outline = wkt.multipolygon_text(wkt.closed.sql("array_distinct(ring)")).alias(
        "outline"
    )
    untrimmed = unique_grids.join(grids_to_trim, "grid_code", "anti").select(
        "grid_code", "area", outline
    )
    return union_all([untrimmed, trimmed])


def _deduplicate_rings(grids: DataFrame) -> DataFrame:
    """Keep the highest-priority grid per distinct ring, with its priority key as ``standing``."""
    corners = with_group_aggregates(
        explode_corners(grids, "grid_code"), AXES, users=count("*")
    )
    shared_counts = corners.groupBy("grid_code").agg(
        expr("count_if(users > 1) AS shared_corners")
    )
    top_priority = expr(f"min({_PRIORITY_SQL}) AS standing")
    deduplicated = deduplicate_grids(
        grids.join(shared_counts, "grid_code"), [], top_priority
    )
    return deduplicated.select(
        "standing.grid_code", "ring", "standing.area", "standing"
    )


def _rank_overlapping_pairs(grids: DataFrame) -> DataFrame:
    """Return each overlapping pair as its higher (``won``) and lower (``lost``) priority grid."""
    pairs = compute_overlap_shares(grids, None, _SHARE_TOLERANCE)
    grid_attributes = grids.select("grid_code", struct("standing", "grid_code", "ring"))
    for side in "ab":
        pairs = pairs.join(grid_attributes.toDF(f"key_{side}", side), f"key_{side}")
    return pairs.selectExpr("least(a, b) AS won", "greatest(a, b) AS lost")
