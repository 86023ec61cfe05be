"""Search strategies for assigning a point to a single grid."""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame

from gridmatch.functions import geohash
from gridmatch.operators.containment import GridAssignmentIndex


class SearchStrategy(StrEnum):
    """Determines which grids are candidates for a point."""

    # All grids, so no match is missed.
    COMPLETE = "complete"
    # Only grids whose declared centre has the same geohash as the point. This reproduces tables
    # built from a centre-geohash lookup, and misses the parts of a grid in other geohash cells.
    CENTER = "center"


def with_first_match(
    points: DataFrame,
    shapes: DataFrame,
    strategy: SearchStrategy,
    precision: int,
    extra_columns: Sequence[str] = (),
    *,
    with_ring: bool = False,
) -> DataFrame:
    """Add the ``grid_code`` and ``extra_columns`` of each point's first match, or nulls if none.

    The first match is the candidate grid with the smallest code that contains the point.
    Both strategies use the same join, so a coarse precision costs no more than a fine one.
    """
    geohash.validate_precision(precision)
    if SearchStrategy(strategy) is SearchStrategy.COMPLETE:
        return GridAssignmentIndex(shapes, extra_columns).assign(
            points, with_ring=with_ring
        )
    geohashed_shapes = shapes.withColumn(
        "center_cell", geohash.cell_of("center", precision)
    )
    geohashed_points = points.withColumn(
        "point_cell", geohash.cell_of("position", precision)
    )
    grid_index = GridAssignmentIndex(
        geohashed_shapes, extra_columns, traits=["center_cell"]
    )
    return grid_index.assign(
        geohashed_points, "center_cell = point_cell", with_ring=with_ring
    ).drop("point_cell")
