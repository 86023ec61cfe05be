"""Repair a typed grid layer into a non-overlapping tiling.

The steps, listed by the label that each appends to a grid's ``repairs``:

1. ``unswapped``: swap latitude and longitude for corners that are only valid when swapped.
2. ``untangled``: reorder the corners of self-intersecting rings.
3. ``welded``: snap nearly coincident corners together, closing the slivers between their cells.
4. ``restored``: infer a missing, duplicate or concave corner, or the opposite edge of a flat ring,
   from the rest of the cell, provided that another grid has a corner there. This closes the gaps
   left by damaged cells.
5. ``realigned``: snap a cell that has shifted as a whole back to its neighbours' corners.
   Gaps with no corresponding cell, such as rivers, stay open.
6. ``trimmed`` or ``covered``: subtract any area shared with a higher-priority grid, which may
   remove the whole grid. Grids aligned with the tiling have the highest priority.

A grid that is still not a valid polygon is marked ``beyond_repair``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridmatch.operators.validity import get_simple_grids, with_quad_properties
from gridmatch.plans.shapes import mending, trimming
from gridmatch.session import materialize
from gridmatch.sources.tables import POI_GRIDS

_REPAIR_OUTCOME_SQL = """CASE
    WHEN shape NOT IN ('convex', 'concave') THEN array('beyond_repair')
    WHEN outline IS NULL THEN array('covered')
    WHEN is_trimmed THEN array('trimmed')
    ELSE array()
END"""


def repair_layer(
    grids: DataFrame,
    snap_tolerance_m: float = 1.0,
    restore_tolerance_m: float = 10.0,
    max_shift: float = 0.5,
) -> DataFrame:
    """Return one row per grid with its ``repairs`` and its final ``area`` and ``outline``.

    ``area`` and ``outline`` are null for grids that are covered by others or cannot be repaired.

    :param snap_tolerance_m: corners within this distance are snapped together.
    :param restore_tolerance_m: maximum distance from an inferred corner to an existing one.
    :param max_shift: maximum cell displacement to correct, as a fraction of its side length.
    """
    deduplicated = POI_GRIDS.check(grids).dropDuplicates(["grid_code"])
    reordered = materialize(
        mending.fix_self_intersections(mending.fix_swapped_axes(deduplicated))
    )
    snapped = materialize(mending.snap_corners(reordered, snap_tolerance_m))
    reconstructed = materialize(
        mending.reconstruct_damaged_cells(snapped, restore_tolerance_m)
    )
    realigned = materialize(mending.realign_shifted_cells(reconstructed, max_shift))
    trimmed = trimming.trim_overlaps(get_simple_grids(realigned))
    repaired = (
        with_quad_properties(realigned).drop("area").join(trimmed, "grid_code", "left")
    )
    repairs_sql = f"concat(repairs, {_REPAIR_OUTCOME_SQL}) AS repairs"
    return repaired.selectExpr(
        "grid_code", "district_code", repairs_sql, "area", "outline"
    )
