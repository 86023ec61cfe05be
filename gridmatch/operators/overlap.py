"""Polygon-to-polygon spatial joins and intersection areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridmatch.functions import rings
from gridmatch.operators.cells import ProfiledShapes, Tier, plan_tiers
from gridmatch.operators.frames import quote_identifiers, spread, union_all
from gridmatch.operators.lookup import LookupTable

# Intersection of the bounding boxes of shapes a and b.
_SOUTH = "greatest(a.min_lat, b.min_lat)"
_NORTH = "least(a.max_lat, b.max_lat)"
_WEST = "greatest(a.min_lon, b.min_lon)"
_EAST = "least(a.max_lon, b.max_lon)"

_PAIR_COLUMNS = ["key_a", "key_b", "area_a", "area_b"]


def join_on_bounding_boxes(
    shapes_a: DataFrame, shapes_b: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each pair of shapes whose bounding boxes intersect or touch, exactly once.

    The result has the structs ``a`` and ``b``, each holding a shape's columns and bounding box.

    :param by: additional equi-join keys.
    """
    bbox_cols = rings.bbox_columns("ring")
    profiled_a = ProfiledShapes(shapes_a.withColumns(bbox_cols))
    profiled_b = (
        profiled_a
        if shapes_b is shapes_a
        else ProfiledShapes(shapes_b.withColumns(bbox_cols))
    )

    def explode_cells(shapes: DataFrame, tier: Tier, alias: str) -> DataFrame:
        struct_expr = (
            f"struct({', '.join(quote_identifiers(shapes.columns))}) AS {alias}"
        )
        return tier.cover(shapes).selectExpr(struct_expr, "_cell", *by)

    def join_tier(
        tier: Tier, scales_a: tuple[int, ...], scales_b: tuple[int, ...]
    ) -> DataFrame:
        probes = explode_cells(spread(profiled_a.of_scales(scales_a)), tier, "a")
        index = explode_cells(profiled_b.of_scales(scales_b), tier, "b")
        candidates = LookupTable(
            index, profiled_b.max_cover_bytes(scales_b, tier)
        ).join(probes, ["_cell", *by])
        # A pair may share many cells. Deduplicate on the one with the intersection's south-west corner.
        is_reference_cell = f"{tier.cell(_SOUTH, _WEST)} = _cell"
        boxes_intersect = f"{_SOUTH} <= {_NORTH} AND {_WEST} <= {_EAST}"
        return candidates.where(f"{boxes_intersect} AND {is_reference_cell}").select(
            "a", "b"
        )

    # Shapes from different tiers are joined on the cells of the coarser tier.
    join_specs, finer_scales = [], ()
    for tier in plan_tiers(profiled_a.counts + profiled_b.counts):
        join_specs += [
            (tier, tier.members, tier.members + finer_scales),
            (tier, finer_scales, tier.members),
        ]
        finer_scales += tier.members
    non_empty_specs = [
        (tier, scales_a, scales_b)
        for tier, scales_a, scales_b in join_specs
        if profiled_a.counts.keys() & scales_a and profiled_b.counts.keys() & scales_b
    ]
    return union_all(join_tier(*spec) for spec in non_empty_specs or join_specs[:1])


def _explode_edges(df: DataFrame, side: str) -> DataFrame:
    """Return one row per edge of ``ring_<side>`` that overlaps the range ``west`` to ``east``.

    Both columns are clipped to the edge's longitude range.
    """
    ring_col = f"ring_{side}"
    lons = f"{side}.lon1, {side}.lon2"
    edges = df.selectExpr(
        f"* EXCEPT ({ring_col})", f"explode({rings.edges.sql(ring_col)}) AS {side}"
    )
    return edges.selectExpr(
        "* EXCEPT (west, east)",
        f"greatest(west, least({lons})) AS west",
        f"least(east, greatest({lons})) AS east",
    ).where("west < east")


def _lat_gap_sql(lon: str) -> str:
    """Return SQL for the latitude of edge a minus that of edge b at longitude ``lon``."""
    rise_a, rise_b = (
        f"({lon} - {edge}.lon1) / ({edge}.lon2 - {edge}.lon1) * ({edge}.lat2 - {edge}.lat1)"
        for edge in "ab"
    )
    return f"(a.lat1 - b.lat1) + {rise_a} - {rise_b}"


def _compute_intersection_areas(pairs: DataFrame) -> DataFrame:
    """Compute the intersection area, ``common``, of each pair of simple counter-clockwise rings.

    For every pair of edges, one from each ring, take the area between them over their shared
    longitude range. It is positive if the edges run in opposite directions and negative
    otherwise. These signed areas sum to twice the intersection area. This also holds for concave
    rings, and shared edges or corners need no special handling.
    """
    field_exprs = (
        f"{side}.{name} AS {name}_{side}"
        for name in ("key", "area", "ring")
        for side in "ab"
    )
    spans = pairs.selectExpr(*field_exprs, f"{_WEST} AS west", f"{_EAST} AS east")
    strips = _explode_edges(_explode_edges(spans, "a"), "b").selectExpr(
        *_PAIR_COLUMNS,
        "signum(a.lon2 - a.lon1) * signum(b.lon1 - b.lon2) * (east - west) AS width",
        f"{_lat_gap_sql('west')} AS w",
        f"{_lat_gap_sql('east')} AS e",
    )
    # The region between two edges is two triangles if they cross, and a trapezoid otherwise.
    mean_gap = "IF(w * e < 0, (w * w + e * e) / (abs(w) + abs(e)), abs(w) + abs(e)) / 2"
    return strips.groupBy(*_PAIR_COLUMNS).agg(
        expr(f"sum(width * {mean_gap}) / 2 AS common")
    )


def compute_overlap_shares(
    shapes_a: DataFrame, shapes_b: DataFrame | None, min_share: float
) -> DataFrame:
    """Return the pairs whose intersection covers at least ``min_share`` of the smaller shape.

    Each input has a key as its first column, a simple counter-clockwise ``ring`` and its ``area``.
    If ``shapes_b`` is None, ``shapes_a`` is self-joined, with the smaller key first. The result has
    ``key_a``, ``key_b`` and the overlapping fraction of each shape as ``share_a`` and ``share_b``.
    """

    def select_keyed(shapes: DataFrame) -> DataFrame:
        return shapes.selectExpr(f"{shapes.columns[0]} AS key", "ring", "area")

    keyed_a = select_keyed(shapes_a)
    if shapes_b is None:
        pairs = join_on_bounding_boxes(keyed_a, keyed_a).where("a.key < b.key")
    else:
        pairs = join_on_bounding_boxes(keyed_a, select_keyed(shapes_b))
    area_upper_bound = f"({_NORTH} - {_SOUTH}) * ({_EAST} - {_WEST}) * (1 + 1e-9)"
    areas = _compute_intersection_areas(
        pairs.where(f"{area_upper_bound} >= {min_share}D * least(a.area, b.area)")
    )
    share_exprs = (
        f"least(try_divide(common, area_{side}), 1D) AS share_{side}" for side in "ab"
    )
    overlaps = areas.where(f"common >= {min_share}D * least(area_a, area_b)")
    return overlaps.selectExpr("key_a", "key_b", *share_exprs)
