"""Point-in-polygon joins.

An index is built once from a polygon layer and can be reused across point tables or
micro-batches. Points are equi-joined to polygons on a cell key, with the exact containment test as
the residual join condition. The points are not shuffled as long as the index can be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, lit, product

from gridmatch.functions import geohash, quads, rings
from gridmatch.functions.positions import Point
from gridmatch.operators.cells import GeohashTier, ProfiledShapes, Tier, plan_tiers
from gridmatch.operators.frames import (
    add_optimizer_barrier,
    quote_identifiers,
    spread,
    union_all,
)
from gridmatch.operators.lookup import LookupTable, row_size_sql
from gridmatch.session import materialize_with_metrics, materialize_if_shuffled

_PROBE = Point("_lat", "_lon")
_PROBE_COLUMNS = ("_cell", "_salt", *_PROBE)
_IN_BBOX_PREDICATE = (
    "_lat >= min_lat AND _lat <= max_lat AND _lon >= min_lon AND _lon <= max_lon"
)
_GRID_SIDE_SQL = quads.side.sql(_PROBE)

# Maps each tier of a layer to a lookup table of its shapes, keyed by ``_cell``.
_TierLookups = dict[Tier | GeohashTier, LookupTable]


def _to_probes(points: DataFrame, tier: Tier | GeohashTier) -> DataFrame:
    """Add the ``_cell`` join key (null if the position is null) and flat, non-null coordinates."""
    return points.selectExpr(
        "*",
        f"{tier.cell(*Point.of('position'))} AS _cell",
        "coalesce(position.lat, 0D) AS _lat",
        "coalesce(position.lon, 0D) AS _lon",
    )


def _join_on_bbox(points: DataFrame, lookups: _TierLookups) -> DataFrame:
    """Join each point to the shapes whose bounding box contains it."""
    if not all(lookup.is_small for lookup in lookups.values()):
        points = materialize_if_shuffled(points)
    tier_joins = (
        lookup.join(_to_probes(points, tier), ["_cell"])
        for tier, lookup in lookups.items()
    )
    return union_all(tier_joins).where(_IN_BBOX_PREDICATE)


def _with_corners(grids: DataFrame) -> DataFrame:
    return grids.where("ring IS NOT NULL").selectExpr(
        "* EXCEPT (ring)", *quads.corners("ring")
    )


def deduplicate_grids(
    grids: DataFrame, traits: Sequence[str], aggregate: Column
) -> DataFrame:
    """Deduplicate grids by ``ring`` and ``traits``, computing ``aggregate`` for each group.

    Grids with a null ring are dropped. Each point then needs only one containment test per
    distinct grid, regardless of the number of duplicates.
    """
    deduplicated = (
        _with_corners(grids).groupBy(*quads.CORNER_COLUMNS, *traits).agg(aggregate)
    )
    return deduplicated.withColumn("ring", quads.as_ring()).drop(*quads.CORNER_COLUMNS)


def _build_grid_lookups(grids: DataFrame) -> _TierLookups:
    profiled = ProfiledShapes(_with_corners(grids).selectExpr("*", *quads.bbox_exprs()))

    def build_lookup(tier: Tier) -> LookupTable:
        grids_by_cell = tier.cover(profiled.of_scales(tier.members))
        return LookupTable(grids_by_cell, profiled.max_cover_bytes(tier.members, tier))

    return {tier: build_lookup(tier) for tier in plan_tiers(profiled.counts)}


class _JoinChain:
    """Chains joins of points to one tier's grids so that they reuse one broadcast or shuffle."""

    def __init__(self, points: DataFrame, tier: Tier | GeohashTier, grids: LookupTable):
        self._points, table, join_keys = grids.line_up(
            _to_probes(points, tier), ["_cell"]
        )
        self._grids = table.alias("grid")
        self._same_cell = " AND ".join(f"point.{key} = grid.{key}" for key in join_keys)

    def join(
        self, how: str, side: int, where: str = "true", take: Sequence[str] = ()
    ) -> None:
        """Join points to grids whose containment test gives ``side``; add the ``take`` columns."""
        on = expr(
            f"{self._same_cell} AND {_IN_BBOX_PREDICATE} AND ({where}) AND {_GRID_SIDE_SQL} = {side}"
        )
        joined = self._points.alias("point").join(self._grids, on, how)
        # Whole-stage codegen fuses consecutive hash joins into one method, and two of these joins
        # would make it too large for the JVM to JIT-compile.
        self._points = add_optimizer_barrier(
            joined.selectExpr("point.*", *take), "_lat"
        )

    def result(self) -> DataFrame:
        """Return the joined points without the temporary probe columns."""
        return self._points.drop(*_PROBE_COLUMNS)


class GridIndex:
    """Spatial index for finding all grids that contain a point.

    :param grids: a four-corner ``ring``, plus any columns to include in the join output.
    """

    def __init__(self, grids: DataFrame):
        self._entries = _build_grid_lookups(grids)

    def sides(self, points: DataFrame) -> DataFrame:
        """Join points to grids by bounding box and add the containment result as ``side``."""
        classified = _join_on_bbox(points, self._entries).selectExpr(
            "*", f"{_GRID_SIDE_SQL} AS side"
        )
        return classified.drop(
            *_PROBE_COLUMNS, *quads.CORNER_COLUMNS, *rings.BBOX_COLUMNS
        )

    def containing(self, points: DataFrame) -> DataFrame:
        """Join each point to the grids that strictly contain it."""
        return self.sides(points).where(f"side = {rings.INSIDE}").drop("side")

    def misses(self, points: DataFrame) -> DataFrame:
        """Return the distinct points not strictly inside any grid, with an ``on_boundary`` flag."""
        unmatched = points.withColumn("on_boundary", lit(False))
        for tier, grids in self._entries.items():
            chain = _JoinChain(unmatched, tier, grids)
            chain.join("anti", rings.INSIDE)
            chain.join("left", rings.BOUNDARY, take=["min_lat IS NOT NULL AS _touches"])
            on_boundary = expr("on_boundary OR _touches")
            unmatched = (
                chain.result().withColumn("on_boundary", on_boundary).drop("_touches")
            )
        on_any_boundary = bool_or("on_boundary").alias("on_boundary")
        return unmatched.groupBy(*quote_identifiers(points.columns)).agg(
            on_any_boundary
        )


class GridAssignmentIndex:
    """Assigns each point to the grid with the smallest code that strictly contains it.

    :param grids: ``grid_code`` and ``ring``; may contain duplicates.
    :param carry: additional grid columns to add to each point.
    :param traits: grid columns that determine whether a grid is eligible for a point; see
        :meth:`assign`.
    """

    def __init__(
        self, grids: DataFrame, carry: Sequence[str] = (), traits: Sequence[str] = ()
    ):
        min_grid = expr(f"min(struct({', '.join(['grid_code', *carry])})) AS _first")
        deduplicated = deduplicate_grids(grids, traits, min_grid)
        # Rebuild the struct to make it non-nullable. Otherwise Spark adds a null filter to only
        # one of the two joins, which prevents exchange reuse and sends the index twice.
        packed = deduplicated.selectExpr(
            "* EXCEPT (_first)", "struct(_first.*) AS _grid"
        )
        self._entries = _build_grid_lookups(packed)

    def assign(
        self, points: DataFrame, condition: str = "true", *, with_ring: bool = False
    ) -> DataFrame:
        """Return each input row exactly once with its assigned grid's columns, null if unmatched.

        Each point is joined to the grids that contain it, then an anti-join on the same key drops
        any match for which a smaller code also matches. Unlike a per-point minimum, this needs
        neither a point ID nor a shuffle on it.

        :param condition: SQL eligibility predicate over the point's columns and the grid's traits.
        :param with_ring: also return the assigned grid's ``ring``; does not increase index size.
        """
        matches = self._hits(points, condition, drop_beaten=True, with_ring=with_ring)
        return matches.selectExpr(
            *quote_identifiers(points.columns),
            "_home.*",
            *["_ring AS ring"] * with_ring,
        )

    def assign_distinct(self, points: DataFrame, condition: str = "true") -> DataFrame:
        """Like :meth:`assign`, but deduplicate points and replace ``position`` with grid columns.

        The deduplication shuffle also selects the smallest code, which saves a join.

        :param points: deduplicated on all columns except ``position``.
        """
        keys = quote_identifiers(points.drop("position").columns)
        matches = self._hits(points, condition, drop_beaten=False)
        return (
            matches.groupBy(*keys)
            .agg(F.min("_home").alias("_home"))
            .selectExpr(*keys, "_home.*")
        )

    def _hits(
        self,
        points: DataFrame,
        condition: str,
        *,
        drop_beaten: bool,
        with_ring: bool = False,
    ) -> DataFrame:
        """Join points to their candidate grids as ``_home``, which is null if no grid matches."""
        match_cols = []
        for tier, grids in self._entries.items():
            match_col = f"_home{len(match_cols)}"
            take = [
                f"_grid AS {match_col}",
                *[f"{quads.as_ring.sql()} AS {match_col}_ring"] * with_ring,
            ]
            chain = _JoinChain(points, tier, grids)
            chain.join("left", rings.INSIDE, where=condition, take=take)
            if drop_beaten:
                chain.join(
                    "anti", rings.INSIDE, where=f"_grid < {match_col} AND ({condition})"
                )
            points = chain.result()
            match_cols.append(match_col)
        matches = points.selectExpr(
            "*", f"least({', '.join(match_cols)}, NULL) AS _home"
        )
        if not with_ring:
            return matches
        when_clauses = " ".join(
            f"WHEN {match_col} THEN {match_col}_ring" for match_col in match_cols
        )
        return matches.selectExpr("*", f"CASE _home {when_clauses} END AS _ring")


class GeohashAssignmentIndex(GridAssignmentIndex):
    """A :class:`GridAssignmentIndex` that only tests the grids indexed under a point's geohashes.

    :param entries: ``geohash``, ``grid_code`` and ``ring``. Each geohash length requires a join.
    """

    def __init__(self, entries: DataFrame, carry: Sequence[str] = ()):
        grids_by_cell = _with_corners(entries).selectExpr(
            "length(geohash) AS _length",
            f"{geohash.decode.sql('geohash')} AS _cell",
            f"struct({', '.join(['grid_code', *carry])}) AS _grid",
            *quads.CORNER_COLUMNS,
            *quads.bbox_exprs(),
        )
        rows, size_bytes, lengths = materialize_with_metrics(
            grids_by_cell, f"sum({row_size_sql(grids_by_cell)})", "collect_set(_length)"
        )
        self._entries = {
            GeohashTier(length): LookupTable(
                rows.where(f"_length = {length}").drop("_length"), size_bytes
            )
            for length in sorted(lengths or [1])
        }

    def candidates(self, points: DataFrame) -> DataFrame:
        """Pair each point with every containing ``grid``, as a struct, for later aggregation.

        Pairs may be duplicated. Every point appears at least once, possibly with a null ``grid``.
        """
        match_cols = ", ".join(f"_home{i}" for i in range(len(self._entries)))
        matches = self._hits(points, "true", drop_beaten=False)
        return matches.selectExpr(
            *quote_identifiers(points.columns), f"explode(array({match_cols})) AS grid"
        )


class ZoneIndex:
    """Spatial index for finding all zones that contain a point, for rings of any length.

    Uses ray casting: each cell stores only the zone edges that an eastward ray from the cell can
    cross. A point is inside if its ray crosses an odd number of edges, computed by aggregation.

    :param zones: ``zone_id`` and ``ring``.
    """

    def __init__(self, zones: DataFrame):
        valid_zones = zones.select("zone_id", "ring").where("ring IS NOT NULL")
        profiled = ProfiledShapes(valid_zones.withColumns(rings.bbox_columns("ring")))
        self._entries = {
            tier: LookupTable.measured(
                _index_edges_by_cell(spread(profiled.of_scales(tier.members)), tier)
            )
            for tier in plan_tiers(profiled.counts)
        }

    def containing(self, points: DataFrame) -> DataFrame:
        """Join points to zones that strictly contain them, replacing ``position`` with ``zone_id``.

        :param points: must be unique on the columns other than ``position``.
        """
        pairs = _join_on_bbox(points, self._entries)
        edges = pairs.selectExpr("* EXCEPT (_edges)", "explode(_edges) AS _edge")
        factor = rings.edge_factor(*rings.ends("_edge"), _PROBE)
        crossings = edges.withColumn("_factor", factor).where(
            f"_factor != {rings.OUTSIDE}"
        )
        side = product("_factor").alias("_side")
        sides = crossings.groupBy(
            *quote_identifiers(points.drop("position").columns), "zone_id"
        ).agg(side)
        return sides.where(f"_side = {rings.INSIDE}").drop("_side")


def _index_edges_by_cell(zones: DataFrame, tier: Tier) -> DataFrame:
    """Explode zones by bounding-box ``_cell``, keeping the ``_edges`` in or east of each cell."""

    def filter_edges(df: DataFrame, condition: str) -> DataFrame:
        return df.withColumn("_edges", expr(f"filter(_edges, e -> {condition})"))

    south, north = (
        tier.step(f"{func}(e.lat1, e.lat2)") for func in ("least", "greatest")
    )
    east = tier.step("greatest(e.lon1, e.lon2)")
    zone_edges = zones.withColumn("_edges", rings.edges("ring")).drop("ring")
    edges_by_row = filter_edges(
        tier.by_row(zone_edges), f"{south} <= _row AND {north} >= _row"
    )
    edges_by_cell = filter_edges(tier.by_cell(edges_by_row), f"{east} >= _column").drop(
        "_row", "_column"
    )
    return add_optimizer_barrier(edges_by_cell, "_edges").where("size(_edges) > 0")
