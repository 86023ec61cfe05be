"""Hierarchical spatial index for distance searches that avoids all-pairs joins in dense areas.

*Queries* search for *sites*; both are rows with a valid ``position``. Positions are converted to
3D Cartesian coordinates, so the poles and the antimeridian need no special handling, and space is
partitioned into cubes. Expanding a cube yields its *entries*: individual sites in sparse areas and
one bounding sphere per dense subcube. Most spheres are entirely inside or outside the search radius
and can be resolved as a whole. The rest are expanded at the next level, down to individual sites.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from gridmatch.functions import sphere
from gridmatch.functions.positions import POSITION_TYPE
from gridmatch.operators.frames import union_all
from gridmatch.operators.lookup import LookupTable
from gridmatch.session import materialize_with_metrics

XYZ_COLUMNS = ("_x", "_y", "_z")

# Euclidean distance from a query to an entry's centre. Individual sites have a ``_radius`` of 0.
DISTANCE_TO_CENTRE_SQL = (
    "sqrt(" + " + ".join(f"({a} - _at{a}) * ({a} - _at{a})" for a in XYZ_COLUMNS) + ")"
)

# Cube indices start at a corner outside the Earth, so one cube of this size contains the globe.
WORLD_EDGE_M = 2.0**24

_SUBDIVISIONS_PER_EDGE = 4
_MIN_SUBCUBE_EDGE_M = 1e-4


def with_cartesian_coords(df: DataFrame) -> DataFrame:
    """Add the Cartesian coordinates of ``position``, in metres, as ``XYZ_COLUMNS``."""
    coords = sphere.to_cartesian("position")
    return df.selectExpr(
        "*", *(f"{value} AS {axis}" for axis, value in zip(XYZ_COLUMNS, coords))
    )


def _step(coord_sql: str, edge_m: float) -> str:
    return f"floor(({coord_sql} + {WORLD_EDGE_M / 2}D) / {edge_m}D)"


def cube_index_exprs(edge_m: float) -> list[str]:
    """Return SQL for the three integer cube indices of a row with Cartesian coordinates."""
    return [_step(axis, edge_m) for axis in XYZ_COLUMNS]


def _cube_key(edge_m: float, *key_exprs: str) -> Column:
    return expr(f"xxhash64({edge_m}D, {', '.join(key_exprs)})")


def with_cube_key(df: DataFrame, edge_m: float, by: Sequence[str] = ()) -> DataFrame:
    """Add the ``_cube`` join key to rows with Cartesian coordinates."""
    return df.withColumn("_cube", _cube_key(edge_m, *cube_index_exprs(edge_m), *by))


def _axis_search_radius_sql(axis: str, radius_sql: str) -> str:
    """Return SQL for the search radius along one axis.

    Sites lie on the Earth's surface, so the radius is smaller along a near-vertical axis.
    """
    earth_radius = f"{sphere.EARTH_RADIUS_M}D"
    horizontal_fraction = f"sqrt(greatest(1 - {axis} * {axis} / ({earth_radius} * {earth_radius}), 1e-12))"
    return f"{radius_sql} * least({horizontal_fraction} + {radius_sql} / {earth_radius}, 1D)"


def explode_nearby_cubes(
    df: DataFrame, edge_m: float, radius_sql: str, by: Sequence[str] = ()
) -> DataFrame:
    """Explode rows with Cartesian coordinates by each ``_cube`` that may be within the radius."""
    index_cols = [f"_step{axis}" for axis in XYZ_COLUMNS]
    for axis, index_col in zip(XYZ_COLUMNS, index_cols):
        first, last = (
            _step(f"{axis} {sign} {_axis_search_radius_sql(axis, radius_sql)}", edge_m)
            for sign in "-+"
        )
        df = df.selectExpr("*", f"explode(sequence({first}, {last})) AS {index_col}")
    return df.withColumn("_cube", _cube_key(edge_m, *index_cols, *by)).drop(*index_cols)


class IndexLevel(NamedTuple):
    """Index entries keyed by ``_cube``. A bounding sphere's ``_part`` is a next-level cube key."""

    entries: LookupTable
    has_balls: bool


class SiteIndex:
    """Spatial index over sites, aggregated by position and materialized once.

    :param agg_sql: SQL aggregate that combines several sites, aliased to its input column name.
    :param by: non-null columns that must match between a query and a site.
    :param apart: additional grouping columns; sites that differ in them never share an entry.
    """

    def __init__(
        self,
        sites: DataFrame,
        agg_sql: str,
        by: Sequence[str] = (),
        apart: Sequence[str] = (),
    ):
        self._summary = expr(agg_sql)
        self._by = by
        self._apart = apart
        aggregated = with_cartesian_coords(
            sites.groupBy("position", *by, *apart).agg(self._summary)
        )
        self._table = LookupTable.measured(
            aggregated.withColumnRenamed("position", "_site")
        )

    def levels(self, edge_m: float, crowd: int) -> Iterator[IndexLevel]:
        """Yield index levels, starting at cubes of size ``edge_m`` and subdividing dense subcubes.

        :param crowd: subcubes with more sites than this are represented by a bounding sphere.
        """
        sites = with_cube_key(self._table.rows, edge_m, self._by)
        while True:
            edge_m /= _SUBDIVISIONS_PER_EDGE
            sites = self._in_parts(sites, edge_m)
            spheres = LookupTable.measured(
                self._balls(sites, crowd).where(f"{edge_m >= _MIN_SUBCUBE_EDGE_M}")
            )
            if spheres.is_empty:
                yield IndexLevel(
                    _build_cube_lookup(self._singles(sites)), has_balls=False
                )
                return
            leaves = self._singles(spheres.join(sites, ["_cube", "_part"], "anti"))
            yield IndexLevel(
                _build_cube_lookup(union_all([leaves, spheres.rows])), has_balls=True
            )
            sites = spheres.join(sites, ["_cube", "_part"], "semi")
            sites = sites.withColumn("_cube", col("_part"))

    def overview(self, edges_m: Sequence[float]) -> LookupTable:
        """For each cube size, index one bounding sphere per non-empty subcube of the next size."""
        subcube_sites = union_all(
            self._in_parts(
                with_cube_key(self._table.rows, edge_m, self._by), subcube_edge_m
            )
            for edge_m, subcube_edge_m in pairwise(edges_m)
        )
        null_site = lit(None).cast(POSITION_TYPE)
        return LookupTable.measured(
            self._balls(subcube_sites, crowd=0).withColumn("_site", null_site)
        )

    def _in_parts(self, sites: DataFrame, edge_m: float) -> DataFrame:
        return sites.withColumn(
            "_part",
            _cube_key(edge_m, *cube_index_exprs(edge_m), *self._by, *self._apart),
        )

    def _balls(self, sites: DataFrame, crowd: int) -> DataFrame:
        squared_diagonal = " + ".join(
            f"pow(max({axis}) - min({axis}), 2)" for axis in XYZ_COLUMNS
        )
        agg_exprs = [
            f"(min({axis}) + max({axis})) / 2 AS _at{axis}" for axis in XYZ_COLUMNS
        ]
        agg_exprs += [f"sqrt({squared_diagonal}) / 2 AS _radius", "count(*) AS _sites"]
        subcubes = sites.groupBy("_cube", "_part", *self._apart)
        spheres = subcubes.agg(self._summary, *map(expr, agg_exprs))
        return spheres.where(f"_sites > {crowd}").drop("_sites")

    def _singles(self, sites: DataFrame) -> DataFrame:
        centres = sites.drop(*self._by).withColumnsRenamed(
            {axis: f"_at{axis}" for axis in XYZ_COLUMNS}
        )
        return centres.selectExpr(
            "* EXCEPT (_part)", "0D AS _radius", "bigint(NULL) AS _part"
        )


def _build_cube_lookup(entries: DataFrame) -> LookupTable:
    """Build a lookup table clustered by ``_cube``.

    A query scans all entries of a cube, which is much faster when they are stored contiguously.
    """
    return LookupTable.measured(
        entries.repartition("_cube").sortWithinPartitions("_cube")
    )


def traverse_levels(
    frontier: DataFrame,
    level: IndexLevel,
    remaining_levels: Iterator[IndexLevel],
    visit: Callable[[DataFrame, LookupTable], DataFrame],
) -> DataFrame:
    """Traverse the index top-down and union the rows resolved at each level.

    :param frontier: result of matching the queries against ``level``. Its ``_open`` column is the
        subcube to expand next, or null if the row is resolved.
    :param visit: computes the next frontier from the unresolved rows, with ``_open`` renamed to
        ``_cube``, and the next level's entries.
    """
    resolved = []
    while level.has_balls:
        frontier, unresolved_count = materialize_with_metrics(frontier, "count(_open)")
        if not unresolved_count:
            break
        resolved.append(frontier.where("_open IS NULL"))
        unresolved = frontier.where("_open IS NOT NULL").withColumnRenamed(
            "_open", "_cube"
        )
        level = next(remaining_levels)
        frontier = visit(unresolved, level.entries)
    return union_all([*resolved, frontier]).drop("_open")
