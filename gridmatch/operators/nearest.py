"""Exact nearest-neighbour search by great-circle distance, at any range.

Each distinct position is searched once. The entries in its own cube give an upper bound on the
distance to its nearest site, and only the few cubes within that bound are expanded. If its own cube
is empty, the candidate cubes are found by a top-down search from the cube that covers the globe.
See :mod:`gridmatch.operators.cubes` for terminology.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from gridmatch.functions import sphere
from gridmatch.operators import cubes
from gridmatch.operators.frames import first_per_group, spread, union_all
from gridmatch.operators.lookup import LookupTable, lookup_join
from gridmatch.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

_BASE_CUBE_EDGE_M = 512.0
_LEVEL_EDGES_M = (cubes.WORLD_EDGE_M, 2.0**20, 2.0**16, 2.0**12)
# A subcube with more sites than this is considered dense.
_DENSE_CUBE_THRESHOLD = 64
# Distances are rounded to centimetres for comparison, so a site this much further may still tie.
_TIE_TOLERANCE_M = 0.011

# Grouping by two numeric columns is several times faster in Spark than grouping by a struct.
_COORD_COLUMNS = ["lat", "lon"]
_POSITION_SQL = "struct(lat, lon)"
# ``_query`` may hold the query ID for a position with exactly one query; otherwise it is null.
_QUERY_KEY_COLUMNS = [*_COORD_COLUMNS, "_query"]


def with_nearest_site(
    queries: DataFrame,
    sites: DataFrame,
    site_id: str,
    max_distance_m: float = math.inf,
    query_id: str | None = None,
) -> DataFrame:
    """Add the nearest site's ``site_id`` and ``distance_m`` to each query row.

    Distances are rounded to centimetres for comparison, and ties go to the smallest ID. Both
    columns are null if no site lies within ``max_distance_m``.

    :param queries: query DataFrame, which is scanned twice.
    :param query_id: name of the ID column, if queries have only a numeric ID and a valid position.
        The ID is then carried through the search, so only queries that share a position or have a
        null ID need to be joined back to the results. IDs need not be unique.
    """
    index = cubes.SiteIndex(sites.withColumnRenamed(site_id, "_id"), "min(_id) AS _id")
    radius_m = sphere.arc_to_chord_m(max_distance_m) + _TIE_TOLERANCE_M
    single_query_id = (
        f"IF(count(*) = 1, min({query_id}), NULL)" if query_id else "int(NULL)"
    )
    positions = queries.groupBy("position.lat", "position.lon").agg(
        expr(f"{single_query_id} AS _query")
    )
    candidates = _find_nearest_candidates(positions, index, radius_m)
    with_distances = candidates.withColumn(
        "distance_m", sphere.distance_m(_POSITION_SQL, "_site")
    )
    is_in_range = col("distance_m") <= max_distance_m
    in_range = with_distances.where(
        is_in_range | col("_site").isNull() if query_id else is_in_range
    )
    nearest = first_per_group(
        in_range, _COORD_COLUMNS, "rint(distance_m * 100) NULLS LAST, _id"
    )
    results = nearest.selectExpr(*_QUERY_KEY_COLUMNS, f"_id AS {site_id}", "distance_m")
    if not query_id:
        return _join_on_position(queries, results, "left")
    results = materialize(results)
    results_with_id = results.where("_query IS NOT NULL").selectExpr(
        f"_query AS {query_id}", f"{_POSITION_SQL} AS position", site_id, "distance_m"
    )
    return _join_on_position(
        queries, results.where("_query IS NULL"), "inner"
    ).unionByName(results_with_id)


def _join_on_position(queries: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join queries to the search results on latitude and longitude."""
    keyed_queries = queries.selectExpr(
        "*", "position.lat AS _lat", "position.lon AS _lon"
    )
    keyed_results = results.drop("_query").withColumnsRenamed(
        {"lat": "_lat", "lon": "_lon"}
    )
    return lookup_join(keyed_queries, keyed_results, ["_lat", "_lon"], how).drop(
        "_lat", "_lon"
    )


def _find_nearest_candidates(
    positions: DataFrame, index: cubes.SiteIndex, radius_m: float
) -> DataFrame:
    """Return a few candidates per position, including its nearest site if within ``radius_m``.

    Positions that may have no match also get a row with a null ``_site``, so none are dropped.
    """
    edge_m = min(_BASE_CUBE_EDGE_M, 2 * radius_m)
    levels = index.levels(edge_m, _DENSE_CUBE_THRESHOLD)
    top_level = next(levels)
    bounds = _with_distance_bound(
        cubes.with_cube_key(_with_cube_coordinates(positions), edge_m),
        top_level.entries,
    ).drop("_cube")
    if radius_m <= 2 * edge_m:
        bounds = bounds.withColumn("_limit", least("_limit", lit(radius_m)))
    bounds, unbounded_count = materialize_with_metrics(
        bounds, "count_if(_limit IS NULL)"
    )

    frontier = _get_entries_within_bound(
        cubes.explode_nearby_cubes(
            _with_cube_coordinates(spread(bounds)), edge_m, "_limit"
        ),
        top_level.entries,
    )
    if unbounded_count:
        candidate_cubes = _find_candidate_cubes(
            bounds.where("_limit IS NULL"), index, edge_m
        )
        frontier = frontier.unionByName(
            _expand_cubes(candidate_cubes, top_level.entries)
        )
    possibly_unmatched = bounds.where(
        f"_limit IS NULL OR _limit >= {radius_m - _TIE_TOLERANCE_M}D"
    ).select(*_QUERY_KEY_COLUMNS)
    return union_all(
        [
            cubes.traverse_levels(frontier, top_level, levels, _expand_cubes),
            possibly_unmatched,
        ]
    )


def _find_candidate_cubes(
    positions: DataFrame, index: cubes.SiteIndex, edge_m: float
) -> DataFrame:
    """Pair each position with every ``_cube`` of size ``edge_m`` that may hold its nearest site."""
    overview = index.overview([*_LEVEL_EDGES_M, edge_m])
    frontier = cubes.with_cube_key(
        _with_cube_coordinates(positions), cubes.WORLD_EDGE_M
    )
    for _ in _LEVEL_EDGES_M:
        frontier = materialize(_expand_cubes(frontier, overview)).withColumnRenamed(
            "_open", "_cube"
        )
    return frontier


def _expand_cubes(opened: DataFrame, entries: LookupTable) -> DataFrame:
    """Return the entries of the ``opened`` cubes within each position's tightest distance bound."""
    if entries.is_small:
        opened = opened.repartition(
            get_shuffle_partitions(opened.sparkSession), *_COORD_COLUMNS
        )
    min_bound = expr("min(_limit) OVER (PARTITION BY lat, lon)")
    return _get_entries_within_bound(
        _with_distance_bound(opened, entries).withColumn("_limit", min_bound), entries
    )


def _with_distance_bound(frontier: DataFrame, entries: LookupTable) -> DataFrame:
    """Compute ``_limit``, an upper bound on the nearest-site distance, per position and cube."""
    positions, table, join_keys = entries.line_up(
        frontier.select(*_QUERY_KEY_COLUMNS, "_cube"), ["_cube"]
    )
    if not entries.is_small:
        # The join and the aggregation share this shuffle. Each task runs both, so double the
        # partition count to halve its input.
        positions = positions.repartition(
            2 * get_shuffle_partitions(frontier.sparkSession), *join_keys
        )
    upper_bound = expr(
        f"min({cubes.DISTANCE_TO_CENTRE_SQL} + _radius) + {_TIE_TOLERANCE_M}D AS _limit"
    )
    joined = _with_cube_coordinates(positions).join(table, join_keys, "left")
    return (
        joined.groupBy(*_COORD_COLUMNS, *join_keys)
        .agg(F.min("_query").alias("_query"), upper_bound)
        .drop("_salt")
    )


def _get_entries_within_bound(frontier: DataFrame, entries: LookupTable) -> DataFrame:
    """Return the entries within each position's distance bound.

    A second join to fetch these few entries is cheaper than sorting all of a position's entries.
    """
    positions, table, join_keys = entries.line_up(
        frontier.select(*_QUERY_KEY_COLUMNS, "_cube", "_limit"), ["_cube"]
    )
    if not entries.is_small:
        # Repartition before adding the three Cartesian coordinates to keep them out of the shuffle.
        positions = positions.repartition(*join_keys)
    candidates = (
        _with_cube_coordinates(positions)
        .join(table, join_keys)
        .where(f"{cubes.DISTANCE_TO_CENTRE_SQL} - _radius <= _limit")
    )
    return candidates.selectExpr(*_QUERY_KEY_COLUMNS, "_id", "_site", "_part AS _open")


def _with_cube_coordinates(positions: DataFrame) -> DataFrame:
    return cubes.with_cartesian_coords(
        positions.selectExpr("*", f"{_POSITION_SQL} AS position")
    )
