"""Exact great-circle radius searches: aggregates, label pairs and clusters.

See :mod:`gridmatch.operators.cubes` for terminology, and for why searches avoid enumerating all
nearby pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from gridmatch.functions import sphere
from gridmatch.operators import cubes
from gridmatch.operators.frames import spread, union_all
from gridmatch.operators.graph import with_component_id
from gridmatch.operators.lookup import LookupTable, lookup_join, with_group_aggregates
from gridmatch.session import materialize, materialize_with_metrics

# Above this many sites, an index node is summarized by a bounding ball: expanding one costs about
# as much as testing that many sites. Label searches rarely expand one, so their threshold is lower.
_COUNT_DENSITY_THRESHOLD = 256
_LABEL_DENSITY_THRESHOLD = 48


def _search_within_radius(
    queries: DataFrame,
    site_index: cubes.SiteIndex,
    radius_m: float,
    density_threshold: int,
    by: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Traverse the index, applying ``reduce_fn`` to the (query, entry) pairs within the radius.

    ``queries`` must be materialized. Returns the rows that need no further expansion.
    """
    chord_m = sphere.arc_to_chord_m(radius_m)

    def search_level(frontier: DataFrame, entries: LookupTable) -> DataFrame:
        pairs = entries.join(frontier, ["_cube"]).where(
            f"{cubes.DISTANCE_TO_CENTRE_SQL} - _radius <= {chord_m}D"
        )
        node_to_expand = f"IF(_part IS NOT NULL AND {cubes.DISTANCE_TO_CENTRE_SQL} + _radius > {chord_m}D, _part, NULL)"
        return reduce_fn(pairs.selectExpr("*", f"{node_to_expand} AS _open"))

    def visit(expanded: DataFrame, entries: LookupTable) -> DataFrame:
        return search_level(
            cubes.with_cartesian_coords(
                spread(expanded.select(*queries.columns, "_cube"))
            ),
            entries,
        )

    levels = site_index.levels(2 * chord_m, density_threshold)
    top_level = next(levels)
    frontier = cubes.explode_nearby_cubes(
        cubes.with_cartesian_coords(spread(queries)), 2 * chord_m, f"{chord_m}D", by
    )
    return cubes.traverse_levels(
        search_level(frontier, top_level.entries), top_level, levels, visit
    )


def count_within_radius(
    queries: DataFrame, sites: DataFrame, radius_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return the queries with sites within the radius, replacing ``position`` with ``site_count``.

    :param queries: a materialized DataFrame whose non-position columns form a unique key.
    :param by: non-null columns that must match between a query and a site.
    """
    sites_with_count = sites.withColumn("site_count", lit(1))
    return aggregate_within_radius(
        queries, sites_with_count, radius_m, "sum", "site_count", by
    )


def aggregate_within_radius(
    queries: DataFrame,
    sites: DataFrame,
    radius_m: float,
    agg_func: str,
    column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`count_within_radius`, but compute the ``sum``, ``min`` or ``max`` of a site column."""
    keys = queries.drop("position").columns
    agg_expr = f"{agg_func}({column}) AS {column}"

    def aggregate_pairs(pairs: DataFrame) -> DataFrame:
        aggregated = pairs.groupBy(*keys, "_open", "position.lat", "position.lon").agg(
            expr(agg_expr)
        )
        return aggregated.selectExpr(
            *keys, "struct(lat, lon) AS position", "_open", column
        )

    index = cubes.SiteIndex(sites, agg_expr, by)
    partial_aggs = _search_within_radius(
        queries, index, radius_m, _COUNT_DENSITY_THRESHOLD, by, aggregate_pairs
    )
    return partial_aggs.groupBy(*keys).agg(expr(agg_expr))


def find_label_pairs_within_radius(
    queries: DataFrame, sites: DataFrame, radius_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return distinct ``(label, site_label)`` pairs of unequal labels with points within the radius.

    :param queries: a materialized DataFrame.
    :param by: non-null columns that must match between a query and a site.
    """
    pair_cols = ["label", "site_label"]

    def resolve_pairs(pairs: DataFrame) -> DataFrame:
        position_expr = "IF(_open IS NULL, NULL, position) AS position"
        candidates = pairs.where("label != site_label").selectExpr(
            *pair_cols, *by, "_open", position_expr
        )
        candidates, unresolved_count = materialize_with_metrics(
            candidates.distinct(), "count(_open)"
        )
        confirmed = candidates.where("_open IS NULL")
        unresolved = candidates.where("_open IS NOT NULL")
        if not unresolved_count:
            return confirmed
        # One match confirms a label pair, so only expand bounding balls for unconfirmed pairs.
        return confirmed.unionByName(
            lookup_join(unresolved, confirmed.select(*pair_cols), pair_cols, "anti")
        )

    index = cubes.SiteIndex(sites, "true AS _present", by, apart=["site_label"])
    probes = queries.select("label", "position", *by)
    return (
        _search_within_radius(
            probes, index, radius_m, _LABEL_DENSITY_THRESHOLD, by, resolve_pairs
        )
        .select(*pair_cols)
        .distinct()
    )


def _with_clique(
    points: DataFrame, radius_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``_clique``: the key of a cube whose points are all within the radius of each other."""
    key_fields = ", ".join(
        [*cubes.cube_index_exprs(sphere.arc_to_chord_m(radius_m) / math.sqrt(3)), *by]
    )
    return (
        cubes.with_cartesian_coords(points)
        .selectExpr("*", f"struct({key_fields}) AS _clique")
        .drop(*cubes.XYZ_COLUMNS)
    )


def with_is_crowded(points: DataFrame, radius_m: float, min_points: int) -> DataFrame:
    """Add ``is_crowded``: whether at least ``min_points`` points lie within the radius.

    Input points must be distinct. The count includes the point itself. The radius search is
    skipped for points whose clique already meets the threshold.
    """
    members = _with_clique(points, radius_m)
    with_clique_size = with_group_aggregates(
        members, ["_clique"], min_points, site_count=count("*")
    )
    with_clique_size = materialize(with_clique_size.drop("_clique"))
    unresolved = with_clique_size.where("site_count IS NULL").drop("site_count")
    counts = count_within_radius(unresolved, points, radius_m)
    resolved = unresolved.join(counts, unresolved.drop("position").columns)
    is_crowded_expr = f"site_count >= {min_points} AS is_crowded"
    all_points = union_all([with_clique_size.where("site_count IS NOT NULL"), resolved])
    return all_points.selectExpr("* EXCEPT (site_count)", is_crowded_expr)


def with_cluster_id(
    points: DataFrame,
    id_col: str,
    radius_m: float,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the smallest ``id_col`` reachable by hops of at most ``radius_m``.

    All points in a cube whose diagonal equals the radius are connected, so connected components
    are computed on a graph with one node per cube, each of bounded degree.

    :param by: non-null columns that must match between connected points.
    """
    members = _with_clique(points, radius_m, by)
    labelled = with_group_aggregates(members, ["_clique"], label=F.min(id_col))
    labelled = materialize(labelled.drop("_clique"))
    edges = find_label_pairs_within_radius(
        labelled, labelled.withColumnRenamed("label", "site_label"), radius_m, by
    )
    return with_component_id(labelled, "label", edges, output_col).drop("label")
