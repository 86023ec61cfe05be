"""Grid adjacency operators. Two distinct usable grids are neighbours if they share a corner."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, col, count, expr

from gridmatch.functions import geohash
from gridmatch.kernels.subgraphs import label_patches
from gridmatch.operators.frames import quote_identifiers, union_and_sum
from gridmatch.operators.graph import propagate_labels, with_component_id
from gridmatch.operators.lookup import lookup_join, with_group_aggregates
from gridmatch.session import materialize

# Each corner subset has a 128-bit key: the XOR of its corner hashes, computed with two seeds.
_SUBSET_KEY_COLUMNS = ["subset0", "subset1"]
# Sorting by this key keeps most nearby grids together.
_SPATIAL_SORT_KEY = geohash.sort_key.sql(geohash.cell_of.sql("ring[0]"))


def explode_corners(grids: DataFrame, *columns: str) -> DataFrame:
    """Return one row per distinct corner of each grid, with ``columns``, ``lat`` and ``lon``."""
    return grids.selectExpr(*columns, "inline(array_distinct(ring))")


def with_is_isolated(grids: DataFrame) -> DataFrame:
    """Add ``is_isolated``, true for grids with no neighbours. ``grids`` is scanned twice."""
    by_corner = explode_corners(grids, "grid_code").groupBy("lat", "lon")
    grids_per_corner = by_corner.agg(
        F.min("grid_code").alias("grid_code"), count("*").alias("users")
    )
    unshared_counts = (
        grids_per_corner.where("users = 1")
        .groupBy("grid_code")
        .agg(count("*").alias("_own_corners"))
    )
    return grids.join(unshared_counts, "grid_code", "left").selectExpr(
        *quote_identifiers(grids.columns),
        "_own_corners <=> size(array_distinct(ring)) AS is_isolated",
    )


def get_neighbourhood_members(grids: DataFrame) -> DataFrame:
    """Pair each ``grid_code`` with itself and with each neighbour, as the struct ``member``.

    Use this when the result must list the neighbours. For sums, use
    :func:`with_neighbourhood_sums`, which avoids generating pairs.
    """
    fields = ", ".join(
        quote_identifiers(name for name in grids.columns if name != "ring")
    )
    members = explode_corners(grids, f"struct({fields}) AS member")
    pairs = lookup_join(explode_corners(grids, "grid_code"), members, ["lat", "lon"])
    return pairs.select("grid_code", "member").distinct()


def _explode_corner_subsets(grids: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-empty corner subset of each grid; ``sign`` is 1 for odd sizes, else -1."""
    hash_exprs = (
        f"xxhash64({seed}, get(ring, {i})) AS _{seed}{i}"
        for seed in "01"
        for i in range(4)
    )
    hashed = grids.withColumn("ring", array_distinct("ring")).selectExpr(
        "*", *hash_exprs
    )
    subsets = hashed.selectExpr(
        "*", "explode(sequence(1, shiftleft(1, size(ring)) - 1)) AS _choice"
    )
    key_exprs = (
        " ^ ".join(f"(_{seed}{i} * getbit(_choice, {i}))" for i in range(4))
        + f" AS {name}"
        for seed, name in enumerate(_SUBSET_KEY_COLUMNS)
    )
    return subsets.selectExpr(
        *columns, *key_exprs, "bit_count(_choice) % 2 * 2 - 1 AS sign"
    )


def with_neighbourhood_sums(
    grids: DataFrame, within: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Add the sum of each integer SQL expression over the grid and its neighbours.

    No pairs are generated, regardless of how many grids share a corner. Measures are summed per
    corner subset, and each grid combines the totals of its 15 subsets by inclusion-exclusion, so
    a neighbour is counted once whether it shares one corner or all four.

    :param grids: one row per ``grid_code``, with ``ring``. Scanned several times.
    :param within: non-null columns that must match between neighbours.
    """
    with_measures = grids.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in measures.items())
    )
    subsets = _explode_corner_subsets(with_measures, "grid_code", *within, *measures)
    totals = {f"_all_{name}": F.sum(name) for name in measures}
    subset_totals = with_group_aggregates(
        subsets, [*_SUBSET_KEY_COLUMNS, *within], min_rows=2, **totals
    )
    term_exprs = (
        f"sign * (_all_{name} - {name}) AS _others_{name}" for name in measures
    )
    terms = subset_totals.dropna(subset=list(totals)).selectExpr(
        "grid_code", *term_exprs
    )
    joined = with_measures.join(
        union_and_sum([terms], "grid_code"), "grid_code", "left"
    )
    sum_exprs = (f"{name} + zeroifnull(_others_{name}) AS {name}" for name in measures)
    return joined.selectExpr(*quote_identifiers(grids.columns), *sum_exprs)


def with_connected_component(
    grids: DataFrame, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``: the smallest grid code in each grid's connected component.

    Each task first merges nearby grids into local components (*patches*), one Arrow batch at a
    time. The iterative algorithm then only has to process the edges between patches.

    :param within: non-null columns that must match between neighbours.
    """
    sort_cols = [*within, "_place", "grid_code"]
    with_sort_key = grids.withColumn("_place", expr(_SPATIAL_SORT_KEY))
    sorted_grids = (
        with_sort_key.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("_place")
    )
    schema = sorted_grids.withColumn("_patch", col("grid_code")).schema
    patches = materialize(
        sorted_grids.mapInArrow(partial(label_patches, within=within), schema)
    )

    corners = explode_corners(patches, "_patch", *within)
    corner_keys = ["lat", "lon", *within]
    patch_ranges = corners.groupBy(*corner_keys).agg(
        F.min("_patch").alias("least"), F.max("_patch").alias("most")
    )
    boundary_corners = lookup_join(
        corners, patch_ranges.where("least < most").drop("most"), corner_keys
    )
    edges = (
        boundary_corners.where("least < _patch").select("_patch", "least").distinct()
    )
    return with_component_id(patches, "_patch", edges, output_col).drop("_patch")


def spread_to_unlabelled(grids: DataFrame, label_col: str) -> DataFrame:
    """Fill nulls in an int column from the nearest labelled grids, and add ``hops``.

    Distance is measured in hops between neighbours, and ties go to the smallest label. Labelled
    grids have 0 hops; both columns stay null for grids that no label can reach.
    """
    # Adding zero normalizes -0 to 0, so equal coordinates produce the same string key.
    hub_expr = "concat_ws(',', lat + 0D, lon + 0D) AS hub"
    links = explode_corners(
        grids.where(f"{label_col} IS NULL"),
        "grid_code AS node",
        f"{_SPATIAL_SORT_KEY} AS place",
    )
    labelled = explode_corners(
        grids.where(f"{label_col} IS NOT NULL"), f"{label_col} AS label"
    )
    seeds = lookup_join(
        labelled, links.select("lat", "lon").distinct(), ["lat", "lon"], "semi"
    )
    propagated = propagate_labels(
        links.selectExpr("node", "place", hub_expr), seeds.selectExpr("label", hub_expr)
    )
    joined = grids.join(
        propagated.toDF("grid_code", "hops", "_found"), "grid_code", "left"
    )
    filled_cols = {
        "hops": expr(f"IF({label_col} IS NULL, hops, 0)"),
        label_col: coalesce(label_col, "_found"),
    }
    return joined.withColumns(filled_cols).drop("_found")
