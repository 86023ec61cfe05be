"""Grid neighbourhood statistics. Neighbours are usable grids that share a corner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    nullif,
    sort_array,
    sqrt,
    stddev_pop,
    try_divide,
)

from gridmatch.operators import neighbours
from gridmatch.operators.lookup import with_group_aggregates
from gridmatch.plans.homes import (
    build_home_index,
    count_pois_per_grid,
    store_counts,
    join_counts_to_usable_grids,
)
from gridmatch.session import materialize

# The z-score above which a concentration is significant at the 5% level.
_SIGNIFICANT_Z = 1.96


def compare_neighbourhoods(
    grids: DataFrame, stores: DataFrame, pois: DataFrame
) -> DataFrame:
    """Return each usable grid's neighbours, with store and POI totals across it and them."""
    grid_index = build_home_index(grids)
    grid_counts = join_counts_to_usable_grids(
        grids, store_counts(stores, grid_index), count_pois_per_grid(pois, grid_index)
    )
    grid_counts = materialize(
        grid_counts.select("grid_code", "ring", "store_count", "poi_count")
    )
    neighbourhoods = neighbours.get_neighbourhood_members(grid_counts).groupBy(
        "grid_code"
    )
    neighbour_codes = collect_list(nullif("member.grid_code", "grid_code"))
    totals = neighbourhoods.agg(
        sort_array(neighbour_codes).alias("neighbour_codes"),
        F.sum("member.store_count").alias("nearby_stores"),
        F.sum("member.poi_count").alias("nearby_pois"),
    )
    return totals.withColumn(
        "pois_per_store", try_divide("nearby_pois", "nearby_stores")
    )


def score_hotspots(stores: DataFrame, grids: DataFrame) -> DataFrame:
    """Compute each usable grid's Getis-Ord Gi* score from its own and its neighbours' stores."""
    grid_counts = join_counts_to_usable_grids(
        grids, store_counts(stores, build_home_index(grids))
    )
    grid_counts = materialize(grid_counts.select("grid_code", "ring", "store_count"))
    global_stats = grid_counts.agg(
        count("*"), avg("store_count"), stddev_pop("store_count")
    ).first()
    n, mean, stddev = map(lit, global_stats)
    neighbourhood_sums = neighbours.with_neighbourhood_sums(
        grid_counts, size="1", total="store_count"
    )
    size = col("size")
    standard_error = stddev * sqrt(try_divide(size * (n - size), n - 1))
    z_score = try_divide(col("total") - mean * size, standard_error)
    is_hot = coalesce(z_score >= _SIGNIFICANT_Z, lit(False)).alias("is_hot")
    return neighbourhood_sums.select(
        "grid_code", "store_count", z_score.alias("z_score"), is_hot
    )


def find_dense_regions(
    pois: DataFrame, grids: DataFrame, min_pois: int = 15
) -> DataFrame:
    """Group grids with at least ``min_pois`` POIs into connected regions, one row per grid."""
    grid_counts = join_counts_to_usable_grids(
        grids, count_pois_per_grid(pois, build_home_index(grids))
    )
    dense_grids = grid_counts.where(col("poi_count") >= min_pois).select(
        "grid_code", "ring", "poi_count"
    )
    region_members = neighbours.with_connected_component(
        materialize(dense_grids), "region_code"
    )
    return with_group_aggregates(
        region_members.select("grid_code", "region_code", "poi_count"),
        ["region_code"],
        region_grids=count("*"),
        region_pois=F.sum("poi_count"),
    ).drop("poi_count")
