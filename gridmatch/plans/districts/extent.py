"""District outlines, grid membership and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, try_divide

from gridmatch.operators.dissolve import dissolve
from gridmatch.operators.frames import union_and_sum
from gridmatch.operators.neighbours import spread_to_unlabelled
from gridmatch.operators.validity import get_simple_grids
from gridmatch.plans.homes import (
    build_home_index,
    count_pois_per_grid,
    store_counts,
    join_counts_to_usable_grids,
)
from gridmatch.session import materialize
from gridmatch.sources import layers


def _get_district_shapes(grids: DataFrame) -> DataFrame:
    return layers.filter_usable_shapes(layers.distinct_grids(grids)).select(
        "grid_code", "ring", "district_code"
    )


def dissolve_districts(grids: DataFrame) -> DataFrame:
    """Dissolve each district's simple polygons into a WKT MULTIPOLYGON with its planar area."""
    simple_grids = materialize(
        get_simple_grids(_get_district_shapes(grids).where("district_code IS NOT NULL"))
    )
    counts = simple_grids.groupBy("district_code").agg(count("*").alias("grid_count"))
    return counts.join(dissolve(simple_grids, "district_code"), "district_code")


def fill_missing_districts(grids: DataFrame) -> DataFrame:
    """Return each usable grid's district, filling nulls from the nearest grid that has one.

    ``hops`` is the distance to that grid in the adjacency graph; ties go to the smallest code.
    """
    filled = spread_to_unlabelled(
        materialize(_get_district_shapes(grids)), "district_code"
    )
    return filled.select("grid_code", "district_code", "hops")


def profile_districts(
    grids: DataFrame, pois: DataFrame, stores: DataFrame
) -> DataFrame:
    """Count usable grids and their assigned POIs and stores per district, including null.

    Stores have no district code, so they are attributed to the district of their home grid.
    """
    home_index = build_home_index(grids)
    grids_with_counts = join_counts_to_usable_grids(
        grids, count_pois_per_grid(pois, home_index), store_counts(stores, home_index)
    )
    counts = grids_with_counts.selectExpr(
        "district_code", "1 AS grid_count", "poi_count", "store_count"
    )
    totals = union_and_sum([counts], "district_code")
    return totals.withColumn("pois_per_store", try_divide("poi_count", "store_count"))
