"""Reports of unmatched, ambiguous and suspicious POIs. Duplicate rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    size,
    sort_array,
    struct,
)

from gridmatch.functions.positions import AXES
from gridmatch.operators.containment import GridIndex, deduplicate_grids
from gridmatch.operators.lookup import lookup_join
from gridmatch.operators.nearest import with_nearest_site
from gridmatch.plans.homes import (
    join_containing_grids,
    join_containing_rings,
    build_home_index,
)
from gridmatch.session import materialize
from gridmatch.sources import layers

_UNMATCHED_REASON_SQL = """CASE
    WHEN position IS NULL THEN 'invalid_location'
    WHEN on_boundary THEN 'on_boundary'
    ELSE 'outside'
END"""


def _find_points_outside_grids(points: DataFrame, grids: DataFrame) -> DataFrame:
    distinct_rings = deduplicate_grids(
        layers.parse_grid_shapes(grids), [], count("*")
    ).select("ring")
    return GridIndex(distinct_rings).misses(points)


def find_unmatched_pois(pois: DataFrame, grids: DataFrame) -> DataFrame:
    """Return POIs that match no grid, with a reason: invalid_location, on_boundary or outside."""
    poi_cols = ["poi_id", "address", "district_code"]
    unmatched = _find_points_outside_grids(
        layers.parse_poi_positions(pois).select(*poi_cols, "position"), grids
    )
    return unmatched.selectExpr(*poi_cols, f"{_UNMATCHED_REASON_SQL} AS reason")


def snap_unmatched_pois(
    pois: DataFrame, grids: DataFrame, max_distance_m: float = 1000
) -> DataFrame:
    """Snap each valid unmatched POI to the nearest usable grid centre within ``max_distance_m``."""
    points = layers.filter_valid_positions(layers.parse_poi_positions(pois)).select(
        "poi_id", "position"
    )
    unmatched = materialize(
        _find_points_outside_grids(points, grids).drop("on_boundary")
    )
    centres = layers.filter_usable_shapes(layers.parse_grid_shapes(grids)).selectExpr(
        "grid_code", "center AS position"
    )
    snapped = with_nearest_site(
        unmatched, layers.filter_valid_positions(centres), "grid_code", max_distance_m
    )
    return snapped.select("poi_id", "grid_code", "distance_m")


def find_multi_match_pois(pois: DataFrame, grids: DataFrame) -> DataFrame:
    """Return POIs that match multiple grids, with the grid codes and distinct district count."""
    matches_by_poi = join_containing_grids(pois, grids).groupBy("poi_id")
    grid_lists = matches_by_poi.agg(
        sort_array(collect_set("grid_code")).alias("grid_codes"),
        size(collect_set("grid_district")).alias("district_count"),
    )
    grid_count = size("grid_codes").alias("grid_count")
    return grid_lists.select(
        "poi_id", "grid_codes", grid_count, "district_count"
    ).where("grid_count > 1")


def find_district_mismatches(pois: DataFrame, grids: DataFrame) -> DataFrame:
    """Return POIs that match only grids in other districts, with the first such grid's district."""
    matches = join_containing_rings(pois, grids, "grid_district").where(
        "grid_district IS NOT NULL"
    )
    district_checks = matches.groupBy("poi_id", "district_code").agg(
        bool_or(col("district_code").eqNullSafe(col("grid_district"))).alias(
            "is_confirmed"
        ),
        F.min(struct("grid_code", "grid_district")).alias("found"),
    )
    return district_checks.where("NOT is_confirmed").selectExpr(
        "poi_id",
        "district_code AS filed_district",
        "found.grid_district AS found_district",
        "found.grid_code",
    )


def stacks(pois: DataFrame, grids: DataFrame, min_pois: int = 5) -> DataFrame:
    """Return positions shared by at least ``min_pois`` POIs, with their share of the home grid's POIs.

    Many distinct addresses at exactly the same position indicate a geocoder's fallback coordinate.
    """
    points = layers.filter_valid_positions(layers.parse_poi_positions(pois))
    hashed_addresses = points.selectExpr(
        "poi_id", "position.*", "unhex(md5(address)) AS address"
    )
    position_counts = hashed_addresses.groupBy(*AXES).agg(
        count_distinct("poi_id").alias("poi_count"),
        count_distinct("address").alias("address_count"),
    )
    assigned = build_home_index(grids).assign(
        position_counts.withColumn("position", struct(*AXES))
    )
    positions = materialize(assigned.drop("position"))
    grid_totals = positions.groupBy("grid_code").agg(
        F.sum("poi_count").alias("grid_pois")
    )
    shared_positions = positions.where(col("poi_count") >= min_pois)
    return lookup_join(shared_positions, grid_totals, ["grid_code"], "left").selectExpr(
        *AXES,
        "poi_count",
        "address_count",
        "grid_code",
        "poi_count / grid_pois AS grid_share",
    )
