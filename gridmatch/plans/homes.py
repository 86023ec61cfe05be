"""Grid assignment steps for POIs and stores, shared by most jobs.

A point's *assigned grid* is the grid with the smallest code that strictly contains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from gridmatch.operators.containment import (
    GridIndex,
    GridAssignmentIndex,
    deduplicate_grids,
)
from gridmatch.sources import layers

# Default geohash length: cells of about 1.2 km by 0.6 km.
DEFAULT_PRECISION = 6

# Placeholder grid code for unmatched rows that are kept in the output.
NO_GRID = ""


def build_home_index(grids: DataFrame) -> GridAssignmentIndex:
    """Build a grid assignment index from a typed or text-form grid table."""
    return GridAssignmentIndex(layers.parse_grid_shapes(grids))


def grid_code_or_default(default: str | None = NO_GRID) -> Column:
    """Return the assigned ``grid_code``, or ``default`` for unmatched rows."""
    return coalesce("grid_code", lit(default)).alias("grid_code")


def assign_points_to_grids(
    points: DataFrame, grid_index: GridAssignmentIndex
) -> DataFrame:
    """Add the assigned ``grid_code`` to each point, dropping unmatched points."""
    return grid_index.assign(layers.filter_valid_positions(points)).where(
        "grid_code IS NOT NULL"
    )


def housed_stores(stores: DataFrame, grid_index: GridAssignmentIndex) -> DataFrame:
    """Add the assigned ``grid_code`` to each store, dropping unmatched stores."""
    return assign_points_to_grids(layers.parse_store_positions(stores), grid_index)


def assign_poi_ids_to_grids(
    pois: DataFrame, grid_index: GridAssignmentIndex
) -> DataFrame:
    """Return one row per matched ``poi_id``, with the columns of its assigned grid."""
    points = layers.parse_poi_positions(pois).select("poi_id", "position")
    return grid_index.assign_distinct(points).where("grid_code IS NOT NULL")


def count_pois_per_grid(pois: DataFrame, grid_index: GridAssignmentIndex) -> DataFrame:
    """Return ``grid_code`` and ``poi_count`` for each grid with at least one assigned POI."""
    return (
        assign_poi_ids_to_grids(pois, grid_index)
        .groupBy("grid_code")
        .agg(count("*").alias("poi_count"))
    )


def store_counts(stores: DataFrame, grid_index: GridAssignmentIndex) -> DataFrame:
    """Return ``grid_code`` and ``store_count`` for each grid with at least one assigned store."""
    return (
        housed_stores(stores, grid_index)
        .groupBy("grid_code")
        .agg(count("*").alias("store_count"))
    )


def join_counts_to_usable_grids(grids: DataFrame, *count_dfs: DataFrame) -> DataFrame:
    """Left-join per-grid counts to the distinct usable grids, filling missing counts with 0."""
    result = layers.filter_usable_shapes(layers.distinct_grids(grids))
    for count_df in count_dfs:
        count_columns = [name for name in count_df.columns if name != "grid_code"]
        result = result.join(count_df, "grid_code", "left").fillna(0, count_columns)
    return result


def join_containing_grids(pois: DataFrame, grids: DataFrame) -> DataFrame:
    """Join each POI row to every typed grid containing it, adding its code and ``grid_district``."""
    shapes = layers.distinct_grids(grids).withColumnRenamed(
        "district_code", "grid_district"
    )
    grid_index = GridIndex(shapes.select("grid_code", "ring", "grid_district"))
    return grid_index.containing(layers.parse_poi_positions(pois))


def join_containing_rings(
    pois: DataFrame, grids: DataFrame, dedup_column: str
) -> DataFrame:
    """Like :func:`join_containing_grids`, but deduplicate grids, keeping the smallest ``grid_code``.

    :param dedup_column: deduplication key in addition to the ring: ``grid_district`` or ``center``.
    """
    shapes = layers.parse_grid_shapes(grids).withColumnRenamed(
        "district_code", "grid_district"
    )
    unique_grids = deduplicate_grids(
        shapes, [dedup_column], F.min("grid_code").alias("grid_code")
    )
    return GridIndex(unique_grids).containing(layers.parse_poi_positions(pois))
