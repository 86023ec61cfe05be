"""Entry points for the ingestion jobs that read tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmatch.plans.ingest import coordinates
from gridmatch.session import new_output_path
from gridmatch.sources.tables import RAW_POINTS, STORE_GRIDS, STORES, read


def store_location_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse every store's location, and quarantine the stores whose location is invalid."""
    output = output or new_output_path(spark, "validated-stores")
    return coordinates.validate_store_locations(STORES.read(spark, data_dir), output)


def raw_points_to_geometry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write raw (x, y) readings as point geometries, and quarantine those with no valid position."""
    output = output or new_output_path(spark, "point-geometries")
    return coordinates.write_point_geometries(RAW_POINTS.read(spark, data_dir), output)


def swapped_axis_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the grid layer to detect and repair store locations written longitude first."""
    return coordinates.repair_swapped_axes(*read(spark, data_dir, STORES, STORE_GRIDS))
