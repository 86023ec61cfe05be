"""Entry points for the geometry jobs, which read their inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmatch.plans.shapes import describe, overlaps, repair
from gridmatch.sources.tables import POI_GRIDS, STORE_GRIDS, TRADE_ZONES, read


def grid_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each text-format grid to a WKT polygon with its bounding box."""
    return describe.polygons(STORE_GRIDS.read(spark, data_dir))


def grid_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid's centroid and area, and check its declared centre."""
    return describe.compute_centroids(POI_GRIDS.read(spark, data_dir))


def grid_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each grid's shape to find unusable, flat and self-intersecting cells."""
    return describe.classify_grids(POI_GRIDS.read(spark, data_dir))


def zone_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trade zone's shape to find zones that need redrawing."""
    return describe.classify_zones(TRADE_ZONES.read(spark, data_dir))


def grid_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping grid pairs and their overlap shares."""
    return overlaps.find_overlapping_grids(POI_GRIDS.read(spark, data_dir))


def grid_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an area-weighted crosswalk for reallocating metrics between the two grid layers."""
    return overlaps.build_crosswalk(*read(spark, data_dir, POI_GRIDS, STORE_GRIDS))


def zone_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the grids that each trade zone overlaps, with their overlap shares."""
    return overlaps.compute_zone_coverage(
        *read(spark, data_dir, TRADE_ZONES, STORE_GRIDS)
    )


def grid_layer_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the grid layer into a non-overlapping tiling and list each grid's repairs."""
    return repair.repair_layer(POI_GRIDS.read(spark, data_dir))
