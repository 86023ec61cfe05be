"""Entry points for the geohash jobs, which read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmatch.plans.geohashes import codec, density, load
from gridmatch.sources.tables import POIS, RAW_POINTS


def geohash_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each reading, decode its geohash and check that the cell contains the reading."""
    return codec.check_round_trip(RAW_POINTS.read(spark, data_dir))


def geohash_decode_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell's bounding box and midpoint for each reading with an ``area_hash``."""
    return codec.decode_area_hashes(RAW_POINTS.read(spark, data_dir))


def geohash_density_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count POIs per geohash at precisions 1 to 8, for density maps."""
    return density.compute_density_levels(POIS.read(spark, data_dir))


def adaptive_geohash_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build geohash cells with a capacity of 200 POIs, using finer cells in dense areas."""
    return density.build_adaptive_cells(POIS.read(spark, data_dir))


def approx_hot_geohashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 7-character cells that hold an estimated 0.1% or more of the valid POI rows."""
    return load.find_hot_cells(POIS.read(spark, data_dir))


def balanced_geohash_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute up to 32 geohash ranges that partition the POI rows evenly."""
    return load.compute_balanced_ranges(POIS.read(spark, data_dir))
