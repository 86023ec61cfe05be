"""Entry points for the machine learning jobs, which read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmatch.plans.learning import addresses, closures, districts, potential, segments
from gridmatch.sources.tables import POIS, STORE_GRIDS, STORES, read


def learn_district_from_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each POI's district from its position, to impute missing district codes."""
    return districts.predict_districts(POIS.read(spark, data_dir))


def learn_position_from_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each POI's position from its address, to replace invalid coordinates."""
    return addresses.predict_positions(POIS.read(spark, data_dir))


def learn_grid_store_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each grid's store count from its POIs, to identify undersupplied grids."""
    return potential.predict_store_counts(
        *read(spark, data_dir, STORE_GRIDS, STORES, POIS)
    )


def learn_grid_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster grids into five neighbourhood segments by their store type distribution."""
    return segments.segment_grids(*read(spark, data_dir, STORES, STORE_GRIDS))


def learn_store_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each store's risk of closing within two years of opening."""
    return closures.predict_closures(*read(spark, data_dir, STORES, STORE_GRIDS))
