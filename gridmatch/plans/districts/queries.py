"""Entry points for the district jobs, which read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmatch.plans.districts import extent, layout, territories
from gridmatch.session import new_output_path
from gridmatch.sources.tables import POI_GRIDS, POIS, STORES, read


def district_partitioned_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write grids and POIs to matching district buckets and return row counts per district."""
    output = output or new_output_path(spark, "district-buckets")
    return layout.write_district_buckets(
        *read(spark, data_dir, POIS, POI_GRIDS), output
    )


def pois_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's sorted POI ids in pages of 1000."""
    return layout.paginate_pois_by_district(POIS.read(spark, data_dir))


def district_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve each district's grids into one outline and compute its area."""
    return extent.dissolve_districts(POI_GRIDS.read(spark, data_dir))


def district_portrait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's grid, POI and store counts and its POI-to-store ratio."""
    return extent.profile_districts(*read(spark, data_dir, POI_GRIDS, POIS, STORES))


def fill_grid_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each grid's missing district code from the nearest grid that has one."""
    return extent.fill_missing_districts(POI_GRIDS.read(spark, data_dir))


def balanced_grid_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the grids into contiguous, compact territories of roughly equal POI load."""
    return territories.balance_territories(*read(spark, data_dir, POIS, POI_GRIDS))
