"""Entry points that run the audit jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmatch.plans.audit import exceptions, sampling, totals
from gridmatch.sources.tables import POI_GRIDS, POIS, read


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of POI-to-grid match completeness."""
    return totals.summarize_match(*read(spark, data_dir, POIS, POI_GRIDS))


def match_counts_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each district's grids and POIs, and the POIs matched in that district or in any."""
    return totals.count_matches_by_district(*read(spark, data_dir, POIS, POI_GRIDS))


def center_index_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and recall of a lookup by grid centre geohash at each precision."""
    return totals.compute_center_search_recall(*read(spark, data_dir, POIS, POI_GRIDS))


def unmatched_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return POIs that match no grid, with the reason."""
    return exceptions.find_unmatched_pois(*read(spark, data_dir, POIS, POI_GRIDS))


def nearest_grid_for_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest grid centre within a kilometre of each unmatched POI."""
    return exceptions.snap_unmatched_pois(*read(spark, data_dir, POIS, POI_GRIDS))


def multi_match_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return POIs that match multiple grids, where taking the first match hides the ambiguity."""
    return exceptions.find_multi_match_pois(*read(spark, data_dir, POIS, POI_GRIDS))


def misfiled_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return POIs with an incorrect or missing district code, along with their grid's district."""
    return exceptions.find_district_mismatches(*read(spark, data_dir, POIS, POI_GRIDS))


def stacked_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions shared by five or more POIs, which inflate a grid's POI count."""
    return exceptions.stacks(*read(spark, data_dir, POIS, POI_GRIDS))


def sample_pois_per_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of up to three POIs per grid, with sampling weights."""
    return sampling.sample_per_grid(*read(spark, data_dir, POIS, POI_GRIDS))
