"""Entry points for the matching jobs, which read their inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmatch.operators.frames import spread
from gridmatch.plans.homes import DEFAULT_PRECISION
from gridmatch.plans.lookups.tagging import (
    build_index_from_buckets,
    build_index_from_cover,
)
from gridmatch.plans.matching import pois, reports, stores, zones
from gridmatch.plans.matching.first_match import SearchStrategy
from gridmatch.plans.matching.resumable import ResumableMatch
from gridmatch.session import new_output_path
from gridmatch.sources.files import keep
from gridmatch.sources.tables import (
    POI_GRIDS,
    POIS,
    STORE_GRIDS,
    STORES,
    TRADE_ZONES,
    read,
)


def match_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each POI to every grid in its own district that contains it."""
    return pois.match_within_district(*read(spark, data_dir, POIS, POI_GRIDS))


def match_all_containing_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each POI to every grid that contains it, in any district."""
    return pois.match_all_grids(*read(spark, data_dir, POIS, POI_GRIDS))


def match_report_center_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Write the CSV report of the POIs matched by the geohash of their grid's centre."""
    return _write_report(spark, data_dir, output, SearchStrategy.CENTER, precision)


def match_report_complete(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Write the CSV report of all POIs that lie in a grid."""
    return _write_report(spark, data_dir, output, SearchStrategy.COMPLETE, precision)


def _write_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    strategy: SearchStrategy,
    precision: int,
) -> DataFrame:
    pois_df, grids_df = read(spark, data_dir, POIS, POI_GRIDS)
    report = reports.build_match_report(spread(pois_df), grids_df, strategy, precision)
    return reports.write_report(report, output or new_output_path(spark, "report"))


def enrich_stores_center_index(
    spark: SparkSession,
    data_dir: str,
    precision: int = DEFAULT_PRECISION,
    lon_first: bool = False,
    grid_buckets: str | None = None,
) -> DataFrame:
    """Enrich each store with the grid matched by the geohash of the grid's centre, if any."""
    if grid_buckets:
        grid_index = build_index_from_buckets(spark.read.parquet(grid_buckets))
        return stores.enrich_from_index(
            STORES.read(spark, data_dir), grid_index, lon_first=lon_first
        )
    tables = read(spark, data_dir, STORES, STORE_GRIDS)
    return stores.enrich_stores(
        *tables, SearchStrategy.CENTER, precision, lon_first=lon_first
    )


def enrich_stores_complete(
    spark: SparkSession,
    data_dir: str,
    lon_first: bool = False,
    cover_index: str | None = None,
) -> DataFrame:
    """Enrich each store with the grid that contains it, if any."""
    stores_df, grids_df = read(spark, data_dir, STORES, STORE_GRIDS)
    if cover_index:
        grid_index = build_index_from_cover(
            spark.read.parquet(cover_index), grids_df, lon_first=lon_first
        )
        return stores.enrich_from_index(stores_df, grid_index, lon_first=lon_first)
    return stores.enrich_stores(
        stores_df, grids_df, SearchStrategy.COMPLETE, lon_first=lon_first
    )


def store_grid_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each store as inside, on or outside each grid whose bounding box contains it."""
    return stores.relate_stores_to_grids(*read(spark, data_dir, STORES, STORE_GRIDS))


def zone_poi_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pairs of trade zone and contained POI, and return each zone's POI counts."""
    zones_df, pois_df = read(spark, data_dir, TRADE_ZONES, POIS)
    pairs = zones.match_pois_to_zones(zones_df, pois_df)
    return zones.compute_zone_reach(
        zones_df, keep(pairs, output or new_output_path(spark, "zone-pois"))
    )


def sql_spatial_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the spatial SQL functions and check each trade zone against its store in SQL."""
    return zones.check_zones_against_stores(*read(spark, data_dir, TRADE_ZONES, STORES))


def resumable_poi_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match all POIs into a table partitioned by district, resuming any interrupted run."""
    job = ResumableMatch(spark, output or new_output_path(spark, "poi-matches"))
    job.run(*read(spark, data_dir, POIS, POI_GRIDS))
    return job.published()
