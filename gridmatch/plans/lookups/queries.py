"""Entry points for the lookup jobs, which read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmatch.operators.frames import union_all
from gridmatch.plans.homes import DEFAULT_PRECISION
from gridmatch.plans.lookups import build, tagging
from gridmatch.plans.lookups.stored import StoredLookup, write_lookup
from gridmatch.session import new_output_path
from gridmatch.sources.files import keep
from gridmatch.sources.tables import (
    POI_GRIDS,
    POIS,
    RAW_POINTS,
    STORE_GRIDS,
    STORES,
    read,
)


def store_lookup_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    precision: int = DEFAULT_PRECISION,
    lon_first: bool = False,
) -> DataFrame:
    """Write the lookup that maps each geohash to one full store row."""
    lookup = build.store_lookup(
        STORES.read(spark, data_dir), precision, lon_first=lon_first
    )
    return keep(lookup, output or new_output_path(spark, "store-lookup"))


def grid_lookup_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    precision: int = DEFAULT_PRECISION,
    lon_first: bool = False,
) -> DataFrame:
    """Write the lookup that maps the geohash of a grid's centroid to one grid code."""
    lookup = build.grid_lookup(
        STORE_GRIDS.read(spark, data_dir), precision, lon_first=lon_first
    )
    return keep(lookup, output or new_output_path(spark, "grid-lookup"))


def grid_buckets_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    precision: int = DEFAULT_PRECISION,
    lon_first: bool = False,
) -> DataFrame:
    """Write the lookup that maps a geohash to all store grids centred in it, with their polygons."""
    buckets = build.grid_buckets(
        STORE_GRIDS.read(spark, data_dir), precision, lon_first=lon_first
    )
    return keep(buckets, output or new_output_path(spark, "grid-buckets"))


def grids_by_geohash(
    spark: SparkSession, data_dir: str, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Return the candidate POI grids per geohash for the match report's centre-based search."""
    return build.grid_buckets(POI_GRIDS.read(spark, data_dir), precision)


def grid_cover_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    precision: int = DEFAULT_PRECISION,
    lon_first: bool = False,
) -> DataFrame:
    """Write the index that maps a geohash to every grid that may contain a point in that cell."""
    index = build.cover_index(
        STORE_GRIDS.read(spark, data_dir), precision, lon_first=lon_first
    )
    return keep(index, output or new_output_path(spark, "cover-index"))


def points_through_lookups(
    spark: SparkSession,
    data_dir: str,
    precision: int = DEFAULT_PRECISION,
    store_lookup: str | None = None,
    grid_lookup: str | None = None,
) -> DataFrame:
    """Enrich readings from the store and grid lookups, and check that the grid contains each one."""
    readings, grids = read(spark, data_dir, RAW_POINTS, STORE_GRIDS)
    if store_lookup:
        store_lookup_df = spark.read.parquet(store_lookup)
    else:
        store_lookup_df = build.store_lookup(STORES.read(spark, data_dir), precision)
    grid_lookup_df = (
        spark.read.parquet(grid_lookup)
        if grid_lookup
        else build.grid_lookup(grids, precision)
    )
    return tagging.tag_readings(readings, store_lookup_df, grid_lookup_df, grids)


def match_from_stored_lookup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Write the grid lookup once, then match stores, POIs and readings against it."""
    output = output or new_output_path(spark, "stored-lookup")
    grids, stores, pois, readings = read(
        spark, data_dir, STORE_GRIDS, STORES, POIS, RAW_POINTS
    )
    write_lookup(grids, output, precision)

    def match_source(source: str, *match_args, lon_first: bool = False) -> DataFrame:
        matched = StoredLookup(spark, output).match(*match_args, lon_first=lon_first)
        return matched.selectExpr(f"'{source}' AS source", "*")

    return union_all(
        [
            match_source(STORES.name, stores, "store_id", ["location"]),
            match_source(POIS.name, pois, "poi_id", ["location.lat", "location.lon"]),
            match_source(
                RAW_POINTS.name, readings, "point_id", ["x", "y"], lon_first=True
            ),
        ]
    )
