"""Entry points for the movement jobs, which read their inputs from a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridmatch.plans.movement import presence, tracks
from gridmatch.plans.movement.archive import MapWindow, search_archive, write_archive
from gridmatch.session import new_output_path
from gridmatch.sources.files import keep
from gridmatch.sources.tables import (
    GRID_UPDATES,
    RAW_POINTS,
    STORE_GRIDS,
    TRADE_ZONES,
    read,
)

# Two street-scale windows (two weeks and a weekend) and one spanning the Pacific (12 hours).
_DEFAULT_WINDOWS = (
    MapWindow.parse("23.22,23.23,152.14,152.15,2025-03-03,2025-03-17"),
    MapWindow.parse("-0.005,0.005,-135.005,-134.995,2025-03-08,2025-03-10"),
    MapWindow.parse("-90,90,150,-135,2025-03-12T06:00,2025-03-12T18:00"),
)


def points_match_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reading to the grid layer as of its event time."""
    return presence.match_as_of(
        *read(spark, data_dir, RAW_POINTS, STORE_GRIDS, GRID_UPDATES)
    )


def area_hash_grid_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match geohash-only readings, which position-based matching misses, to grids."""
    return presence.match_area_hashes(*read(spark, data_dir, RAW_POINTS, STORE_GRIDS))


def zone_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure footfall as daily reading and device counts per trade zone."""
    return presence.count_zone_visitors(*read(spark, data_dir, RAW_POINTS, TRADE_ZONES))


def grid_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's readings into grid visits."""
    return tracks.sessionize_visits(*read(spark, data_dir, RAW_POINTS, STORE_GRIDS))


def grid_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movements between grids by origin and destination."""
    return tracks.compute_od_flows(*read(spark, data_dir, RAW_POINTS, STORE_GRIDS))


def approx_devices_per_grid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily device sketches and estimate distinct devices per grid across all days."""
    daily_sketches = presence.build_daily_device_sketches(
        *read(spark, data_dir, RAW_POINTS, STORE_GRIDS)
    )
    return presence.estimate_distinct_devices(
        keep(daily_sketches, output or new_output_path(spark, "device-sketches"))
    )


def stored_points_window_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    windows: Sequence[MapWindow] = _DEFAULT_WINDOWS,
) -> DataFrame:
    """Archive all readings by location and time, then return those within the given map windows."""
    output = output or new_output_path(spark, "reading-archive")
    write_archive(RAW_POINTS.read(spark, data_dir), output)
    return search_archive(spark, output, windows)
