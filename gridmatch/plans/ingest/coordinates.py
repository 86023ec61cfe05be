"""Parse, validate and repair raw coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridmatch.functions import geohash, wkt
from gridmatch.functions.positions import location_problem, parse_location
from gridmatch.operators.frames import union_all, with_columns_evaluated_once
from gridmatch.plans.homes import (
    DEFAULT_PRECISION,
    build_home_index,
    assign_points_to_grids,
)
from gridmatch.sources import layers
from gridmatch.sources.files import keep
from gridmatch.sources.tables import RAW_POINTS, STORES


def validate_store_locations(stores: DataFrame, output: str) -> DataFrame:
    """Split stores into ``<output>/valid``, with coordinates, and ``<output>/quarantine``.

    Both tables keep all store columns. Returns each store's coordinates or ``problem``.
    """
    parsed = layers.parse_store_positions(stores)
    valid = layers.filter_valid_positions(parsed).select(*STORES.columns, "position.*")
    problem = location_problem("location").alias("problem")
    rejected = parsed.where("position IS NULL").select(*STORES.columns, problem)
    written = union_all(
        [keep(valid, f"{output}/valid"), keep(rejected, f"{output}/quarantine")]
    )
    return written.select("store_id", "location", "lat", "lon", "problem")


def write_point_geometries(
    readings: DataFrame, output: str, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Deduplicate readings and split them into ``<output>/points`` and ``<output>/quarantine``.

    Quarantined rows keep all raw columns. Returns the valid points with their WKT and geohash.
    """
    parsed = layers.parse_reading_positions(readings)
    rejected = parsed.where("position IS NULL").dropDuplicates(["point_id"])
    keep(rejected.select(*RAW_POINTS.columns), f"{output}/quarantine")
    reading_columns = ["point_id", "device_id", "event_time"]
    points = layers.deduplicate_points(
        layers.filter_valid_positions(parsed), *reading_columns
    )
    geometry = wkt.point_text("position").alias("geometry")
    geohash_col = geohash.encode("position", precision).alias("geohash")
    return keep(
        points.select(*reading_columns, geometry, geohash_col), f"{output}/points"
    )


def repair_swapped_axes(stores: DataFrame, grids: DataFrame) -> DataFrame:
    """Return the stores that match a grid only when their location is parsed as ``"lon,lat"``."""
    grid_index = build_home_index(grids)
    swapped = parse_location("location", lon_first=True)
    candidates = with_columns_evaluated_once(
        layers.parse_store_positions(stores), swapped=swapped
    )
    unmatched = grid_index.assign(candidates.where("swapped IS NOT NULL")).where(
        "grid_code IS NULL"
    )
    repaired = assign_points_to_grids(
        unmatched.selectExpr("store_id", "location", "swapped AS position"), grid_index
    )
    return repaired.select("store_id", "location", "position.*", "grid_code")
