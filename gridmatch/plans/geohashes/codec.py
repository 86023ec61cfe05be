"""Encode and decode the geohashes of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridmatch.functions import geohash
from gridmatch.functions.positions import AXES
from gridmatch.functions.rings import BBOX_COLUMNS
from gridmatch.operators.frames import with_columns_evaluated_once
from gridmatch.sources import layers
from gridmatch.sources.tables import RAW_POINTS

# Fractional offsets of a cell's lower bound, midpoint and upper bound along each axis.
_CELL_EXTENT_FRACTIONS = {"min": 0.0, "cell": 0.5, "max": 1.0}
_MIDPOINT_COLUMNS = ("cell_lat", "cell_lon")


def _with_cell_extent(df: DataFrame) -> DataFrame:
    """Add the bounding box and midpoint of the cell in the ``geohash`` column."""
    extent_columns = {
        f"{prefix}_{axis}": geohash.degrees_at(
            "cell", "length(geohash)", axis, fraction
        )
        for axis in AXES
        for prefix, fraction in _CELL_EXTENT_FRACTIONS.items()
    }
    return with_columns_evaluated_once(df, cell=geohash.decode("geohash")).withColumns(
        extent_columns
    )


def check_round_trip(
    readings: DataFrame, precision: int = geohash.MAX_PRECISION
) -> DataFrame:
    """Encode each valid reading, decode its geohash and check that the cell contains the reading.

    ``strictly_inside`` is false only for a reading on the cell's boundary.
    """
    valid = layers.filter_valid_positions(layers.parse_reading_positions(readings))
    points = layers.deduplicate_points(valid, "point_id")
    encoded = with_columns_evaluated_once(
        points, geohash=geohash.encode("position", precision)
    )
    inside_sql = " AND ".join(
        f"min_{a} < position.{a} AND position.{a} < max_{a}" for a in AXES
    )
    decoded = _with_cell_extent(encoded)
    return decoded.selectExpr(
        "point_id", "geohash", *_MIDPOINT_COLUMNS, f"{inside_sql} AS strictly_inside"
    )


def decode_area_hashes(readings: DataFrame) -> DataFrame:
    """Decode each ``area_hash`` to its bounding box and midpoint, or nulls if it is invalid."""
    area_hashes = (
        RAW_POINTS.check(readings)
        .where("area_hash IS NOT NULL")
        .select("point_id", "area_hash")
    )
    normalized = with_columns_evaluated_once(
        area_hashes.distinct(), geohash=geohash.normalize("area_hash")
    )
    return _with_cell_extent(normalized).select(
        "point_id", "geohash", *BBOX_COLUMNS, *_MIDPOINT_COLUMNS
    )
