"""Device tracks: readings with a timestamp and valid position, ordered by time and point ID."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, when

from gridmatch.functions import utc
from gridmatch.operators.ordered import OrderedGroups
from gridmatch.plans.homes import build_home_index
from gridmatch.sources import layers

TRACK_ORDER = ["event_time", "point_id"]

# Across a longer gap between readings, the device's location is treated as unknown.
MAX_GAP = timedelta(minutes=30)


def get_track_points(readings: DataFrame) -> DataFrame:
    """Return readings with a device ID, timestamp and valid position, including duplicates."""
    points = layers.parse_reading_positions(readings)
    return points.select("point_id", "device_id", "event_time", "position").where(
        "device_id IS NOT NULL AND event_time IS NOT NULL AND position IS NOT NULL"
    )


def _build_track_steps(readings: DataFrame, grids: DataFrame) -> OrderedGroups:
    """Return distinct track points with their grid and the ``previous`` point's time and grid."""
    points = build_home_index(grids).assign_distinct(get_track_points(readings))
    tracks = OrderedGroups.of(points, ["device_id"], TRACK_ORDER)
    return tracks.with_previous("event_time", "grid_code")


def _step_duration_micros() -> Column:
    return utc.micros_between("previous.event_time", "event_time")


def sessionize_visits(
    readings: DataFrame, grids: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Group each device's consecutive readings in the same grid into numbered visits.

    A visit ends at a point in another grid, an unmatched point, or a gap longer than ``max_gap``.
    """
    same_grid = col("grid_code") == col("previous.grid_code")
    same_visit = same_grid & (_step_duration_micros() <= utc.micros(max_gap))
    sessionized = (
        _build_track_steps(readings, grids)
        .where(col("grid_code").isNotNull())
        .with_running_sum("visit_no", when(same_visit, 0).otherwise(1))
    )
    return sessionized.rows.groupBy("device_id", "visit_no", "grid_code").agg(
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        count("*").alias("point_count"),
    )


def compute_od_flows(
    readings: DataFrame, grids: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Aggregate grid-to-grid moves taking at most ``max_gap`` into an origin-destination table."""
    origin = col("previous.grid_code")
    destination = col("grid_code")
    is_move = (origin != destination) & (_step_duration_micros() <= utc.micros(max_gap))
    moves = _build_track_steps(readings, grids).rows.where(is_move)
    return moves.groupBy(origin.alias("from_grid"), destination.alias("to_grid")).agg(
        count("*").alias("move_count"),
        count_distinct("device_id").alias("device_count"),
        (avg(_step_duration_micros()) / 1e6).alias("mean_seconds"),
    )
