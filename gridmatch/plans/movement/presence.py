"""Match readings to grids and trade zones, per reading or as daily aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from gridmatch.functions import geohash, rings, utc
from gridmatch.operators.containment import GridAssignmentIndex, ZoneIndex
from gridmatch.operators.frames import with_columns_evaluated_once
from gridmatch.operators.lookup import lookup_join
from gridmatch.operators.overlap import compute_overlap_shares
from gridmatch.operators.validity import get_simple_grids
from gridmatch.plans.changes.grids import grid_versions
from gridmatch.plans.homes import (
    NO_GRID,
    build_home_index,
    grid_code_or_default,
    assign_points_to_grids,
)
from gridmatch.plans.movement.tracks import get_track_points
from gridmatch.session import materialize
from gridmatch.sources import layers

# A HyperLogLog sketch with 2**13 registers takes at most 8 KB and has about 1.2% relative error.
_SKETCH_BITS = 13
# Overlaps below this fraction of the smaller shape are floating-point noise along an edge.
_SHARE_TOLERANCE = 1e-6


def match_as_of(
    readings: DataFrame, grids: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Assign each distinct reading to a grid, using the grid versions valid at its event time.

    ``revision_id`` identifies the matched version and is null if the grid had not been revised yet.
    """
    versions = layers.parse_grid_shapes(grid_versions(grids, revisions))
    index = GridAssignmentIndex(
        versions, carry=["revision_id"], traits=["valid_from", "valid_to"]
    )
    as_of_condition = (
        "event_time >= coalesce(valid_from, event_time)"
        " AND (valid_to IS NULL OR event_time < valid_to)"
    )
    points = layers.parse_reading_positions(readings).select(
        "point_id", "event_time", "position"
    )
    return index.assign_distinct(points, as_of_condition).withColumn(
        "grid_code", grid_code_or_default()
    )


def match_area_hashes(readings: DataFrame, grids: DataFrame) -> DataFrame:
    """Match readings that have a geohash but no position to their most likely grid.

    The match is the simple grid covering the largest share of the geohash cell, with ties broken by
    the smallest grid code. ``cell_share`` is that share and ``grid_count`` is the number of grids
    overlapping the cell; both indicate how ambiguous a short geohash is. Unmatched readings get an
    empty ``grid_code`` and a ``problem`` of ``invalid_geohash`` or ``no_grid``.
    """
    geohash_only = layers.parse_reading_positions(readings).where(
        "position IS NULL AND area_hash IS NOT NULL"
    )
    normalized = geohash_only.select(
        "point_id", geohash.normalize("area_hash").alias("geohash")
    )
    normalized = materialize(normalized.distinct())
    best_matches = _find_best_overlap_grids(
        normalized.select("geohash").dropna().distinct(), grids
    )
    problem_sql = (
        "IF(geohash IS NULL, 'invalid_geohash', IF(grid IS NULL, 'no_grid', NULL))"
    )
    return lookup_join(normalized, best_matches, ["geohash"], "left").selectExpr(
        "point_id",
        "geohash",
        f"coalesce(grid.code, '{NO_GRID}') AS grid_code",
        "zeroifnull(grid.share) AS cell_share",
        "zeroifnull(grid_count) AS grid_count",
        f"{problem_sql} AS problem",
    )


def _find_best_overlap_grids(geohashes: DataFrame, grids: DataFrame) -> DataFrame:
    ring_sql = f"slice({geohash.outline.sql('cell', 'length(geohash)')}, 1, 4) AS ring"
    cells = with_columns_evaluated_once(
        geohashes, cell=geohash.decode("geohash")
    ).selectExpr("geohash", ring_sql)
    cells = cells.withColumn("area", rings.signed_area("ring"))
    simple_grids = get_simple_grids(
        layers.distinct_grids(grids).select("grid_code", "ring")
    )
    pairs = compute_overlap_shares(simple_grids, cells, _SHARE_TOLERANCE)
    # Compare shares in single precision so that rounding errors do not break ties.
    best_grid_sql = "min_by(struct(key_a AS code, share_b AS share), struct(-float(share_b), key_a)) AS grid"
    by_cell = pairs.groupBy(col("key_b").alias("geohash"))
    return by_cell.agg(expr(best_grid_sql), count("*").alias("grid_count"))


def count_zone_visitors(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Count readings and distinct devices per trade zone and UTC day."""
    timestamped = layers.parse_reading_positions(readings).where(
        "event_time IS NOT NULL"
    )
    with_day = timestamped.withColumn("day", utc.date_of("event_time"))
    points = layers.deduplicate_points(with_day, "point_id", "device_id", "day")
    by_zone_day = (
        ZoneIndex(layers.parse_zone_shapes(zones))
        .containing(points)
        .groupBy("zone_id", "day")
    )
    counts = by_zone_day.agg(
        count("*").alias("point_count"),
        count_distinct("device_id").alias("device_count"),
    )
    return zones.select("zone_id", "store_id").join(counts, "zone_id")


def build_daily_device_sketches(readings: DataFrame, grids: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of device IDs (``devices``) per grid and UTC ``day``."""
    points = assign_points_to_grids(get_track_points(readings), build_home_index(grids))
    by_grid_day = points.groupBy("grid_code", utc.date_of("event_time").alias("day"))
    return by_grid_day.agg(hll_sketch_agg("device_id", _SKETCH_BITS).alias("devices"))


def estimate_distinct_devices(sketches: DataFrame) -> DataFrame:
    """Merge any set of daily sketches into a day count and distinct device estimate per grid."""
    return sketches.groupBy("grid_code").agg(
        count("*").alias("day_count"),
        hll_sketch_estimate(hll_union_agg("devices")).alias("device_estimate"),
    )
