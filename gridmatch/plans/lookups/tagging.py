"""Build grid indexes and enrich readings from the lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridmatch.functions import geohash, quads, rings, wkt
from gridmatch.functions.positions import Point
from gridmatch.operators.containment import GridAssignmentIndex, GeohashAssignmentIndex
from gridmatch.operators.frames import with_columns_evaluated_once
from gridmatch.operators.lookup import LookupTable, lookup_join, row_size_sql
from gridmatch.plans.homes import DEFAULT_PRECISION
from gridmatch.session import materialize_with_metrics
from gridmatch.sources import layers


def build_index_from_buckets(buckets: DataFrame) -> GridAssignmentIndex:
    """Build a centre-based search index from stored grid buckets, without needing the grid table."""
    exploded = buckets.selectExpr("geohash", "inline(arrays_zip(grid_codes, polygons))")
    entries = exploded.toDF("geohash", "grid_code", "polygon")
    return GeohashAssignmentIndex(
        with_columns_evaluated_once(entries, ring=wkt.polygon_vertices("polygon"))
    )


def build_index_from_cover(
    cover: DataFrame, grids: DataFrame, *, lon_first: bool = False
) -> GridAssignmentIndex:
    """Build an exhaustive search index from a stored cover index and its source grids."""
    shapes = layers.distinct_grids(grids, lon_first=lon_first).select(
        "grid_code", "ring"
    )
    return GeohashAssignmentIndex(lookup_join(cover, shapes, ["grid_code"]))


def tag_readings(
    readings: DataFrame,
    store_lookup: DataFrame,
    grid_lookup: DataFrame,
    grids: DataFrame,
) -> DataFrame:
    """Deduplicate readings and enrich each with the store and grid looked up by its geohash.

    Lookups are approximate, so ``grid_contains`` indicates whether the grid actually contains the
    reading. The two lookups are combined first so that the readings are joined only once.
    They must use the same geohash precision, which is also used to encode the readings.
    """
    shapes = layers.distinct_grids(grids).selectExpr(
        "grid_code", *quads.corners("ring")
    )
    grid_entries = grid_lookup.select("geohash", "grid_code").join(shapes, "grid_code")
    store_entries = store_lookup.selectExpr("geohash", "store_id", "name AS store_name")
    entries = store_entries.join(grid_entries, "geohash", "full")
    entries, size, min_precision, max_precision = materialize_with_metrics(
        entries,
        f"sum({row_size_sql(entries)})",
        "min(length(geohash))",
        "max(length(geohash))",
    )
    if min_precision != max_precision:
        raise ValueError(
            f"The lookups mix geohashes of {min_precision} and {max_precision} characters"
        )

    points = layers.deduplicate_points(
        layers.parse_reading_positions(readings), "point_id"
    )
    geohashed = with_columns_evaluated_once(
        points, geohash=geohash.encode("position", max_precision or DEFAULT_PRECISION)
    )
    contains_sql = f"nvl2(grid_code, {quads.side.sql(Point.of('position'))} = {rings.INSIDE}, NULL)"
    return (
        LookupTable(entries, size)
        .join(geohashed, ["geohash"], "left")
        .selectExpr(
            "point_id",
            "geohash",
            "store_id",
            "store_name",
            "grid_code",
            f"{contains_sql} AS grid_contains",
        )
    )
