"""Convert input tables to the two layer types that the operators work on.

*Points* have a ``position`` column and *shapes* have a ``ring`` column. Both are null when the
source coordinates are invalid, so each job can decide how to handle those rows. Input schemas
are validated during conversion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import first

from gridmatch.functions import quads, rings
from gridmatch.functions.positions import AXES, checked, parse_pair, position
from gridmatch.operators.frames import with_columns_evaluated_once
from gridmatch.sources import tables


def parse_poi_positions(pois_df: DataFrame) -> DataFrame:
    """Add ``position`` to POIs and drop any ``grid_code`` from a previous match."""
    validated_df = tables.POIS.check(pois_df).drop("grid_code")
    return validated_df.withColumn("position", checked("location"))


def with_parsed_location(df: DataFrame, *, lon_first: bool = False) -> DataFrame:
    """Add a ``position`` column parsed from the ``location`` string."""
    parsed_df = with_columns_evaluated_once(
        df, position=parse_pair("location", lon_first=lon_first)
    )
    return parsed_df.withColumn("position", checked("position"))


def parse_store_positions(
    stores_df: DataFrame, *, lon_first: bool = False
) -> DataFrame:
    """Add ``position`` to stores or store updates by parsing their ``location`` string."""
    return with_parsed_location(
        tables.STORES.check(stores_df).drop("grid_code"), lon_first=lon_first
    )


def parse_reading_positions(readings_df: DataFrame) -> DataFrame:
    """Add ``position`` to raw readings, where x is the longitude and y is the latitude."""
    validated_df = tables.RAW_POINTS.check(readings_df)
    return validated_df.withColumn("position", position("y", "x"))


def filter_valid_positions(points_df: DataFrame) -> DataFrame:
    """Return the points that have a valid position."""
    return points_df.where("position IS NOT NULL")


def deduplicate_points(points_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per point with ``position`` and ``columns``, which must include its ID."""
    lat, lon = (first(f"position.{axis}").alias(axis) for axis in AXES)
    deduplicated_df = points_df.groupBy(*columns).agg(lat, lon)
    return deduplicated_df.select(*columns, position(*AXES).alias("position"))


def _is_text_form(grids_df: DataFrame) -> bool:
    return not set(tables.TEXT_CORNERS).isdisjoint(grids_df.columns)


def parse_grid_shapes(grids_df: DataFrame, *, lon_first: bool = False) -> DataFrame:
    """Parse ``ring`` and ``center`` positions for every row of a typed or text-form grid table."""
    if _is_text_form(grids_df):
        corner_cols = tables.TEXT_CORNERS
        parsed_corners = {
            name: parse_pair(name, lon_first=lon_first) for name in corner_cols
        }
        df = with_columns_evaluated_once(
            tables.STORE_GRIDS.check(grids_df), **parsed_corners
        )
        df = df.withColumn("center", parse_pair("center", lon_first=lon_first))
    else:
        corner_cols, df = tables.TYPED_CORNERS, tables.POI_GRIDS.check(grids_df)
        if lon_first:
            swapped_cols = {
                c: position(f"{c}.lon", f"{c}.lat") for c in (*corner_cols, "center")
            }
            df = df.withColumns(swapped_cols)
    shape_cols = {"ring": quads.if_usable(*corner_cols), "center": checked("center")}
    return df.withColumns(shape_cols).drop(*corner_cols)


def distinct_grids(grids_df: DataFrame, *, lon_first: bool = False) -> DataFrame:
    """Return :func:`parse_grid_shapes` with one row per code. Only typed exports have duplicates."""
    shapes_df = parse_grid_shapes(grids_df, lon_first=lon_first)
    return (
        shapes_df
        if _is_text_form(grids_df)
        else shapes_df.dropDuplicates(["grid_code"])
    )


def filter_usable_shapes(shapes_df: DataFrame) -> DataFrame:
    """Return the shapes whose vertices are all valid."""
    return shapes_df.where("ring IS NOT NULL")


def parse_zone_shapes(zones_df: DataFrame) -> DataFrame:
    """Validate trade zones, nulling ``ring`` unless it has three or more vertices, all valid."""
    return with_columns_evaluated_once(
        tables.TRADE_ZONES.check(zones_df), ring=rings.if_usable("ring")
    )
