"""Spatial joins between POIs and all grids that contain them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number

from gridmatch.operators.containment import GridIndex
from gridmatch.plans.homes import join_containing_grids
from gridmatch.sources import layers


def match_within_district(pois: DataFrame, grids: DataFrame) -> DataFrame:
    """Join each POI row to every grid row in the same district that contains it.

    The grid's code replaces the POI's own. Null districts never match, and duplicate rows on
    either side produce duplicate pairs. The join is on the cell as well as the district, so a
    large district costs no more per POI than a small one.
    """
    shapes = layers.parse_grid_shapes(grids).where(col("district_code").isNotNull())
    grid_index = GridIndex(
        shapes.selectExpr("grid_code", "ring", "district_code AS grid_district")
    )
    pairs = grid_index.containing(layers.parse_poi_positions(pois)).where(
        "district_code = grid_district"
    )
    return pairs.select("poi_id", "address", "location.*", "district_code", "grid_code")


def match_all_grids(pois: DataFrame, grids: DataFrame) -> DataFrame:
    """Return the distinct POI-grid pairs from a point-in-polygon join across all districts.

    ``match_rank`` ranks a POI's grids by code, and ``same_district`` indicates whether the POI
    and the grid have the same district code.
    """
    same_district = coalesce(col("district_code") == col("grid_district"), lit(False))
    pairs = join_containing_grids(pois, grids).select(
        "poi_id", "grid_code", same_district.alias("same_district")
    )
    rank = row_number().over(Window.partitionBy("poi_id").orderBy("grid_code"))
    return pairs.distinct().select(
        "poi_id", "grid_code", rank.alias("match_rank"), "same_district"
    )
