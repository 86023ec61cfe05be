"""POI density by geohash cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gridmatch.functions import geohash
from gridmatch.operators import pyramid
from gridmatch.session import materialize
from gridmatch.sources import layers


def _get_distinct_positions(pois: DataFrame) -> DataFrame:
    points = layers.deduplicate_points(
        layers.filter_valid_positions(layers.parse_poi_positions(pois)), "poi_id"
    )
    cell = geohash.cell_of("position").alias("cell")
    return points.select(cell, lit(1).alias("poi_count"), "position.*")


def compute_density_levels(pois: DataFrame, max_precision: int = 8) -> DataFrame:
    """Return the POI count and mean position per non-empty cell, at each geohash precision."""
    return pyramid.roll_up(_get_distinct_positions(pois), 1, max_precision).select(
        geohash.text_of("cell", "length").alias("geohash"),
        col("length").alias("geohash_length"),
        "poi_count",
        (col("lat") / col("poi_count")).alias("mean_lat"),
        (col("lon") / col("poi_count")).alias("mean_lon"),
    )


def build_adaptive_cells(pois: DataFrame, capacity: int = 200) -> DataFrame:
    """Return the leaf cells after subdividing every cell with more than ``capacity`` POIs.

    A cell is a leaf if its parent is over capacity and it is not, so no iteration is needed. A
    12-character cell cannot be subdivided and may remain ``overfull``.
    """
    points = materialize(_get_distinct_positions(pois).select("cell", "poi_count"))
    parent_sql = geohash.coarsen.sql("cell", "greatest(length - 1, 1)")
    cells = pyramid.drill_down(points, f"poi_count > {capacity}").selectExpr(
        "*",
        f"poi_count > {capacity} AS overfull",
        f"sum(poi_count) OVER (PARTITION BY {parent_sql}, length) AS parent_count",
    )
    candidates = cells.where(f"length = 1 OR parent_count > {capacity}")
    leaves = candidates.where(f"NOT overfull OR length = {geohash.MAX_PRECISION}")
    geohash_text = geohash.text_of("cell", "length").alias("geohash")
    return leaves.select(geohash_text, "poi_count", "overfull")
