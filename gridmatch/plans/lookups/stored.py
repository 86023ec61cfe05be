"""A self-contained grid lookup that is written once and reused across runs.

``<path>/entries`` indexes each usable grid and its polygon by the geohashes that its bounding box
intersects. ``<path>/settings`` holds the precision, and is written last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from gridmatch.functions import geohash, rings
from gridmatch.functions.positions import AXES, position
from gridmatch.operators.containment import GeohashAssignmentIndex
from gridmatch.operators.frames import with_columns_evaluated_once
from gridmatch.plans.homes import DEFAULT_PRECISION, NO_GRID
from gridmatch.sources import files, layers

# A grid that would need more entries than this is indexed at a lower geohash precision.
_MAX_ENTRIES_PER_GRID = 128


def write_lookup(
    grids: DataFrame,
    path: str,
    precision: int = DEFAULT_PRECISION,
    *,
    lon_first: bool = False,
) -> None:
    """Write the lookup for a typed or text-form grid table to a path that must not exist yet."""
    geohash.validate_precision(precision)
    spark = grids.sparkSession
    files.raise_if_exists(spark, path)

    def build_when_clause(length: int) -> str:
        cell_counts = (
            geohash.count_between.sql(f"min_{a}", f"max_{a}", a, length) for a in AXES
        )
        return (
            f"WHEN {' * '.join(cell_counts)} <= {_MAX_ENTRIES_PER_GRID} THEN {length}"
        )

    shapes = layers.filter_usable_shapes(
        layers.distinct_grids(grids, lon_first=lon_first)
    )
    entries = with_columns_evaluated_once(
        with_columns_evaluated_once(shapes, **rings.bbox_columns("ring")),
        length=expr(
            f"CASE {' '.join(map(build_when_clause, range(precision, 0, -1)))} END"
        ),
        center_geohash=geohash.encode("center", precision),
    )
    for axis in AXES:
        indexes = geohash.indexes_between(f"min_{axis}", f"max_{axis}", axis, "length")
        entries = entries.withColumn(axis, explode(indexes))
    geohash_col = geohash.text_of(geohash.cell_at.sql(*AXES), "length").alias("geohash")
    entries = entries.select(geohash_col, "grid_code", "ring", "center_geohash")
    entries.write.parquet(f"{path}/entries")
    settings = spark.range(1, numPartitions=1).select(lit(precision).alias("precision"))
    settings.write.parquet(f"{path}/settings")


class StoredLookup:
    """A read-only lookup written by :func:`write_lookup`. It does not need the grid table."""

    def __init__(self, spark: SparkSession, path: str):
        self.precision = spark.read.parquet(f"{path}/settings").first().precision
        entries = spark.read.parquet(f"{path}/entries")
        with_center_cell = entries.withColumn(
            "center_cell", geohash.decode("center_geohash")
        )
        self._index = GeohashAssignmentIndex(with_center_cell, carry=["center_cell"])

    def match(
        self,
        df: DataFrame,
        id_column: str,
        coordinate_columns: Sequence[str],
        *,
        lon_first: bool = False,
    ) -> DataFrame:
        """Return one row per ``record_id``, with its ``geohash`` and two grid codes.

        ``grid_code`` is the assigned grid. ``center_grid_code`` considers only the grids whose
        centre has the same geohash as the record. Each is empty if no grid matches.

        :param coordinate_columns: one location string column, or two numeric columns.
        :param lon_first: whether the longitude comes first in the coordinates.
        """
        record_id = col(id_column).alias("record_id")
        if len(coordinate_columns) == 1:
            locations = df.select(record_id, col(*coordinate_columns).alias("location"))
            points = layers.with_parsed_location(locations, lon_first=lon_first)
        else:
            coordinates = df.select(
                record_id, *(col(name).cast("double") for name in coordinate_columns)
            )
            points = coordinates.toDF(
                "record_id", *(reversed(AXES) if lon_first else AXES)
            )
            points = points.withColumn("position", position(*AXES))
        cell = geohash.cell_of("position", self.precision).alias("cell")
        candidates = self._index.candidates(
            points.select("record_id", "position", cell)
        )
        center_code_sql = "IF(grid.center_cell = cell, grid.grid_code, NULL)"
        assignments = candidates.groupBy("record_id", "cell").agg(
            expr(f"coalesce(min(grid.grid_code), '{NO_GRID}') AS grid_code"),
            expr(f"coalesce(min({center_code_sql}), '{NO_GRID}') AS center_grid_code"),
        )
        geohash_col = geohash.text_of("cell", self.precision).alias("geohash")
        return assignments.select(
            "record_id", geohash_col, "grid_code", "center_grid_code"
        )
