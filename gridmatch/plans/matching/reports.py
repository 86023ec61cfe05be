"""Build and write the six-column CSV report of POIs and their grids."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridmatch.functions import geohash, wkt
from gridmatch.plans.homes import DEFAULT_PRECISION
from gridmatch.plans.matching.first_match import SearchStrategy, with_first_match
from gridmatch.session import materialize_with_metrics
from gridmatch.sources import csv_files, files, layers

_log = logging.getLogger(__name__)


def build_match_report(
    pois: DataFrame,
    grids: DataFrame,
    strategy: SearchStrategy = SearchStrategy.COMPLETE,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Return one row of strings per matched POI row, describing the POI and its first match."""
    shapes = layers.parse_grid_shapes(grids).withColumnRenamed(
        "district_code", "grid_district"
    )
    points = layers.filter_valid_positions(layers.parse_poi_positions(pois)).select(
        "position", "address"
    )
    extra_columns = "center", "grid_district"
    matched = with_first_match(
        points, shapes, strategy, precision, extra_columns, with_ring=True
    )
    ring_from_upper_left_sql = "array(ring[3], ring[0], ring[1], ring[2])"
    return matched.where(col("grid_code").isNotNull()).select(
        geohash.encode("position", precision).alias("poi_geohash"),
        col("address").alias("poi_address"),
        wkt.point_text("position").alias("poi_location"),
        wkt.polygon_text(wkt.closed.sql(ring_from_upper_left_sql)).alias(
            "grid_location"
        ),
        wkt.location_text("center").alias("grid_center_location"),
        col("grid_district").cast("string"),
    )


def write_report(report: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write a report as CSV without a header, then read it back and return it.

    Raises if the path exists. If the report is empty, logs a warning and skips the write.
    """
    files.raise_if_exists(report.sparkSession, path)
    report, row_count = materialize_with_metrics(report, "count(*)")
    if not row_count:
        _log.warning("No POI lies in any grid, so no report was written to %s.", path)
        return report
    csv_files.write_csv(report, path, header=False, single_file=single_file)
    return csv_files.read_csv(
        report.sparkSession, path, report.schema.toDDL(), header=False
    )
