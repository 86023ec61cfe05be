"""Streaming enrichment of readings with their geohash and grid code."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridmatch.functions import geohash, utc
from gridmatch.plans.homes import (
    DEFAULT_PRECISION,
    build_home_index,
    grid_code_or_default,
)
from gridmatch.sources import layers
from gridmatch.sources.commits import CommittedTable
from gridmatch.sources.tables import RAW_POINTS
from gridmatch.streaming.job import ARRIVAL_MINUTE, StreamJob, filter_unseen_points


class PointMatchStream(StreamJob):
    """Appends each reading exactly once, with its geohash and grid code (empty if unmatched)."""

    feed = RAW_POINTS

    def __init__(self, path: str, grids: DataFrame, precision: int = DEFAULT_PRECISION):
        super().__init__(path)
        self._homes = build_home_index(grids)
        self._precision = geohash.validate_precision(precision)
        self._points = CommittedTable(
            grids.sparkSession,
            f"{path}/points",
            "point_id bigint, device_id bigint, event_time timestamp, geohash string,"
            " grid_code string, received_time timestamp, day date",
            partition_by="day",
            bucket_by=ARRIVAL_MINUTE,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._points.commit(lambda: self._tagged(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self._points.read().drop("received_time", "day")

    def _tagged(self, batch_df: DataFrame) -> DataFrame:
        points_df = layers.parse_reading_positions(batch_df).select(
            "point_id",
            "device_id",
            "event_time",
            "received_time",
            "position",
            geohash.cell_of("position").alias("cell"),
            utc.date_of("received_time").alias("day"),
        )
        derived_cols = {
            "geohash": geohash.text_of("cell", self._precision),
            "grid_code": grid_code_or_default(),
        }
        new_df = filter_unseen_points(points_df, self._points, "received_time")
        return self._homes.assign_distinct(new_df).withColumns(derived_cols)
