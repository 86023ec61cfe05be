"""Streaming counts of readings and distinct devices per grid and hour."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from gridmatch.functions import utc
from gridmatch.plans.homes import build_home_index, assign_points_to_grids
from gridmatch.sources import layers
from gridmatch.sources.commits import CommittedTable
from gridmatch.sources.tables import RAW_POINTS
from gridmatch.streaming.job import ARRIVAL_MINUTE, StreamJob, filter_unseen_points

_HOURLY_KEY_COLUMNS = ["grid_code", "hour_start"]


class HourlyCountStream(StreamJob):
    """Maintains exact counts per grid and UTC hour of ``event_time``, including open windows.

    Readings may arrive out of order and more than once, since deduplication uses a persisted log
    rather than a watermark. A reading received more than ``max_delay`` after its event time is
    excluded from the counts and written to ``late_readings``.
    """

    feed = RAW_POINTS

    def __init__(
        self, path: str, grids: DataFrame, max_delay: timedelta = timedelta(hours=24)
    ):
        super().__init__(path)
        self._homes = build_home_index(grids)
        self._max_delay = max_delay
        spark = grids.sparkSession
        key_ddl = "grid_code string, hour_start timestamp"
        self.late_readings = CommittedTable(spark, f"{path}/late", RAW_POINTS.ddl)
        self._readings = CommittedTable(
            spark,
            f"{path}/readings",
            f"{RAW_POINTS.ddl}, day date",
            partition_by="day",
            bucket_by=ARRIVAL_MINUTE,
        )
        self._sightings = CommittedTable(
            spark,
            f"{path}/sightings",
            f"{key_ddl}, device_id bigint, count bigint, day date",
            partition_by="day",
            bucket_by="hour_start",
        )
        self._counts = CommittedTable(
            spark,
            f"{path}/counts",
            f"{key_ddl}, point_count bigint, device_count bigint",
            key=_HOURLY_KEY_COLUMNS,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("day", utc.date_of("received_time"))
        log_table = self._readings
        log_table.commit(
            lambda: filter_unseen_points(
                dated_df, log_table, "received_time"
            ).distinct(),
            batch_id,
        )
        readings_df = log_table.rows_of(batch_id)
        is_late = utc.micros_between("event_time", "received_time") > utc.micros(
            self._max_delay
        )
        self.late_readings.commit(lambda: readings_df.where(is_late), batch_id)
        self._sightings.commit(
            lambda: self._sighted(readings_df.where(~is_late)), batch_id
        )
        self._counts.commit(
            lambda: self._recounted(self._sightings.rows_of(batch_id)), batch_id
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def _sighted(self, readings_df: DataFrame) -> DataFrame:
        hour = utc.hour_start("event_time").alias("hour_start")
        day = utc.date_of("event_time").alias("day")
        points_df = assign_points_to_grids(
            layers.parse_reading_positions(readings_df), self._homes
        )
        return points_df.groupBy("grid_code", hour, "device_id", day).count()

    def _recounted(self, new_device_counts_df: DataFrame) -> DataFrame:
        """Recompute the hours affected by a batch, since distinct counts are not additive."""
        return (
            self._sightings.read(
                only=new_device_counts_df.select(*_HOURLY_KEY_COLUMNS, "day")
            )
            .groupBy(*_HOURLY_KEY_COLUMNS)
            .agg(
                F.sum("count").alias("point_count"),
                count_distinct("device_id").alias("device_count"),
            )
        )
