"""Streaming detection of devices entering and exiting trade zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, count, inline, lit, struct

from gridmatch.functions import utc
from gridmatch.operators.containment import ZoneIndex
from gridmatch.operators.frames import union_all
from gridmatch.operators.ordered import OrderedGroups
from gridmatch.plans.movement.tracks import TRACK_ORDER, get_track_points
from gridmatch.session import materialize
from gridmatch.sources import layers
from gridmatch.sources.commits import CommittedTable
from gridmatch.sources.tables import RAW_POINTS
from gridmatch.streaming.job import StreamJob, filter_unseen_points

_READING_COLUMNS = ["point_id", "device_id", "event_time"]
_READING_DDL = "point_id bigint, device_id bigint, event_time timestamp"


class ZoneCrossingStream(StreamJob):
    """Maintains one row per reading and zone where a device's track enters or exits the zone.

    Readings may arrive arbitrarily late. A late reading is inserted into the track in order, which
    also affects the next reading's crossings. To find adjacent readings, the job partitions tracks
    by day and separately stores each day's first and last reading: a reading's neighbours are
    either on the same day or among the endpoints of other days.
    """

    feed = RAW_POINTS

    def __init__(self, path: str, zones: DataFrame):
        super().__init__(path)
        self._zones = ZoneIndex(layers.parse_zone_shapes(zones))
        spark = zones.sparkSession
        point_ddl = (
            f"{_READING_DDL}, position struct<lat: double, lon: double>, day date"
        )
        crossing_ddl = f"{_READING_DDL}, zone_id bigint, crossing string"
        self._tracks = CommittedTable(
            spark,
            f"{path}/tracks",
            point_ddl,
            partition_by="day",
            bucket_by="device_id",
        )
        self._day_ends = CommittedTable(
            spark,
            f"{path}/day_ends",
            point_ddl,
            key=["device_id", "day"],
            bucket_by="device_id",
        )
        self._crossings = CommittedTable(
            spark, f"{path}/crossings", crossing_ddl, key=["point_id"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        points_df = get_track_points(batch_df).withColumn(
            "day", utc.date_of("event_time")
        )
        log_table = self._tracks
        log_table.commit(
            lambda: filter_unseen_points(points_df, log_table, "device_id").distinct(),
            batch_id,
        )
        new_df = log_table.rows_of(batch_id)
        same_day_df = log_table.read(only=new_df.select("device_id", "day"))
        self._day_ends.commit(lambda: _get_daily_endpoints(same_day_df), batch_id)
        self._crossings.commit(
            lambda: self._crossed(self._changed_steps(new_df, same_day_df)), batch_id
        )

    def result(self) -> DataFrame:
        crossings_df = self._crossings.read().where(col("zone_id").isNotNull())
        return crossings_df.select(
            "point_id", "zone_id", "device_id", "event_time", "crossing"
        )

    def _changed_steps(self, new_df: DataFrame, same_day_df: DataFrame) -> DataFrame:
        """Return new readings and their immediate successors, each with its ``previous`` position."""
        daily_endpoints_df = self._day_ends.read(only=new_df.select("device_id"))
        combined_df = union_all(
            [new_df.withColumn("is_new", lit(True)), same_day_df, daily_endpoints_df]
        )
        points_df = combined_df.groupBy(*_READING_COLUMNS, "position").agg(
            (count("is_new") > 0).alias("is_new")
        )
        tracks = OrderedGroups.of(points_df, ["device_id"], TRACK_ORDER)
        steps_df = tracks.with_previous("position", "is_new").rows
        return materialize(steps_df.where("is_new OR previous.is_new"))

    def _crossed(self, steps_df: DataFrame) -> DataFrame:
        endpoints_df = steps_df.selectExpr(
            *_READING_COLUMNS,
            "stack(2, position, 1, previous.position, -1) AS (position, direction)",
        )
        net_df = (
            self._zones.containing(endpoints_df)
            .groupBy(*_READING_COLUMNS, "zone_id")
            .sum("direction")
        )
        crossings_df = net_df.toDF(*_READING_COLUMNS, "zone_id", "net").where(
            "net != 0"
        )
        labeled_df = crossings_df.selectExpr(
            "* EXCEPT (net)", "IF(net > 0, 'enter', 'exit') AS crossing"
        )
        # A row with a null zone is a tombstone: it clears an existing reading's stale crossings.
        return union_all(
            [labeled_df, steps_df.where("NOT is_new").select(*_READING_COLUMNS)]
        )


def _get_daily_endpoints(points_df: DataFrame) -> DataFrame:
    point = struct(*TRACK_ORDER, "position")
    endpoints_df = points_df.groupBy("device_id", "day").agg(
        array(F.min(point), F.max(point)).alias("ends")
    )
    return endpoints_df.select("device_id", "day", inline(array_distinct("ends")))
