"""Archive of readings, laid out by time and location for partition pruning and data skipping.

The table is partitioned by UTC day and 45-degree region. Within a partition, readings are sorted by
geohash, so every file, row group and page covers a small area and queries can use Parquet's min/max
statistics to skip the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros

from gridmatch.functions import geohash, utc
from gridmatch.sources import layers

_MICROS_PER_DAY = utc.micros(timedelta(days=1))
_REGION_DEGREES = 45
_PARTITION_COLUMNS = ["day", "region_y", "region_x"]
# Times are stored as epoch microseconds, since Spark's default timestamp format has no statistics.
_ARCHIVE_DDL = (
    "point_id bigint, device_id bigint, x double, y double, micros bigint,"
    " day bigint, region_y bigint, region_x bigint"
)
_ROW_GROUP_BYTES = 16 * 2**20


@dataclass(frozen=True)
class MapWindow:
    """An inclusive bounding box and a time range ``[start, end)``. Naive datetimes are UTC.

    If ``west`` exceeds ``east``, the box crosses the antimeridian.
    """

    south: float
    north: float
    west: float
    east: float
    start: datetime
    end: datetime

    @classmethod
    def parse(cls, text: str) -> MapWindow:
        """Parse ``south,north,west,east,start,end``, with the times in ISO format."""
        *bounds, start, end = text.split(",")
        return cls(*map(float, bounds), *map(datetime.fromisoformat, (start, end)))

    def rows(self) -> str:
        """Return a SQL predicate that matches the archived readings in the window."""
        return self._within(self._micros(), ("micros", "y", "x"), float)

    def folders(self) -> str:
        """Return a SQL predicate that matches the partitions overlapping the window."""
        days = [micros // _MICROS_PER_DAY for micros in self._micros()]
        return self._within(
            days, _PARTITION_COLUMNS, lambda degrees: degrees / _REGION_DEGREES // 1
        )

    def _micros(self) -> list[int]:
        aware_times = (
            t if t.tzinfo else t.replace(tzinfo=UTC) for t in (self.start, self.end)
        )
        start, end = (
            utc.micros(time - datetime.fromtimestamp(0, UTC)) for time in aware_times
        )
        return [start, end - 1]

    def _within(
        self, time_range: Sequence[int], columns: Sequence[str], scale: Callable
    ) -> str:
        def between(column: str, low: float, high: float) -> str:
            # Parquet orders -0 before 0, and a bound of zero must include both.
            return f"{column} >= {scale(low) or -0.0}D AND {column} <= {scale(high) or 0.0}D"

        (time_column, y_column, x_column), (min_time, max_time) = columns, time_range
        crosses_antimeridian = self.west > self.east
        lon_ranges = (
            [(self.west, 180), (-180, self.east)]
            if crosses_antimeridian
            else [(self.west, self.east)]
        )
        lon_predicate = " OR ".join(
            between(x_column, *lon_range) for lon_range in lon_ranges
        )
        bbox_predicate = (
            f"{between(y_column, self.south, self.north)} AND ({lon_predicate})"
        )
        return f"({time_column} >= {min_time} AND {time_column} <= {max_time} AND {bbox_predicate})"


def write_archive(readings: DataFrame, path: str) -> None:
    """Write readings with a valid position and time to a new path, deduplicated by ``point_id``."""
    valid_readings = layers.filter_valid_positions(
        layers.parse_reading_positions(readings)
    ).where("event_time IS NOT NULL")
    rows = valid_readings.selectExpr(
        "point_id", "device_id", "x", "y", "unix_micros(event_time) AS micros"
    )
    sort_key_sql = geohash.sort_key.sql(
        geohash.cell_of.sql("struct(y AS lat, x AS lon)")
    )
    keyed_rows = rows.dropDuplicates(["point_id"]).selectExpr(
        "*",
        f"(micros - pmod(micros, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY} AS day",
        *(f"floor({axis} / {_REGION_DEGREES}) AS region_{axis}" for axis in "yx"),
        f"{sort_key_sql} AS place",
    )
    # Including point_id avoids skew by letting readings at one position span several tasks.
    sort_columns = [*_PARTITION_COLUMNS, "place", "point_id"]
    writer = (
        keyed_rows.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .drop("place")
        .write
    )
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
        *_PARTITION_COLUMNS
    ).parquet(path)


def search_archive(
    spark: SparkSession, path: str, windows: Sequence[MapWindow]
) -> DataFrame:
    """Return one row per archived reading and window that contains it. ``window_no`` is 1-based."""
    if not windows:
        raise ValueError("Give at least one window")
    row_predicates = [window.rows() for window in windows]
    archive = spark.read.schema(_ARCHIVE_DDL).parquet(path)
    matched = archive.where(" OR ".join(w.folders() for w in windows)).where(
        " OR ".join(row_predicates)
    )
    pairs = matched.selectExpr(
        "*", f"posexplode(array({', '.join(row_predicates)})) AS (place, holds)"
    )
    event_time = timestamp_micros("micros").alias("event_time")
    window_no = (col("place") + 1).alias("window_no")
    return pairs.where("holds").select(
        window_no, "point_id", "device_id", "x", "y", event_time
    )
