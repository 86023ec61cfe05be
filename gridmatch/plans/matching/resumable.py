"""POI-to-grid matching that can be interrupted at any point and resumed later."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from gridmatch.operators.lookup import LookupTable, lookup_join, row_size_sql
from gridmatch.operators.skew import HotKeys
from gridmatch.plans.homes import build_home_index, grid_code_or_default
from gridmatch.session import materialize_with_metrics, get_shuffle_partitions
from gridmatch.sources import layers
from gridmatch.sources.commits import CommittedTable

_MATCH_DDL = "poi_id bigint, district_code int, grid_code string"

# The work unit id is the district code. Null districts get a sentinel below all valid codes.
_WORK_UNIT_SQL = f"coalesce(district_code, {-(2**32)}) AS unit"


class ResumableMatch:
    """Matches POIs in committed steps, with one work unit per district (including null).

    Each step writes a range of districts to ``<path>/matches/step=<random>``, partitioned by
    district, then commits them to ``<path>/ledger``. Only committed steps are published, so the
    partial output of an interrupted step is never read and its districts are reprocessed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._matches = f"{path}/matches"
        self.ledger = CommittedTable(
            spark, f"{path}/ledger", "district_code int, step string"
        )

    def published(self) -> DataFrame:
        """Return one row per POI in the committed districts, with its grid code or ``""``."""
        committed_steps = self.ledger.read().select("step").distinct().collect()
        reader = self._spark.read.schema(f"{_MATCH_DDL}, step string")
        step_paths = [f"{self._matches}/step={row.step}" for row in committed_steps]
        if step_paths:
            reader = reader.option("basePath", self._matches)
        return reader.parquet(*step_paths).select(
            "poi_id", "district_code", "grid_code"
        )

    def run(
        self,
        pois: DataFrame,
        grids: DataFrame,
        steps: int = 4,
        stop_after: int | None = None,
    ) -> None:
        """Match the districts that have not been committed yet.

        The POIs are read once, or twice if broadcast joins are disabled. Pending POIs are
        persisted to executor disk until the run ends.

        :param steps: number of steps to split the districts into. An interruption loses at most one.
        :param stop_after: stop after this many steps, for example to fit a maintenance window.
        """
        points = layers.parse_poi_positions(pois).selectExpr(
            "poi_id", "district_code", "position", _WORK_UNIT_SQL
        )
        pending_points = lookup_join(
            points, self.ledger.read().selectExpr(_WORK_UNIT_SQL), ["unit"], "anti"
        )
        persisted_points = pending_points.persist(StorageLevel.DISK_ONLY)
        try:
            self._match(persisted_points, grids, steps, stop_after)
        finally:
            persisted_points.unpersist()

    def _match(
        self, points: DataFrame, grids: DataFrame, steps: int, stop_after: int | None
    ) -> None:
        pending_units, upper_bounds, hot_keys = self._plan(points, steps)
        if pending_units.is_empty:
            return
        grid_index = build_home_index(grids)
        after_previous_step = lit(True)
        for upper_bound in upper_bounds[:stop_after]:
            in_step = after_previous_step & (col("unit") <= upper_bound)
            step_points = pending_units.join(
                points.where(in_step), ["unit"], "semi"
            ).drop("unit")
            matches = grid_index.assign_distinct(step_points).withColumn(
                "grid_code", grid_code_or_default()
            )
            self._publish(matches, pending_units.rows.where(in_step), hot_keys)
            after_previous_step = col("unit") > upper_bound

    def _plan(
        self, points: DataFrame, steps: int
    ) -> tuple[LookupTable, list[int], HotKeys | None]:
        """Return the work units, each step's last unit id, and districts too large for one task."""
        units = points.groupBy("district_code", "unit").agg(count("*").alias("_count"))
        probabilities_sql = ", ".join(f"{(i + 1) / steps}D" for i in range(steps))
        units, size_bytes, upper_bounds, total_count, max_count = (
            materialize_with_metrics(
                units,
                f"sum({row_size_sql(units)})",
                f"percentile_approx(unit, array({probabilities_sql}))",
                "sum(_count)",
                "max(_count)",
            )
        )
        hot_keys = HotKeys.from_counts(
            units, ["district_code"], total_count // steps, max_count
        )
        return LookupTable(units, size_bytes), sorted(set(upper_bounds or ())), hot_keys

    def _publish(
        self, matches: DataFrame, units: DataFrame, hot_keys: HotKeys | None
    ) -> None:
        step_id = uuid.uuid4().hex
        # Salt skewed districts to spread them across tasks. Small districts stay in one file each.
        num_partitions = get_shuffle_partitions(self._spark)
        salted = (
            hot_keys.scatter(matches)
            if hot_keys
            else matches.withColumn("_salt", lit(0))
        )
        repartitioned = salted.repartition(
            num_partitions, "district_code", "_salt"
        ).drop("_salt")
        repartitioned.write.partitionBy("district_code").parquet(
            f"{self._matches}/step={step_id}"
        )
        self.ledger.commit(lambda: units.withColumn("step", lit(step_id)))
