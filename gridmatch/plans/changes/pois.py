"""Persisted POI table that deduplicates delivered records as they are merged.

Two POIs are duplicates if they are within the match radius and their addresses are equal after
normalizing case and spacing. POIs without an address match only at exactly equal positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    md5,
    nullif,
    regexp_replace,
    shiftright,
    struct,
    to_json,
    trim,
    unhex,
    when,
)

from gridmatch.functions.positions import AXES, position
from gridmatch.operators import proximity
from gridmatch.operators.frames import union_all
from gridmatch.operators.lookup import lookup_join
from gridmatch.operators.ordered import OrderedGroups
from gridmatch.plans.homes import build_home_index, grid_code_or_default
from gridmatch.session import materialize, materialize_with_metrics
from gridmatch.sources import csv_files, layers
from gridmatch.sources.commits import CommittedTable
from gridmatch.sources.tables import POI_LINES, POIS

_POI_DDL = f"{POIS.ddl}, grid_code string"
_LINE_OUTCOME_DDL = (
    "line_id bigint, outcome string, known_poi_id bigint, first_line_id bigint"
)
_ID_BLOCK_BITS = 40


class PoiTable:
    """POIs stored at ``<path>/pois``, with each delivered line's outcome at ``<path>/lines``.

    A merge commits the line outcomes before the new POIs, so an interrupted merge is completed by
    the next one, and a line with a recorded outcome is never reprocessed.
    """

    def __init__(self, spark: SparkSession, path: str, radius_m: float = 50):
        self._pois = CommittedTable(spark, f"{path}/pois", _POI_DDL)
        ddl = f"digest binary, {_LINE_OUTCOME_DDL}, {_POI_DDL}"
        self._lines = CommittedTable(spark, f"{path}/lines", ddl, bucket_by="digest")
        self._radius_m = radius_m

    def read(self) -> DataFrame:
        """Return the current POIs."""
        return self._pois.read()

    def load(self, pois: DataFrame) -> None:
        """Write the initial POIs without deduplicating them. No-op if already loaded."""
        if "grid_code" not in pois.columns:
            pois = pois.withColumn("grid_code", lit(None))
        self._pois.commit(lambda: POIS.check(pois), number=0)

    def merge(self, lines: DataFrame, grids: DataFrame) -> DataFrame:
        """Insert the new POIs among the accepted lines and return each such line's ``outcome``.

        A line is ``known`` if it duplicates a stored POI. The others are clustered by transitive
        matches; the first line of each cluster is ``added``, and the rest are marked ``repeat``.
        """
        digest = unhex(md5(to_json(struct(*POI_LINES.columns)))).alias("digest")
        parsed = csv_files.parse_poi_records(
            POI_LINES.check(lines).select(digest, "line_id", "line")
        )
        records = materialize(parsed.where("accepted").drop("accepted", "raw_line"))
        digests = records.select("digest")

        self._add_last_batch()
        new_records = records.join(self._lines.read(only=digests), "digest", "anti")
        new_records, count = materialize_with_metrics(
            new_records.withColumn("position", position(*AXES)), "count(*)"
        )
        if count:
            self._lines.commit(lambda: self._entries(new_records, count, grids))
            self._add_last_batch()
        columns = "line_id", "outcome", "known_poi_id", "first_line_id", "grid_code"
        return self._lines.read(only=digests).select(*columns)

    def _add_last_batch(self) -> None:
        if batch_count := self._lines.next_number():
            added = self._lines.rows_of(batch_count - 1).where("outcome = 'added'")
            self._pois.commit(lambda: added, batch_count)

    def _entries(self, records: DataFrame, count: int, grids: DataFrame) -> DataFrame:
        outcomes = OrderedGroups.of(self._verdicts(records), ["outcome"], ["line_id"])
        new_id = col("place") - 1 + _find_free_id_range_start(self.read(), count)
        numbered = outcomes.with_running_sum("place", lit(1)).rows
        numbered = numbered.withColumn(
            "poi_id", when(col("outcome") == "added", new_id)
        )
        assigned = (
            build_home_index(grids)
            .assign(records)
            .withColumn("grid_code", grid_code_or_default())
        )
        return assigned.withColumnRenamed("position", "location").join(
            numbered, "line_id"
        )

    def _verdicts(self, records: DataFrame) -> DataFrame:
        incoming = materialize(records.select("line_id", "position", _dedup_key()))
        stored = layers.filter_valid_positions(layers.parse_poi_positions(self.read()))
        stored = stored.select("poi_id", "position", _dedup_key())
        join_keys = ["likeness"]
        candidates = lookup_join(
            stored, incoming.select(*join_keys).distinct(), join_keys, "semi"
        )
        matched = proximity.aggregate_within_radius(
            incoming, candidates, self._radius_m, "min", "poi_id", join_keys
        )
        matched = materialize(matched.selectExpr("line_id", "poi_id AS known_poi_id"))

        unmatched = materialize(incoming.join(matched, "line_id", "anti"))
        clusters = proximity.with_cluster_id(
            unmatched, "line_id", self._radius_m, "first_line_id", join_keys
        )
        outcome_sql = "nvl2(known_poi_id, 'known', IF(first_line_id = line_id, 'added', 'repeat'))"
        outcomes = union_all([matched, clusters.select("line_id", "first_line_id")])
        return outcomes.withColumn("outcome", expr(outcome_sql))


def _dedup_key() -> Column:
    """Return a hash of the normalized address, falling back to the exact position."""
    address = nullif(regexp_replace(trim(lower("address")), " +", " "), lit(""))
    # The leading space prevents collisions with normalized addresses; adding zero turns -0 into 0.
    position_key = expr("concat_ws(' ', '', position.lat + 0D, position.lon + 0D)")
    return unhex(md5(coalesce(address, position_key))).alias("likeness")


def _find_free_id_range_start(pois: DataFrame, count: int) -> int:
    """Return the first of ``count`` unused ids: after the maximum, or in a gap on overflow."""
    max_id = pois.agg(F.max("poi_id")).first()[0] or 0
    if max_id + count < 2**63:
        return max_id + 1
    used_blocks = pois.select(
        shiftright("poi_id", _ID_BLOCK_BITS).alias("block")
    ).distinct()
    free_blocks = used_blocks.withColumn("block", col("block") - 1).subtract(
        used_blocks
    )
    return free_blocks.agg(F.max("block")).first()[0] << _ID_BLOCK_BITS
