"""Persisted store-to-grid assignment, updated incrementally when the grid layer is revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridmatch.operators.lookup import lookup_join
from gridmatch.plans.changes.grids import get_latest_revisions
from gridmatch.plans.homes import build_home_index, grid_code_or_default
from gridmatch.session import materialize, materialize_with_metrics
from gridmatch.sources import layers
from gridmatch.sources.commits import CommittedTable
from gridmatch.sources.tables import GRID_UPDATES, STORE_GRIDS


class StoreAssignment:
    """Table of each store's position and ``grid_code`` (an empty string if unmatched)."""

    def __init__(self, spark: SparkSession, path: str):
        ddl = (
            "store_id bigint, position struct<lat: double, lon: double>,"
            " grid_code string, old_grid_code string"
        )
        self._spark = spark
        self._rows = CommittedTable(spark, path, ddl, key=["store_id"])
        # Write-ahead log: records the revisions' checksum and commit number before each commit.
        self._runs = CommittedTable(
            spark, f"{path}/runs", "revisions bigint, number bigint"
        )

    def read(self) -> DataFrame:
        """Return the current assignment."""
        return self._rows.read().select("store_id", "position", "grid_code")

    def load(self, stores: DataFrame, grids: DataFrame) -> None:
        """Assign all stores to grids as the initial commit. No-op if already loaded."""

        def build_initial_rows() -> DataFrame:
            assigned = build_home_index(grids).assign(
                layers.parse_store_positions(stores)
            )
            return assigned.withColumns(
                {"grid_code": grid_code_or_default(), "old_grid_code": lit(None)}
            )

        self._rows.commit(build_initial_rows, number=0)

    def revise(self, grids: DataFrame, revisions: DataFrame) -> DataFrame:
        """Apply grid revisions to the assignment and return the stores whose grid changed.

        A store is rematched only if its grid was revised or it lies in a revised shape.
        Retrying the last call is idempotent and returns the same rows, even if it was interrupted.

        :param grids: the grid layer originally passed to :meth:`load`.
        :param revisions: all revisions of that layer to date.
        """
        checksum_sql = f"bit_xor(xxhash64({', '.join(GRID_UPDATES.columns)}))"
        latest, checksum = materialize_with_metrics(
            get_latest_revisions(revisions), checksum_sql
        )
        commit_number = self._rows.commit(
            lambda: self._moves(grids, latest), self._commit_for(checksum)
        )
        changes = self._rows.rows_of(commit_number)
        return changes.selectExpr(
            "store_id", "old_grid_code", "grid_code AS new_grid_code"
        )

    def _commit_for(self, checksum: int) -> int:
        run_count = self._runs.next_number()
        if (
            run_count
            and (last_run := self._runs.rows_of(run_count - 1).first()).revisions
            == checksum
        ):
            return last_run.number
        commit_number = self._rows.next_number()
        run_exprs = f"{checksum} AS revisions", f"{commit_number} AS number"
        self._runs.commit(
            lambda: self._spark.range(1, numPartitions=1).selectExpr(*run_exprs)
        )
        return commit_number

    def _moves(self, grids: DataFrame, latest_revisions: DataFrame) -> DataFrame:
        new_shapes = latest_revisions.where("NOT retired").select(*STORE_GRIDS.columns)
        unrevised = grids.select(*STORE_GRIDS.columns).join(
            latest_revisions, "grid_code", "anti"
        )

        stored = self.read().withColumnRenamed("grid_code", "old_grid_code")
        revised = latest_revisions.selectExpr(
            "grid_code AS old_grid_code", "true AS was_revised"
        )
        flagged = lookup_join(stored, revised, ["old_grid_code"], "left")
        new_shape_matches = build_home_index(new_shapes).assign(flagged)
        affected = new_shape_matches.where("was_revised OR grid_code IS NOT NULL")

        home_index = build_home_index(unrevised.unionByName(new_shapes))
        rematched = home_index.assign(materialize(affected.select(*stored.columns)))
        assigned = rematched.withColumn("grid_code", grid_code_or_default())
        return assigned.where("grid_code != old_grid_code")
