"""Maintain the store table and per-grid store counts from an out-of-order change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridmatch.operators.frames import union_and_sum
from gridmatch.plans.changes.stores import StoreTable
from gridmatch.sources.commits import CommittedTable
from gridmatch.sources.tables import STORE_UPDATES
from gridmatch.streaming.job import StreamJob


class StoreUpsertStream(StreamJob):
    """Upserts each store's latest record and grid. ``stores`` is loaded on the first run only."""

    feed = STORE_UPDATES

    def __init__(self, path: str, stores: DataFrame, grids: DataFrame):
        super().__init__(path)
        self.stores = StoreTable(f"{path}/stores", grids)
        self.stores.load(stores)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.stores.merge(batch_df, batch_id + 1)

    def result(self) -> DataFrame:
        current_df = self.stores.read()
        return current_df.select(
            "store_id", "update_id", "update_time", "location", "grid_code"
        )


class GridStoreCountStream(StoreUpsertStream):
    """Upserts stores and incrementally maintains the store count per grid."""

    def __init__(self, path: str, stores: DataFrame, grids: DataFrame):
        super().__init__(path, stores, grids)
        self._counts = CommittedTable(
            grids.sparkSession,
            f"{path}/counts",
            "grid_code string, initial_count bigint, store_count bigint",
            key=["grid_code"],
            bucket_by="grid_code",
        )
        self._counts.commit(self._initial_counts, number=0)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        self._counts.commit(
            lambda: self._recounted(self._gains(batch_id + 1)), batch_id + 1
        )

    def result(self) -> DataFrame:
        counts_df = self._counts.read().where("initial_count > 0 OR store_count > 0")
        return counts_df.withColumn(
            "net_change", col("store_count") - col("initial_count")
        )

    def _initial_counts(self) -> DataFrame:
        return self._gains(0).withColumn("initial_count", col("store_count"))

    def _gains(self, commit_number: int) -> DataFrame:
        """Return each grid's ``store_count`` delta for one commit of the store table."""
        deltas_df = self.stores.versions.rows_of(commit_number).selectExpr(
            "stack(2, grid_code, 1, previous_grid_code, -1) AS (grid_code, store_count)"
        )
        return union_and_sum([deltas_df.where("grid_code IS NOT NULL")], "grid_code")

    def _recounted(self, deltas_df: DataFrame) -> DataFrame:
        current_counts_df = self._counts.read(only=deltas_df.select("grid_code"))
        return union_and_sum([current_counts_df, deltas_df], "grid_code")
