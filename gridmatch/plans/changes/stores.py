"""Apply a change feed to the store table.

The version with the latest ``update_time`` wins, with null treated as oldest. On a tie, an update
takes precedence over the row in the store table, and then the higher ``update_id`` wins.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from gridmatch.operators.containment import GridAssignmentIndex
from gridmatch.operators.frames import first_per_group
from gridmatch.operators.ordered import OrderedGroups
from gridmatch.plans.homes import build_home_index, grid_code_or_default
from gridmatch.sources import layers
from gridmatch.sources.commits import CommittedTable
from gridmatch.sources.tables import STORE_UPDATES, STORES

_VERSION_COLUMNS = [*STORES.columns, "update_id", "deleted"]
_VERSION_ORDER_SQL = "struct(update_time, update_id)"


def _get_initial_versions(stores: DataFrame) -> DataFrame:
    defaults = {"update_id": lit(None).cast("bigint"), "deleted": lit(False)}
    return STORES.check(stores).withColumns(defaults).select(*_VERSION_COLUMNS)


def _get_update_versions(updates: DataFrame) -> DataFrame:
    return STORE_UPDATES.check(updates).select(*_VERSION_COLUMNS)


class StoreTable:
    """Persisted table of stores enriched with their grid codes.

    Deleted stores are kept as tombstones so that an older update cannot restore them. Each row
    also records the code of the row it replaced as ``previous_grid_code``. Either code is stored as
    null for a store that is deleted or has no home grid.
    """

    def __init__(self, path: str, grids: DataFrame):
        self._grids = grids
        extra_ddl = "update_id bigint, deleted boolean, grid_code string, previous_grid_code string"
        spark = grids.sparkSession
        ddl = f"{STORES.ddl}, {extra_ddl}"
        self.versions = CommittedTable(
            spark, path, ddl, key=["store_id"], bucket_by="store_id"
        )

    @cached_property
    def _homes(self) -> GridAssignmentIndex:
        return build_home_index(self._grids)

    def _with_home(self, versions: DataFrame) -> DataFrame:
        assigned = self._homes.assign(layers.parse_store_positions(versions))
        return assigned.withColumn("grid_code", when(~col("deleted"), col("grid_code")))

    def read(self) -> DataFrame:
        """Return the current, non-deleted stores with ``update_id`` and ``grid_code``."""
        current = (
            self.versions.read()
            .where("NOT deleted")
            .drop("deleted", "previous_grid_code")
        )
        return current.withColumn("grid_code", grid_code_or_default())

    def load(self, stores: DataFrame) -> None:
        """Write the initial rows as commit 0. No-op if already loaded."""

        def build_initial_rows() -> DataFrame:
            enriched = self._with_home(_get_initial_versions(stores))
            return enriched.withColumn("previous_grid_code", lit(None))

        self.versions.commit(build_initial_rows, number=0)

    def merge(self, updates: DataFrame, commit_number: int | None = None) -> None:
        """Upsert the updates that are newer than the stored rows, rematching only those stores."""

        def build_upserts() -> DataFrame:
            changes = _get_update_versions(updates)
            stored = self.versions.read(only=changes.select("store_id")).selectExpr(
                "store_id",
                f"{_VERSION_ORDER_SQL} AS stored",
                "grid_code AS previous_grid_code",
            )
            latest = first_per_group(
                changes, ["store_id"], f"{_VERSION_ORDER_SQL} DESC"
            )
            is_newer = f"stored IS NULL OR {_VERSION_ORDER_SQL} > stored"
            newer = latest.join(stored, "store_id", "left").where(is_newer)
            return self._with_home(newer)

        self.versions.commit(build_upserts, commit_number)


def build_grid_history(
    stores: DataFrame, updates: DataFrame, grids: DataFrame
) -> DataFrame:
    """Return the numbered periods during which each store was in one grid or was unmatched.

    A period ends when the store's grid changes or the store is deleted.
    """
    versions = _get_initial_versions(stores).unionByName(_get_update_versions(updates))
    deduplicated = first_per_group(
        versions, ["store_id", "update_time"], "update_id DESC"
    )
    assigned = build_home_index(grids).assign(
        layers.parse_store_positions(deduplicated)
    )
    grid_code = when(~col("deleted"), grid_code_or_default()).alias("grid_code")
    events = assigned.select(
        "store_id", col("update_time").alias("valid_from"), grid_code
    )
    is_active = col("grid_code").isNotNull()
    periods = (
        OrderedGroups.of(events, ["store_id"], ["valid_from"])
        .with_previous("grid_code")
        .where(~col("grid_code").eqNullSafe(col("previous.grid_code")))
        .with_next("valid_from")
        .with_running_sum("period", is_active.cast("int"))
    )
    return periods.rows.where(is_active).selectExpr(
        "store_id",
        "CAST(period AS int)",
        "grid_code",
        "valid_from",
        "next.valid_from AS valid_to",
    )
