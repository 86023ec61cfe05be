"""Version history (SCD Type 2) of the text-format grid layer.

A grid's versions are its row in the grid table, if any, followed by its revisions in ``valid_from``
order. Among revisions with the same ``valid_from``, the highest ``revision_id`` wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridmatch.operators.frames import first_per_group
from gridmatch.operators.ordered import OrderedGroups
from gridmatch.sources.commits import CommittedTable
from gridmatch.sources.tables import GRID_UPDATES, STORE_GRIDS, TEXT_SHAPE_COLUMNS


def _get_initial_versions(grids: DataFrame) -> DataFrame:
    null_timestamp = lit(None).cast("timestamp")
    return STORE_GRIDS.check(grids).withColumns(
        {
            "revision_id": lit(None).cast("bigint"),
            "retired": lit(False),
            "valid_from": null_timestamp,
            "valid_to": null_timestamp,
            "version": lit(1),
        }
    )


def _with_validity_periods(existing: DataFrame, revisions: DataFrame) -> DataFrame:
    """Union existing versions with new revisions and compute ``version`` and ``valid_to``."""
    combined = existing.select(*GRID_UPDATES.columns).union(
        revisions.select(*GRID_UPDATES.columns)
    )
    deduplicated = first_per_group(
        combined, ["grid_code", "valid_from"], "revision_id DESC"
    )
    numbered = (
        OrderedGroups.of(deduplicated, ["grid_code"], ["valid_from"])
        .with_next("valid_from")
        .with_running_sum("version", (~col("retired")).cast("int"))
    )
    return numbered.rows.selectExpr(
        *GRID_UPDATES.columns, "CAST(version AS int)", "next.valid_from AS valid_to"
    )


def _get_active_shapes(versions: DataFrame) -> DataFrame:
    version_columns = ["grid_code", "version", "revision_id", "valid_from", "valid_to"]
    return versions.where("NOT retired").select(*version_columns, *TEXT_SHAPE_COLUMNS)


def grid_versions(grids: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each grid's shape history; a null ``valid_from`` or ``valid_to`` is unbounded."""
    return _get_active_shapes(
        _with_validity_periods(
            _get_initial_versions(grids), GRID_UPDATES.check(revisions)
        )
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each revised grid, including retirements."""
    newest_first = "valid_from DESC, revision_id DESC"
    return first_per_group(GRID_UPDATES.check(revisions), ["grid_code"], newest_first)


class GridVersionTable:
    """Persisted form of :func:`grid_versions`, into which revisions are merged incrementally.

    Retirements are also stored, because one may set the ``valid_to`` of a late-arriving revision.
    """

    def __init__(self, spark: SparkSession, path: str):
        ddl = f"{GRID_UPDATES.ddl}, version int, valid_to timestamp"
        self._versions = CommittedTable(
            spark, path, ddl, key=["grid_code"], bucket_by="grid_code"
        )

    def read(self) -> DataFrame:
        """Return the stored shape history, excluding retirement rows."""
        return _get_active_shapes(self._versions.read())

    def load(self, grids: DataFrame) -> None:
        """Write the grid table as the initial versions. No-op if already loaded."""
        self._versions.commit(lambda: _get_initial_versions(grids), number=0)

    def merge(self, revisions: DataFrame) -> None:
        """Merge revisions, rewriting the history of the affected grids only."""
        revisions = GRID_UPDATES.check(revisions)
        existing = self._versions.read(only=revisions.select("grid_code"))
        self._versions.commit(lambda: _with_validity_periods(existing, revisions))
