"""Entry points for the change-processing jobs, which read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmatch.plans.changes.assignment import StoreAssignment
from gridmatch.plans.changes.grids import GridVersionTable
from gridmatch.plans.changes.pois import PoiTable
from gridmatch.plans.changes.stores import StoreTable, build_grid_history
from gridmatch.session import new_output_path
from gridmatch.sources.files import keep
from gridmatch.sources.tables import (
    GRID_UPDATES,
    POI_GRIDS,
    POI_LINES,
    POIS,
    STORE_GRIDS,
    STORE_UPDATES,
    STORES,
    read,
)


def merge_store_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed of inserts, updates and deletes into the grid-enriched store table."""
    stores, updates, grids = read(spark, data_dir, STORES, STORE_UPDATES, STORE_GRIDS)
    table = StoreTable(output or new_output_path(spark, "stores"), grids)
    table.load(stores)
    table.merge(updates)
    return table.read().select(*STORES.columns, "grid_code")


def merge_grid_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge grid revisions into a history table of shapes and their validity periods."""
    table = GridVersionTable(spark, output or new_output_path(spark, "grid-versions"))
    table.load(STORE_GRIDS.read(spark, data_dir))
    table.merge(GRID_UPDATES.read(spark, data_dir))
    return table.read()


def rematch_after_grid_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply grid revisions to the persisted store-to-grid assignment and return the changes."""
    stores, grids, revisions = read(spark, data_dir, STORES, STORE_GRIDS, GRID_UPDATES)
    assignment = StoreAssignment(spark, output or new_output_path(spark, "assignment"))
    assignment.load(stores, grids)
    return assignment.revise(grids, revisions)


def store_grid_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each store's grid assignment history, with validity periods."""
    history = build_grid_history(
        *read(spark, data_dir, STORES, STORE_UPDATES, STORE_GRIDS)
    )
    return keep(history, output or new_output_path(spark, "store-history"))


def merge_poi_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge delivered lines into the POI table, skipping duplicates."""
    table = PoiTable(spark, output or new_output_path(spark, "pois"))
    table.load(POIS.read(spark, data_dir))
    return table.merge(*read(spark, data_dir, POI_LINES, POI_GRIDS))
