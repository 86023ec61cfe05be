"""Test that merging a change feed in out-of-order, overlapping batches matches a full recompute."""

from gridmatch.definitions import load_sql_definitions
from gridmatch.plans.changes.assignment import StoreAssignment
from gridmatch.plans.changes.grids import GridVersionTable, grid_versions
from gridmatch.plans.changes.stores import StoreTable
from gridmatch.plans.matching.stores import enrich_stores
from gridmatch.sources.tables import (
    GRID_UPDATES,
    STORE_GRIDS,
    STORE_UPDATES,
    STORES,
    read,
)
from tests.support.frames import collect_by_key, frame
from tests.support.results import assert_same_rows, run_sql


def _make_overlapping_batches(spark, table, rows_by_table):
    rows = rows_by_table[table.name]
    return [
        frame(spark, table.ddl, batch) for batch in (rows[::2], rows[1::2], rows[::3])
    ]


def test_merged_store_updates_match_reference_sql(spark, odd, odd_dir, tmp_path):
    stores, grids = read(spark, odd_dir, STORES, STORE_GRIDS)
    table = StoreTable(str(tmp_path), grids)
    for batch in _make_overlapping_batches(spark, STORE_UPDATES, odd):
        table.load(stores)
        table.merge(batch)
    expected = run_sql(load_sql_definitions()["merge_store_updates"], odd_dir)
    assert_same_rows(table.read().drop("update_id").toArrow(), expected)


def test_merged_grid_revisions_match_reference_sql(spark, odd, odd_dir, tmp_path):
    table = GridVersionTable(spark, str(tmp_path))
    table.load(STORE_GRIDS.read(spark, odd_dir))
    for batch in _make_overlapping_batches(spark, GRID_UPDATES, odd):
        table.merge(batch)
    expected = run_sql(load_sql_definitions()["merge_grid_updates"], odd_dir)
    assert_same_rows(table.read().toArrow(), expected)


def test_incremental_assignment_matches_full_recompute(spark, odd_dir, tmp_path):
    stores, grids, revisions = read(spark, odd_dir, STORES, STORE_GRIDS, GRID_UPDATES)
    assignment = StoreAssignment(spark, str(tmp_path))
    assignment.load(stores, grids)
    assignment.revise(grids, revisions.where("revision_id < 60"))
    changes = sorted(assignment.revise(grids, revisions).collect())
    replayed = StoreAssignment(spark, str(tmp_path)).revise(grids, revisions)
    assert changes and sorted(replayed.collect()) == changes
    recomputed = enrich_stores(
        stores, grid_versions(grids, revisions).where("valid_to IS NULL")
    )
    columns = "store_id", "grid_code"
    assert collect_by_key(assignment.read(), *columns) == collect_by_key(
        recomputed, *columns
    )
