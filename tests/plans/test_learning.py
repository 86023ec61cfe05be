"""Test that each model is accurate on its holdout set and that holdout rows never leak into training."""

import math

import numpy as np
import pytest

from gridmatch.definitions import prepend_shared_ctes
from gridmatch.plans.learning import queries
from gridmatch.plans.learning.addresses import predict_positions
from gridmatch.plans.learning.potential import predict_store_counts
from gridmatch.plans.learning.segments import segment_grids
from gridmatch.sources.tables import POIS, STORE_GRIDS, STORES
from tests.support import brute_force
from tests.support.frames import (
    collect_by_key,
    frame,
    square_ring,
    text_grid,
    write_tables,
)
from tests.support.odd_tables import START_TIME
from tests.support.results import run_sql


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def _write_with_modified_holdout(
    rows_by_table, output_dir, table_name, id_col, **overrides
):
    rows = [
        row | overrides if row[id_col] % 5 == 0 else row
        for row in rows_by_table[table_name]
    ]
    return write_tables(output_dir, **(rows_by_table | {table_name: rows}))


def test_district_predictions_are_accurate_on_holdout(spark, sample_dir):
    predictions = queries.learn_district_from_position(spark, sample_dir)
    holdout = predictions.where("held_out AND filed_district IS NOT NULL").collect()
    assert (
        np.mean([row.predicted_district == row.filed_district for row in holdout]) > 0.8
    )


def test_holdout_districts_do_not_leak_into_training(spark, odd, odd_dir, tmp_path):
    modified_dir = _write_with_modified_holdout(
        odd, tmp_path, "pois", "poi_id", district_code=555
    )
    before, after = (
        collect_by_key(
            queries.learn_district_from_position(spark, d),
            "poi_id",
            "predicted_district",
        )
        for d in (odd_dir, modified_dir)
    )
    assert before == after and None not in after.values()
    assert after.keys() == {
        p["poi_id"] for p in odd["pois"] if brute_force.is_valid(p["location"])
    }


def test_geocoding_is_accurate_on_holdout(spark, sample_dir):
    ground_truth = POIS.read(spark, sample_dir).select("poi_id", "location").distinct()
    predictions = queries.learn_position_from_address(spark, sample_dir).join(
        ground_truth, "poi_id"
    )
    within_tolerance = [
        row.predicted_lat is not None
        and brute_force.distance_m((row.predicted_lat, row.predicted_lon), row.location)
        <= 1000
        for row in predictions.where("held_out AND has_position").collect()
    ]
    assert np.mean(within_tolerance) > 0.8


def test_geocoding_matches_address_text_case_insensitively(spark):
    pois = [(i, f"{i} Élm Straße, Ton", (1.0, 2.0)) for i in (1, 2, 3, 4)]
    pois += [
        (6, "6 Élm Straße, Ton", (0.0, 0.0)),
        (7, "  2 ÉLM STRASSE, TON ", (math.nan, 0.0)),
    ]
    pois += [(i, "2 élm straße, ton", (50.0, 50.0)) for i in range(10, 90, 5)]
    unresolvable_pois = [
        (91, "???", None),
        (92, "  ", (1.0, 2.0)),
        (93, None, (1.0, 2.0)),
    ]
    predictions = predict_positions(frame(spark, POIS.ddl, pois + unresolvable_pois))
    expected = {poi_id: (1.0, 2.0) for poi_id, *_ in pois} | {91: (None, None)}
    assert (
        collect_by_key(predictions, "poi_id", "predicted_lat", "predicted_lon")
        == expected
    )


def test_geocoding_distinguishes_towns_with_same_first_word(spark):
    pois = [(i, "1 Elm Road, New Ton (rear)", (1.0, 2.0)) for i in (1, 2, 3, 4)]
    pois += [(i, "1 Elm Road, New Haven", (5.0, 6.0)) for i in (6, 7, 8)]
    predictions = collect_by_key(
        predict_positions(frame(spark, POIS.ddl, pois)), "poi_id", "predicted_lat"
    )
    assert predictions == {poi_id: lat for poi_id, _, (lat, _) in pois}


def _make_grids_and_stores(spark, store_types):
    """Return (stores, grids) DataFrames with one grid per list of store types, one degree apart."""
    grids = [text_grid(str(n), square_ring(0, n, 0.5)) for n in range(len(store_types))]
    stores = [
        (n, type_id) for n, type_ids in enumerate(store_types) for type_id in type_ids
    ]
    rows = [
        {"store_id": i, "location": f"0.25,{n}.25", "store_type_id": type_id}
        for i, (n, type_id) in enumerate(stores)
    ]
    return frame(spark, STORES.ddl, rows), frame(spark, STORE_GRIDS.ddl, grids)


def test_store_potential_extrapolates_and_ignores_holdout_counts(spark):
    poi_counts = enumerate([80, 5, 10, 20, 40])
    positions = [
        ((k + 1) / 1000, n + 0.25) for n, count in poi_counts for k in range(count)
    ]
    pois = frame(
        spark, POIS.ddl, [{"poi_id": i, "location": p} for i, p in enumerate(positions)]
    )

    def predict(holdout_count):
        stores, grids = _make_grids_and_stores(
            spark, [[1] * n for n in (holdout_count, 1, 2, 4, 8)]
        )
        return collect_by_key(
            predict_store_counts(grids, stores, pois), "grid_code", "predicted_stores"
        )

    before = predict(0)
    assert before["0"] > 10 and predict(50) == pytest.approx(before)


def test_store_count_predictions_beat_mean_baseline(spark, sample_dir):
    predictions = queries.learn_grid_store_potential(spark, sample_dir).toPandas()
    holdout = predictions[predictions.held_out]
    train_mean = predictions[~predictions.held_out].store_count.mean()
    mae = (holdout.predicted_stores - holdout.store_count).abs().mean()
    assert mae < 0.7 * (train_mean - holdout.store_count).abs().mean()


def test_store_count_predictions_are_finite_on_edge_case_rows(spark, odd, odd_dir):
    predictions = queries.learn_grid_store_potential(spark, odd_dir)
    predicted_counts = collect_by_key(predictions, "grid_code", "predicted_stores")
    assert (
        predicted_counts.keys() == brute_force.get_valid_rings(odd["poi_grids"]).keys()
    )
    assert all(0 <= count < math.inf for count in predicted_counts.values())


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_segments_explain_variance_in_store_type_shares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = "SELECT grid_code, store_type_id FROM housed_stores WHERE store_type_id IS NOT NULL"
    counts = (
        run_sql(prepend_shared_ctes(sql), data_dir)
        .to_pandas()
        .value_counts()
        .unstack(fill_value=0)
    )
    totals = counts.sum(axis=1)
    type_shares = counts.div(totals, axis=0)[totals >= 5]

    segments = (
        queries.learn_grid_segments(spark, data_dir).toPandas().set_index("grid_code")
    )
    assert segments.store_count.to_dict() == totals[totals >= 5].to_dict()
    assert segments.segment.between(0, 4).all()
    squared_distances = (
        (type_shares - type_shares.groupby(segments.segment).transform("mean")) ** 2
    ).sum(axis=1)
    assert segments.distance.to_dict() == pytest.approx(
        (squared_distances**0.5).to_dict(), abs=1e-7
    )
    assert (
        squared_distances.sum()
        < 0.7 * ((type_shares - type_shares.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("repeats", [[1], [1, 2, 1]])
def test_identical_store_type_shares_form_single_segment(spark, repeats):
    rows = segment_grids(
        *_make_grids_and_stores(spark, [[1, 1, 2, 3, 4] * n for n in repeats])
    ).collect()
    assert [row[2:] for row in rows] == [(0, pytest.approx(0, abs=1e-7))] * len(repeats)


def test_segmentation_uses_all_store_types(spark):
    store_types = [[*range(300), *[1000 + n % 5] * 30] for n in range(100)]
    rows = segment_grids(*_make_grids_and_stores(spark, store_types)).collect()
    assert len({(int(row.grid_code) % 5, row.segment) for row in rows}) == 5
    assert [row.distance for row in rows] == pytest.approx([0] * 100, abs=1e-7)


def test_closure_risk_meets_auc_threshold_on_holdout(spark, large_dir):
    predictions = queries.learn_store_closure(spark, large_dir)
    holdout = predictions.where("held_out AND closed_early IS NOT NULL").toPandas()
    is_closed = holdout.closed_early
    ranks = holdout.risk.rank()
    roc_auc = (ranks[is_closed].mean() - (is_closed.sum() + 1) / 2) / (~is_closed).sum()
    assert roc_auc > 0.65


def test_holdout_closures_do_not_leak_into_training(spark, odd, odd_dir, tmp_path):
    day = START_TIME.replace(year=2019)
    modified_dir = _write_with_modified_holdout(
        odd, tmp_path, "stores", "store_id", on_date=day, off_date=day
    )
    before, after = (
        collect_by_key(queries.learn_store_closure(spark, d), "store_id", "risk")
        for d in (odd_dir, modified_dir)
    )
    assert after == pytest.approx(before, abs=1e-9)
    assert len(after) == len(odd["stores"]) and all(
        0 <= risk <= 1 for risk in after.values()
    )
