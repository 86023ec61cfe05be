"""Tests for how many times jobs scan the POIs when no index can be broadcast."""

from collections import Counter

import pytest

from gridmatch.operators.lookup import lookup_join
from gridmatch.plans.audit.exceptions import stacks
from gridmatch.plans.market.distances import nearest_stores
from gridmatch.plans.matching.reports import build_match_report, write_report
from gridmatch.plans.matching.resumable import ResumableMatch
from gridmatch.plans.matching.zones import match_pois_to_zones
from gridmatch.session import new_output_path
from gridmatch.sources.tables import POI_GRIDS, POIS, STORES, TRADE_ZONES
from tests.support.frames import frame, square_ring, typed_grid


def _track_evaluations(df):
    """Return an instrumented copy of `df` and a function reporting how many times it was evaluated."""
    rows_seen = df.sparkSession.sparkContext.accumulator(0)
    row_count = df.count()

    def count_rows(batches):
        for batch in batches:
            rows_seen.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_seen.value / row_count


def _write_match_report(pois, grids):
    return write_report(
        build_match_report(pois, grids), new_output_path(pois.sparkSession, "report")
    )


@pytest.mark.parametrize(
    ("run", "table", "most"),
    [
        (_write_match_report, POI_GRIDS, 2),
        (stacks, POI_GRIDS, 1),
        (nearest_stores, STORES, 1),
        (lambda pois, zones: match_pois_to_zones(zones, pois), TRADE_ZONES, 1),
    ],
)
def test_poi_scan_count_is_within_limit(shuffling_spark, odd_dir, run, table, most):
    pois, get_scan_count = _track_evaluations(POIS.read(shuffling_spark, odd_dir))
    assert run(pois, table.read(shuffling_spark, odd_dir)).collect()
    assert 1 <= get_scan_count() <= most


@pytest.mark.parametrize(("session", "per_run"), [("spark", 1), ("shuffling_spark", 2)])
def test_resumable_match_steps_add_no_extra_scans(request, tmp_path, session, per_run):
    spark = request.getfixturevalue(session)
    inside, outside = (0.5, 0.5), (5.0, 5.0)
    edge_cases = [
        (1, inside, 1),
        (1, inside, 1),
        (1, outside, 2),
        (2, None, None),
        (None, inside, None),
    ]
    skewed_pois = [(poi_id, inside, 3) for poi_id in range(10, 200)]
    rows = [
        (poi_id, None, location, district)
        for poi_id, location, district in edge_cases + skewed_pois
    ]
    pois, get_scan_count = _track_evaluations(frame(spark, POIS.ddl, rows))
    grids = frame(spark, POI_GRIDS.ddl, [typed_grid("a", square_ring(0.0, 0.0, 1.0))])

    match = ResumableMatch(spark, str(tmp_path))
    match.run(pois, grids, stop_after=2)
    assert get_scan_count() == per_run
    match.run(pois, grids)
    assert get_scan_count() == 2 * per_run

    expected = [(1, 1, "a"), (1, 2, ""), (2, None, ""), (None, None, "a")]
    expected += [(poi_id, 3, "a") for poi_id, *_ in skewed_pois]
    assert Counter(map(tuple, match.published().collect())) == Counter(expected)
    assert len(list(tmp_path.glob("matches/*/district_code=1/*.parquet"))) == 1
    assert len(list(tmp_path.glob("matches/*/district_code=3/*.parquet"))) > 1


def test_report_is_computed_once(shuffling_spark, tmp_path):
    report, get_scan_count = _track_evaluations(
        shuffling_spark.range(10).selectExpr("string(id) AS text")
    )
    assert (
        write_report(report, str(tmp_path / "report")).count() == 10
        and get_scan_count() == 1
    )


def test_hot_key_detection_does_not_recompute_shuffle(shuffling_spark):
    df, get_scan_count = _track_evaluations(shuffling_spark.range(1000))
    assert lookup_join(df.distinct(), shuffling_spark.range(10), ["id"]).count() == 10
    assert get_scan_count() == 1
