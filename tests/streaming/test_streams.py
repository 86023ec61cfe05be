"""Streaming job tests covering micro-batch processing and recovery from a crash between commits."""

from collections import Counter, defaultdict
from datetime import timedelta
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from gridmatch.definitions import load_sql_definitions
from gridmatch.sources.commits import CommittedTable
from gridmatch.sources.csv_files import POI_HEADER
from gridmatch.sources.tables import POI_GRIDS, STORE_GRIDS, STORES, TRADE_ZONES, read
from gridmatch.streaming.crossings import ZoneCrossingStream
from gridmatch.streaming.deliveries import DeliveryMatchStream
from gridmatch.streaming.hourly import HourlyCountStream
from gridmatch.streaming.points import PointMatchStream
from gridmatch.streaming.stores import GridStoreCountStream
from tests.support import brute_force
from tests.support.frames import (
    collect_by_key,
    frame,
    square_ring,
    text_grid,
    typed_grid,
    write_parquet_file,
)
from tests.support.results import assert_same_rows, run_sql


def _crash_after_one_commit(job, stream_df):
    original_commit = CommittedTable.commit

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise InterruptedError("power lost")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommittedTable, "commit", commit_and_crash)
        with pytest.raises(StreamingQueryException, match="power lost"):
            job.catch_up(stream_df)


@pytest.fixture
def replay(spark, odd_dir, tmp_path):
    """Return a runner that feeds a job three batches, with a crash and restart in the second."""

    def run(job_class, tables, rows):
        def create_job():
            return job_class(str(tmp_path / "job"), *read(spark, odd_dir, *tables))

        job = create_job()
        inbox = tmp_path / "inbox"
        batch_size = len(rows) // 3 + 1
        for batch_index in range(3):
            write_parquet_file(
                inbox / f"{batch_index}.parquet",
                job.feed,
                rows[batch_index * batch_size :][:batch_size],
            )
            if batch_index == 1:
                _crash_after_one_commit(job, job.read_inbox(spark, str(inbox)))
                job = create_job()
            job.catch_up(job.read_inbox(spark, str(inbox)))
        return job

    return run


@pytest.fixture(scope="module")
def readings(odd):
    """Return deduplicated readings with a validated position (``place``) and grid code (``home``)."""
    rings = brute_force.get_valid_rings(odd["poi_grids"])

    def enrich_reading(reading):
        position = reading["y"], reading["x"]
        grid_code = min(brute_force.containing(rings, position), default="")
        return reading | {
            "place": position if brute_force.is_valid(position) else None,
            "home": grid_code,
        }

    return list(
        {
            reading["point_id"]: enrich_reading(reading)
            for reading in odd["raw_points"]
        }.values()
    )


def test_each_reading_is_matched_exactly_once(replay, odd, readings):
    job = replay(PointMatchStream, [STORE_GRIDS], odd["raw_points"])
    assert collect_by_key(job.result(), "point_id", "geohash", "grid_code") == {
        r["point_id"]: (r["place"] and brute_force.geohash(r["place"], 6), r["home"])
        for r in readings
    }
    expected_device_ids = {r["point_id"]: r["device_id"] for r in readings}
    assert collect_by_key(job.result(), "point_id", "device_id") == expected_device_ids


@pytest.mark.parametrize("newest_first", [False, True])
def test_hourly_counts_exclude_only_late_readings(replay, odd, readings, newest_first):
    late_ids = []
    devices_by_grid_hour = defaultdict(list)
    for reading in filter(itemgetter("event_time"), readings):
        if reading["received_time"] - reading["event_time"] > timedelta(hours=24):
            late_ids.append(reading["point_id"])
        elif reading["home"]:
            hour = reading["event_time"].replace(minute=0)
            devices_by_grid_hour[reading["home"], hour].append(reading["device_id"])

    sorted_points = sorted(
        odd["raw_points"], key=itemgetter("received_time"), reverse=newest_first
    )
    job = replay(HourlyCountStream, [STORE_GRIDS], sorted_points)
    counts = [tuple(row.values()) for row in job.result().toArrow().to_pylist()]
    expected = [
        (*key, len(ids), len(set(ids) - {None}))
        for key, ids in devices_by_grid_hour.items()
    ]
    assert sorted(counts) == sorted(expected)
    assert sorted(row.point_id for row in job.late_readings.read().collect()) == sorted(
        late_ids
    )


def test_zone_crossings_include_late_readings_in_event_time_order(
    replay, odd, readings
):
    rings = {zone["zone_id"]: zone["ring"] or [] for zone in odd["trade_zones"]}
    valid_zones = {
        k: r
        for k, r in rings.items()
        if len(r) >= 3 and all(map(brute_force.is_valid, r))
    }
    valid_readings = [
        r for r in readings if None not in (r["device_id"], r["event_time"], r["place"])
    ]
    expected, zones_by_device = [], defaultdict(set)
    for reading in sorted(valid_readings, key=itemgetter("event_time", "point_id")):
        previous_zones = zones_by_device[reading["device_id"]]
        current_zones = set(brute_force.containing(valid_zones, reading["place"]))
        expected += [
            (reading["point_id"], zone, "enter")
            for zone in current_zones - previous_zones
        ]
        expected += [
            (reading["point_id"], zone, "exit")
            for zone in previous_zones - current_zones
        ]
        zones_by_device[reading["device_id"]] = current_zones

    crossings_df = replay(ZoneCrossingStream, [TRADE_ZONES], odd["raw_points"]).result()
    assert sorted(
        crossings_df.select("point_id", "zone_id", "crossing").collect()
    ) == sorted(expected)


def test_stores_and_grid_counts_handle_out_of_order_updates(replay, odd, odd_dir):
    job = replay(GridStoreCountStream, [STORES, STORE_GRIDS], odd["store_updates"])
    initial_stores, final_stores = (
        run_sql(load_sql_definitions()[name], odd_dir)
        for name in ("enrich_stores_complete", "merge_store_updates")
    )
    assert_same_rows(job.stores.read().drop("update_id").toArrow(), final_stores)
    before, after = (
        Counter(filter(None, table["grid_code"].to_pylist()))
        for table in (initial_stores, final_stores)
    )
    assert collect_by_key(
        job.result(), "grid_code", "initial_count", "store_count", "net_change"
    ) == {
        code: (before[code], after[code], after[code] - before[code])
        for code in before | after
    }


def test_each_delivered_file_is_counted_once(spark, tmp_path):
    # Synthetic data: one file with a malformed line and one with no records.
    files = {
        "a.csv": ["in,.5,.5,1", "in,.5,.5,1", "out,2,2,", '"open,1,1,1', ""],
        "b.csv": [],
    }
    grids_df = frame(
        spark, POI_GRIDS.ddl, [typed_grid(code, square_ring(0, 0, 1)) for code in "BA"]
    )
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name, lines in files.items():
        (inbox / name).write_text("\n".join([POI_HEADER, *lines]))
        job = DeliveryMatchStream(str(tmp_path / "job"), grids_df)
        _crash_after_one_commit(job, job.read_inbox(spark, str(inbox)))
        job.catch_up(job.read_inbox(spark, str(inbox)))
    assert sorted(job.result().collect()) == [
        ("a.csv", 4, 1, 2, 1),
        ("b.csv", 0, 0, 0, 0),
    ]
    assert sorted(row.grid_code for row in job.matches.read().collect()) == [
        "",
        "A",
        "A",
    ]
    assert job.quarantine.read().collect() == [("a.csv", '"open,1,1,1')]


def test_grid_with_empty_code_counts_as_match(spark, tmp_path):
    grids_df = frame(spark, STORE_GRIDS.ddl, [text_grid("", square_ring(0, 0, 1))])
    stores = [{"store_id": 1, "location": ".5,.5"}, {"store_id": 2, "location": "5,5"}]
    count_job = GridStoreCountStream(
        str(tmp_path / "counts"), frame(spark, STORES.ddl, stores), grids_df
    )
    assert count_job.result().collect() == [("", 1, 1, 0)]

    lines_df = frame(
        spark, "file_name string, line string", [("a", ",.5,.5,"), ("a", ",5,5,")]
    )
    delivery_job = DeliveryMatchStream(str(tmp_path / "deliveries"), grids_df)
    delivery_job.process(lines_df, 0)
    assert delivery_job.result().collect() == [("a", 2, 0, 1, 1)]


def test_reports_hidden_files_skipped_by_spark(spark, tmp_path, caplog):
    for name in ("a.csv", "_b.csv", ".c.csv", "_SUCCESS"):
        (tmp_path / name).touch()
    job = DeliveryMatchStream(str(tmp_path / "job"), frame(spark, POI_GRIDS.ddl, []))
    job.read_inbox(spark, str(tmp_path))
    assert job.skipped == {"_b.csv", ".c.csv"} and "_b.csv" in caplog.text
