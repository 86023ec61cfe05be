import csv

import pytest

from gridmatch.catalog import get_batch_jobs
from gridmatch.cli import main
from gridmatch.sources.csv_files import POI_HEADER
from gridmatch.sources.tables import STORE_GRIDS, STORE_UPDATES, STORES, read
from gridmatch.streaming.stores import StoreUpsertStream
from tests.support.frames import collect_by_key, write_parquet_file
from tests.support.odd_tables import START_TIME


def _read_csv_rows(directory):
    return [
        row
        for file in directory.glob("*.csv")
        for row in csv.reader(file.read_text().split())
    ]


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_batch_jobs())


@pytest.mark.parametrize(
    "job", ["grid_polygons", "grid_lookup_build", "zone_poi_match"]
)
def test_run_writes_job_output(spark, odd_dir, tmp_path, job):
    main(["run", job, "--data", odd_dir, "--output", str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(output_df.collect()) == sorted(
        get_batch_jobs()[job](spark, odd_dir).collect()
    )


def test_run_forwards_options_and_prebuilt_lookups(spark, odd_dir, tmp_path):
    def run_job(job, output, *options):
        main(
            [
                "run",
                job,
                "--data",
                odd_dir,
                "--output",
                f"{tmp_path}/{output}",
                *options,
            ]
        )
        return spark.read.parquet(f"{tmp_path}/{output}")

    assert (
        len(
            run_job("grid_buckets_build", "buckets", "--precision", "5").first().geohash
        )
        == 5
    )
    job = "enrich_stores_center_index"
    columns = ("store_id", "grid_code")
    from_buckets_df = run_job(job, "a", "--grid-buckets", f"{tmp_path}/buckets.tables")
    assert collect_by_key(from_buckets_df, *columns) == collect_by_key(
        run_job(job, "b", "--precision", "5"), *columns
    )
    with pytest.raises(SystemExit, match="does not take --lon-first"):
        run_job("match_by_district", "c", "--lon-first")


def test_rejects_invalid_precision(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--data", "in", "--output", "out", "--precision", "13"])
    assert "--precision" in capsys.readouterr().err


def test_match_files_writes_csv_and_refuses_to_overwrite(spark, tmp_path):
    pois_dir = tmp_path / "pois"
    grids_path = tmp_path / "grids.csv"
    output_dir = tmp_path / "out"
    pois_dir.mkdir()
    (pois_dir / "a.csv").write_text(f"{POI_HEADER}\nin,0.5,0.5,1\nout,5,5,\nbroken")
    grids_path.write_bytes(
        f'{",".join(STORE_GRIDS.columns)}\r\nG,,"0,0","0,1","1,1","1,0"\r\n'.encode()
    )
    command = [
        "match-files",
        "--pois",
        str(pois_dir),
        "--grids",
        str(grids_path),
        "--output",
        str(output_dir),
    ]
    main(command)
    assert _read_csv_rows(output_dir) == [
        ["file_name", "address", "lat", "lon", "grid_code"],
        ["a.csv", "in", "0.5", "0.5", "G"],
        ["a.csv", "out", "5.0", "5.0", ""],
    ]
    with pytest.raises(FileExistsError):
        main(command)


def test_stream_processes_available_data_and_stops(spark, empty_dir, tmp_path):
    inbox = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "job")
    update = {
        "update_id": 5,
        "store_id": 1,
        "deleted": False,
        "update_time": START_TIME,
    }
    write_parquet_file(tmp_path / "inbox" / "0.parquet", STORE_UPDATES, [update])
    main(
        [
            "stream",
            "store-upsert",
            "--data",
            empty_dir,
            "--inbox",
            inbox,
            "--output",
            output_dir,
        ]
    )
    stores_df = StoreUpsertStream(
        output_dir, *read(spark, empty_dir, STORES, STORE_GRIDS)
    ).result()
    assert stores_df.select("store_id", "update_id", "grid_code").collect() == [
        (1, 5, "")
    ]
