"""Run the gridmatch jobs from a shell or a scheduler."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from gridmatch.catalog import get_batch_jobs
from gridmatch.functions.geohash import MAX_PRECISION
from gridmatch.plans.homes import DEFAULT_PRECISION
from gridmatch.plans.ingest.database_match import match_in_database
from gridmatch.plans.ingest.deliveries import ingest_poi_files, match_files
from gridmatch.plans.lookups.stored import StoredLookup, write_lookup
from gridmatch.plans.matching.first_match import SearchStrategy
from gridmatch.plans.matching.reports import build_match_report, write_report
from gridmatch.plans.movement.archive import MapWindow, search_archive, write_archive
from gridmatch.session import build_session
from gridmatch.sources.database import Database
from gridmatch.sources.files import raise_if_exists
from gridmatch.sources.tables import (
    POI_GRIDS,
    POIS,
    STORE_GRIDS,
    STORES,
    TRADE_ZONES,
    read,
)
from gridmatch.streaming.crossings import ZoneCrossingStream
from gridmatch.streaming.deliveries import DeliveryMatchStream
from gridmatch.streaming.hourly import HourlyCountStream
from gridmatch.streaming.points import PointMatchStream
from gridmatch.streaming.stores import GridStoreCountStream, StoreUpsertStream

# Maps each streaming job name to its class and static input tables.
_STREAMING_JOBS = {
    "point-match": (PointMatchStream, [STORE_GRIDS]),
    "hourly-counts": (HourlyCountStream, [STORE_GRIDS]),
    "zone-crossings": (ZoneCrossingStream, [TRADE_ZONES]),
    "store-upsert": (StoreUpsertStream, [STORES, STORE_GRIDS]),
    "store-counts": (GridStoreCountStream, [STORES, STORE_GRIDS]),
    "delivery-match": (DeliveryMatchStream, [POI_GRIDS]),
}

_DATA_ARG = {"required": True, "help": "the folder that holds <table>.parquet"}
_OUTPUT_ARG = {"required": True, "help": "a path that does not exist yet"}
_PRECISION_ARG = {
    "type": int,
    "choices": range(1, MAX_PRECISION + 1),
    "help": "geohash characters",
}
_TABLE_ARG = {"required": True, "help": "a Parquet table"}
_LON_FIRST_ARG = {
    "action": "store_true",
    "help": "the longitude comes before the latitude",
}
# Options of the run command, forwarded to jobs that have a parameter of the same name.
_JOB_OPTIONS = {
    "precision": _PRECISION_ARG,
    "lon_first": _LON_FIRST_ARG,
    "grid_buckets": {"help": "the table that grid_buckets_build stored"},
    "cover_index": {"help": "the table that grid_cover_index stored"},
    "store_lookup": {"help": "the table that store_lookup_build stored"},
    "grid_lookup": {"help": "the table that grid_lookup_build stored"},
}


def _list_jobs(_: Namespace) -> None:
    """List the batch jobs available to the run command."""
    for name, job in get_batch_jobs().items():
        print(f"{name:30}{job.__doc__}")


def _run(args: Namespace) -> None:
    """Run a batch job on a directory of Parquet tables."""
    job = get_batch_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: getattr(args, name) for name in _JOB_OPTIONS if getattr(args, name)
    }
    if unsupported := options.keys() - job_params:
        raise SystemExit(
            f"{args.job} does not take {', '.join(map(_to_cli_flag, sorted(unsupported)))}"
        )
    if "output" in job_params:
        options["output"] = (
            args.tables or args.output and f"{args.output.rstrip('/')}.tables"
        )
    spark = build_session()
    if args.output is None:
        job(spark, args.data, **options).show()
    else:
        raise_if_exists(spark, args.output)
        job(spark, args.data, **options).write.parquet(args.output)


def _to_cli_flag(option: str) -> str:
    return "--" + option.replace("_", "-")


def _report(args: Namespace) -> None:
    """Write a CSV report of the POIs that fall inside a grid."""
    pois_df, grids_df = read(build_session(), args.data, POIS, POI_GRIDS)
    report_df = build_match_report(pois_df, grids_df, args.search, args.precision)
    write_report(report_df, args.output, args.single_file)


def _build_lookup(args: Namespace) -> None:
    """Write a grid lookup table, including its polygons, for later runs to match against."""
    grids_df = build_session().read.parquet(args.grids)
    write_lookup(grids_df, args.output, args.precision, lon_first=args.lon_first)


def _match_lookup(args: Namespace) -> None:
    """Match any table of points against a stored grid lookup."""
    spark = build_session()
    lookup = StoredLookup(spark, args.lookup)
    points_df = spark.read.parquet(args.points)
    matched_df = lookup.match(
        points_df, args.key, args.coordinates, lon_first=args.lon_first
    )
    matched_df.write.parquet(args.output)


def _archive(args: Namespace) -> None:
    """Write readings to an archive organised by location and time."""
    write_archive(build_session().read.parquet(args.readings), args.output)


def _search(args: Namespace) -> None:
    """Query archived readings by bounding box and time range."""
    search_archive(build_session(), args.archive, args.window).write.parquet(
        args.output
    )


def _match_database(args: Namespace) -> None:
    """Preview a database's store and grid tables, match them and write the result."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = Database(args.url, properties, args.connections)
    tables = args.store_table, args.grid_table
    match_in_database(build_session(), database, args.precision, *tables).write.parquet(
        args.output
    )


def _match_files(args: Namespace) -> None:
    """Match incoming POI files against a CSV export of grids and write the result as CSV."""
    match_files(build_session(), args.pois, args.grids, args.output)


def _ingest_files(args: Namespace) -> None:
    """Ingest incoming POI files into a typed table, quarantining invalid records."""
    ingest_poi_files(build_session(), args.pois, args.output)


def _stream(args: Namespace) -> None:
    """Start or resume a streaming job that reads files from a landing directory."""
    spark = build_session()
    job_cls, static_tables = _STREAMING_JOBS[args.job]
    job = job_cls(args.output, *read(spark, args.data, *static_tables))
    stream_df = job.read_inbox(spark, args.inbox)
    if args.every:
        job.start(stream_df, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(stream_df)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gridmatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    add_command("list", _list_jobs)

    run_cmd = add_command("run", _run)
    run_cmd.add_argument("job", choices=get_batch_jobs(), metavar="JOB")
    run_cmd.add_argument("--data", **_DATA_ARG)
    run_cmd.add_argument(
        "--output", help="where to store the result; without it, some rows are shown"
    )
    run_cmd.add_argument(
        "--tables", help="where a job keeps its own files; OUTPUT.tables by default"
    )
    for name, arg_spec in _JOB_OPTIONS.items():
        run_cmd.add_argument(_to_cli_flag(name), **arg_spec)

    report_cmd = add_command("report", _report)
    report_cmd.add_argument("--data", **_DATA_ARG)
    report_cmd.add_argument("--output", **_OUTPUT_ARG)
    report_cmd.add_argument("--precision", default=DEFAULT_PRECISION, **_PRECISION_ARG)
    report_cmd.add_argument(
        "--search",
        type=SearchStrategy,
        choices=list(SearchStrategy),
        default=SearchStrategy.COMPLETE,
    )
    report_cmd.add_argument("--single-file", action="store_true")

    build_cmd = add_command("build-lookup", _build_lookup)
    build_cmd.add_argument("--grids", **_TABLE_ARG)
    build_cmd.add_argument("--precision", default=DEFAULT_PRECISION, **_PRECISION_ARG)
    build_cmd.add_argument("--lon-first", **_LON_FIRST_ARG)
    build_cmd.add_argument("--output", **_OUTPUT_ARG)

    match_cmd = add_command("match-lookup", _match_lookup)
    match_cmd.add_argument("--lookup", required=True, help="what build-lookup stored")
    match_cmd.add_argument("--points", **_TABLE_ARG)
    match_cmd.add_argument(
        "--key", required=True, help="the column that identifies a point"
    )
    match_cmd.add_argument(
        "--coordinates", required=True, nargs="+", help="one column of text, or two"
    )
    match_cmd.add_argument("--lon-first", **_LON_FIRST_ARG)
    match_cmd.add_argument("--output", **_OUTPUT_ARG)

    archive_cmd = add_command("archive", _archive)
    archive_cmd.add_argument("--readings", **_TABLE_ARG)
    archive_cmd.add_argument("--output", **_OUTPUT_ARG)

    search_cmd = add_command("search", _search)
    search_cmd.add_argument("--archive", required=True, help="what archive stored")
    search_cmd.add_argument(
        "--window",
        required=True,
        action="append",
        type=MapWindow.parse,
        metavar="S,N,W,E,FROM,TO",
    )
    search_cmd.add_argument("--output", **_OUTPUT_ARG)

    database_cmd = add_command("match-database", _match_database)
    database_cmd.add_argument("--url", required=True, help="the JDBC URL")
    database_cmd.add_argument(
        "--properties", type=Path, help="a JSON file with user, password etc."
    )
    database_cmd.add_argument("--connections", type=int, default=Database.connections)
    database_cmd.add_argument("--store-table", default=STORES.name)
    database_cmd.add_argument("--grid-table", default=STORE_GRIDS.name)
    database_cmd.add_argument("--precision", required=True, **_PRECISION_ARG)
    database_cmd.add_argument("--output", **_OUTPUT_ARG)

    files_cmd = add_command("match-files", _match_files)
    files_cmd.add_argument(
        "--pois", required=True, help="the folder of delivered files"
    )
    files_cmd.add_argument(
        "--grids", required=True, help="a text-form grid table, with a header"
    )
    files_cmd.add_argument("--output", **_OUTPUT_ARG)

    ingest_cmd = add_command("ingest-files", _ingest_files)
    ingest_cmd.add_argument(
        "--pois", required=True, help="the folder of delivered files"
    )
    ingest_cmd.add_argument("--output", **_OUTPUT_ARG)

    stream_cmd = add_command("stream", _stream)
    stream_cmd.add_argument("job", choices=_STREAMING_JOBS)
    stream_cmd.add_argument("--data", **_DATA_ARG)
    stream_cmd.add_argument("--inbox", required=True, help="the folder to watch")
    stream_cmd.add_argument(
        "--output", required=True, help="holds the job's tables and progress"
    )
    stream_cmd.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.action(args)
