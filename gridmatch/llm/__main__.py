"""Run one corpus job on a folder of Parquet tables, and store its result."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from gridmatch.catalog import get_module_jobs
from gridmatch.llm import queries
from gridmatch.session import build_session
from gridmatch.sources.files import raise_if_exists


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments, run the selected job and write its result as Parquet."""
    jobs = get_module_jobs(queries)
    parser = ArgumentParser(prog="gridmatch.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new path; files go to OUTPUT.tables"
    )
    args = parser.parse_args(argv)

    spark = build_session()
    job = jobs[args.job]
    job_kwargs = {}
    raise_if_exists(spark, args.output)
    if "output" in inspect.signature(job).parameters:
        job_kwargs["output"] = f"{args.output.rstrip('/')}.tables"
    job(spark, args.data, **job_kwargs).write.parquet(args.output)


if __name__ == "__main__":
    main()
