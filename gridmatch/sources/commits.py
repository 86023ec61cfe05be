"""Parquet tables versioned by numbered commits, for upserts, resumable jobs and streaming.

Commit ``n`` is a regular Parquet write to ``changes/commit=n/attempt=n-<random>``. It becomes
visible once Spark writes the ``_SUCCESS`` marker. Failed attempts are never read, files are never
overwritten, and replaying a commit after a restart is a no-op. A table supports only one writer at
a time.

Compaction is tiered: commits ``m`` to ``n`` are merged into ``commit=n/attempt=m-<random>``. Readers
follow these names backwards from the latest commit to find the live directories without listing
the rest. Each tier (a power of ``FOLDERS_PER_LEVEL``) has at most ``FOLDERS_PER_LEVEL - 1`` of them.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmatch.operators.lookup import LookupTable, row_size_sql
from gridmatch.session import materialize_with_metrics
from gridmatch.sources import files

FOLDERS_PER_LEVEL = 8
_NUM_BUCKETS = 4096


class _DataDirectory(NamedTuple):
    first: int
    last: int
    path: str


class CommittedTable:
    """A Parquet table whose commits append rows, or upsert them if a ``key`` is given.

    An upsert replaces all existing rows for each key present in the commit.

    :param partition_by: a date or integer column to partition the data by.
    :param bucket_by: a SQL expression whose hash bucket sorts the rows within files, so that
        filtered reads can skip the row groups and pages of other buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
        bucket_by: str | None = None,
    ):
        self._spark = spark
        self._path = f"{path}/changes"
        self._ddl = ddl
        self._key = list(key)
        self._partition = partition_by
        self._bucket_by = bucket_by
        self._bucket = f"pmod(hash({bucket_by}), {_NUM_BUCKETS})" if bucket_by else "0"
        self._types = {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(ddl)
        }
        self._last_seen = 0

    def next_number(self) -> int:
        """Return the next commit number, which is 0 for a new table."""
        low = self._last_seen + 1 if self._ending_at(self._last_seen) else 0
        step = 1
        while self._ending_at(low + step - 1):
            low, step = low + step, 2 * step
        low += bisect_left(
            range(low, low + step - 1), True, key=lambda n: not self._ending_at(n)
        )
        self._last_seen = max(low - 1, 0)
        return low

    def commit(
        self, build_df: Callable[[], DataFrame], number: int | None = None
    ) -> int:
        """Build and write a commit unless it already exists, and return its number.

        :param number: the commit number, by default the next one. Numbers must be consecutive.
        """
        next_commit = self.next_number()
        if number is not None and number > next_commit:
            raise ValueError(
                f"Commit {number} of {self._path} comes before commit {next_commit}"
            )
        if number is not None and number < next_commit:
            return number
        self._write(next_commit, next_commit, build_df())
        self._compact()
        return next_commit

    def rows_of(self, number: int) -> DataFrame:
        """Return the rows written by the given commit."""
        return self._scan([max(self._ending_at(number)).path]).select(*self._types)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the table as of its latest commit.

        :param only: filters the result with a semi join on all of this DataFrame's columns. They
            must determine the partition and bucket, and be key columns if the table has a key.
        """
        return self._merged(self._live_folders(), only)

    def _ending_at(self, number: int) -> list[_DataDirectory]:
        markers = files.find(
            self._spark, f"{self._path}/commit={number}", "attempt=*/_SUCCESS"
        )
        matches = (
            re.fullmatch(r"(.*/attempt=(\d+)-\w+)/_SUCCESS", marker)
            for marker in markers
        )
        return [_DataDirectory(int(match[2]), number, match[1]) for match in matches]

    def _live_folders(self) -> list[_DataDirectory]:
        directories, end = [], self.next_number()
        while end:
            directories.insert(0, min(self._ending_at(end - 1)))
            end = directories[0].first
        return directories

    def _compact(self) -> None:
        """Compact the largest aligned block of commits that ends at the latest commit.

        If compaction is interrupted, the block is compacted later as part of the next larger one.
        """
        num_commits, block_size = self.next_number(), 1
        while num_commits % (block_size * FOLDERS_PER_LEVEL) == 0:
            block_size *= FOLDERS_PER_LEVEL
        if block_size > 1:
            block = [
                directory
                for directory in self._live_folders()
                if directory.first >= num_commits - block_size
            ]
            self._write(num_commits - block_size, num_commits - 1, self._merged(block))

    def _merged(
        self, directories: Sequence[_DataDirectory], only: DataFrame | None = None
    ) -> DataFrame:
        paths = [directory.path for directory in directories]
        scan = self._scan if only is None or not paths else self._limited_scan(only)
        if not self._key or len(paths) < 2:
            return scan(paths).select(*self._types)
        base, deltas = scan(paths[:1]), scan(paths[1:])
        latest_commits = deltas.groupBy(*self._key).agg(F.max("commit").alias("_last"))
        versions = base.unionByName(deltas).join(latest_commits, self._key, "left")
        return versions.where("_last IS NULL OR commit = _last").select(*self._types)

    def _limited_scan(self, only: DataFrame) -> Callable[[Sequence[str]], DataFrame]:
        pruning_aggregates = (
            f"collect_set({sql})" for sql in (self._partition or "NULL", self._bucket)
        )
        keys, size_bytes, partition_values, buckets = materialize_with_metrics(
            only.distinct(), f"sum({row_size_sql(only)})", *pruning_aggregates
        )

        def format_list(items: list) -> str:
            return ",".join(map(str, items or ["NULL"]))

        def scan(paths: Sequence[str]) -> DataFrame:
            if self._partition:
                partition_glob = (
                    f"{self._partition}={{{format_list(partition_values)}}}"
                )
                paths = [
                    part
                    for path in paths
                    for part in files.find(self._spark, path, partition_glob)
                ]
            rows = self._scan(paths).where(f"_bucket IN ({format_list(buckets)})")
            return LookupTable(keys, size_bytes).join(rows, keys.columns, "semi")

        return scan

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self._ddl}, _bucket int, commit bigint, attempt string"
        )
        return (reader.option("basePath", self._path) if paths else reader).parquet(
            *paths
        )

    def _write(self, first_commit: int, last_commit: int, rows: DataFrame) -> None:
        typed = rows.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self._types.items()
            )
        )
        typed = typed.selectExpr("*", f"{self._bucket} AS _bucket")
        partition_columns = [self._partition] if self._partition else []
        if sort_columns := partition_columns + ["_bucket"] * bool(self._bucket_by):
            typed = typed.hint("rebalance", sort_columns[0]).sortWithinPartitions(
                *sort_columns
            )
        writer = typed.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        attempt_dir = f"{self._path}/commit={last_commit}/attempt={first_commit}-{uuid.uuid4().hex}"
        writer.partitionBy(*partition_columns).parquet(attempt_dir)
