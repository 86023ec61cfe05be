"""Streaming grid matching for delivered POI files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridmatch.operators.frames import union_and_sum
from gridmatch.plans.homes import build_home_index, grid_code_or_default
from gridmatch.sources import csv_files
from gridmatch.sources.commits import CommittedTable
from gridmatch.streaming.job import StreamJob


class DeliveryMatchStream(StreamJob):
    """Matches each delivered CSV file exactly once and records per-file counts in a ledger table.

    Accepted records go to ``matches`` with their grid code, or an empty string if unmatched.
    Rejected records go to ``quarantine``. A file with no records still gets a ledger row. Spark
    ignores files whose names start with ``_`` or ``.``; these are logged and listed in ``skipped``.
    """

    def __init__(self, path: str, grids: DataFrame):
        super().__init__(path)
        self._homes = build_home_index(grids)
        self._inbox, self.skipped = None, set()
        spark = grids.sparkSession
        self.matches = CommittedTable(
            spark,
            f"{path}/matches",
            "file_name string, address string, lat double, lon double, district_code int,"
            " grid_code string, is_matched boolean",
        )
        self.quarantine = CommittedTable(
            spark, f"{path}/quarantine", "file_name string, raw_line string"
        )
        self._ledger = CommittedTable(
            spark,
            f"{path}/ledger",
            "file_name string, record_count bigint, rejected_count bigint, matched_count bigint,"
            " unmatched_count bigint",
        )

    def read_inbox(
        self, spark: SparkSession, input_dir: str, **options: str
    ) -> DataFrame:
        self._inbox = input_dir
        self._note_skipped(spark)
        return csv_files.stream_lines(spark, input_dir, **options)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._note_skipped(batch_df.sparkSession)
        records_df = csv_files.parse_poi_records(batch_df)
        self.matches.commit(lambda: self._matched(records_df), batch_id)
        self.quarantine.commit(lambda: records_df.where("NOT accepted"), batch_id)
        self._ledger.commit(lambda: self._tallied(batch_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        return union_and_sum([self._ledger.read()], "file_name")

    def _note_skipped(self, spark: SparkSession) -> None:
        if self._inbox:
            self.skipped = csv_files.report_skipped_files(
                spark, self._inbox, self.skipped
            )

    def _matched(self, records_df: DataFrame) -> DataFrame:
        assigned_df = self._homes.assign(csv_files.get_accepted_points(records_df))
        is_matched = col("grid_code").isNotNull()
        return assigned_df.withColumns(
            {"is_matched": is_matched, "grid_code": grid_code_or_default()}
        )

    def _tallied(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        record_count = lit(1).alias("record_count")
        is_matched = col("is_matched")
        rejected_df = self.quarantine.rows_of(batch_id).select(
            "file_name", record_count, lit(1).alias("rejected_count")
        )
        accepted_df = self.matches.rows_of(batch_id).select(
            "file_name",
            record_count,
            is_matched.cast("int").alias("matched_count"),
            (~is_matched).cast("int").alias("unmatched_count"),
        )
        return union_and_sum(
            [lines_df.select("file_name"), rejected_df, accepted_df], "file_name"
        )
