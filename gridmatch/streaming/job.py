"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridmatch.operators.lookup import lookup_join
from gridmatch.sources.commits import CommittedTable
from gridmatch.sources.tables import TableSchema

# Bucketing a readings log by this expression prunes reads to the minutes present in a batch.
ARRIVAL_MINUTE = "unix_seconds(received_time) DIV 60"


def filter_unseen_points(
    points_df: DataFrame, log_table: CommittedTable, bucket_column: str
) -> DataFrame:
    """Return the points whose ``point_id`` is not yet in ``log_table``.

    Duplicates are exact copies, so they share the same ``day`` and bucket. Reading only those parts
    of the log detects arbitrarily late duplicates without keeping every ID in a state store.
    """
    if not log_table.next_number():
        return points_df
    seen_df = log_table.read(only=points_df.select("point_id", "day", bucket_column))
    return lookup_join(points_df, seen_df.select("point_id"), ["point_id"], "anti")


class StreamJob(ABC):
    """Base class for jobs that write one commit per table and micro-batch, numbered by batch ID.

    On restart, Spark replays the unfinished batch with the same rows and batch ID. Commits that
    already completed are skipped, which gives exactly-once semantics.
    """

    # Schema of the input stream.
    feed: ClassVar[TableSchema]

    def __init__(self, path: str):
        self._progress = f"{path}/progress"

    def read_inbox(
        self, spark: SparkSession, input_dir: str, **options: str
    ) -> DataFrame:
        """Stream the Parquet files arriving in ``input_dir`` using the declared schema."""
        return (
            spark.readStream.schema(self.feed.ddl).options(**options).parquet(input_dir)
        )

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current state of the job's main table."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = stream_df.writeStream.option("checkpointLocation", self._progress)
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .foreachBatch(self.process)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()
