"""Path utilities for any file system Spark supports. None of them delete or overwrite data."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridmatch.operators.frames import quote_identifiers
from gridmatch.operators.skew import repartition_with_salting


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def raise_if_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path exists, to fail fast before computing any output."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, glob_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or ()]


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves the path to, for use outside Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def depth(spark: SparkSession, folder: str) -> int:
    """Return the number of components in the folder's absolute path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.makeQualified(hadoop_path).depth()


def keep(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new Parquet table and read it back, failing if the path exists.

    For partitioned tables, small partitions get one file each, while skewed partitions are salted
    across multiple tasks.
    """
    balanced_df = repartition_with_salting(rows, partition_by) if partition_by else rows
    balanced_df.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select(*quote_identifiers(rows.columns))
    )
