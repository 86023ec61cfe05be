"""Spark session setup and checkpointing of intermediate results to a shared directory."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Keep streaming state off-heap so that it can grow beyond executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The jobs share many stages, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of each column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Spark's default size estimate, in bytes, for a table without statistics.
_UNKNOWN_SIZE = 2**63 - 1


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a configured session; the master and resources come from ``spark-submit``."""
    conf = SparkConf().setAll(list({**_DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName("gridmatch").config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor reaches, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gridmatch-")
    if current_dir is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for use as a default output path."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return _with_bounded_size_estimate(df.checkpoint())


def _with_bounded_size_estimate(checkpointed: DataFrame) -> DataFrame:
    """Reset a checkpoint's size estimate if it exceeds Spark's default for unknown sizes.

    Spark estimates a join's size as the product of its inputs, and a checkpoint inherits that
    estimate. When successive steps join a table to its own aggregates, the number of digits doubles
    at each step, until big-integer multiplication dominates planning time.
    """
    spark = checkpointed.sparkSession
    plan = checkpointed._jdf.queryExecution().logical()
    if plan.stats().sizeInBytes() <= _UNKNOWN_SIZE:
        return checkpointed
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        plan.rdd(), plan.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def materialize_if_shuffled(df: DataFrame) -> DataFrame:
    """Materialize ``df`` only if recomputing it would repeat a shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return materialize(df) if re.search(r"(^|- )Exchange ", plan) else df


def materialize_with_metrics(
    df: DataFrame, *aggregates: str
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Run :func:`materialize` and compute SQL aggregates in the same pass; nulls become 0."""
    observed = df.observe("measures", *(expr(sql).alias(sql) for sql in aggregates))
    checkpointed = materialize(observed)
    # An Observation object would block forever if a busy listener bus dropped its event.
    metrics = json.loads(
        observed._jdf.queryExecution().observedMetrics().apply("measures").json()
    )
    return checkpointed, *(metrics[sql] or 0 for sql in aggregates)
