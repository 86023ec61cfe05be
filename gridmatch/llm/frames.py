"""Helpers for adding columns to DataFrames with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.types import StructType

from gridmatch.operators.frames import quote_identifiers
from gridmatch.operators.ordered import OrderedGroups

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20


def sanitized_text() -> Column:
    """Return the ``text`` column with null replaced by an empty string, invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, or a single row if that is larger.

    Vectorized text routines use tens of bytes of memory per input byte.
    """
    spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def nest_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns`` and nest the input columns in a ``_row`` struct to avoid name clashes."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return rows.select(*aliased_cols, struct("*").alias("_row"))


def unnest_row(rows: DataFrame, *new_cols: str) -> DataFrame:
    """Flatten ``_row`` and append ``new_cols``, replacing any columns with the same name."""
    passthrough_cols = _quote_columns_except(
        rows.schema["_row"].dataType.names, new_cols
    )
    return rows.select(*(f"_row.{name}" for name in passthrough_cols), *new_cols)


def with_group_index(groups: OrderedGroups, name: str) -> DataFrame:
    """Add column ``name`` with each row's zero-based index in its group, for any group size."""
    return groups.with_running_sum(name, lit(1)).rows.withColumn(name, col(name) - 1)


def with_arrow_columns(
    rows: DataFrame,
    batch_fn: Callable[..., Sequence],
    schema_ddl: str,
    *input_cols: Column,
) -> DataFrame:
    """Add columns by applying ``batch_fn`` to each Arrow batch of ``input_cols``, with no shuffle.

    Only ``input_cols`` are sent to Python. Each task reuses one copy of ``batch_fn`` for all its
    batches.

    :param schema_ddl: DDL schema of the new columns, which replace any columns with the same name.
    """
    schema = StructType.fromDDL(schema_ddl)
    names = schema.names

    def compute_batch(*batch):
        return pa.StructArray.from_arrays(batch_fn(*batch), names)

    use_small_batches(rows.sparkSession)
    # Mark the UDF nondeterministic, or Spark would re-evaluate it for each filter on its output.
    result = arrow_udf(compute_batch, schema).asNondeterministic()(*input_cols)
    kept_cols = _quote_columns_except(rows.columns, names)
    temp_col = "_" * (1 + max(map(len, rows.columns)))
    return rows.select(*kept_cols, result.alias(temp_col)).select(
        *kept_cols, f"{temp_col}.*"
    )


def _quote_columns_except(columns: Sequence[str], excluded: Sequence[str]) -> list[str]:
    return quote_identifiers(name for name in columns if name.lower() not in excluded)
