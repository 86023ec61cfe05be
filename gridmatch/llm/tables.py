"""Schemas of the corpus tables in a data directory, listing the columns the jobs require."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmatch.sources.tables import TableSchema

DOCUMENTS = TableSchema("documents", {"doc_id": "bigint", "text": "string"})
LABELS = TableSchema("labels", {"doc_id": "bigint"})
EMBEDDINGS = TableSchema("embeddings", {"vec_id": "bigint"})


def load(spark: SparkSession, data_dir: str, table: TableSchema) -> DataFrame:
    """Read a full table and validate its required columns."""
    return table.check(table.read(spark, data_dir))
