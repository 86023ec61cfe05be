"""Sparse feature vectors with one dimension per category, at any cardinality."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, lit, struct, to_json
from pyspark.sql.types import StructType

from gridmatch.operators.lookup import LookupTable, row_size_sql
from gridmatch.operators.ordered import OrderedGroups
from gridmatch.session import materialize_with_metrics


def index_categories(categories: DataFrame) -> tuple[LookupTable, int]:
    """Assign each distinct row a zero-based ``dimension`` in sort order.

    Returns the lookup table and the number of categories.
    """
    distinct_categories = categories.distinct().withColumn("_all", lit(0))
    ordered = OrderedGroups.of(distinct_categories, ["_all"], categories.columns)
    ranked = ordered.with_running_sum("_count", lit(1)).rows
    indexed = ranked.selectExpr(*categories.columns, "int(_count - 1) AS dimension")
    materialized, size, num_categories = materialize_with_metrics(
        indexed, f"sum({row_size_sql(indexed)})", "count(*)"
    )
    return LookupTable(materialized, size), num_categories


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector column from ascending ``indices`` and their ``values``.

    Spark cannot cast a struct to a vector but can parse one from JSON, which avoids a Python UDF.
    """
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(
        to_json(struct(vector)), StructType().add("vector", VectorUDT())
    ).vector
