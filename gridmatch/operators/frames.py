"""Small DataFrame helpers shared by the operators and jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Escape and backtick-quote column names for use in SQL."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def add_optimizer_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Pass ``columns`` through a no-op generator, which also moves them to the end of the schema.

    This blocks predicate pushdown on those columns and makes Spark compile the operators after the
    generator into a separate method.
    """
    names = ", ".join(quote_identifiers(columns))
    return rows.selectExpr(f"* EXCEPT ({names})", f"inline(array(struct({names})))")


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but evaluate each expensive expression exactly once per row.

    Spark would otherwise inline the expression into every pushed-down filter and join condition.
    """
    return add_optimizer_barrier(rows.withColumns(columns), *columns)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a materialized table to the default parallelism if it has fewer partitions.

    Intended for CPU-heavy steps. A table that has enough partitions is returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_and_sum(dfs: Iterable[DataFrame], *keys: str) -> DataFrame:
    """Union DataFrames and sum every non-key column per key, including null keys.

    A sum with no values is 0. This combines several aggregates in a single shuffle, where outer
    joins would need several.
    """
    rows = union_all(dfs)
    value_cols = quote_identifiers(name for name in rows.columns if name not in keys)
    return rows.groupBy(*keys).agg(
        *(expr(f"zeroifnull(sum({col})) AS {col}") for col in value_cols)
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so even a skewed group
    shuffles at most ``n`` rows per partition.

    :param order_by: SQL sort expressions, as in an ``ORDER BY`` clause.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(quote_identifiers(keys))} ORDER BY {order_by})"
    return rows.selectExpr("*", f"{row_number} AS {rank_col}").where(
        f"{rank_col} <= {n}"
    )


def first_per_group(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row of each group; see :func:`top_n_per_group`."""
    return top_n_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")
