"""Best-fit decreasing bin packing of rows into shards, without splitting groups.

Spark computes the group sizes and their histogram. The packing step is sequential, but needs only
that histogram. It maps rank ranges within each size to shards; Spark then ranks the groups within
each size and joins them to that mapping.
"""

from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from gridmatch.llm.best_fit import PackedRun, best_fit_decreasing, find_tight_capacity
from gridmatch.llm.frames import nest_row, with_group_index, unnest_row
from gridmatch.operators.lookup import LookupTable, lookup_join
from gridmatch.operators.ordered import OrderedGroups
from gridmatch.session import materialize

# Group sizes are rounded up to this many significant bits, which wastes at most about 0.01% of a
# shard and keeps the number of distinct sizes under half a million.
_SIZE_BITS = 14
_GROUPS_PER_PAGE = 4096


def shard_documents(
    docs: DataFrame, *, shards: int | None = None, capacity: int | None = None
) -> DataFrame:
    """Build a shard manifest with ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the full text's byte length plus one separator. Identical texts share a shard, and
    null text is treated as empty. Other columns are ignored; see :func:`assign_shards` for details.
    """
    text = coalesce("text", lit(""))
    manifest = docs.select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    columns = col("digest"), col("size"), col("doc_id")
    return assign_shards(manifest, *columns, shards=shards, capacity=capacity).drop(
        "digest"
    )


def assign_shards(
    df: DataFrame,
    group_key: Column,
    size: Column,
    sort_key: Column,
    *,
    shards: int | None = None,
    capacity: int | None = None,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot`` (position in the shard by ``sort_key``), both zero-based.

    Null keys form one group, and every group has a size of at least 1. A group that exceeds the
    capacity gets its own shard. Every row, including duplicates, gets a unique slot; sort ties are
    broken by ``group_key``. Empty input gives empty output.

    :param capacity: maximum shard size; uses as few shards as the heuristic can achieve.
    :param shards: alternatively, the number of shards to balance, using the smallest capacity that fits.
    """
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError("Give either shards or capacity, as a positive number")
    df = materialize(nest_row(df, order=sort_key, group=struct(group_key), size=size))
    groups = df.groupBy("group").agg(expr("bigint(greatest(sum(size), 1)) AS size"))
    rounding_unit = f"shiftleft(1L, greatest(length(bin(size)) - {_SIZE_BITS}, 0))"
    groups = groups.withColumn("size", expr(f"size + pmod(-size, {rounding_unit})"))

    by_size = OrderedGroups.of(groups, ["size"], ["group"])
    size_counts = dict(by_size.rows.groupBy("size").count().collect())
    runs = list(
        best_fit_decreasing(
            size_counts, capacity or find_tight_capacity(size_counts, shards)
        )
    )
    # Most groups contain a single row, so this lookup table is never worth broadcasting.
    shard_lookup = LookupTable.measured(
        _assign_groups_to_shards(with_group_index(by_size, "rank"), runs)
    )
    assigned = replace(shard_lookup, limit_share=0).join(df, ["group"])
    by_shard = OrderedGroups.of(assigned, ["shard"], ["order", "group"])
    return unnest_row(with_group_index(by_shard, "slot"), "shard", "slot")


def _assign_groups_to_shards(
    ranked_groups: DataFrame, runs: list[PackedRun]
) -> DataFrame:
    """Range-join groups to runs, bucketing ranks into pages to limit fan-out for common sizes."""
    schema = pa.schema(dict.fromkeys(PackedRun._fields, pa.int64()))
    runs_table = pa.Table.from_pylist([run._asdict() for run in runs], schema)
    pages = f"sequence(first DIV {_GROUPS_PER_PAGE}, (first + count - 1) DIV {_GROUPS_PER_PAGE})"
    paged_runs = ranked_groups.sparkSession.createDataFrame(runs_table).selectExpr(
        "*", f"explode({pages}) AS page"
    )
    paged_groups = ranked_groups.selectExpr("*", f"rank DIV {_GROUPS_PER_PAGE} AS page")
    return (
        lookup_join(paged_groups, paged_runs, ["size", "page"])
        .where("rank >= first AND rank < first + count")
        .selectExpr("group", "int(bin) AS shard")
    )
