"""Skew-tolerant joins between a large fact table and a lookup table.

The lookup table is broadcast if its measured size is within the broadcast threshold. Otherwise
both sides are shuffled, and the hot keys of the fact table are salted to balance the load across
tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit, pmod
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from gridmatch.operators.frames import quote_identifiers
from gridmatch.operators.skew import HotKeys
from gridmatch.session import (
    materialize_with_metrics,
    materialize_if_shuffled,
    get_shuffle_partitions,
)

BROADCAST_LIMIT_CONFIG_KEY = "spark.gridmatch.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 128 * 2**20
# Building a broadcast is single-threaded, so tables used in only one join get a lower threshold.
_SINGLE_USE_BROADCAST_FRACTION = 0.25

# Per-row hash table overhead for the key and its slot.
_HASH_ENTRY_BYTES = 48


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or -1 if the session disables broadcast joins."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(
        spark.conf.get(BROADCAST_LIMIT_CONFIG_KEY, str(_DEFAULT_BROADCAST_LIMIT))
    )


def _struct_size_sql(schema: StructType, prefix: str) -> str:
    names = quote_identifiers(schema.names)
    variable_sizes = (
        _variable_size_sql(prefix + name, field.dataType)
        for name, field in zip(names, schema)
    )
    return " + ".join(
        [str(8 + 8 * len(names)), *(size for size in variable_sizes if size != "0")]
    )


def _variable_size_sql(value: str, data_type: DataType) -> str:
    """Return SQL for a value's size beyond the fixed 8 bytes per field or array element."""
    if isinstance(data_type, StructType):
        return _struct_size_sql(data_type, f"{value}.")
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({value}) + 8, 0)"
    if not isinstance(data_type, ArrayType):
        return "0"
    element_size = f"(8 + {_variable_size_sql('_element', data_type.elementType)})"
    if "_element" in element_size:
        return f"coalesce(aggregate({value}, 16, (_sum, _element) -> _sum + {element_size}), 0)"
    return f"coalesce(16 + array_size({value}) * {element_size}, 0)"


def row_size_sql(rows: DataFrame) -> str:
    """Return SQL for an upper estimate of each row's size in a join hash table, in bytes."""
    return f"{_HASH_ENTRY_BYTES} + {_struct_size_sql(rows.schema, '')}"


@dataclass(frozen=True)
class LookupTable:
    """A table with few rows per join key, together with an upper bound on its size in bytes.

    :param limit_share: fraction of the broadcast threshold that this table may use.
    :param counted_hot_keys: returns the fact table's hot keys, if they are already known.
        Otherwise the fact table is sampled, after being materialized if its plan has a shuffle.
    """

    rows: DataFrame
    max_bytes: int
    limit_share: float = 1.0
    counted_hot_keys: Callable[[], HotKeys | None] | None = None

    @classmethod
    def measured(cls, rows: DataFrame) -> LookupTable:
        """Materialize ``rows`` and build a lookup table with their measured size."""
        return cls(*materialize_with_metrics(rows, f"sum({row_size_sql(rows)})"))

    def renamed(self, *columns: str) -> LookupTable:
        """Return the table with its columns renamed."""
        return LookupTable(self.rows.toDF(*columns), self.max_bytes)

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return not self.max_bytes

    @property
    def is_small(self) -> bool:
        """Whether the table will be broadcast."""
        return self.max_bytes <= self.limit_share * get_broadcast_threshold(
            self.rows.sparkSession
        )

    def line_up(
        self, facts: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Prepare a join and return the fact side, the lookup side and the join keys.

        The join keys are ``keys``, followed by ``_salt`` if any hot keys need salting.
        """
        if self.is_small:
            return facts, broadcast(self.rows), list(keys)
        if self.counted_hot_keys:
            hot_keys = self.counted_hot_keys()
        else:
            facts = materialize_if_shuffled(facts)
            hot_keys = HotKeys.sampled(facts, keys)
        strategy = self._shuffle_strategy(keys)
        if hot_keys is None:
            return facts, self.rows.hint(strategy), list(keys)
        return (
            hot_keys.scatter(facts),
            hot_keys.replicate(self.rows).hint(strategy),
            [*keys, "_salt"],
        )

    def join(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Run an inner, left, semi or anti join, preserving the column order of ``facts``."""
        left, right, join_keys = self.line_up(facts, keys)
        joined = left.join(right, join_keys, how)
        added_cols = [name for name in joined.columns if name not in left.columns]
        return joined.selectExpr(*quote_identifiers([*facts.columns, *added_cols]))

    def _shuffle_strategy(self, keys: Sequence[str]) -> str:
        """Choose between the shuffle hash and sort-merge join hints.

        A hash join avoids sorting the fact table but cannot spill, so the largest lookup partition
        must fit in memory.
        """
        spark = self.rows.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        threshold = get_broadcast_threshold(spark)
        if self.max_bytes > num_partitions * threshold:
            return "merge"
        partitions = self.rows.groupBy(
            pmod(F.hash(*quote_identifiers(keys)), lit(num_partitions))
        )
        partition_sizes = partitions.agg(
            expr(f"sum({row_size_sql(self.rows)}) AS bytes")
        )
        return (
            "shuffle_hash"
            if partition_sizes.where(f"bytes > {threshold}").isEmpty()
            else "merge"
        )


def lookup_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a single-use lookup ``table``; see :class:`LookupTable`."""
    return replace(
        LookupTable.measured(table), limit_share=_SINGLE_USE_BROADCAST_FRACTION
    ).join(facts, keys, how)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], min_rows: int = 1, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window, without sending a whole group to one task.

    The aggregates are null for rows with a null key and for groups smaller than ``min_rows``.

    :param rows: input DataFrame, which is scanned twice.
    """
    agg_exprs = (value.alias(name) for name, value in aggregates.items())
    groups = rows.groupBy(*keys).agg(count("*").alias("_count"), *agg_exprs)
    groups = groups.where(f"_count >= {min_rows}")
    groups, size_bytes, total_count, max_count = materialize_with_metrics(
        groups, f"sum({row_size_sql(groups)})", "sum(_count)", "max(_count)"
    )

    def get_hot_keys() -> HotKeys | None:
        return HotKeys.from_counts(groups, keys, total_count, max_count)

    lookup = LookupTable(
        groups.drop("_count"), size_bytes, _SINGLE_USE_BROADCAST_FRACTION, get_hot_keys
    )
    return lookup.join(rows, keys, "left")
