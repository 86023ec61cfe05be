"""Skew-tolerant window functions.

A plain window sorts each group in a single task, so a hot district or device causes a straggler.
Here, hot groups are first range-partitioned into evenly sized *blocks*, and windows run per group
and block. One summary row per block then carries the window state across block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from gridmatch.operators.skew import HotKeys
from gridmatch.session import materialize

# Block ID shared by all groups that are not split.
_UNSPLIT_BLOCK = -1
_BLOCK_KEY_COLUMNS = ["_block", "_group"]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order`` (ascending, nulls first, without ties)."""

    blocks: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Materialize ``df`` and split its hot groups into blocks."""
        df = materialize(df).withColumn("_block", lit(_UNSPLIT_BLOCK))
        if hot_keys := HotKeys.sampled(df, keys):
            hot_rows, other_rows = hot_keys.separate(df)
            partitioned = hot_rows.repartitionByRange(*keys, *order)
            # Range bounds are sampled, so materialize to keep block IDs stable across reuse.
            df = other_rows.union(
                materialize(partitioned.withColumn("_block", spark_partition_id()))
            )
        return cls(df.withColumn("_group", struct(*keys)), keys, order, bool(hot_keys))

    @property
    def rows(self) -> DataFrame:
        """The rows with any added columns, excluding the internal block keys."""
        return self.blocks.drop(*_BLOCK_KEY_COLUMNS)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``, preserving their block assignments."""
        return replace(self, blocks=self.blocks.where(condition))

    def with_previous(self, *columns: str) -> OrderedGroups:
        """Add the struct ``previous`` with the prior row's ``columns``; null for the first row."""
        return self._with_neighbour("previous", struct(*columns), lag, max_by)

    def with_next(self, *columns: str) -> OrderedGroups:
        """Add the struct ``next`` with the following row's ``columns``; null for the last row."""
        return self._with_neighbour("next", struct(*columns), lead, min_by)

    def with_running_sum(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the running sum of ``value`` within each group, including the current row."""

        def cumulative_sum(
            column: Column, window: WindowSpec, frame_end: int
        ) -> Column:
            return F.sum(column).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )

        df = self._with_carry(
            F.sum(value), lambda column, window: cumulative_sum(column, window, -1)
        )
        sum_within_block = cumulative_sum(value, self._within_piece, Window.currentRow)
        running_sum = zeroifnull(sum_within_block) + zeroifnull("_carry")
        return replace(
            self, blocks=df.withColumn(output_col, running_sum).drop("_carry")
        )

    @property
    def _within_piece(self) -> WindowSpec:
        partition_cols = [*self.keys, "_block"] if self.has_cuts else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _with_neighbour(
        self,
        output_col: str,
        value: Column,
        offset_fn: Callable,
        boundary_agg: Callable,
    ) -> OrderedGroups:
        summary = boundary_agg(value, struct(*self.order))
        df = self._with_carry(
            summary, lambda column, window: offset_fn(column).over(window)
        )
        neighbour = coalesce(offset_fn(value).over(self._within_piece), col("_carry"))
        return replace(self, blocks=df.withColumn(output_col, neighbour).drop("_carry"))

    def _with_carry(
        self, summary: Column, carry_fn: Callable[[Column, WindowSpec], Column]
    ) -> DataFrame:
        """Add ``_carry``: the value derived from the summaries of the group's other blocks.

        The number of (group, block) pairs is at most the number of hot keys plus the number of
        blocks, or three per task, so the carry values are safe to broadcast.
        """
        if not self.has_cuts:
            return self.blocks.withColumn("_carry", lit(None))
        by_block = self.blocks.where(col("_block") != _UNSPLIT_BLOCK).groupBy(
            *_BLOCK_KEY_COLUMNS
        )
        carry = carry_fn(
            col("_summary"), Window.partitionBy("_group").orderBy("_block")
        )
        carry_values = by_block.agg(summary.alias("_summary")).select(
            *_BLOCK_KEY_COLUMNS, carry.alias("_carry")
        )
        return self.blocks.join(broadcast(carry_values), _BLOCK_KEY_COLUMNS, "left")
