"""Sums per geohash cell at multiple precisions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridmatch.functions import geohash
from gridmatch.operators.frames import union_and_sum
from gridmatch.operators.lookup import lookup_join
from gridmatch.session import materialize

# Cells up to this length (about 150 m) aggregate many points; most finer cells hold only one.
_LAST_COARSE_LENGTH = 7


def roll_up(points: DataFrame, min_length: int, max_length: int) -> DataFrame:
    """Return ``length``, ``cell`` and the sum of every other column for each non-empty cell.

    Points are pre-aggregated at ``max_length``, so only those sums are exploded per length.

    :param points: a 12-character ``cell`` and the columns to sum.
    """
    finest_sums = union_and_sum(
        [points.withColumn("cell", geohash.coarsen("cell", max_length))], "cell"
    )
    levels = finest_sums.selectExpr(
        "*", f"explode(sequence({min_length}, {max_length})) AS length"
    )
    return union_and_sum(
        [levels.withColumn("cell", geohash.coarsen("cell", "length"))], "length", "cell"
    )


def drill_down(points: DataFrame, split_condition: str) -> DataFrame:
    """Apply :func:`roll_up` to all 12 lengths, pruning fine cells with ``split_condition``.

    :param split_condition: a SQL predicate on a cell's sums. If it is false for a cell, it must be
        false for all its children. The result includes every child of the cells that satisfy it.
    """
    coarse_sums = materialize(roll_up(points, 1, _LAST_COARSE_LENGTH))
    cells_to_split = coarse_sums.where(f"length = {_LAST_COARSE_LENGTH}").where(
        split_condition
    )
    with_parent = points.withColumn(
        "parent", geohash.coarsen("cell", _LAST_COARSE_LENGTH)
    )
    filtered_points = lookup_join(
        with_parent, cells_to_split.selectExpr("cell AS parent"), ["parent"], "semi"
    )
    fine_sums = roll_up(
        filtered_points.drop("parent"), _LAST_COARSE_LENGTH + 1, geohash.MAX_PRECISION
    )
    return coarse_sums.unionByName(fine_sums)
