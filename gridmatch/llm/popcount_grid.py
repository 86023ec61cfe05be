"""Hamming-distance similarity join for 64-bit fingerprints, using per-segment popcounts.

Each fingerprint is embedded as the popcounts of its 32 two-bit segments. Flipping one bit changes
one count by one, so the Manhattan distance between embeddings is a lower bound on Hamming distance.

Points within Manhattan distance ``r`` differ on at most ``r`` axes. If the axes are partitioned
across ``r + 1`` grids of unit cells, such points share a cell in at least one grid. Oversized cells
are split recursively along their grid's unused axes until all cells are small. Grid resolution
therefore adapts to the size and skew of the data without missing any matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    explode,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from gridmatch.kernels.subgraphs import contract_to_stars
from gridmatch.operators.frames import union_all
from gridmatch.operators.lookup import LookupTable
from gridmatch.session import materialize, get_shuffle_partitions

_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555555555555555
# ``free`` is a mask of the segments a grid ignores. A ``bitwise`` grid distinguishes 01 from 10.
_CELL_KEY_COLUMNS = ["free", "bitwise", "cell"]


def embedding(fingerprint: Column) -> Column:
    """Encode each segment's popcount in unary: 00, 01 or 11.

    The Manhattan distance between two embeddings then equals the number of differing bits.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS_MASK)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def find_spanning_edges(
    points: DataFrame, max_distance: int, cell_capacity: int = 512
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connectivity as all pairs within ``max_distance``.

    :param points: distinct ``fingerprint`` values; scanned multiple times.
    :param cell_capacity: cells with more points are split. Does not affect the result.
    """
    if not 0 <= max_distance < _SEGMENTS:
        raise ValueError(f"max_distance must lie between 0 and {_SEGMENTS - 1}")
    spark = points.sparkSession
    (grid_masks,) = (
        spark.range(1).select(_refine_grid_masks("-1L", max_distance)).first()
    )
    assignments = _assign_cells(
        points, lit(grid_masks).cast("array<bigint>"), lit(False)
    )
    finalized = []
    while not (
        oversized := _find_oversized_cells(assignments, max_distance, cell_capacity)
    ).is_empty:
        joined = oversized.join(assignments, _CELL_KEY_COLUMNS, "left")
        finalized.append(joined.where("finer IS NULL").drop("finer"))
        # When no axes remain, split on the raw bits, which caps a cell at 4 ** max_distance points.
        refined = _assign_cells(joined, col("finer"), col("finer")[0] == col("free"))
        assignments = materialize(refined.distinct())
    fingerprint = col("fingerprint")
    cells = union_all([*finalized, assignments]).select(
        xxhash64(*_CELL_KEY_COLUMNS).alias("cell"),
        embedding(fingerprint).alias("embedding"),
        fingerprint,
    )
    by_cell = cells.repartition(
        get_shuffle_partitions(spark), "cell"
    ).sortWithinPartitions("cell")
    return by_cell.mapInPandas(
        partial(_build_spanning_forest, max_distance), "node bigint, root bigint"
    )


def _refine_grid_masks(free_mask: str, max_distance: int) -> Column:
    """Split the free axes round-robin into subgrid masks; keep the input mask if too few remain."""
    axes = f"filter(sequence(0, {_SEGMENTS - 1}), axis -> bit_get({free_mask}, 2 * axis) = 1)"
    remaining_axes = (
        f"filter({axes}, (axis, place) -> place % {max_distance + 1} != grid)"
    )
    mask = f"aggregate({remaining_axes}, 0L, (mask, axis) -> mask | shiftleft(3L, 2 * axis))"
    subgrid_masks = f"transform(sequence(0, {max_distance}), grid -> {mask})"
    return expr(
        f"if(size({axes}) > {max_distance}, {subgrid_masks}, array({free_mask}))"
    )


def _assign_cells(points: DataFrame, grid_masks: Column, bitwise: Column) -> DataFrame:
    exploded = points.select(
        "fingerprint", bitwise.alias("bitwise"), explode(grid_masks).alias("mask")
    )
    fingerprint = col("fingerprint")
    free_mask = col("mask")
    position = when(col("bitwise"), fingerprint).otherwise(embedding(fingerprint))
    cell = position.bitwiseAND(bitwise_not(free_mask))
    return exploded.select(
        fingerprint, free_mask.alias("free"), "bitwise", cell.alias("cell")
    )


def _find_oversized_cells(
    assignments: DataFrame, max_distance: int, capacity: int
) -> LookupTable:
    oversized = (
        assignments.groupBy(*_CELL_KEY_COLUMNS)
        .count()
        .where(f"count > {capacity} AND NOT bitwise")
    )
    subgrid_masks = _refine_grid_masks("free", max_distance)
    return LookupTable.measured(
        oversized.select(*_CELL_KEY_COLUMNS, subgrid_masks.alias("finer"))
    )


def _build_spanning_forest(
    max_distance: int, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Self-join each cell on distance and yield a spanning forest instead of all matching pairs."""
    last_cell = None
    for batch in batches:
        rows = pd.concat([last_cell, batch])
        last_cell = rows[rows["cell"] == rows["cell"].iat[-1]]
        yield from contract_to_stars([_find_close_pairs(rows, max_distance)])


def _find_close_pairs(rows: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    cells, embeddings, fingerprints = (
        rows[name].to_numpy().view(np.uint64) for name in rows
    )
    remaining_in_cell = rows.groupby("cell").cumcount(ascending=False).to_numpy()
    left = np.arange(len(cells))
    pairs = [np.empty((0, 2), np.uint64)]
    for offset in range(1, remaining_in_cell.max() + 1):
        left = left[remaining_in_cell[left] >= offset]
        candidates = left[
            np.bitwise_count(embeddings[left] ^ embeddings[left + offset])
            <= max_distance
        ]
        a = fingerprints[candidates]
        b = fingerprints[candidates + offset]
        pairs.append(np.column_stack([a, b])[np.bitwise_count(a ^ b) <= max_distance])
    return pd.DataFrame(np.concatenate(pairs).view(np.int64), columns=["node", "root"])
