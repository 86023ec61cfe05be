"""Greedy maximum coverage over one district's shortlist of candidate sites."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PICKS_TYPE = "array<struct<grid_code: string, added_pois: bigint>>"
_PICKS_ARROW_TYPE = pa.list_(
    pa.struct([("grid_code", pa.string()), ("added_pois", pa.int64())])
)


def _greedy_max_coverage(demands: pa.StructArray, count: int) -> list[dict]:
    candidate_lists = demands.field("candidates")
    demand_idx = pc.list_parent_indices(candidate_lists).to_numpy()
    grid_codes = pc.unique(candidate_lists.flatten()).sort()
    candidate_idx = pc.index_in(candidate_lists.flatten(), grid_codes).to_numpy()
    uncovered_pois = np.array(demands.field("pois"))

    picks = []
    while len(picks) < count and uncovered_pois.any():
        gains = np.bincount(candidate_idx, weights=uncovered_pois[demand_idx])
        best_idx = gains.argmax()
        picks.append(
            {
                "grid_code": grid_codes[best_idx].as_py(),
                "added_pois": int(gains[best_idx]),
            }
        )
        uncovered_pois[demand_idx[candidate_idx == best_idx]] = 0
    return picks


def greedy_picks(demands: pa.Array, count: pa.Array) -> pa.Array:
    """Select up to ``count`` candidates per demand list, greedily by marginal coverage gain.

    Each demand holds a ``pois`` count and the grid codes of the ``candidates`` that would cover
    them. Ties are broken by lowest grid code.
    """
    picks = [
        _greedy_max_coverage(row.values, max_picks)
        for row, max_picks in zip(demands, count.to_pylist())
    ]
    return pa.array(picks, _PICKS_ARROW_TYPE)
