"""Rebalance load between two adjacent territories by reassigning grids along their border."""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pandas as pd


def shift_border(grids: pd.DataFrame) -> pd.DataFrame:
    """Return the ``grid_code`` and ``receiver`` of each grid to move out of the heavier territory.

    Border grids are reassigned greedily, starting with those closest to the receiver relative to
    the donor, as long as that reduces the load imbalance and keeps both territories connected.

    :param grids: the grids of both territories, with ``corners`` (numeric IDs), ``lat``, ``lon``,
        ``weight``, ``is_heavier`` and ``receiver`` columns.
    """
    grids = grids.sort_values("grid_code")
    weights = grids["weight"].to_numpy()
    in_donor = grids["is_heavier"].to_numpy().copy()
    coords = grids[["lat", "lon"]].to_numpy()
    adjacency = _build_adjacency_list(grids["corners"])
    donor_dist, receiver_dist = (
        np.hypot(*(coords - coords[mask].mean(axis=0)).T)
        for mask in (in_donor, ~in_donor)
    )
    imbalance = weights[in_donor].sum() - weights[~in_donor].sum()
    frontier = []
    reassigned = []

    def enqueue_neighbours(grid: int) -> None:
        for neighbour in adjacency[grid]:
            if in_donor[neighbour]:
                heapq.heappush(
                    frontier,
                    (receiver_dist[neighbour] - donor_dist[neighbour], neighbour),
                )

    for grid in np.flatnonzero(~in_donor):
        enqueue_neighbours(grid)
    while frontier and imbalance > 0:
        _, grid = heapq.heappop(frontier)
        donor_neighbours = {
            neighbour for neighbour in adjacency[grid] if in_donor[neighbour]
        }
        if (
            in_donor[grid]
            and weights[grid] < imbalance
            and _is_connected(donor_neighbours, adjacency)
        ):
            in_donor[grid], imbalance = False, imbalance - 2 * weights[grid]
            enqueue_neighbours(grid)
            reassigned.append(grid)
    # Zero-weight grids are reassigned only to reach other grids, so drop any trailing ones.
    while reassigned and not weights[reassigned[-1]]:
        reassigned.pop()
    return grids.iloc[reassigned][["grid_code", "receiver"]]


def _build_adjacency_list(corners: pd.Series) -> list[set[int]]:
    grids_by_corner = defaultdict(set)
    for grid, grid_corners in enumerate(corners):
        for corner in grid_corners:
            grids_by_corner[corner].add(grid)
    return [
        set().union(*map(grids_by_corner.get, grid_corners)) - {grid}
        for grid, grid_corners in enumerate(corners)
    ]


def _is_connected(grids: set[int], adjacency: list[set[int]]) -> bool:
    """Check whether the subgraph induced by ``grids`` is non-empty and connected."""
    if not grids:
        return False
    unvisited = set(grids)
    visited = [unvisited.pop()]
    for grid in visited:
        visited += adjacency[grid] & unvisited
        unvisited -= adjacency[grid]
    return not unvisited
