"""Graph kernels that run to convergence on the subgraph local to one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# A distance packs the hop count above a 32-bit label, so taking the minimum selects the fewest
# hops and breaks ties by the smallest label.
ONE_HOP = 2**32
UNREACHED = 2**62

_ROWS_PER_CHUNK = 2_000_000


def _chunk_by_node(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Concatenate batches into chunks of bounded size, splitting only at node boundaries."""
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        is_full = sum(map(len, buffer)) >= _ROWS_PER_CHUNK
        if is_full and batch["node"].iat[0] != buffer[-1]["node"].iat[-1]:
            yield pd.concat(buffer, ignore_index=True)
            buffer = []
        buffer.append(batch)
    if buffer:
        yield pd.concat(buffer, ignore_index=True)


def _find_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node index in each node's connected component.

    Nodes are numbered from 0, and ``edges`` holds their endpoints in shape ``(2, num_edges)``.
    """
    parent = np.arange(num_nodes)
    while (edges[0] != edges[1]).any():
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
    return parent


def contract_to_stars(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the (node, root) edges with one edge from each node to its component's minimum."""
    for edges in _chunk_by_node(batches):
        codes, nodes = pd.factorize(
            pd.concat([edges["node"], edges["root"]]), sort=True
        )
        parent = _find_component_roots(codes.reshape(2, -1), len(nodes))
        is_child = parent != np.arange(len(nodes))
        yield pd.DataFrame({"node": nodes[is_child], "root": nodes[parent[is_child]]})


def label_patches(
    batches: Iterable[pa.RecordBatch], within: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Add ``_patch``, the minimum ``grid_code`` connected by shared corners within the batch.

    :param within: columns that must match for grids sharing a corner to be connected.
    """
    for batch in batches:
        grids = batch.sort_by("grid_code")
        grid_idx, corners = pc.list_parent_indices(grids["ring"]), pc.list_flatten(
            grids["ring"]
        )
        # Adding zero normalizes -0.0 to 0.0.
        keys = {axis: pc.add(corners.field(axis), 0.0) for axis in ("lat", "lon")}
        keys |= {
            name: grids[name].dictionary_encode().indices.take(grid_idx)
            for name in within
        }
        links = pa.table({**keys, "_grid": grid_idx}).filter(
            grids["grid_code"].is_valid().take(grid_idx)
        )
        links = links.drop_null().to_pandas()
        min_grid_idx = links.groupby(list(keys), sort=False)["_grid"].transform("min")
        roots = _find_component_roots(
            np.stack([links["_grid"], min_grid_idx]), len(grids)
        )
        yield grids.append_column("_patch", grids["grid_code"].take(roots))


def relax_distances(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add each node's shortest ``distance`` within the chunk to its (node, hub, offer) links.

    ``offer`` is the best known distance at a hub. A node's distance is the minimum over its hubs
    plus one hop, and is propagated back to those hubs until convergence.
    """
    for links in _chunk_by_node(batches):
        node_idx, nodes = pd.factorize(links["node"])
        hub_idx, hubs = pd.factorize(links["hub"])
        node_dist = np.full(len(nodes), UNREACHED)
        hub_dist = np.full(len(hubs), UNREACHED)
        hub_dist[hub_idx] = links["offer"]
        while (improved := hub_dist[hub_idx] + ONE_HOP < node_dist[node_idx]).any():
            np.minimum.at(
                node_dist, node_idx[improved], hub_dist[hub_idx[improved]] + ONE_HOP
            )
            np.minimum.at(hub_dist, hub_idx, node_dist[node_idx])
        yield links.assign(distance=node_dist[node_idx])
