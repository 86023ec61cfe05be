"""Tree ensembles and isotonic calibration backed by plain NumPy arrays.

Models are fitted on bounded samples and score each batch in the task that computed its features,
so no feature table is ever stored or joined back to the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees of equal depth, one per row, with internal nodes in level order."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of each row's leaf values across all trees."""
        n_trees, n_internal_nodes = self.feature.shape
        row_ids = np.arange(len(features))[:, None]
        tree_ids = np.arange(n_trees)
        node_ids = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            goes_right = (
                features[row_ids, self.feature[tree_ids, node_ids]]
                > self.threshold[tree_ids, node_ids]
            )
            node_ids = 2 * node_ids + 1 + goes_right
        return self.leaf[tree_ids, node_ids - n_internal_nodes].sum(axis=1)


class _TreeBuilder:
    """Builds regression trees level by level from histograms of binned features."""

    def __init__(self, features: np.ndarray, depth: int, ridge: float):
        self._depth, self._ridge = depth, ridge
        self._edges = np.array([_edges(column) for column in features.T])
        self._bins = np.array(list(map(np.searchsorted, self._edges, features.T))).T

    def grow(
        self,
        neg_gradients: np.ndarray,
        hessians: np.ndarray,
        feature_mask: np.ndarray | bool = True,
    ) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """Fit one tree and return it along with each row's leaf value.

        A leaf's value is ``sum(neg_gradients) / (sum(hessians) + ridge)`` over its rows.

        :param feature_mask: the features that each internal node may split on.
        """
        n_rows, n_features = self._bins.shape
        feature_mask = np.broadcast_to(feature_mask, (2**self._depth - 1, n_features))
        node_ids, split_features, thresholds = np.zeros(n_rows, np.int64), [], []
        for n_nodes in 2 ** np.arange(self._depth):
            level_mask = feature_mask[n_nodes - 1 : 2 * n_nodes - 1, :, None]
            gain = (
                self._gains(node_ids, n_nodes, neg_gradients, hessians) * level_mask
            ).reshape(n_nodes, -1)
            # The last bin edge is infinite, so a node with no gain sends all rows left.
            best_split = np.where(
                gain.max(axis=1) > 1e-9, gain.argmax(axis=1), _NUM_BINS - 1
            )
            feature, split_bin = np.divmod(best_split, _NUM_BINS)
            split_features.append(feature)
            thresholds.append(self._edges[feature, split_bin])
            node_ids = 2 * node_ids + (
                self._bins[np.arange(n_rows), feature[node_ids]] > split_bin[node_ids]
            )
        neg_gradient_sums, hessian_sums = (
            np.bincount(node_ids, w, 2**self._depth) for w in (neg_gradients, hessians)
        )
        leaf_values = neg_gradient_sums / (hessian_sums + self._ridge)
        return (
            np.concatenate(split_features),
            np.concatenate(thresholds),
            leaf_values,
        ), leaf_values[node_ids]

    def _gains(
        self,
        node_ids: np.ndarray,
        n_nodes: int,
        neg_gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> np.ndarray:
        shape = n_nodes, self._bins.shape[1], _NUM_BINS
        flat_bins = (
            (node_ids[:, None] * shape[1] + np.arange(shape[1])) * _NUM_BINS
            + self._bins
        ).ravel()
        histograms = [
            np.bincount(flat_bins, np.repeat(w, shape[1]), np.prod(shape))
            for w in (neg_gradients, hessians)
        ]
        left_sums = np.reshape(histograms, (2, *shape)).cumsum(axis=-1)
        parent_sums = left_sums[..., -1:]

        def score_node(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + self._ridge)

        return (
            score_node(left_sums)
            + score_node(parent_sums - left_sums)
            - score_node(parent_sums)
        )


def _edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges between distinct values: at the widest gaps, and evenly spaced by rank."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        widest_gaps = np.argsort(np.diff(distinct), kind="stable")[-_NUM_BINS // 8 :]
        evenly_spaced = np.linspace(
            0, len(midpoints) - 1, _NUM_BINS - 1 - len(widest_gaps)
        ).astype(int)
        midpoints = midpoints[np.union1d(widest_gaps, evenly_spaced)]
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def fit_boosted(
    features: np.ndarray,
    labels: np.ndarray,
    count: int = 40,
    depth: int = 3,
    rate: float = 0.2,
) -> TreeEnsemble:
    """Fit gradient-boosted trees that predict the log-odds of the label (Friedman, 2001)."""
    builder = _TreeBuilder(features, depth, ridge=2.0)
    margins = np.zeros(len(labels))
    trees = []
    for _ in range(count):
        probs = sigmoid(margins)
        tree, update = builder.grow(rate * (labels - probs), probs * (1 - probs))
        trees.append(tree)
        margins += update
    return TreeEnsemble(*map(np.array, zip(*trees)))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    count: int = 40,
    depth: int = 8,
    seed: int = 0,
) -> TreeEnsemble:
    """Fit a random forest that predicts the trees' mean vote for the label (Breiman, 2001).

    Each tree is fitted on a bootstrap sample, and each node considers a random third of the
    features.
    """
    builder = _TreeBuilder(features, depth, ridge=1e-9)
    rng = np.random.default_rng(seed)
    trees = []
    base_mask = np.tile(np.arange(features.shape[1]) % 3 == 0, (2**depth - 1, 1))
    for _ in range(count):
        bootstrap_weights = rng.poisson(size=len(labels)).astype(float)
        feature_mask = rng.permuted(base_mask, axis=1)
        trees.append(
            builder.grow(
                bootstrap_weights * labels / count, bootstrap_weights, feature_mask
            )[0]
        )
    return TreeEnsemble(*map(np.array, zip(*trees)))


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise-linear mapping from margins to probabilities."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit isotonic regression by pooling adjacent violators; without labels, predict 0."""
        knots, knot_ids, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools = []
        for n_rows, n_positives in zip(counts, np.bincount(knot_ids, labels)):
            n_knots = 1
            while pools and pools[-1][1] * n_rows >= n_positives * pools[-1][0]:
                n_rows, n_positives, n_knots = np.add(
                    (n_rows, n_positives, n_knots), pools.pop()
                )
            pools.append((n_rows, n_positives, n_knots))
        if not pools:
            return cls(np.zeros(1), np.zeros(1))
        n_rows, n_positives, knots_per_pool = np.array(pools).T
        return cls(knots, np.repeat(n_positives / n_rows, knots_per_pool.astype(int)))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)
