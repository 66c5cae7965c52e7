"""Histogram-based gradient-boosted trees with logistic loss, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_BINS = 128


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    Attributes:
        l2: L2 regularisation strength for leaf values.
        feature_share: Fraction of features sampled for each tree.
    """

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    l2: float = 0.1
    min_leaf_rows: int = 2
    feature_share: float = 0.4
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in level order, one per array row: node ``n`` has children ``2n+1`` and ``2n+2``.

    A row goes to the right child if its feature exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability with a vectorised traversal of all trees."""
        trees = np.arange(len(self.leaves))
        num_internal = self.features.shape[1]
        nodes = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - num_internal].sum(axis=1)
        )


def fit_forest(
    rows: np.ndarray,
    targets: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit a forest to targets in [0, 1] with Newton boosting. With no training rows, it always predicts 0.5."""
    edges = np.stack([_bin_edges(column) for column in rows.T])
    bins = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, rows.T)
        ]
    )
    num_internal = 2**settings.depth - 1
    forest = Forest(
        bias=float(np.log((targets.sum() + 0.5) / ((1 - targets).sum() + 0.5))),
        features=np.zeros((settings.trees, num_internal), np.int64),
        thresholds=np.zeros((settings.trees, num_internal)),
        leaves=np.zeros((settings.trees, num_internal + 1)),
    )
    rng = np.random.default_rng(settings.seed)
    margins = np.full(len(rows), forest.bias)
    for tree in range(settings.trees):
        predicted = _sigmoid(margins)
        gradients = predicted - targets
        hessians = predicted * (1 - predicted)
        feature_subset = rng.permutation(len(bins))[
            : max(round(settings.feature_share * len(bins)), 1)
        ]
        nodes = np.zeros(len(rows), np.int64)
        for level in range(settings.depth):
            subset_idx, split_bins = _best_splits(
                bins[feature_subset], nodes, 2**level, gradients, hessians, settings
            )
            features = feature_subset[subset_idx]
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree, level_nodes], forest.thresholds[tree, level_nodes] = (
                features,
                edges[features, split_bins],
            )
            nodes = 2 * nodes + (
                bins[features[nodes], np.arange(len(rows))] > split_bins[nodes]
            )
        steps = np.bincount(nodes, gradients, num_internal + 1) / (
            np.bincount(nodes, hessians, num_internal + 1) + settings.l2
        )
        forest.leaves[tree] = -settings.learning_rate * steps
        margins += forest.leaves[tree, nodes]
    return forest


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge, midway between quantiles. The last edge and all unused edges are infinite."""
    quantiles = (
        np.unique(np.quantile(values, np.linspace(0, 1, _BINS), method="nearest"))
        if len(values)
        else values
    )
    midpoints = (quantiles[1:] + quantiles[:-1]) / 2
    return np.concatenate([midpoints, np.full(_BINS - len(midpoints), np.inf)])


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    node_count: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-child bin of the highest-gain split for each node in a level."""
    histogram_idx = nodes * _BINS + bins

    def sum_by_side(weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        histograms = [
            np.bincount(idx, weights, node_count * _BINS).reshape(node_count, _BINS)
            for idx in histogram_idx
        ]
        left = np.stack(histograms, axis=1).cumsum(axis=2)
        return left, left[:, :, -1:] - left

    scores = sum(
        grad**2 / (hess + settings.l2)
        for grad, hess in zip(sum_by_side(gradients), sum_by_side(hessians))
    )
    gains = np.where(
        np.minimum(*sum_by_side(None)) >= settings.min_leaf_rows,
        scores - scores[:, :, -1:],
        0,
    )
    gains = gains.reshape(node_count, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), _BINS)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, _BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
