"""Histogram-based gradient-boosted trees (Friedman, 2001; Ke et al., 2017), stored as flat arrays.

Every tree is a perfect binary tree of the same depth, so node n has children 2n + 1 and 2n + 2, and prediction is
vectorized over all rows and trees, one level at a time. A node without enough gain to split has an infinite threshold
and sends every row left.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.errors import SetupError


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting.

    trees, depth: number of trees and depth of each tree
    rate: learning rate applied to each tree's Newton step
    bins: maximum number of quantile bins per feature
    feature_share: fraction of features sampled at each tree level, so that the model doesn't rely on just a few
    ridge: L2 penalty on leaf values
    min_gain: log-likelihood gain that a split must exceed, which guards against overfitting to label noise
    """

    trees: int = 80
    depth: int = 4
    rate: float = 0.2
    bins: int = 128
    feature_share: float = 0.4
    ridge: float = 1.0
    min_gain: float = 0.5

    def __post_init__(self) -> None:
        if min(self.trees, self.depth) < 1 or self.bins < 2 or self.ridge <= 0:
            raise SetupError(
                "trees and depth must be at least 1, bins at least 2, and ridge positive"
            )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with one row per tree: each internal node's feature and threshold, and each leaf's log-odds."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of feature values. Values above a threshold go right."""
        num_trees, num_internal = self.features.shape
        nodes = np.zeros((len(values), num_trees), np.int64)
        root_offsets = np.arange(num_trees) * num_internal
        for _ in range(num_internal.bit_length()):
            split_values = np.take_along_axis(
                values, self.features.take(root_offsets + nodes), axis=1
            )
            nodes = (
                2 * nodes
                + 1
                + (split_values > self.thresholds.take(root_offsets + nodes))
            )
        return _sigmoid(
            self.bias
            + self.leaves[np.arange(num_trees), nodes - num_internal].sum(axis=1)
        )


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each bin's upper edge: a midpoint of adjacent values, or infinity for the last used and unused bins."""
    distinct, counts = np.unique(column, return_counts=True)
    quantiles = (np.cumsum(counts) - counts) * num_bins // max(len(column), 1)
    boundaries = np.flatnonzero(np.diff(quantiles) | (len(distinct) <= num_bins))
    return np.append(
        (distinct[boundaries] + distinct[boundaries + 1]) / 2,
        np.full(num_bins - len(boundaries), np.inf),
    )


def find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    grad_hess: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and the last left-side bin of the highest-gain split for each of ``num_nodes`` nodes.

    ``binned`` has one row per feature, and ``grad_hess`` has a row of gradients and a row of Hessians. Their histograms
    by node and bin are enough to evaluate every split. A node without enough gain sends all bins left.
    """
    num_bins = params.bins
    flat_indices = nodes * params.bins + binned
    histograms = np.array(
        [
            [np.bincount(row, weights, num_nodes * num_bins) for row in flat_indices]
            for weights in grad_hess
        ]
    )
    left_sums = (
        histograms.reshape(2, len(binned), num_nodes, num_bins)
        .swapaxes(1, 2)
        .cumsum(axis=3)
    )
    totals = left_sums[..., -1:]

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (2 * (sums[1] + params.ridge))

    gains = (
        leaf_score(left_sums) + leaf_score(totals - left_sums) - leaf_score(totals)
    ).reshape(num_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), num_bins)
    return features, np.where(
        gains.max(axis=1) > params.min_gain, split_bins, num_bins - 1
    )


def fit_forest(
    values: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by minimizing logistic loss on ``labels`` in [0, 1]. With no training rows, it predicts 0.5."""
    bin_edges = np.stack(
        [_compute_bin_edges(column, params.bins) for column in values.T]
    )
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, values.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    split_shape = (params.trees, 2**params.depth - 1)
    forest = Forest(
        bias,
        np.zeros(split_shape, np.int64),
        np.zeros(split_shape),
        np.zeros((params.trees, 2**params.depth)),
    )

    logits = np.full(len(labels), bias)
    row_indices = np.arange(len(labels))
    rng = np.random.default_rng(0)
    for tree in range(params.trees):
        probs = _sigmoid(logits)
        grad_hess, nodes = np.stack([probs - labels, probs * (1 - probs)]), np.zeros(
            len(labels), np.int64
        )
        for num_nodes in (2**level for level in range(params.depth)):
            sampled_features = rng.permutation(len(binned))[
                : max(round(params.feature_share * len(binned)), 1)
            ]
            best_indices, split_bins = find_best_splits(
                binned[sampled_features], nodes, num_nodes, grad_hess, params
            )
            features = sampled_features[best_indices]
            forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = features
            forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[features[nodes], row_indices] > split_bins[nodes]
            )
        grad_sums, hess_sums = (
            np.bincount(nodes, weights, 2**params.depth) for weights in grad_hess
        )
        forest.leaves[tree] = -params.rate * grad_sums / (hess_sums + params.ridge)
        logits += forest.leaves[tree, nodes]
    return forest
