"""Histogram-based gradient-boosted decision trees for binary classification."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. `ridge` is an L2 penalty that shrinks leaves with little support."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 128
    min_leaf_rows: int = 5
    ridge: float = 1.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, stored as flat arrays with one row per tree.

    Node `n` routes to child `2n + 2` if its feature exceeds its threshold, otherwise to `2n + 1`.
    A node that does not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1, vectorised over samples and trees at each level."""
        tree_count, internal_count = self.features.shape
        trees = np.arange(tree_count)
        nodes = np.zeros((len(samples), tree_count), np.intp)
        for _ in range(internal_count.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.base + self.leaves[trees, nodes - internal_count].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> Forest:
    """Minimise the logistic loss with one Newton step per tree. With no samples, predict 0.5."""
    internal_count = 2**config.depth - 1
    forest = Forest(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((config.trees, internal_count), np.intp),
        thresholds=np.full((config.trees, internal_count), np.inf),
        leaves=np.zeros((config.trees, internal_count + 1)),
    )
    if not len(labels):
        return forest

    edges = np.array([_bin_edges(column, config.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    sample_indices = np.arange(len(labels))
    margins = np.full(len(labels), forest.base)
    for tree in range(config.trees):
        probabilities = _sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(labels), np.intp)
        for level in range(config.depth):
            features, bins = _best_splits(
                binned, nodes, 2**level, residuals, hessians, config
            )
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree, level_slice] = features
            forest.thresholds[tree, level_slice] = edges[features, bins]
            nodes = 2 * nodes + (binned[features[nodes], sample_indices] > bins[nodes])
        residual_sums, hessian_sums = (
            np.bincount(nodes, weights, internal_count + 1)
            for weights in (residuals, hessians)
        )
        forest.leaves[tree] = (
            config.learning_rate * residual_sums / (hessian_sums + config.ridge)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway to the next distinct value."""
    sorted_values = np.append(np.sort(column), np.inf)
    bin_maxima = sorted_values[(np.arange(1, bins + 1) * len(column) - 1) // bins]
    return (
        bin_maxima + sorted_values[np.searchsorted(sorted_values, bin_maxima, "right")]
    ) / 2


def _best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    node_count: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_size = node_count * config.bins
    node_offsets = nodes * config.bins
    histograms = [
        [
            np.bincount(bin_indices, weights, histogram_size)
            for weights in (residuals, hessians, None)
        ]
        for bin_indices in (node_offsets + column for column in binned)
    ]
    by_node = np.reshape(histograms, (len(binned), 3, node_count, -1)).transpose(
        1, 2, 0, 3
    )
    left = by_node.cumsum(axis=-1)
    parent = left[..., -1:]

    def score_node(totals: np.ndarray) -> np.ndarray:
        return totals[0] ** 2 / (totals[1] + config.ridge)

    gains = score_node(left) + score_node(parent - left) - score_node(parent)
    gains[np.minimum(left[2], (parent - left)[2]) < config.min_leaf_rows] = 0
    gains = gains.reshape(node_count, -1)
    features, bins = np.divmod(gains.argmax(axis=1), config.bins)
    return features, np.where(gains.max(axis=1) > 0, bins, config.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
