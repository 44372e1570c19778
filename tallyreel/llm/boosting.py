"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete and stored in heap order: node ``i`` has children ``2i + 1`` and ``2i + 2``.
A node with no positive-gain split sends all rows left. This allows branchless, vectorized traversal
of all trees for all rows, one level per NumPy step.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters."""

    n_trees: int = 80
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.1
    l2_penalty: float = 5.0
    min_leaf_rows: int = 5


@dataclass(frozen=True)
class Forest:
    """A fitted tree ensemble with one array row per tree.

    A sample goes to the right child when its value for ``feature`` exceeds ``threshold``.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        n_trees, n_splits = self.feature.shape
        trees = np.arange(n_trees)
        node = np.zeros((len(x), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(x, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[trees, node])
        return _sigmoid(self.base + self.leaf_value[trees, node - n_splits].sum(axis=1))


def fit_forest(
    x: np.ndarray, y: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit boosted trees to labels in [0, 1], minimising log loss with Newton steps.

    With no training rows, the model always predicts 0.5.
    """
    base_logit = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    n_trees = config.n_trees if len(y) else 0
    n_leaves = 2**config.depth
    feature = np.zeros((n_trees, n_leaves - 1), np.intp)
    threshold = np.zeros(feature.shape)
    leaf_value = np.zeros((n_trees, n_leaves))
    edges = np.array([_bin_edges(column, config.n_bins) for column in x.T])
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, x.T)])
    logits = np.full(len(y), base_logit)
    row_indices = np.arange(len(y))
    for tree in range(n_trees):
        p = _sigmoid(logits)
        gradient, hessian, node = p - y, p * (1 - p), np.zeros(len(y), np.intp)
        for n_nodes in 2 ** np.arange(config.depth):
            split_feature, split_bin = _find_best_splits(
                bins, node, n_nodes, gradient, hessian, config
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            feature[tree, level], threshold[tree, level] = (
                split_feature,
                edges[split_feature, split_bin],
            )
            node = 2 * node + (bins[split_feature[node], row_indices] > split_bin[node])
        gradient_sum, hessian_sum = (
            np.bincount(node, w, n_leaves) for w in (gradient, hessian)
        )
        leaf_value[tree] = (
            -config.learning_rate * gradient_sum / (hessian_sum + config.l2_penalty)
        )
        logits += leaf_value[tree, node]
    return Forest(base_logit, feature, threshold, leaf_value)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, midway between observed values. The last is infinite."""
    sorted_values = np.append(np.sort(values), np.inf)
    quantiles = sorted_values[np.arange(1, n_bins + 1) * len(values) // n_bins]
    return (
        quantiles
        + sorted_values.take(
            np.searchsorted(sorted_values, quantiles, side="right"), mode="clip"
        )
    ) / 2


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    n_bins = config.n_bins
    flat_bins = bins + node * n_bins

    def sum_left_right(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(b, weights, n_nodes * n_bins).reshape(n_nodes, -1)
            for b in flat_bins
        ]
        left = np.stack(histograms, axis=1).cumsum(axis=2)
        return np.array([left, left[:, :, -1:] - left])

    gain = (
        sum_left_right(gradient) ** 2 / (sum_left_right(hessian) + config.l2_penalty)
    ).sum(axis=0)
    is_valid_split = sum_left_right(None).min(axis=0) >= config.min_leaf_rows
    gain = np.where(is_valid_split, gain - gain[:, :, -1:], 0).reshape(n_nodes, -1)
    split_feature, split_bin = np.divmod(gain.argmax(axis=1), n_bins)
    return split_feature, np.where(gain.max(axis=1) > 0, split_bin, n_bins - 1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
