"""Gradient-boosted trees for binary classification with monotonic constraints, in flat arrays.

Training uses histogram-based Newton boosting (Chen and Guestrin, KDD 2016) and is meant for a
bounded sample. Every tree is complete, so the children of node ``i`` are ``2i + 1`` and ``2i + 2``,
and all rows descend one level in a few vectorized operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

N_BINS = 32


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``min_weight`` is the minimum sum of ``p * (1 - p)`` per child."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_weight: float = 0.2
    min_gain: float = 1.0
    feature_share: float = 1.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble. ``features``, ``thresholds`` and ``leaves`` are indexed by tree and node."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict log-odds for rows of finite features. Values equal to a threshold go left."""
        values = np.ascontiguousarray(rows).ravel()
        n_splits = self.features.shape[1]
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        scores = np.full(len(rows), self.prior)
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(rows), np.intp)
            for _ in range(n_splits.bit_length()):
                go_right = values.take(
                    row_offsets + features.take(node)
                ) > thresholds.take(node)
                node = 2 * node + 1 + go_right
            scores += leaves.take(node - n_splits)
        return scores

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return sigmoid(self.log_odds(rows))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit boosted trees to 0/1 labels, with a monotonic constraint per feature.

    The score is non-decreasing in a feature with constraint 1, and non-increasing with -1. If there
    are no training rows, every score is 0.
    """
    n_trees = params.n_trees if len(rows) else 0
    n_splits = 2**params.depth - 1
    forest = Forest(
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        np.zeros((n_trees, n_splits), np.intp),
        np.zeros((n_trees, n_splits)),
        np.zeros((n_trees, n_splits + 1)),
    )
    edges = np.array([_bin_edges(column) for column in rows.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, rows.T)])
    scores = np.full(len(rows), forest.prior)
    rng = np.random.default_rng(0)
    for tree in range(n_trees):
        sampled_features = np.sort(
            rng.permutation(len(edges))[: round(params.feature_share * len(edges))]
        )
        probs = sigmoid(scores)
        gradients = probs - labels
        hessians = probs * (1 - probs)
        signs = np.take(constraints, sampled_features)
        features, bins, leaves, leaf_ids = _grow_tree(
            binned[sampled_features], gradients, hessians, signs, params
        )
        forest.features[tree] = sampled_features[features]
        forest.thresholds[tree] = edges[sampled_features[features], bins]
        forest.leaves[tree] = params.learning_rate * leaves
        scores += forest.leaves[tree, leaf_ids]
    return forest


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges between values, at quantiles and the widest gaps. The last is inf."""
    values, counts = np.unique(column, return_counts=True)
    cuts = np.arange(len(values) - 1)
    if len(values) > N_BINS:
        n_gaps = N_BINS // 4
        ranks = np.linspace(0, len(column), N_BINS - n_gaps + 1)[1:-1]
        quantile_cuts = np.searchsorted(np.cumsum(counts), ranks).clip(max=cuts[-1])
        cuts = np.union1d(
            quantile_cuts, np.argsort(np.diff(values), kind="stable")[-n_gaps:]
        )
    midpoints = (values[cuts].astype(float) + values[cuts + 1]) / 2
    return np.pad(midpoints, (0, N_BINS - len(cuts)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    signs: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, ...]:
    """Grow a tree level-wise. Return split features, split bins, leaf values and each row's leaf.

    A split on a constrained feature must keep its child values in monotonic order, and their
    midpoint bounds the values of all descendants.
    """
    row_ids, node = np.arange(len(gradients)), np.zeros(len(gradients), np.intp)
    lower = np.full(1, -np.inf)
    upper = np.full(1, np.inf)
    features, bins = [], []
    for level in range(params.depth):
        n_nodes = 2**level
        histograms = [
            [
                np.bincount(bin_ids, weights, n_nodes * N_BINS)
                for weights in (gradients, hessians)
            ]
            for bin_ids in binned + node * N_BINS
        ]
        left_sums = (
            np.reshape(histograms, (-1, 2, n_nodes, N_BINS))
            .transpose(1, 2, 0, 3)
            .cumsum(axis=3)
        )
        # Both sums are indexed by (side, node, feature, bin). The last bin sends every row left.
        grad_sum, hess_sum = np.stack(
            [left_sums, left_sums[..., -1:] - left_sums], axis=1
        )
        values = np.clip(
            -grad_sum / (hess_sum + params.ridge),
            lower[:, None, None],
            upper[:, None, None],
        )
        gains = -(values * (2 * grad_sum + (hess_sum + params.ridge) * values)).sum(
            axis=0
        )
        gains -= gains[..., -1:] + params.min_gain
        is_monotonic = signs[:, None] * (values[1] - values[0]) >= 0
        gains[~is_monotonic | (hess_sum.min(axis=0) < params.min_weight)] = -np.inf
        gains[:, 0, -1] = 0
        feature, split_bin = np.divmod(
            gains.reshape(n_nodes, -1).argmax(axis=1), N_BINS
        )
        child_values = values[:, np.arange(n_nodes), feature, split_bin].T
        child_signs = np.outer(
            np.where(split_bin < N_BINS - 1, signs[feature], 0), [-1, 1]
        )
        midpoint = child_values.mean(axis=1, keepdims=True)
        lower = np.where(child_signs > 0, midpoint, lower[:, None]).ravel()
        upper = np.where(child_signs < 0, midpoint, upper[:, None]).ravel()
        node = 2 * node + (binned[feature[node], row_ids] > split_bin[node])
        features.append(feature)
        bins.append(split_bin)
    return np.concatenate(features), np.concatenate(bins), child_values.ravel(), node
