"""Gradient-boosted trees for binary classification, with monotonic constraints and isotonic calibration.

Spark ML's trees do not support constraints and cannot score inside an Arrow batch. These trees are
fitted on the dense features of a bounded labelled sample and flattened into node arrays, so a task
can score a whole batch with a few array lookups per tree level.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reelcast.config import SEED

_MAX_BINS = 256


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting.

    ``feature_share`` is the fraction of features sampled for each tree. When several features
    separate the data equally well, subsampling makes the model use all of them, not just the first.
    """

    trees: int = 60
    depth: int = 3
    rate: float = 0.2
    leaf_penalty: float = 1.0
    smallest_leaf: int = 3
    feature_share: float = 0.5


@dataclass(frozen=True)
class TreeEnsemble:
    """The nodes of all trees, stored in parallel arrays. A leaf's child indices point to itself."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict log odds with a level-by-level traversal, vectorised over all rows and trees."""
        rows = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            above_threshold = (
                features[rows, self.feature[nodes]] > self.threshold[nodes]
            )
            nodes = np.where(above_threshold, self.right[nodes], self.left[nodes])
        return self.bias + self.value[nodes].sum(axis=1)


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing, piecewise linear mapping from scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: BoostingParams,
) -> TreeEnsemble:
    """Fit a tree ensemble by minimising logistic loss.

    ``constraints`` holds each feature's monotonic constraint: 1 (increasing), -1 (decreasing) or
    0 (none). Empty input yields log odds of 0, and single-class input yields a constant prediction.
    """
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    builder = _TreeBuilder(features, np.array(constraints), settings)
    log_odds = np.full(len(labels), bias)
    roots = []
    rng = np.random.default_rng(SEED)
    for _ in range(settings.trees):
        probability = sigmoid(log_odds)
        roots.append(len(builder.nodes))
        feature_mask = rng.permutation(len(constraints)) < settings.feature_share * len(
            constraints
        )
        log_odds += builder.add_tree(
            labels - probability, probability * (1 - probability), feature_mask
        )
    return TreeEnsemble(
        bias, settings.depth, np.array(roots), *map(np.array, zip(*builder.nodes))
    )


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
    """Fit an isotonic calibrator with the pool adjacent violators algorithm (PAVA).

    Each pool's mean score maps to its positive rate. With empty input, every score maps to 0.
    """
    if not len(scores):
        return IsotonicCalibrator(np.zeros(1), np.zeros(1))
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float]] = []
    for count, positives, score_sum in zip(
        counts, np.bincount(inverse, labels), unique_scores * counts
    ):
        while pools and pools[-1][1] * count >= positives * pools[-1][0]:
            prev_count, prev_positives, prev_score_sum = pools.pop()
            count = count + prev_count
            positives = positives + prev_positives
            score_sum = score_sum + prev_score_sum
        pools.append((count, positives, score_sum))
    count, positives, score_sum = np.array(pools).T
    return IsotonicCalibrator(score_sum / count, positives / count)


class _TreeBuilder:
    """Builds trees from histograms of binned features and stores their nodes in a single list."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, settings: BoostingParams
    ):
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self._features = features
        self._trends = constraints[:, None]
        self._settings = settings
        self._edges = [_compute_bin_edges(column) for column in features.T]
        bins = [
            np.searchsorted(edges, column)
            for edges, column in zip(self._edges, features.T)
        ]
        self._cells = np.column_stack(bins) + _MAX_BINS * np.arange(len(bins))

    def add_tree(
        self, residuals: np.ndarray, hessians: np.ndarray, feature_mask: np.ndarray
    ) -> np.ndarray:
        """Fit one Newton boosting tree on the sampled features and return each row's log-odds update."""
        stats = np.array([residuals, hessians, np.ones(len(residuals))])
        updates = np.empty(len(residuals))

        def build_node(
            rows: np.ndarray, remaining_depth: int, lower: float, upper: float
        ) -> int:
            node_id = len(self.nodes)
            node_stats = stats[:, rows]
            updates[rows] = leaf_value = (
                self._settings.rate * self._fit(node_stats.sum(1), lower, upper)[0]
            )
            self.nodes.append((0, 0.0, node_id, node_id, leaf_value))
            if remaining_depth and (
                split := self._best_split(rows, node_stats, feature_mask, lower, upper)
            ):
                feature, threshold, midpoint = split
                # Under a monotonic constraint, bound both subtrees so their leaf values cannot cross.
                constraint = self._trends[feature, 0]
                bounds = (
                    [(lower, midpoint), (midpoint, upper)][::constraint]
                    if constraint
                    else [(lower, upper)] * 2
                )
                above_threshold = self._features[rows, feature] > threshold
                left = build_node(
                    rows[~above_threshold], remaining_depth - 1, *bounds[0]
                )
                right = build_node(
                    rows[above_threshold], remaining_depth - 1, *bounds[1]
                )
                self.nodes[node_id] = (feature, threshold, left, right, 0.0)
            return node_id

        build_node(np.arange(len(residuals)), self._settings.depth, -np.inf, np.inf)
        return updates

    def _fit(
        self, sums: np.ndarray, lower: float, upper: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal bounded leaf value and its gain, given residual and hessian sums."""
        residual = sums[0]
        hessian = sums[1] + self._settings.leaf_penalty
        value = np.clip(residual / hessian, lower, upper)
        return value, value * (residual - hessian * value / 2)

    def _best_split(
        self,
        rows: np.ndarray,
        stats: np.ndarray,
        feature_mask: np.ndarray,
        lower: float,
        upper: float,
    ) -> tuple[int, float, float] | None:
        bin_ids = self._cells[rows].ravel()
        num_features = len(self._edges)
        histograms = [
            np.bincount(
                bin_ids, np.repeat(stat, num_features), num_features * _MAX_BINS
            )
            for stat in stats
        ]
        left_sums = np.reshape(
            histograms, (len(stats), num_features, _MAX_BINS)
        ).cumsum(axis=2)
        totals = left_sums[:, :, -1:]
        left_value, left_gain = self._fit(left_sums, lower, upper)
        right_value, right_gain = self._fit(totals - left_sums, lower, upper)

        is_valid = (
            np.minimum(left_sums[2], totals[2] - left_sums[2])
            >= self._settings.smallest_leaf
        )
        is_valid &= feature_mask[:, None] & (
            self._trends * (right_value - left_value) >= 0
        )
        gain = is_valid * (left_gain + right_gain - self._fit(totals, lower, upper)[1])
        feature, edge = best = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best] < 1e-6:
            return None
        return (
            feature,
            self._edges[feature][edge],
            (left_value[best] + right_value[best]) / 2,
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges at the midpoints between adjacent distinct values.

    If there are too many, keep those evenly spaced by rank and those in the widest relative gaps.
    """
    unique_values = np.unique(values)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(midpoints) < _MAX_BINS:
        return midpoints
    quantile_indices = np.linspace(0, len(midpoints) - 1, _MAX_BINS * 3 // 4).astype(
        int
    )
    gap_indices = np.argsort(np.diff(unique_values) / np.abs(midpoints).clip(1e-12))[
        1 - _MAX_BINS // 4 :
    ]
    return midpoints[np.union1d(quantile_indices, gap_indices)]
