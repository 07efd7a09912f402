"""Tests for boosted trees with monotonic constraints and for isotonic calibration."""

import numpy as np
import pytest

from reelcast.llm.boosting import BoostingParams, fit_isotonic, fit_trees


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((3000, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 1] < 0.6)
    trees = fit_trees(
        features[:2000], labels[:2000].astype(float), [0, 0, 0], BoostingParams()
    )
    assert ((trees.log_odds(features[2000:]) > 0) == labels[2000:]).mean() > 0.98


@pytest.mark.parametrize("trend", [1, -1])
def test_monotonic_constraint_holds_on_non_monotonic_data(trend):
    rng = np.random.default_rng(2)
    features = rng.random((2000, 2))
    probabilities = 0.5 + 0.4 * np.sin(12 * features[:, 0]) * features[:, 1]
    labels = (rng.random(2000) < probabilities).astype(float)
    grid = np.array(
        [[x, y] for y in np.linspace(0, 1, 20) for x in np.linspace(0, 1, 100)]
    )

    def min_signed_diff(constraints: list[int]) -> float:
        log_odds = fit_trees(
            features, labels, constraints, BoostingParams(depth=4)
        ).log_odds(grid)
        return (trend * np.diff(log_odds.reshape(20, 100))).min()

    assert min_signed_diff([0, 0]) < -0.1 and min_signed_diff([trend, 0]) >= -1e-12


def test_empty_training_set_predicts_zero_log_odds():
    trees = fit_trees(np.empty((0, 2)), np.empty(0), [0, 1], BoostingParams())
    assert trees.log_odds(np.ones((1, 2))).tolist() == [0]


def test_isotonic_fit_pools_adjacent_violators_and_ties():
    calibrator = fit_isotonic(
        np.array([1, 2, 3, 4, 5, 5, 9.0]), np.array([0, 1, 0, 0, 1, 0, 1.0])
    )
    assert calibrator.scores.tolist() == [1, 3, 5, 9]
    assert calibrator(np.array([-5, 3, 5, 7, 50])) == pytest.approx(
        [0, 1 / 3, 0.5, 0.75, 1]
    )
