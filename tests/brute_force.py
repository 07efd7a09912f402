"""NumPy reference implementations of the models and metrics, used to verify the Spark jobs."""

import numpy as np


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def add_intercept(features):
    return np.column_stack([features, np.ones(len(features))])


def _penalty_matrix(design):
    return np.diag([1.0] * (design.shape[1] - 1) + [0.0])


def fit_ridge(features, target, penalty):
    """Return the ridge regression coefficients, followed by the unpenalised intercept."""
    design = add_intercept(features)
    return np.linalg.solve(
        design.T @ design + penalty * _penalty_matrix(design), design.T @ target
    )


def fit_logistic(features, labels, sample_weights=1.0):
    """Return the coefficients and intercept minimising total log loss plus half the squared L2 norm."""
    design = add_intercept(features)
    coefficients = np.zeros(design.shape[1])
    penalty = _penalty_matrix(design)
    for _ in range(100):
        probabilities = sigmoid(design @ coefficients)
        gradient = (
            design.T @ (sample_weights * (probabilities - labels))
            + penalty @ coefficients
        )
        hessian = (
            design.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ design + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    assert np.abs(gradient).max() < 1e-8
    return coefficients


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


def average_precision(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
