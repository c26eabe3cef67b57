"""Logistic regression for training sets that fit in memory."""

from __future__ import annotations

import numpy as np

_MAX_NEWTON_STEPS = 50


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray | float,
    importance: np.ndarray | float = 1.0,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit MAP weights with damped Newton steps, under a unit Gaussian centered on ``prior``.

    ``targets`` are probabilities and ``importance`` holds the sample weights. With no training
    examples, return the prior, which defaults to zero.
    """
    prior = np.zeros(features.shape[1]) if prior is None else prior

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        cross_entropy = importance * (np.logaddexp(0, log_odds) - targets * log_odds)
        return cross_entropy.sum() + np.square(weights - prior).sum() / 2

    weights = prior.astype(float)
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (importance * (predicted - targets)) + weights - prior
        hessian = (features.T * (importance * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + np.eye(len(weights)), gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    return weights
