"""Logistic calibration of raw model outputs into probabilities."""

import numpy as np

_NEWTON_STEPS = 30
_L2_PENALTY = 0.1


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit one weight per column of `features` using Newton's method on Platt's smoothed targets."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ weights)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, features.T @ (targets - probabilities) - _L2_PENALTY * weights
        )
    return weights
