"""Calibrate classifier scores to probabilities with Platt scaling (Platt, 1999)."""

import numpy as np


def fit_sigmoid(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept of the log odds from the positive and negative example counts at each score.

    Labels are smoothed based on class sizes, which keeps the slope finite when the classes are perfectly separable.
    """
    counts = positives + negatives
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    features = np.column_stack([scores, np.ones(len(scores))])

    def loss(params: np.ndarray) -> float:
        logits = features @ params
        return counts @ np.logaddexp(0, logits) - targets @ logits

    params = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(features @ params)
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * probs - targets))
        while loss(params - step) > loss(params):
            step /= 2
        params -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(params[0]), float(params[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))
