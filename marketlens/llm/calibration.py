"""Turns evidence into a score or a decision."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, damping: float = 1e-3) -> tuple[float, float] | None:
    """Offset and slope of the curve through ``n`` rows of class ``y`` (0 or 1) at each ``x``.

    A little damping keeps the slope finite when the classes do not overlap.
    None if only one class has rows.
    """
    if not 0 < (y * n).sum() < n.sum():
        return None
    weight = n / n.sum()
    features = np.stack([np.ones_like(x), x], axis=1)
    beta = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        gradient = features.T @ (weight * (y - p)) - damping * beta
        curvature = (features * (weight * p * (1 - p))[:, None]).T @ features + damping * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += np.clip(step, -2, 2)
        if abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1])


def best_threshold(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> float | None:
    """The limit from which on class 1 is the better guess, for ``n`` rows of class ``y`` (0 or 1) at each ``x``.

    It makes the fewest mistakes and lies halfway between the values around
    it. None if only one class has rows or no limit beats calling all rows 0.
    """
    if not 0 < (y * n).sum() < n.sum():
        return None
    values, at = np.unique(x, return_inverse=True)
    ones, others = np.bincount(at, n * y), np.bincount(at, n * (1 - y))
    mistakes = np.cumsum(ones) - ones + others[::-1].cumsum()[::-1]  # if all from this value on are called 1
    best = int(np.argmin(mistakes))
    if mistakes[best] >= ones.sum():
        return None
    return float(values[max(best - 1, 0)] + values[best]) / 2
