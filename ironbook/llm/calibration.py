"""Probabilities from the margins of a classifier."""

from __future__ import annotations

import numpy as np


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def calibrate(margin: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins of unseen rows into log-odds (Platt's method, by Newton steps)."""
    positive = target.sum()
    aim = np.where(target > 0, (positive + 1) / (positive + 2), 1 / (len(target) - positive + 2))
    x, fitted = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ fitted)
        slope = x.T @ (aim - p) - 1e-3 * (fitted - [1, 0])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        fitted = fitted + np.clip(step, -1, 1)
    return max(float(fitted[0]), 0.1), float(fitted[1])
