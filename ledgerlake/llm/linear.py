"""Linear classifiers trained on the driver from a bounded number of feature vectors."""

from __future__ import annotations

import numpy as np


def sigmoid(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -50, 50)))


def _descend(gradient, like: np.ndarray, smoothness: float, steps: int) -> np.ndarray:
    """Accelerated gradient descent from zero for a convex loss of the given smoothness."""
    w = ahead = np.zeros(like.shape[1], like.dtype)
    for k in range(steps):
        step = ahead - gradient(ahead) / like.dtype.type(smoothness)
        ahead = step + like.dtype.type(k / (k + 3)) * (step - w)
        w = step
    return w


def _with_bias(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), x.dtype)])


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 30.0, steps: int = 120) -> np.ndarray:
    """Weights, bias last, of a linear support vector machine (squared hinge loss); ``y`` is +1 or -1.

    Both classes weigh the same however many rows each has.
    """
    x = _with_bias(x)
    weight = cost * np.where(y > 0, 1 / max(1, (y > 0).sum()), 1 / max(1, (y < 0).sum()))
    weight, y = weight.astype(x.dtype), y.astype(x.dtype)

    def gradient(w):
        return w - 2 * (weight * y * np.maximum(0, 1 - y * (x @ w))) @ x

    return _descend(gradient, x, 1 + 2 * float(weight @ (x * x).sum(1)), steps)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights, bias last, of a ridge-penalised logistic regression; ``y`` is 1 or 0."""
    x = _with_bias(x)
    y = y.astype(x.dtype)

    def gradient(w):
        return x.dtype.type(penalty) * w + (sigmoid(x @ w) - y) @ x / x.dtype.type(len(y))

    return _descend(gradient, x, penalty + float((x * x).sum(1).mean()) / 4, steps)
