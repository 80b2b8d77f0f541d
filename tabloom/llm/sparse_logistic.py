"""Regularised logistic regression on a bounded table of sparse binary features, fitted with Newton-CG."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

MAX_NEWTON_STEPS = 200
# Maximum change to any weight per step; the quadratic approximation of the loss is unreliable beyond this.
MAX_STEP_SIZE = 2.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by Jacobi-preconditioned conjugate gradients, to a relative residual of 1%."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = rhs @ direction
    while error > 1e-4 * initial_error:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return solution


def fit_weights(
    patterns: pa.ListArray,
    counts: np.ndarray,
    positives: np.ndarray,
    penalty: np.ndarray,
) -> np.ndarray:
    """Return the weights ``w`` that minimise the total log loss plus ``w @ penalty @ w / 2``.

    Each pattern lists the active features shared by ``counts`` rows, of which ``positives`` have the label 1.
    """
    rows, columns = (
        np.asarray(indices, np.intp)
        for indices in (patterns.value_parent_indices(), patterns.flatten())
    )

    def sum_by_row(weights):
        return np.bincount(rows, weights[columns], len(patterns))

    def sum_by_feature(values):
        return np.bincount(columns, values[rows], len(penalty))

    def compute_newton_step(weights):
        p = sigmoid(sum_by_row(weights))
        curvatures = counts * p * (1 - p)
        return _solve_conjugate_gradient(
            lambda vector: sum_by_feature(curvatures * sum_by_row(vector))
            + penalty @ vector,
            sum_by_feature(curvatures) + penalty.diagonal(),
            sum_by_feature(counts * p - positives) + penalty @ weights,
        )

    weights = np.zeros(len(penalty))
    for _ in range(MAX_NEWTON_STEPS):
        step = compute_newton_step(weights)
        weights -= step / max(np.abs(step).max() / MAX_STEP_SIZE, 1)
        if np.abs(step).max() < 1e-7:
            return weights.round(6)
    raise ArithmeticError(f"The weights did not converge in {MAX_NEWTON_STEPS} steps")
