"""Linear models, fitted to convergence from statistics aggregated across partitions.

Squared-error models need one pass over the data. Other losses use Newton's method with one pass per iteration, and
converge in about ten iterations.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.batches import PackedBatches
from tabloom.functions.arrays import (
    SCORE,
    append_to_features,
    iter_row_chunks,
    to_matrix,
    weighted_sum,
)
from tabloom.functions.sql import column
from tabloom.operators.moments import (
    Moments,
    matrix_moments,
    merge_moments,
    compute_moments,
    safe_reciprocal,
)
from tabloom.stages import Fitted, Learner

# Eigenvalues below this fraction of the largest are treated as zero, indicating exact collinearity.
COLLINEARITY_TOLERANCE = 1e-11
MAX_COORDINATE_SWEEPS = 100_000

# Maps raw predictions and targets to the per-row loss and its first and second derivatives.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


class Penalty(NamedTuple):
    """Regularisation strengths for the weights. The intercept is never penalised.

    ``ridge`` times the squared L2 norm is added to the sum of squared errors. ``l1`` times the L1 norm and
    ``l2 / 2`` times the squared L2 norm are added to half the mean squared error.
    """

    ridge: float = 0.0
    l1: float = 0.0
    l2: float = 0.0


NO_PENALTY = Penalty()


def ridge(alpha: float) -> Penalty:
    """Return an L2 penalty, which shrinks all weights."""
    return Penalty(ridge=alpha)


def lasso(alpha: float) -> Penalty:
    """Return an L1 penalty, which shrinks weights and sets small ones to exactly 0."""
    return Penalty(l1=alpha)


def elastic_net(alpha: float, l1_ratio: float) -> Penalty:
    """Return a combined L1 and L2 penalty."""
    return Penalty(l1=alpha * l1_ratio, l2=alpha * (1 - l1_ratio))


def _solve_minimum_norm(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of a symmetric system.

    Rank is determined after scaling the matrix to a unit diagonal, so it does not depend on feature scale.
    """
    scale = safe_reciprocal(np.sqrt(np.diag(matrix)))
    eigvals, eigvecs = np.linalg.eigh(matrix * np.outer(scale, scale))
    is_nonzero = eigvals > COLLINEARITY_TOLERANCE * eigvals.max(initial=0.0)
    solution = scale * (
        eigvecs[:, is_nonzero]
        @ (eigvecs[:, is_nonzero].T @ (scale * rhs) / eigvals[is_nonzero])
    )
    if is_nonzero.all():
        return solution
    null_basis = np.linalg.qr(
        np.where(scale > 0, scale, 1.0)[:, None] * eigvecs[:, ~is_nonzero]
    )[0]
    return np.where(scale > 0, solution - null_basis @ (null_basis.T @ solution), 0.0)


def _coordinate_descent(matrix: np.ndarray, rhs: np.ndarray, l1: float) -> np.ndarray:
    """Minimise an L1-penalised quadratic by coordinate descent (Friedman, Hastie and Tibshirani, 2010)."""
    weights = np.zeros(len(rhs))
    scale = np.sqrt(np.diag(matrix))
    for _ in range(MAX_COORDINATE_SWEEPS):
        previous = weights.copy()
        for j in np.flatnonzero(scale):
            residual_cov = rhs[j] - matrix[j] @ weights + matrix[j, j] * weights[j]
            weights[j] = (
                (residual_cov - np.copysign(l1, residual_cov)) / matrix[j, j]
                if abs(residual_cov) > l1
                else 0.0
            )
        if np.abs(weights - previous) @ scale <= 1e-13 * (np.abs(weights) @ scale):
            return weights
    raise ArithmeticError(f"The fit did not converge in {MAX_COORDINATE_SWEEPS} sweeps")


def solve_linear(
    summary: Moments, penalty: Penalty = NO_PENALTY, factors: np.ndarray | None = None
) -> tuple[np.ndarray, float]:
    """Regress the last column on the others, returning the weights and intercept on the original feature scale.

    The penalty applies to the features scaled by ``factors``. Collinear features get the minimum-norm solution.
    """
    factors = np.ones(len(summary.mean) - 1) if factors is None else factors
    covariance = summary.scatter / summary.n_rows
    shrinkage = penalty.ridge / summary.n_rows + penalty.l2
    matrix = covariance[:-1, :-1] * np.outer(factors, factors) + shrinkage * np.eye(
        len(factors)
    )
    rhs = covariance[:-1, -1] * factors
    scaled_weights = (
        _coordinate_descent(matrix, rhs, penalty.l1)
        if penalty.l1
        else _solve_minimum_norm(matrix, rhs)
    )
    weights = scaled_weights * factors
    return weights, float(summary.mean[-1] - summary.mean[:-1] @ weights)


def logistic_loss(value: np.ndarray, label: np.ndarray) -> tuple:
    """Return the cross-entropy loss and its first two derivatives for 0/1 labels."""
    probability = np.exp(-np.logaddexp(0.0, -value))
    return (
        np.logaddexp(0.0, (1 - 2 * label) * value),
        probability - label,
        probability * (1 - probability),
    )


def squared_hinge_loss(value: np.ndarray, label: np.ndarray) -> tuple:
    """Return the squared hinge loss (margin 1) and its first two derivatives for 0/1 labels."""
    sign = 2 * label - 1
    slack = np.maximum(1 - sign * value, 0.0)
    return slack**2, -2 * sign * slack, 2.0 * (slack > 0)


def pack_examples(df: DataFrame, label: str) -> tuple[PackedBatches, Moments]:
    """Return batches for ``minimise_loss`` (features, then label) with their column means and standard deviations."""
    examples = PackedBatches.of(
        df.select(append_to_features(label).alias("values")),
        lambda batch: to_matrix(batch[0]),
    )
    summary = examples.reduce(
        lambda matrix: matrix_moments(matrix, products=False), merge_moments
    )
    if summary is None:
        raise ValueError("There are no rows to fit on")
    return examples, Moments(*summary)


def minimise_loss(
    examples: PackedBatches,
    loss: Loss,
    derive: Callable[[np.ndarray], np.ndarray],
    l2: float,
    tolerance: float,
    max_passes: int = 60,
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept on the derived features, minimising total loss plus ``l2 / 2 * ||weights||^2``.

    Stop once the predicted relative decrease from a Newton step is within ``tolerance``. Raise ``ArithmeticError`` if
    that takes more than ``max_passes`` passes.
    """

    def add(left, right):
        return tuple(a + b for a, b in zip(left, right))

    def evaluate_objective(coefficients):
        def summarise_batch(matrix):
            sums = (0.0, 0.0, 0.0)
            for chunk in iter_row_chunks(len(matrix), derive(matrix[:1, :-1]).shape[1]):
                targets = matrix[chunk, -1]
                design = np.column_stack(
                    [derive(matrix[chunk, :-1]), np.ones(len(targets))]
                )
                losses, gradients, hessians = loss(
                    design @ np.broadcast_to(coefficients, design.shape[1]), targets
                )
                weighted_design = design * np.sqrt(hessians)[:, None]
                sums = add(
                    sums,
                    (
                        losses.sum(),
                        gradients @ design,
                        weighted_design.T @ weighted_design,
                    ),
                )
            return sums

        sums = examples.reduce(summarise_batch, add)
        penalties = np.append(np.full(len(sums[1]) - 1, l2), 0.0)
        return add(
            sums,
            (
                (penalties * coefficients**2).sum() / 2,
                penalties * coefficients,
                np.diag(penalties),
            ),
        )

    best_coefficients = 0.0
    step = 0.0
    best_objective = np.inf
    for _ in range(max_passes):
        objective, gradient, hessian = evaluate_objective(best_coefficients - step)
        if objective > best_objective:
            step = step / 2
            continue
        best_coefficients = best_coefficients - step
        best_objective = objective
        step = _solve_minimum_norm(hessian, gradient)
        if gradient @ step <= tolerance * max(objective, 1.0):
            solution = best_coefficients - step
            return solution[:-1], float(solution[-1])
    raise ArithmeticError(f"The fit did not converge in {max_passes} passes")


@dataclass
class LinearModel(Fitted):
    """Score rows by a weighted sum of their features, passed through the logistic function if ``logistic``."""

    weights: list[float]
    intercept: float
    logistic: bool = False

    def _transform(self, df: DataFrame) -> DataFrame:
        raw_score = weighted_sum(self.weights, self.intercept)
        return df.withColumn(
            SCORE, 1 / (1 + F.exp(-raw_score)) if self.logistic else raw_score
        )


@dataclass
class LinearRegressor(Learner):
    """Least squares with an intercept and an optional penalty on the standardised weights."""

    label: str
    penalty: Penalty = NO_PENALTY

    def _fit(self, df: DataFrame) -> LinearModel:
        summary = compute_moments(df, append_to_features(self.label))
        weights, intercept = solve_linear(
            summary, self.penalty, summary.inverse_std[:-1]
        )
        return LinearModel(weights.tolist(), intercept)


@dataclass
class RidgeClassifier(Learner):
    """Ridge regression on labels of -1 and +1 with standardised features. A score above 0 means class 1."""

    label: str
    alpha: float = 1.0

    def _fit(self, df: DataFrame) -> LinearModel:
        return LinearRegressor("_sign", ridge(self.alpha)).fit(
            df.withColumn("_sign", 2 * column(self.label) - 1)
        )


def _fit_on_standardised_features(
    df: DataFrame, label: str, loss: Loss, c: float, tolerance: float
) -> tuple[list[float], float]:
    examples, summary = pack_examples(df, label)
    mean = summary.mean[:-1]
    factors = summary.inverse_std[:-1]
    scaled_weights, intercept = minimise_loss(
        examples, loss, lambda rows: (rows - mean) * factors, 1 / c, tolerance
    )
    return (scaled_weights * factors).tolist(), intercept - float(
        mean @ (scaled_weights * factors)
    )


@dataclass
class LogisticClassifier(Learner):
    """Logistic regression on standardised features, minimising ``c * sum(log loss) + ||weights||^2 / 2``."""

    label: str
    c: float = 1.0
    tolerance: float = 1e-10

    def _fit(self, df: DataFrame) -> LinearModel:
        return LinearModel(
            *_fit_on_standardised_features(
                df, self.label, logistic_loss, self.c, self.tolerance
            ),
            logistic=True,
        )


@dataclass
class SupportVectorClassifier(Learner):
    """A linear support-vector machine with squared hinge loss. Rows within a margin of 1 are its support vectors."""

    label: str
    c: float = 1.0
    tolerance: float = 1e-4

    def _fit(self, df: DataFrame) -> LinearModel:
        return LinearModel(
            *_fit_on_standardised_features(
                df, self.label, squared_hinge_loss, self.c, self.tolerance
            )
        )
