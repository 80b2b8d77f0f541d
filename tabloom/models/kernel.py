"""RBF kernel regression using random Fourier features (Rahimi and Recht, 2007).

An exact kernel method compares every pair of rows. A fixed set of random Fourier features approximates the same kernel,
so training time is linear in the row count and the model has a fixed size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tabloom.functions.arrays import (
    SCORE,
    validate_feature_count,
    map_matrix,
    iter_row_chunks,
)
from tabloom.functions.draws import DEFAULT_SEED
from tabloom.models.linear import minimise_loss, pack_examples
from tabloom.stages import Fitted, Learner

# Residuals beyond this many standard deviations of the target are penalised linearly.
HUBER_WIDTH = 0.1


def _huber_loss(value: np.ndarray, target: np.ndarray) -> tuple:
    scale = np.maximum(np.abs(value - target), HUBER_WIDTH)
    return (
        ((value - target) ** 2 / scale + scale - HUBER_WIDTH) / 2,
        (value - target) / scale,
        1 / scale,
    )


def _squared_loss(value: np.ndarray, target: np.ndarray) -> tuple:
    return (value - target) ** 2 / 2, value - target, np.ones(len(value))


def _score_fourier_features(
    rows: np.ndarray,
    frequencies: np.ndarray,
    phases: np.ndarray,
    amplitudes: np.ndarray,
) -> np.ndarray:
    """Score each row, avoiding matrix multiplication so that equal rows get bitwise-identical scores."""
    scores = np.empty(len(rows))
    for chunk in iter_row_chunks(len(rows), len(phases)):
        scores[chunk] = (
            np.cos(np.einsum("ij,kj->ik", rows[chunk], frequencies) + phases)
            * amplitudes
        ).sum(axis=1)
    return scores


@dataclass
class WaveModel(Fitted):
    """Score rows by ``intercept + sum(amplitude * cos(frequency . features + phase))``."""

    frequencies: list[list[float]]
    phases: list[float]
    amplitudes: list[float]
    intercept: float

    def plus(self, other: "WaveModel") -> "WaveModel":
        """Return a model whose score is the sum of both models' scores."""
        return WaveModel(
            self.frequencies + other.frequencies,
            self.phases + other.phases,
            self.amplitudes + other.amplitudes,
            self.intercept + other.intercept,
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        frequencies, phases, amplitudes = map(
            np.array, (self.frequencies, self.phases, self.amplitudes)
        )
        score_batch = partial(
            _score_fourier_features,
            frequencies=frequencies,
            phases=phases,
            amplitudes=amplitudes,
        )
        raw_score = map_matrix(
            validate_feature_count(frequencies.shape[1]), score_batch, "double"
        )
        return df.withColumn(SCORE, raw_score + self.intercept)


@dataclass
class KernelRegressor(Learner):
    """Regression with the RBF kernel ``exp(-gamma * squared distance)`` on standardised features.

    ``gamma`` defaults to ``1 / n_features``. If ``robust`` is set, Huber loss limits the influence of outliers in the
    target. ``c`` is the inverse regularisation strength, so larger values fit the data more closely.
    """

    label: str
    gamma: float | None = None
    waves: int = 128
    c: float = 1.0
    robust: bool = True
    seed: int = DEFAULT_SEED

    def _fit(self, df: DataFrame) -> WaveModel:
        examples, summary = pack_examples(df, self.label)
        n_features = len(summary.mean) - 1
        target_mean = summary.mean[-1]
        target_std = summary.std[-1] or 1.0
        frequency_std = np.sqrt(2 * (self.gamma or 1 / max(n_features, 1)))
        frequencies = (
            np.random.default_rng(self.seed).normal(
                0, frequency_std, (self.waves, n_features)
            )
            * summary.inverse_std[:-1]
        )
        projected_mean = frequencies @ summary.mean[:-1]
        norm = np.sqrt(self.waves)
        base_loss = _huber_loss if self.robust else _squared_loss

        def compute_fourier_features(rows):
            # Single precision is sufficient for the basis and makes the trigonometric functions several times faster.
            angles = (rows @ frequencies.T - projected_mean).astype(np.float32)
            return np.hstack([np.cos(angles), np.sin(angles)]) / norm

        def compute_loss(value, target):
            return base_loss(value, (target - target_mean) / target_std)

        # One Newton step minimises a squared loss exactly.
        tolerance = 1e-2 if self.robust else np.inf
        weights, intercept = minimise_loss(
            examples, compute_loss, compute_fourier_features, 1 / self.c, tolerance
        )
        cos_weights, sin_weights = np.split(weights * target_std / norm, 2)
        phases = -projected_mean - np.arctan2(sin_weights, cos_weights)
        amplitudes = np.hypot(cos_weights, sin_weights)
        return WaveModel(
            frequencies.tolist(),
            phases.tolist(),
            amplitudes.tolist(),
            float(target_mean + target_std * intercept),
        )
