"""Single-pass principal component analysis (PCA) of the feature array."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tabloom.functions.arrays import FEATURES, validate_feature_count, map_matrix
from tabloom.operators.correlation import rank_by_magnitude
from tabloom.operators.moments import Moments, compute_moments
from tabloom.stages import Fitted, Learner


def compute_principal_axes(
    moments: Moments, scale_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the principal axes and explained variance ratios of the features scaled by ``scale_factors``.

    Axes are unit row vectors sorted by descending variance, each with a non-negative loading on the first feature.
    """
    variances, eigenvectors = np.linalg.eigh(
        moments.scatter * np.outer(scale_factors, scale_factors)
    )
    axes = eigenvectors.T[::-1]
    variances = np.maximum(variances[::-1], 0.0)
    return np.where(axes[:, :1] < 0, -axes, axes), variances / (variances.sum() or 1.0)


@dataclass
class PCAModel(Fitted):
    """Add a ``components`` column by projecting the centred, scaled features onto the retained principal axes."""

    means: list[float]
    factors: list[float]
    axes: list[list[float]]
    explained_shares: list[float]

    def first_loadings(self, feature_names: Sequence[str]) -> dict[str, float]:
        """Return each feature's absolute loading on the first component."""
        return {
            name: abs(loading)
            for name, loading in zip(feature_names, self.axes[0], strict=True)
        }

    def leading_features(self, feature_names: Sequence[str]) -> list[str]:
        """Return the top k features by absolute loading on the first component, where k is the component count."""
        return rank_by_magnitude(self.first_loadings(feature_names))[: len(self.axes)]

    def _transform(self, df: DataFrame) -> DataFrame:
        means = np.array(self.means)
        projection = (np.array(self.axes) * self.factors).T
        scores = map_matrix(
            validate_feature_count(len(means)),
            lambda rows: (rows - means) @ projection,
            "array<double>",
        )
        return df.withColumn("components", scores)


@dataclass
class PCA(Learner):
    """Fit ``n_components`` components, or by default the fewest whose explained variance exceeds ``variance_share``."""

    n_components: int | None = None
    variance_share: float = 0.95
    standardise: bool = True

    def _fit(self, df: DataFrame) -> PCAModel:
        moments = compute_moments(df, FEATURES)
        scale_factors = (
            moments.inverse_std if self.standardise else np.ones_like(moments.mean)
        )
        axes, variance_ratios = compute_principal_axes(moments, scale_factors)
        k = (
            self.n_components
            or int(
                np.searchsorted(
                    np.cumsum(variance_ratios), self.variance_share, side="right"
                )
            )
            + 1
        )
        return PCAModel(
            moments.mean.tolist(),
            scale_factors.tolist(),
            axes[:k].tolist(),
            variance_ratios[:k].tolist(),
        )
