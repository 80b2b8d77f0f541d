"""Scalers for named columns and the feature array. Standardisation uses the population standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.features.impute import compute_column_statistics
from tabloom.functions.arrays import FEATURES, validate_feature_count
from tabloom.functions.sql import literal, number
from tabloom.operators.moments import compute_moments
from tabloom.stages import Fitted, Learner, require_columns


@dataclass
class ColumnScalerModel(Fitted):
    """Write ``(value - offset) / divisor`` to ``<column><suffix>``, without clipping. Missing values stay missing."""

    scales: dict[str, list[float | None]]
    suffix: str

    @property
    def outputs(self) -> list[str]:
        """Output column names."""
        return [name + self.suffix for name in self.scales]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.scales)
        return df.withColumns(
            {
                name
                + self.suffix: F.expr(
                    f"({number(name)} - {literal(offset)}) / {literal(divisor or 1.0)}"
                )
                for name, (offset, divisor) in self.scales.items()
            }
        )


@dataclass
class StandardScaler(Learner):
    """Scale columns to zero mean and unit variance on the training data, where constant columns map to 0."""

    columns: Sequence[str]
    suffix: str = ""

    def _fit(self, df: DataFrame) -> ColumnScalerModel:
        stats_by_column = compute_column_statistics(df, self.columns)
        return ColumnScalerModel(
            {name: [stats.mean, stats.std] for name, stats in stats_by_column.items()},
            self.suffix,
        )


@dataclass
class MinMaxScaler(Learner):
    """Scale columns to [0, 1] on the training data, where constant columns map to 0."""

    columns: Sequence[str]
    suffix: str = ""

    def _fit(self, df: DataFrame) -> ColumnScalerModel:
        scales = {
            name: [stats.low, None if stats.low is None else stats.high - stats.low]
            for name, stats in compute_column_statistics(df, self.columns).items()
        }
        return ColumnScalerModel(scales, self.suffix)


@dataclass
class FeatureScalerModel(Fitted):
    """Replace each value in the feature array with ``(value - mean) * factor``."""

    means: list[float]
    factors: list[float]

    def _transform(self, df: DataFrame) -> DataFrame:
        element_exprs = (
            f"({FEATURES}[{index}] - {literal(mean)}) * {literal(factor)}"
            for index, (mean, factor) in enumerate(zip(self.means, self.factors))
        )
        scaled_expr = f"CAST(array({', '.join(element_exprs)}) AS ARRAY<DOUBLE>)"
        return df.withColumn(
            FEATURES, validate_feature_count(len(self.means), scaled_expr)
        )


@dataclass
class FeatureScaler(Learner):
    """Standardise a feature array with no missing values. Features that are constant in training always map to 0."""

    def _fit(self, df: DataFrame) -> FeatureScalerModel:
        moments = compute_moments(df, FEATURES, products=False)
        return FeatureScalerModel(moments.mean.tolist(), moments.inverse_std.tolist())
