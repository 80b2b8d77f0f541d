"""Missing value imputation using values learned from the training data."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.batches import PackedBatches, reduce_batches
from tabloom.functions.arrays import feature_array, map_matrix, to_matrix
from tabloom.functions.sql import literal, number, quote
from tabloom.models.linear import NO_PENALTY, Penalty, solve_linear
from tabloom.operators.moments import (
    EMPTY_MOMENTS,
    Moments,
    matrix_moments,
    merge_moments,
)
from tabloom.operators.profile import category_counts, unpivot_numeric
from tabloom.runtime import run_concurrently
from tabloom.stages import Fitted, Learner, require_columns

# Checkpoint the imputed values after this many regression steps to limit how many each pass has to replay.
MAX_REPLAYED_STEPS = 20


class ColumnStatistics(NamedTuple):
    """Statistics of a column's non-missing values; ``std`` is the population standard deviation."""

    n_gaps: int = 0
    mean: float | None = None
    std: float | None = None
    low: float | None = None
    high: float | None = None


def compute_column_statistics(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStatistics]:
    """Compute numeric column statistics in one pass. Constant columns get an exact mean and a ``std`` of exactly 0."""
    stats_df = (
        unpivot_numeric(df, columns)
        .groupBy("column_name")
        .agg(
            F.expr("count_if(value IS NULL)"),
            F.expr("if(min(value) = max(value), min(value), avg(value))"),
            F.expr("if(min(value) = max(value), 0D, stddev_pop(value))"),
            F.expr("min(value)"),
            F.expr("max(value)"),
        )
    )
    stats_by_column = {
        name: ColumnStatistics(*values) for name, *values in stats_df.collect()
    }
    return {name: stats_by_column.get(name, ColumnStatistics()) for name in columns}


@dataclass
class ImputerModel(Fitted):
    """Fill each column's missing values with a constant. Numeric columns are cast to double."""

    values: dict[str, float | str | None]

    @property
    def outputs(self) -> list[str]:
        """Output column names."""
        return list(self.values)

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.values)
        dtypes = dict(df.dtypes)
        input_exprs = {
            name: quote(name) if dtypes[name] == "string" else number(name)
            for name in self.values
        }
        return df.withColumns(
            {
                name: F.expr(f"coalesce({input_exprs[name]}, {literal(value)})")
                for name, value in self.values.items()
            }
        )


@dataclass
class MeanImputer(Learner):
    """Impute missing numeric values with the training mean. All-missing columns use ``fallback``, or stay null."""

    columns: Sequence[str]
    fallback: float | None = None

    def _fit(self, df: DataFrame) -> ImputerModel:
        means = {
            name: stats.mean
            for name, stats in compute_column_statistics(df, self.columns).items()
        }
        return ImputerModel(
            {
                name: self.fallback if mean is None else mean
                for name, mean in means.items()
            }
        )


@dataclass
class ModeImputer(Learner):
    """Impute null strings with the training mode, breaking ties by the smallest value. Supports any cardinality."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> ImputerModel:
        counts_df = category_counts(df, self.columns).filter("value IS NOT NULL")
        modes = dict(
            counts_df.groupBy("column_name")
            .agg(F.expr("min_by(value, struct(-n_rows, value))"))
            .collect()
        )
        return ImputerModel({name: modes.get(name) for name in self.columns})


def _initialize_imputation(
    values: np.ndarray, means: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-imputed values and the missing value mask, both transposed to (n_columns, n_rows)."""
    missing_mask = np.isnan(values)
    return np.where(missing_mask, means, values).T.copy(), missing_mask.T.copy()


def _apply_regression_steps(
    state: tuple, steps: Sequence, floor: float | None
) -> tuple[np.ndarray, np.ndarray]:
    """Apply regression steps in order. Each is (target index, intercept, weights), with a weight of 0 on the target."""
    imputed, missing_mask = state[0].copy(), state[1]
    for target, intercept, weights in steps:
        predicted = sum(
            (weight * values for weight, values in zip(weights, imputed) if weight),
            intercept,
        )
        np.putmask(
            imputed[target],
            missing_mask[target],
            predicted if floor is None else np.maximum(predicted, floor),
        )
    return imputed, missing_mask


def _impute_values(
    values: np.ndarray, means: Sequence[float], steps: Sequence, floor: float | None
) -> np.ndarray:
    imputed = _apply_regression_steps(
        _initialize_imputation(values, means), steps, floor
    )[0].T
    return imputed if floor is None else np.maximum(imputed, floor)


def _compute_step_statistics(
    state: tuple, steps: Sequence, floor: float | None, target: int
) -> tuple[tuple, float]:
    """Apply ``steps`` and return the statistics for the next regression and the convergence check.

    These are the moments of the rows where ``target`` is observed and the maximum per-row change in the last sweep.
    """
    sweep_start = max(0, len(steps) - len(state[0]))
    before = _apply_regression_steps(state, steps[:sweep_start], floor)
    after, missing_mask = _apply_regression_steps(before, steps[sweep_start:], floor)
    return (
        matrix_moments(after.compress(~missing_mask[target], axis=1).T),
        np.abs(after - before[0]).sum(axis=0).max(),
    )


def _merge_step_statistics(left: tuple, right: tuple) -> tuple[tuple, float]:
    return merge_moments(left[0], right[0]), max(left[1], right[1])


@dataclass
class IterativeImputerModel(Fitted):
    """Initialize missing values with the column means, then apply the fitted regression steps in order."""

    columns: list[str]
    means: list[float]
    steps: list
    floor: float | None

    @property
    def outputs(self) -> list[str]:
        """Output column names."""
        return self.columns

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.columns)
        impute = partial(
            _impute_values, means=self.means, steps=self.steps, floor=self.floor
        )
        imputed_df = df.withColumn(
            "_filled", map_matrix(feature_array(self.columns), impute, "array<double>")
        )
        imputed_cols = {
            name: F.expr(f"_filled[{index}]") for index, name in enumerate(self.columns)
        }
        return imputed_df.withColumns(imputed_cols).drop("_filled")


@dataclass
class IterativeImputer(Learner):
    """Impute missing values by repeatedly regressing each column on the others until convergence.

    Each sweep visits the columns in ascending order of missing count. Fitting stops once every row's summed absolute
    change in a sweep is below ``tolerance`` times the largest observed magnitude. ``floor`` is an optional lower bound
    on the values. All-missing columns are skipped, as are complete columns if ``only_incomplete`` is set.

    Complete rows never change, so their moments are computed once; later passes read only the incomplete rows.
    """

    columns: Sequence[str]
    penalty: Penalty = NO_PENALTY
    max_sweeps: int = 10
    tolerance: float = 1e-3
    floor: float | None = None
    only_incomplete: bool = False

    def _fit(self, df: DataFrame) -> IterativeImputerModel:
        stats_by_column = {
            name: stats
            for name, stats in compute_column_statistics(df, self.columns).items()
            if stats.mean is not None and (stats.n_gaps or not self.only_incomplete)
        }
        means = [stats.mean for stats in stats_by_column.values()]
        return IterativeImputerModel(
            list(stats_by_column),
            means,
            self._learn_steps(df, stats_by_column) if stats_by_column else [],
            self.floor,
        )

    def _learn_steps(
        self, df: DataFrame, stats_by_column: dict[str, ColumnStatistics]
    ) -> list:
        column_stats = list(stats_by_column.values())
        order = sorted(
            range(len(stats_by_column)), key=lambda index: column_stats[index].n_gaps
        )
        threshold = self.tolerance * max(
            max(-stats.low, stats.high) for stats in column_stats
        )
        complete_moments, incomplete = _separate_complete_rows(
            df, list(stats_by_column), [stats.mean for stats in column_stats]
        )
        steps, n_applied = [], 0
        for sweep in range(self.max_sweeps):
            for target in order:
                pending = {"steps": steps[n_applied:], "floor": self.floor}
                step_stats = incomplete.reduce(
                    partial(_compute_step_statistics, **pending, target=target),
                    _merge_step_statistics,
                )
                observed_moments, max_change = step_stats or (EMPTY_MOMENTS, 0.0)
                if (
                    target == order[0]
                    and sweep
                    and (max_change < threshold or not max_change)
                ):
                    return steps
                if target == order[0] and len(steps) - n_applied >= MAX_REPLAYED_STEPS:
                    incomplete = incomplete.updated(
                        partial(_apply_regression_steps, **pending)
                    )
                    n_applied = len(steps)
                predictors = [
                    index for index in range(len(stats_by_column)) if index != target
                ]
                moments = Moments(
                    *merge_moments(complete_moments, observed_moments)
                ).select([*predictors, target])
                weights, intercept = solve_linear(moments, self.penalty)
                steps.append(
                    [target, intercept, np.insert(weights, target, 0.0).tolist()]
                )
        return steps


def _separate_complete_rows(
    df: DataFrame, columns: list[str], means: list[float]
) -> tuple[tuple, PackedBatches]:
    """Return the moments of the complete rows, and the incomplete rows as mean-imputed packed batches."""
    has_missing = F.expr(" OR ".join(f"{number(name)} IS NULL" for name in columns))
    values = feature_array(columns)
    complete_df, incomplete_df = (
        df.filter(condition).select(values.alias("values"))
        for condition in (~has_missing, has_missing)
    )
    complete_moments, incomplete_batches = run_concurrently(
        df.sparkSession,
        lambda: reduce_batches(
            complete_df,
            lambda batch: matrix_moments(to_matrix(batch.column(0))),
            merge_moments,
        ),
        lambda: PackedBatches.of(
            incomplete_df,
            lambda batch: _initialize_imputation(to_matrix(batch.column(0)), means),
        ),
    )
    return complete_moments or EMPTY_MOMENTS, incomplete_batches
