"""Two-pass cross-validation and hyperparameter sweeps for linear models.

The first pass aggregates the moments of each fold, from which any model on any set of folds can be solved. The second
scores all those models at once. A sweep of 100 folds by 25 feature counts therefore costs two scans, not thousands.
"""

from collections.abc import Callable, Hashable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.batches import reduce_batches
from tabloom.features.components import compute_principal_axes
from tabloom.functions.arrays import (
    FEATURES,
    append_to_features,
    iter_row_chunks,
    to_matrix,
)
from tabloom.functions.sql import column
from tabloom.models.linear import COLLINEARITY_TOLERANCE, ridge, solve_linear
from tabloom.operators.correlation import select_top
from tabloom.operators.evaluation import with_classification_metrics
from tabloom.operators.moments import (
    Moments,
    compute_moments_by_group,
    pool_moments,
    safe_reciprocal,
)
from tabloom.runtime import run_concurrently, create_local_dataframe


class _FoldModel(NamedTuple):
    fold: Hashable
    weights: np.ndarray
    intercept: float


def _pool_training_moments(
    fold_moments: Mapping[Hashable, Moments],
) -> dict[Hashable, Moments]:
    if len(fold_moments) < 2:
        raise ValueError("Validation needs rows in at least two folds")
    return {
        fold: pool_moments(
            [moments for other, moments in fold_moments.items() if other != fold]
        )
        for fold in fold_moments
    }


def _sum_metrics(
    df: DataFrame,
    label: str,
    fold: Column,
    models: Sequence[_FoldModel],
    metrics_fn: Callable[[np.ndarray, np.ndarray], list[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum each metric per model, separately over its training rows and its validation fold."""
    folds, weights, intercepts = map(np.array, zip(*models))

    def aggregate_batch(batch):
        matrix = to_matrix(batch.column(0))
        row_folds = batch.column(1).to_numpy(zero_copy_only=False)
        sums = 0.0
        for chunk in iter_row_chunks(len(matrix), len(folds)):
            values = np.stack(
                metrics_fn(
                    matrix[chunk, :-1] @ weights.T + intercepts, matrix[chunk, -1:]
                )
            )
            row_indices, model_indices = np.nonzero(row_folds[chunk, None] == folds)
            validation_sums = np.stack(
                [
                    np.bincount(model_indices, metric, len(folds))
                    for metric in values[:, row_indices, model_indices]
                ]
            )
            sums = sums + np.stack(
                [values.sum(axis=1) - validation_sums, validation_sums]
            )
        return sums

    return tuple(
        reduce_batches(
            df.select(append_to_features(label).alias("values"), fold.alias("fold")),
            aggregate_batch,
            np.add,
        )
    )


def cross_validate_ridge_classifier(
    df: DataFrame, label: str, fold: Column, alpha: float = 1.0
) -> DataFrame:
    """Return a ridge classifier's metrics per ``fold``, on the validation rows (``validating``) and the training rows.

    Each fold's model standardises the features using only its training folds.
    """
    signed_df = df.withColumn("_sign", 2 * column(label) - 1)
    models = [
        _FoldModel(
            fold_id, *solve_linear(moments, ridge(alpha), moments.inverse_std[:-1])
        )
        for fold_id, moments in _pool_training_moments(
            compute_moments_by_group(signed_df, append_to_features("_sign"), fold)
        ).items()
    ]

    def compute_confusion_masks(scores, signs):
        predicted, actual = scores > 0, signs > 0
        return [
            predicted & actual,
            predicted & ~actual,
            ~predicted & actual,
            ~predicted & ~actual,
        ]

    rows = [
        (model.fold, is_validation, *map(int, counts))
        for is_validation, sums in zip(
            (False, True),
            _sum_metrics(signed_df, "_sign", fold, models, compute_confusion_masks),
        )
        for model, counts in zip(models, sums.T)
    ]
    schema = "fold int, validating boolean, tp bigint, fp bigint, fn bigint, tn bigint"
    return with_classification_metrics(
        create_local_dataframe(df.sparkSession, rows, schema)
    )


def feature_count_sweep(
    df: DataFrame,
    label: str,
    feature_names: Sequence[str],
    fold: Column,
    feature_counts: Sequence[int],
) -> DataFrame:
    """Return the mean RMSLE across folds for least squares on the ``n_features`` most correlated with the target.

    The target must be non-negative. Features are scaled to unit range, which affects the weights only when features
    are collinear. Negative predictions are clipped to 0.
    """
    ranges_df = (
        df.select(F.posexplode(FEATURES))
        .groupBy("pos")
        .agg(F.expr("max(col) - min(col)"))
    )
    fold_moments, ranges = run_concurrently(
        df.sparkSession,
        lambda: compute_moments_by_group(df, append_to_features(label), fold),
        ranges_df.collect,
    )
    train_moments = _pool_training_moments(fold_moments)
    scales = safe_reciprocal(np.array([span for _, span in sorted(ranges)]))
    correlations = pool_moments(list(fold_moments.values())).correlation[-1]
    ranked_names = select_top(
        {
            name: r if scale else None
            for name, r, scale in zip(feature_names, correlations, scales)
        }
    )
    ranked_indices = [feature_names.index(name) for name in ranked_names]
    feature_counts = [count for count in feature_counts if count <= len(ranked_indices)]

    def fit(n_features, fold_id):
        selected = ranked_indices[:n_features]
        weights = np.zeros(len(feature_names))
        weights[selected], intercept = solve_linear(
            train_moments[fold_id].select([*selected, -1]), factors=scales[selected]
        )
        return _FoldModel(fold_id, weights, intercept)

    def squared_log_errors(predicted, actual):
        if (actual < 0).any():
            raise ValueError("Log-scale errors need values of 0 or more")
        return [np.square(np.log((1 + np.maximum(predicted, 0.0)) / (1 + actual)))]

    rows = []
    if feature_counts:
        models = [
            fit(count, fold_id) for count in feature_counts for fold_id in fold_moments
        ]
        errors = [
            np.sqrt(
                np.abs(sums).reshape(len(feature_counts), -1)
                / [moments.n_rows for moments in split.values()]
            ).mean(axis=1)
            for sums, split in zip(
                _sum_metrics(df, label, fold, models, squared_log_errors),
                (train_moments, fold_moments),
            )
        ]
        rows = zip(feature_counts, *errors)
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "n_features int, train_rmsle double, validation_rmsle double",
    )


def component_sweep(
    df: DataFrame, label: str, is_holdout: Column, component_counts: Sequence[int]
) -> DataFrame:
    """Return the holdout MAE of least squares on the top ``n_components`` principal components of the training rows."""
    split_moments = compute_moments_by_group(df, append_to_features(label), is_holdout)
    train_moments = _pool_training_moments(split_moments)[True]
    scales = train_moments.inverse_std[:-1]
    axes, variance_ratios = compute_principal_axes(
        train_moments.select(range(len(scales))), scales
    )
    component_counts = [count for count in component_counts if count <= len(axes)]

    def fit(n_components):
        projection = np.zeros((n_components + 1, len(scales) + 1))
        projection[:-1, :-1], projection[-1, -1] = (
            axes[:n_components]
            * scales
            * (variance_ratios[:n_components, None] > COLLINEARITY_TOLERANCE),
            1.0,
        )
        projected = Moments(
            train_moments.n_rows,
            projection @ train_moments.mean,
            projection @ train_moments.scatter @ projection.T,
        )
        weights, intercept = solve_linear(projected)
        return _FoldModel(True, weights @ projection[:-1, :-1], intercept)

    def absolute_errors(predicted, actual):
        return [np.abs(predicted - actual)]

    _, (errors,) = _sum_metrics(
        df,
        label,
        is_holdout,
        [fit(count) for count in component_counts],
        absolute_errors,
    )
    rows = [
        (count, variance_ratios[:count].sum(), error / split_moments[True].n_rows)
        for count, error in zip(component_counts, errors)
    ]
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "n_components int, explained_share double, holdout_mae double",
    )
