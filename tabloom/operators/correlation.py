"""Correlation analysis, collinearity detection and correlation-based feature selection."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.batches import reduce_batches
from tabloom.functions.arrays import feature_array, to_matrix
from tabloom.functions.sql import number, stack
from tabloom.operators.moments import (
    Moments,
    compute_moments,
    compute_moments_by_group,
    safe_reciprocal,
)
from tabloom.operators.schema import fields_by_label
from tabloom.runtime import create_local_dataframe

# Round scores to this many decimals before ranking, so floating-point summation order cannot reorder ties.
RANK_DECIMALS = 9
# A residual at or below this fraction of the total sum of squares indicates exact linear dependence.
EXACT_FIT_TOLERANCE = 1e-10


def _get_column_labels(df: DataFrame, columns: Sequence[str]) -> list[str]:
    labels = {field.name: label for label, field in fields_by_label(df.schema).items()}
    return [labels[name] for name in columns]


def _pairwise_moments(batch) -> tuple:
    """Compute moment matrices whose entry (i, j) summarizes column i over rows where neither i nor j is missing."""
    matrix = to_matrix(batch.column(0))
    is_valid = ~np.isnan(matrix)
    mask = is_valid.astype(float)
    n_rows = mask.T @ mask
    shift = np.nansum(matrix, axis=0) * safe_reciprocal(np.diag(n_rows))
    shifted = np.where(is_valid, matrix - shift, 0.0)
    sums = shifted.T @ mask
    mean = sums * safe_reciprocal(n_rows)

    def get_bounds(rows):
        return np.fmin.reduce(rows, initial=np.inf), np.fmax.reduce(
            rows, initial=-np.inf
        )

    batch_bounds = get_bounds(matrix)
    low, high = np.stack(
        [
            batch_bounds if rows.all() else get_bounds(matrix[rows])
            for rows in is_valid.T
        ],
        axis=-1,
    )
    sum_squares = np.square(shifted).T @ mask - sums * mean
    cross_products = shifted.T @ shifted - sums * mean.T
    return n_rows, mean + shift[:, None], sum_squares, cross_products, low, high


def _merge_pairwise_moments(left: tuple, right: tuple) -> tuple:
    n_rows, means, sum_squares, cross_products, lows, highs = zip(left, right)
    delta = means[1] - means[0]
    right_weight = n_rows[1] * safe_reciprocal(sum(n_rows))
    return (
        sum(n_rows),
        means[0] + delta * right_weight,
        sum(sum_squares) + delta * delta * n_rows[0] * right_weight,
        sum(cross_products) + delta * delta.T * n_rows[0] * right_weight,
        np.minimum(*lows),
        np.maximum(*highs),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson ``r`` for every ordered pair of columns in one pass, using pairwise-complete rows.

    ``r`` is null where either column is constant on those rows.
    """
    moments = reduce_batches(
        df.select(feature_array(columns).alias("values")),
        _pairwise_moments,
        _merge_pairwise_moments,
    )
    n_rows, _, sum_squares, cross_products, low, high = moments or np.zeros(
        (6, len(columns), len(columns))
    )
    is_defined = (low < high) & (low < high).T
    r = np.clip(
        (cross_products + cross_products.T)
        / 2
        * safe_reciprocal(np.sqrt(np.abs(sum_squares * sum_squares.T))),
        -1.0,
        1.0,
    )
    labels = list(enumerate(_get_column_labels(df, columns)))
    rows = [
        (a, b, int(n_rows[i, j]), r[i, j] if is_defined[i, j] else None)
        for i, a in labels
        for j, b in labels
    ]
    return create_local_dataframe(
        df.sparkSession,
        rows,
        "column_a string, column_b string, n_rows bigint, r double",
    )


def target_correlations(
    df: DataFrame, columns: Sequence[str], target: str
) -> dict[str, float | None]:
    """Map each column label to its Pearson r with the target over pairwise-complete rows, or None if undefined."""
    long_df = df.selectExpr(
        stack(dict(enumerate(map(number, columns))), "position", "x"),
        f"{number(target)} AS y",
    )
    r = "if(min(x) < max(x) AND min(y) < max(y), try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), NULL)"
    correlations = dict(
        long_df.filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("position")
        .agg(F.expr(r))
        .collect()
    )
    return {
        label: correlations.get(position)
        for position, label in enumerate(_get_column_labels(df, columns))
    }


def rank_by_magnitude(scores: Mapping[str, float | None]) -> list[str]:
    """Sort names by descending absolute score, breaking ties by name and placing undefined scores last."""
    return sorted(
        scores,
        key=lambda name: (
            scores[name] is None,
            -round(abs(scores[name] or 0), RANK_DECIMALS),
            name,
        ),
    )


def select_by_threshold(
    scores: Mapping[str, float | None], threshold: float, inclusive: bool = True
) -> list[str]:
    """Return names, in input order, whose absolute score exceeds the threshold (or equals it, if ``inclusive``)."""
    abs_scores = {
        name: abs(score) for name, score in scores.items() if score is not None
    }
    return [
        name
        for name, score in abs_scores.items()
        if score > threshold or (inclusive and score == threshold)
    ]


def select_top(scores: Mapping[str, float | None], n: int | None = None) -> list[str]:
    """Return the top ``n`` names by absolute score, skipping None. A negative ``n`` drops that many from the bottom."""
    return [name for name in rank_by_magnitude(scores) if scores[name] is not None][:n]


def find_collinear_columns(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.8
) -> dict[str, list[str]]:
    """Map each column label to the later columns with ``abs(r) > threshold``. Assumes no missing values."""
    is_collinear = np.triu(
        np.abs(compute_moments(df, feature_array(columns)).correlation) > threshold, 1
    )
    labels = _get_column_labels(df, columns)
    return {
        label: [labels[j] for j in np.flatnonzero(row)]
        for label, row in zip(labels, is_collinear)
    }


def drop_collinear(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.8
) -> DataFrame:
    """Drop the first column of every collinear pair."""
    collinear_columns = find_collinear_columns(df, columns, threshold).values()
    return df.drop(
        *(name for name, correlated in zip(columns, collinear_columns) if correlated)
    )


def variance_inflation_factors(
    df: DataFrame, columns: Sequence[str], intercept: bool = False
) -> DataFrame:
    """Compute each column's VIF, 1 / (1 - R^2) of its regression on the others, in one pass. Assumes no missing values.

    Without an ``intercept``, R^2 is centred only when the other columns span a constant. The factor is null for a
    column that has no variation or is an exact linear combination of the others.
    """
    zero_moments = Moments(
        1, np.zeros(len(columns)), np.zeros((len(columns), len(columns)))
    )
    moments = compute_moments_by_group(df, feature_array(columns), F.lit(0)).get(
        0, zero_moments
    )
    eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation)
    # Build a small matrix with the same column inner products as the data: the centred columns plus a row of means.
    centred = (
        np.sqrt(np.where(eigenvalues > 1e-13, eigenvalues, 0.0))[:, None]
        * eigenvectors.T
        * moments.std
    )
    design = np.vstack([centred, moments.mean])
    design *= safe_reciprocal(np.linalg.norm(design, axis=0))
    constant = np.eye(len(design))[-1]

    def compute_rss(regressors, target):
        return np.square(
            target
            - regressors
            @ np.linalg.lstsq(regressors, target, rcond=EXACT_FIT_TOLERANCE)[0]
        ).sum()

    rows = []
    for position, label in enumerate(_get_column_labels(df, columns)):
        feature, regressors = design[:, position], np.delete(design, position, axis=1)
        regressors = (
            np.column_stack([regressors, constant]) if intercept else regressors
        )
        tss = np.square(
            feature[:-1]
            if compute_rss(regressors, constant) <= EXACT_FIT_TOLERANCE
            else feature
        ).sum()
        rss = compute_rss(regressors, feature)
        rows.append(
            (
                label,
                (
                    max(1.0, tss / rss)
                    if tss > 0 and rss > EXACT_FIT_TOLERANCE * tss
                    else None
                ),
            )
        )
    return create_local_dataframe(df.sparkSession, rows, "feature string, vif double")
