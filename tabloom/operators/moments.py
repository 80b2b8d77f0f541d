"""Means and cross-products of an array column, computed in a single pass.

These ``d x d`` sufficient statistics determine least squares, ridge, lasso, principal components and variance inflation
factors, so the data is scanned once regardless of how many models are fitted.
"""

from collections.abc import Callable, Hashable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from tabloom.batches import reduce_batches
from tabloom.functions.arrays import iter_row_chunks, to_matrix
from tabloom.functions.sql import column

EMPTY_MOMENTS = (0, None, None)


class Moments(NamedTuple):
    """Row count, column means and centred sums of products. A constant column has a scatter of exactly 0.

    ``scatter`` is the full scatter matrix, or only its diagonal if cross-products were not requested.
    """

    n_rows: int
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def std(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(
            (self.scatter if self.scatter.ndim == 1 else np.diag(self.scatter))
            / self.n_rows
        )

    @property
    def inverse_std(self) -> np.ndarray:
        """Scale factors that standardise the centred columns; 0 for constant columns."""
        return safe_reciprocal(self.std)

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix; 0 for entries involving a constant column."""
        return self.scatter / self.n_rows * np.outer(self.inverse_std, self.inverse_std)

    def select(self, indices: Sequence[int]) -> "Moments":
        """Return the moments of the columns at ``indices``, in the given order."""
        indices = list(indices)
        return Moments(
            self.n_rows, self.mean[indices], self.scatter[np.ix_(indices, indices)]
        )


def safe_reciprocal(values: np.ndarray) -> np.ndarray:
    """Return the element-wise reciprocal, with 0 where the input is 0."""
    return np.divide(
        1.0, values, out=np.zeros_like(values, dtype=float), where=values != 0
    )


def matrix_moments(matrix: np.ndarray, products: bool = True) -> tuple:
    """Compute the ``Moments`` fields for a single, possibly empty, batch of rows."""
    # Shifting by the first row keeps the mean of a constant column exact.
    mean = (
        matrix[0] + (matrix - matrix[0]).mean(axis=0)
        if len(matrix)
        else np.zeros(matrix.shape[1])
    )
    if np.isnan(mean).any():
        raise ValueError("Fill the gaps before fitting")
    centred = matrix - mean
    return (
        len(matrix),
        mean,
        centred.T @ centred if products else np.square(centred).sum(axis=0),
    )


def merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    (n_left, mean_left, scatter_left), (n_right, mean_right, scatter_right) = (
        left,
        right,
    )
    if not n_left or not n_right:
        return tuple(left if n_left else right)
    n_rows = n_left + n_right
    delta = mean_right - mean_left
    scatter_between = (
        np.outer(delta, delta) if scatter_left.ndim == 2 else delta**2
    ) * (n_left * n_right / n_rows)
    return (
        n_rows,
        mean_left + delta * (n_right / n_rows),
        scatter_left + scatter_right + scatter_between,
    )


def compute_moments(
    df: DataFrame,
    array_col: str | Column,
    products: bool = True,
    derive: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> Moments:
    """Compute the moments of an array column with no missing values, after applying ``derive`` on the executors."""

    def summarise_batch(batch):
        matrix = to_matrix(batch.column(0))
        chunks = iter_row_chunks(len(matrix), derive(matrix[:1]).shape[1])
        return reduce(
            merge_moments,
            (matrix_moments(derive(matrix[chunk]), products) for chunk in chunks),
        )

    summary = reduce_batches(
        df.select(column(array_col).alias("values")), summarise_batch, merge_moments
    )
    if summary is None:
        raise ValueError("There are no rows to fit on")
    return Moments(*summary)


def compute_moments_by_group(
    df: DataFrame, array_col: str | Column, group_col: str | Column
) -> dict[Hashable, Moments]:
    """Compute moments per value of a low-cardinality column, such as a fold id, in one pass without a shuffle."""

    def summarise_batch(batch):
        matrix = to_matrix(batch.column(0))
        groups = batch.column(1).to_numpy(zero_copy_only=False)
        return {
            group: matrix_moments(matrix[groups == group])
            for group in np.unique(groups).tolist()
        }

    def merge(left, right):
        return left | {
            group: merge_moments(left[group], m) if group in left else m
            for group, m in right.items()
        }

    input_df = df.select(
        column(array_col).alias("values"), column(group_col).alias("group")
    )
    return {
        group: Moments(*m)
        for group, m in sorted(
            (reduce_batches(input_df, summarise_batch, merge) or {}).items()
        )
    }


def pool_moments(groups: Sequence[Moments]) -> Moments:
    """Return the pooled moments of several groups."""
    return Moments(*reduce(merge_moments, groups))
