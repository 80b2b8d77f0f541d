"""Helpers for building feature arrays in Spark and converting them to NumPy matrices on executors."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.sql import column, literal, number, total

FEATURES = "features"
SCORE = "score"
CHUNK_CELLS = 1 << 18


def feature_array(columns: Sequence[str]) -> Column:
    """Assemble numeric columns into an ``array<double>``, with missing values as null."""
    return F.expr(f"CAST(array({', '.join(map(number, columns))}) AS ARRAY<DOUBLE>)")


def append_to_features(*columns: str) -> Column:
    """Append numeric columns, such as the label, to the feature array."""
    return F.concat(column(FEATURES), feature_array(columns))


def get_feature_count(df: DataFrame) -> int:
    """Return the length of the feature array in the first row."""
    row = df.selectExpr(f"size({FEATURES})").first()
    if row is None:
        raise ValueError("There are no rows to fit on")
    return row[0]


def validate_feature_count(n_features: int, expression: str = FEATURES) -> Column:
    """Return the SQL ``expression`` (the feature array by default), guarded by a length check.

    A row without exactly ``n_features`` features fails the job instead of being misread.
    """
    message = f"concat('Expected {n_features} features but found ', size({FEATURES}))"
    return F.expr(
        f"if(size({FEATURES}) = {n_features}, {expression}, raise_error({message}))"
    )


def weighted_sum(weights: Sequence[float], intercept: float) -> Column:
    """Build a linear function of the features as a native expression that supports Spark code generation."""
    terms = [
        f"{FEATURES}[{index}] * {literal(float(weight))}"
        for index, weight in enumerate(weights)
    ]
    return validate_feature_count(
        len(weights), total([literal(float(intercept)), *terms])
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a NumPy matrix. Null elements become NaN."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    lengths = np.diff(list_array.offsets.to_numpy())
    if list_array.null_count or np.any(lengths != lengths[:1]):
        raise ValueError("Feature arrays must be present and equally long")
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), lengths.max(initial=0))
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a NumPy matrix to Arrow lists."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_row_chunks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices sized to keep an intermediate matrix with ``n_columns`` columns within a few megabytes."""
    chunk_size = max(1, CHUNK_CELLS // max(1, n_columns))
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def map_matrix(
    array_col: str | Column,
    function: Callable[[np.ndarray], np.ndarray],
    result_type: str,
) -> Column:
    """Apply a NumPy function to batches of an array column. It must return one row or scalar per input row."""

    @F.arrow_udf(result_type)
    def apply(list_array: pa.Array) -> pa.Array:
        result = function(to_matrix(list_array))
        return to_list_array(result) if result.ndim == 2 else pa.array(result)

    return apply(column(array_col))
