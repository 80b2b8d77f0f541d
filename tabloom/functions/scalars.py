"""Row-level transforms. Both null and NaN count as missing values."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabloom.functions.sql import column


def has_value(value: str | Column) -> Column:
    """Return true where a number is neither null nor NaN. The null check supports predicate pushdown."""
    return column(value).isNotNull() & ~F.isnan(column(value))


def nan_to_null(value: str | Column) -> Column:
    """Cast to double and replace NaN with null."""
    return F.nanvl(column(value).cast("double"), F.lit(None))


def zero_to_null(value: str | Column) -> Column:
    """Replace 0 and NaN with null, for sources that encode missing values as 0."""
    return F.nullif(nan_to_null(value), F.lit(0.0))


def clip_values(
    value: str | Column, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clip values to the given bounds. Unlike ``greatest`` and ``least``, this returns null for missing values."""
    value = nan_to_null(value)
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
    )


def safe_divide(
    numerator: str | Column, denominator: str | Column, default: float | None = None
) -> Column:
    """Divide two columns, returning ``default`` where the denominator is 0 or either operand is null."""
    return F.coalesce(
        F.try_divide(column(numerator), column(denominator)), F.lit(default)
    )


def normalize_category(
    value: str | Column,
    lower: bool = False,
    placeholders: Sequence[str] = (),
    replacement: str = "other",
    missing: str | None = None,
) -> Column:
    """Optionally lowercase a category, replace placeholder values, and fill nulls with ``missing``."""
    value = F.lower(column(value)) if lower else column(value)
    if placeholders:
        value = F.when(value.isin(*placeholders), replacement).otherwise(value)
    return F.coalesce(value, F.lit(missing))


def map_values(
    value: str | Column, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up values in a small static mapping, returning ``default`` for nulls and unmapped values."""
    lookup_map = F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(lookup_map, column(value)), F.lit(default))


def threshold_score(
    score: str | Column, threshold: float, inclusive: bool = True
) -> Column:
    """Binarize a score: 1 where ``score >= threshold`` (``>`` if not ``inclusive``), otherwise 0."""
    score = nan_to_null(score)
    return (score >= threshold if inclusive else score > threshold).cast("int")


def label_with_confidence(
    probability: str | Column, positive_label: str, negative_label: str
) -> Column:
    """Return a struct of the predicted ``label`` and its probability as ``confidence``. Exactly 0.5 is negative."""
    probability = nan_to_null(probability)
    label = F.when(probability > 0.5, positive_label).when(
        probability <= 0.5, negative_label
    )
    return F.struct(
        label.alias("label"),
        F.greatest(probability, 1 - probability).alias("confidence"),
    )


def pad_or_truncate(items: str | Column, length: int, pad_value: Any = 0) -> Column:
    """Truncate or right-pad an array to exactly ``length`` elements."""
    items = column(items)
    return F.concat(
        F.slice(items, 1, length),
        F.array_repeat(F.lit(pad_value), length - F.size(items)),
    )


def padding_mask(items: str | Column, length: int) -> Column:
    """Build the mask for ``pad_or_truncate``: 1 for each retained element and 0 for padding."""
    unpadded_length = F.least(F.size(column(items)), F.lit(length))
    return F.concat(
        F.array_repeat(F.lit(1), unpadded_length),
        F.array_repeat(F.lit(0), length - unpadded_length),
    )


def map_column(
    value: str | Column,
    function: Callable[[Any], Any],
    return_type: str,
    errors: tuple[type[Exception], ...] = (),
    fallback: Any = None,
) -> Column:
    """Apply a Python function as an Arrow UDF, for logic that has no built-in equivalent.

    The function runs once per distinct value in each Arrow batch. Nulls are preserved, and a call that raises one of
    ``errors`` returns ``fallback``.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def safe_call(item):
        try:
            return function(item)
        except errors:
            return fallback

    @F.arrow_udf(return_type)
    def apply(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        return pa.array(
            [safe_call(item) for item in encoded.dictionary.to_pylist()], arrow_type
        ).take(encoded.indices)

    return apply(column(value))
