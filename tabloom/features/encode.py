"""Categorical encoders. Values are compared exactly and sorted by code point.

Indicator and ordinal encoders are for low-cardinality columns and store their categories in the model. The count
encoder supports any cardinality and stores its categories in a DataFrame.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.sql import literal, quote
from tabloom.operators.joins import Lookup, row_size_sql
from tabloom.operators.profile import category_counts
from tabloom.operators.schema import LABEL_METADATA_KEY, make_unique_names
from tabloom.runtime import collect_bounded, materialize
from tabloom.stages import Fitted, Learner, require_columns

MAX_CATEGORIES = 10_000


def _text(name: str) -> str:
    return f"CAST({quote(name)} AS STRING)"


def _null_safe_equals_sql(name: str, value: str) -> str:
    return f"{_text(name)} <=> {literal(value)}"


def _collect_category_counts(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, dict[str, int]]:
    """Collect the counts of each column's non-null values, sorted by value."""
    categories = {name: {} for name in columns}
    if columns:
        counts_df = category_counts(df, columns).filter("value IS NOT NULL")
        for name, value, n_rows in sorted(
            collect_bounded(counts_df, MAX_CATEGORIES, "categories; use CountEncoder")
        ):
            categories[name][value] = n_rows
    return categories


@dataclass
class Indicators(Fitted):
    """Add one 0/1 column per condition. ``labels`` are the original labels; ``outputs`` are unique column names."""

    inputs: list[str]
    labels: list[str]
    outputs: list[str]
    conditions: list[str]

    @classmethod
    def named(
        cls, df: DataFrame, inputs: Sequence[str], conditions: Sequence[tuple[str, str]]
    ) -> "Indicators":
        """Build indicators from (label, SQL condition) pairs, avoiding name collisions with each other or ``df``."""
        labels = [label for label, _ in conditions]
        return cls(
            list(inputs),
            labels,
            make_unique_names(labels, df.columns),
            [expr for _, expr in conditions],
        )

    def active_labels(self) -> Column:
        """Return an array column with the labels of the indicators that are 1 in each row."""
        label_exprs = (
            f"if({expr}, {literal(label)}, NULL)"
            for label, expr in zip(self.labels, self.conditions)
        )
        return F.expr(
            f"array_compact(CAST(array({', '.join(label_exprs)}) AS ARRAY<STRING>))"
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.inputs)
        indicator_exprs = (
            f"int({expr}) AS {quote(name)}"
            for name, expr in zip(self.outputs, self.conditions)
        )
        cols_with_metadata = {
            name: F.expr(quote(name)).alias(name, metadata={LABEL_METADATA_KEY: label})
            for name, label in zip(self.outputs, self.labels)
            if name != label
        }
        return df.selectExpr("*", *indicator_exprs).withColumns(cols_with_metadata)


@dataclass
class OneHotEncoder(Learner):
    """Create a ``column=value`` indicator for each training category, skipping the labels in ``exclude``.

    ``missing`` and ``unseen`` control how nulls and unseen values are encoded: ``"none"`` sets no indicator, and
    ``"commonest"`` uses the most frequent category, breaking ties by the smallest value.
    """

    columns: Sequence[str]
    missing: str = "none"
    unseen: str = "none"
    exclude: Sequence[str] = ()

    def _fit(self, df: DataFrame) -> Indicators:
        if not {self.missing, self.unseen} <= {"none", "commonest"}:
            raise ValueError("missing and unseen must be 'none' or 'commonest'")
        conditions = []
        for name, counts in _collect_category_counts(df, self.columns).items():
            mode = max(counts, key=counts.get, default=None)
            for value in counts:
                predicates = [_null_safe_equals_sql(name, value)]
                if value == mode and self.missing == "commonest":
                    predicates.append(f"{quote(name)} IS NULL")
                if value == mode and self.unseen == "commonest":
                    predicates.append(
                        f"ifnull({_text(name)} NOT IN ({', '.join(map(literal, counts))}), false)"
                    )
                if f"{name}={value}" not in self.exclude:
                    conditions.append((f"{name}={value}", " OR ".join(predicates)))
        return Indicators.named(df, self.columns, conditions)


@dataclass
class OrdinalEncoderModel(Fitted):
    """Add ``<column>_code`` with the value's category index, or ``unknown`` for a null or unseen value."""

    categories: dict[str, list[str]]
    unknown: int | None = None

    @property
    def outputs(self) -> list[str]:
        """Output column names."""
        return [f"{name}_code" for name in self.categories]

    def codes(self, name: str) -> dict[str, int]:
        """Return the category-to-code mapping for a column."""
        return {value: code for code, value in enumerate(self.categories[name])}

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.categories)
        positions = (
            f"array_position(CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>), {_text(name)})"
            for name, values in self.categories.items()
        )
        codes = (
            F.expr(f"int(ifnull(nullif({position}, 0) - 1, {literal(self.unknown)}))")
            for position in positions
        )
        return df.withColumns(dict(zip(self.outputs, codes)))


@dataclass
class OrdinalEncoder(Learner):
    """Assign zero-based codes to each column's training categories in sorted order."""

    columns: Sequence[str]
    unknown: int | None = None

    def _fit(self, df: DataFrame) -> OrdinalEncoderModel:
        categories = {
            name: list(counts)
            for name, counts in _collect_category_counts(df, self.columns).items()
        }
        return OrdinalEncoderModel(categories, self.unknown)


def count_value_pairs(
    df: DataFrame, columns: Sequence[str], label: str | None = None
) -> DataFrame:
    """Count rows (``n_rows``) per pair of non-null values, and positives (``n_positive``) if given a 0/1 ``label``.

    All column pairs are counted in a single aggregation.
    """
    pairs = [
        f"{literal(a)}, {literal(b)}, {_text(a)}, {_text(b)}"
        for a, b in combinations(columns, 2)
    ]
    group_keys = ["column_a", "column_b", "value_a", "value_b"]
    stacked_df = df.selectExpr(
        "*", f"stack({len(pairs)}, {', '.join(pairs)}) AS ({', '.join(group_keys)})"
    )
    positive_aggs = (
        [F.expr(f"count_if({quote(label)} = 1) AS n_positive")] if label else []
    )
    non_null_df = stacked_df.filter("value_a IS NOT NULL AND value_b IS NOT NULL")
    return non_null_df.groupBy(*group_keys).agg(
        F.count("*").alias("n_rows"), *positive_aggs
    )


def _collect_combinations_by_pair(
    counts_df: DataFrame, columns: Sequence[str]
) -> list[list]:
    """Collect ``count_value_pairs`` rows grouped by column pair, in column order and then sorted by value."""
    rows_by_pair = defaultdict(list)
    for row in sorted(
        collect_bounded(counts_df, MAX_CATEGORIES, "combinations of categories")
    ):
        rows_by_pair[row.column_a, row.column_b].append(row)
    return [rows_by_pair[pair] for pair in combinations(columns, 2)]


def _build_cross_indicators(
    df: DataFrame, columns: Sequence[str], rows_by_pair: Sequence[Sequence]
) -> Indicators:
    conditions = [
        (
            f"{a}={x}&{b}={y}",
            f"{_null_safe_equals_sql(a, x)} AND {_null_safe_equals_sql(b, y)}",
        )
        for rows in rows_by_pair
        for a, b, x, y, *_ in rows
    ]
    return Indicators.named(df, columns, conditions)


@dataclass
class PositiveCrossEncoder(Learner):
    """Create an ``a=x&b=y`` indicator for each feature cross with at least ``min_positives`` positive labels."""

    columns: Sequence[str]
    label: str
    min_positives: int = 5

    def _fit(self, df: DataFrame) -> Indicators:
        counts_df = count_value_pairs(df, self.columns, self.label).filter(
            f"n_positive >= {self.min_positives}"
        )
        return _build_cross_indicators(
            df, self.columns, _collect_combinations_by_pair(counts_df, self.columns)
        )


@dataclass
class ObservedCrossEncoder(Learner):
    """Create an ``a=x&b=y`` indicator for each observed feature cross.

    The least frequent combination of each column pair is dropped. On ties, the one that sorts last is dropped.
    """

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> Indicators:
        rows_by_pair = _collect_combinations_by_pair(
            count_value_pairs(df, self.columns), self.columns
        )
        for rows in filter(None, rows_by_pair):
            rows.remove(min(reversed(rows), key=lambda row: row.n_rows))
        return _build_cross_indicators(df, self.columns, rows_by_pair)


@dataclass
class FrequencyEncoderModel(Fitted):
    """Add ``<column>_frequency`` (relative frequency in training) and ``<column>_log_count`` (ln(1 + count)).

    Unseen values have a count of 0. If ``count_nulls`` is set, null is treated as its own category; otherwise nulls
    produce null outputs and are excluded from the total.
    """

    counts: DataFrame
    summaries: dict[str, dict[str, int]]
    count_nulls: bool
    key: list[str]

    @property
    def outputs(self) -> list[str]:
        """Frequency column names. The log count columns are also written but not listed here."""
        return [f"{name}_frequency" for name in self.summaries]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, [*self.summaries, *self.key])
        encoded_df = df
        for name, summary in self.summaries.items():
            column_counts_df = self.counts.filter(
                f"column_name = {literal(name)} AND value IS NOT NULL"
            )
            lookup_df = column_counts_df.selectExpr(
                "value AS _value", "n_rows AS _count"
            )
            lookup = Lookup(
                lookup_df, "_value", summary["n_values"], summary["n_bytes"]
            )
            null_count = summary["n_nulls"] if self.count_nulls else None
            count_expr = (
                f"if(_value IS NULL, {literal(null_count)}, zeroifnull(_count))"
            )
            join_key = f"{_text(name)} AS _value"
            encoded_df = lookup.attach(
                encoded_df.selectExpr("*", join_key),
                self.key,
                keys=df.selectExpr(join_key),
            ).selectExpr(
                "* EXCEPT (_value, _count)",
                f"{count_expr} / {max(1, summary['n_present'] + (null_count or 0))} AS {quote(f'{name}_frequency')}",
                f"log1p({count_expr}) AS {quote(f'{name}_log_count')}",
            )
        return encoded_df


@dataclass
class CountEncoder(Learner):
    """Count the values of all columns in one aggregation. ``key`` identifies rows when salting skewed join keys."""

    columns: Sequence[str]
    key: Sequence[str]
    count_nulls: bool = False

    def _fit(self, df: DataFrame) -> FrequencyEncoderModel:
        counts_df = materialize(category_counts(df, self.columns))
        agg_exprs = {
            "n_values": "count(value)",
            "n_bytes": f"sum({row_size_sql(counts_df.drop('column_name').schema)})",
            "n_present": "sum(if(value IS NULL, 0, n_rows))",
            "n_nulls": "sum(if(value IS NULL, n_rows, 0))",
        }
        summaries = {name: dict.fromkeys(agg_exprs, 0) for name in self.columns}
        for name, *values in (
            counts_df.groupBy("column_name")
            .agg(*map(F.expr, agg_exprs.values()))
            .collect()
        ):
            summaries[name] = dict(zip(agg_exprs, values))
        return FrequencyEncoderModel(
            counts_df, summaries, self.count_nulls, list(self.key)
        )
