"""Holdout splits and cross-validation folds with exact sizes.

Rows are ordered by a hash of their key, or by the key itself, and split at exact ranks. Only the cutoff values are
computed eagerly. Split assignment is then a column expression that needs no shuffle and is deterministic regardless of
partitioning. Each function returns that expression, which is valid for the rows it was computed from.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.draws import DEFAULT_SEED, keyed_hash
from tabloom.functions.sql import literal, quote, stack
from tabloom.operators.order_statistics import order_statistics
from tabloom.operators.ranking import with_position

# Maps row counts per class, in class order, to the sizes of each class's consecutive splits.
SplitSizesFn = Callable[[dict], dict[object, list[int]]]


def _build_split_exprs(
    df: DataFrame,
    sort_exprs: Sequence[str],
    stratify: str | None,
    split_sizes_fn: SplitSizesFn,
) -> list[str]:
    """For each sort expression, build a SQL expression that returns a row's split index."""
    stratum = quote(stratify) if stratify else "0"
    boundary_ranks = {}

    def compute_boundary_ranks(counts):
        classes = sorted(
            {label for label, _ in counts}, key=lambda label: (label is None, label)
        )
        for label, sizes in split_sizes_fn(
            {label: counts[label, 0] for label in classes}
        ).items():
            boundary_ranks[label] = [
                start for start in accumulate(sizes[:-1]) if start < counts[label, 0]
            ]
        return {series_key: boundary_ranks[series_key[0]] for series_key in counts}

    sort_values = df.selectExpr(
        f"{stratum} AS stratum", stack(dict(enumerate(sort_exprs)), "order_no")
    )
    _, cutoffs = order_statistics(sort_values, compute_boundary_ranks)

    def build_case_expr(sort_index, sort_expr):
        cases = [
            f"WHEN {stratum} <=> {literal(label)} "
            f"THEN {_bucketize_sql(sort_expr, [cutoffs[(label, sort_index), rank] for rank in ranks])}"
            for label, ranks in boundary_ranks.items()
        ]
        return f"CASE {' '.join(cases)} END" if cases else "CAST(NULL AS INT)"

    return [
        build_case_expr(sort_index, sort_expr)
        for sort_index, sort_expr in enumerate(sort_exprs)
    ]


def _bucketize_sql(value_expr: str, cutoffs: Sequence[int], offset: int = 0) -> str:
    """Build a SQL binary search that counts the sorted cutoffs less than or equal to a value."""
    if not cutoffs:
        return str(offset)
    middle = len(cutoffs) // 2
    left_expr = _bucketize_sql(value_expr, cutoffs[:middle], offset)
    right_expr = _bucketize_sql(value_expr, cutoffs[middle + 1 :], offset + middle + 1)
    return f"if({value_expr} < {literal(cutoffs[middle])}, {left_expr}, {right_expr})"


def _sequential_split_sizes(fractions: Sequence[float]) -> SplitSizesFn:
    """Return a sizing function that applies each fraction to the rows remaining after earlier splits.

    Each split's total is rounded up and allocated across classes by the largest remainder method.
    """

    def compute_split_sizes(counts):
        remaining = dict(counts)
        sizes = {label: [] for label in counts}
        for fraction in fractions:
            quotas = {
                label: Fraction(str(fraction)) * n_rows
                for label, n_rows in remaining.items()
            }
            n_extra = ceil(sum(quotas.values())) - sum(map(floor, quotas.values()))
            rounded_up = set(
                sorted(quotas, key=lambda label: -(quotas[label] % 1))[:n_extra]
            )
            for label in counts:
                sizes[label].append(floor(quotas[label]) + (label in rounded_up))
                remaining[label] -= sizes[label][-1]
        return {label: [*sizes[label], remaining[label]] for label in counts}

    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError("Shares must lie between 0 and 1")
    return compute_split_sizes


def _balanced_fold_sizes(n_folds: int) -> SplitSizesFn:
    """Return a sizing function that assigns remainder rows to folds round-robin.

    Fold sizes differ by at most one, both per class and overall.
    """

    def compute_split_sizes(counts):
        offsets = accumulate(counts.values(), initial=0)
        return {
            label: [
                n_rows // n_folds + ((fold - offset) % n_folds < n_rows % n_folds)
                for fold in range(n_folds)
            ]
            for (label, n_rows), offset in zip(counts.items(), offsets)
        }

    return compute_split_sizes


def random_subsets(
    df: DataFrame,
    key: Sequence[str],
    fractions: Mapping[str, float],
    stratify: str | None = None,
    seed: int = DEFAULT_SEED,
    default_subset: str = "train",
) -> Column:
    """Assign each row a random subset name. Each fraction applies to the rows remaining after earlier subsets."""
    (split_expr,) = _build_split_exprs(
        df,
        [keyed_hash(key, seed, "subsets")],
        stratify,
        _sequential_split_sizes(list(fractions.values())),
    )
    return F.expr(
        f"array({', '.join(map(literal, [*fractions, default_subset]))})[{split_expr}]"
    )


def random_holdout(
    df: DataFrame,
    key: Sequence[str],
    fraction: float,
    stratify: str | None = None,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Flag ``ceil(fraction * n)`` random rows. With ``stratify``, each class is sampled proportionally."""
    (split_expr,) = _build_split_exprs(
        df,
        [keyed_hash(key, seed, "holdout")],
        stratify,
        _sequential_split_sizes([fraction]),
    )
    return F.expr(f"{split_expr} <=> 0")


def repeated_holdouts(
    df: DataFrame,
    key: Sequence[str],
    fraction: float,
    n_repeats: int,
    stratify: str | None = None,
    seed: int = DEFAULT_SEED,
) -> list[Column]:
    """Build several independent holdout flags, sharing the table scans between them."""
    sort_exprs = [
        keyed_hash(key, seed, f"repeat {repeat}") for repeat in range(n_repeats)
    ]
    return [
        F.expr(f"{split_expr} <=> 0")
        for split_expr in _build_split_exprs(
            df, sort_exprs, stratify, _sequential_split_sizes([fraction])
        )
    ]


def shuffled_folds(
    df: DataFrame,
    key: Sequence[str],
    n_folds: int,
    stratify: str | None = None,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Assign a random zero-based fold index. Fold sizes differ by at most one, overall and within each class."""
    return F.expr(
        _build_split_exprs(
            df,
            [keyed_hash(key, seed, "folds")],
            stratify,
            _balanced_fold_sizes(n_folds),
        )[0]
    )


def consecutive_folds(df: DataFrame, key: str, n_folds: int) -> Column:
    """Assign contiguous folds by a unique integer key. The first ``n mod n_folds`` folds get one extra row."""
    return F.expr(
        _build_split_exprs(df, [quote(key)], None, _balanced_fold_sizes(n_folds))[0]
    )


def leading_rows(df: DataFrame, key: str, fraction: float | Fraction) -> Column:
    """Flag the first ``floor(fraction * n)`` rows, ordered by a unique integer key."""

    def compute_split_sizes(counts):
        head_sizes = {
            label: floor(Fraction(str(fraction)) * n_rows)
            for label, n_rows in counts.items()
        }
        return {
            label: [head_size, counts[label] - head_size]
            for label, head_size in head_sizes.items()
        }

    return F.expr(
        f"{_build_split_exprs(df, [quote(key)], None, compute_split_sizes)[0]} <=> 0"
    )


def trailing_rows(df: DataFrame, key: str, fraction: float) -> Column:
    """Flag the last ``ceil(fraction * n)`` rows, ordered by a unique integer key."""
    return ~leading_rows(df, key, 1 - Fraction(str(fraction)))


def with_batches(
    df: DataFrame,
    order_by: Sequence[str | Column],
    batch_size: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``batch_no`` and ``slot`` (index within the batch) in sort order. Only the last batch may be partial."""
    numbered = with_position(df, order_by, by, "_place")
    return numbered.selectExpr(
        "* EXCEPT (_place)",
        f"_place DIV {batch_size} AS batch_no",
        f"CAST(_place % {batch_size} AS INT) AS slot",
    )
