"""Exact order statistics and quantiles without sorting or shuffling the table.

Spark's ``percentile`` holds every distinct value in one task. Here each pass only aggregates a histogram: the first
uses logarithmic buckets, and each later pass splits the buckets containing a target rank into thousands of finer ones.
The table is scanned at most twice across all series and ranks; any further pass reads only the materialized values of
those buckets.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabloom.functions.sql import quote, stack
from tabloom.runtime import collect_bounded, create_local_dataframe, materialize

MAX_HISTOGRAM_ROWS = 1_000_000
FINE_BUCKETS_PER_PASS = 65_536
MAX_FINE_BUCKETS = 8_192
MIN_FINE_BUCKETS = 16

# Monotonically non-decreasing in the value, and does not require the value range up front.
_COARSE_BUCKET = "floor(signum(value) * log1p(abs(CAST(value AS DOUBLE))) * 32)"

SeriesKey = tuple


class _Bracket(NamedTuple):
    """A histogram bucket with target ranks strictly between its first and last rank."""

    series: SeriesKey
    coarse: int
    low: float
    high: float
    n_rows: int
    first_rank: int


def order_statistics(
    values: DataFrame,
    select_ranks: Callable[[dict[SeriesKey, int]], Mapping[SeriesKey, Iterable[int]]],
) -> tuple[dict[SeriesKey, int], dict[tuple[SeriesKey, int], float]]:
    """Find the values at selected 0-based ranks in each of a small number of series.

    ``values`` must have a numeric ``value`` column without NaN; its other columns form the series key. ``select_ranks``
    receives the value count per series. Returns those counts and a mapping from (series, rank) to value.
    """
    by = [name for name in values.columns if name != "value"]
    values = values.filter("value IS NOT NULL").selectExpr(
        "*", f"{_COARSE_BUCKET} AS _coarse"
    )
    histograms = _collect_histograms(values, by, [])
    counts = {
        series: sum(bucket.n_rows for bucket in buckets)
        for series, buckets in histograms.items()
    }
    searches = [
        (series, 0, histograms[series], ranks)
        for series, ranks in select_ranks(counts).items()
    ]
    rank_values = {}
    while True:
        unresolved = defaultdict(list)
        for series, first_rank, buckets, ranks in searches:
            offsets = list(
                accumulate((bucket.n_rows for bucket in buckets), initial=first_rank)
            )
            for rank in ranks:
                index = bisect_right(offsets, rank) - 1
                bucket = buckets[index]
                if bucket.low == bucket.high or rank == offsets[index]:
                    rank_values[series, rank] = bucket.low
                elif rank == offsets[index + 1] - 1:
                    rank_values[series, rank] = bucket.high
                else:
                    bracket = _Bracket(
                        series,
                        bucket["_coarse"],
                        bucket.low,
                        bucket.high,
                        bucket.n_rows,
                        offsets[index],
                    )
                    unresolved[bracket].append(rank)
        if not unresolved:
            return counts, rank_values
        values = _refine_brackets(values, by, list(unresolved))
        fine_histograms = _collect_histograms(values, ["_bracket"], ["_fine", "_exact"])
        searches = [
            (bracket.series, bracket.first_rank, fine_histograms[(index,)], ranks)
            for index, (bracket, ranks) in enumerate(unresolved.items())
        ]


def _collect_histograms(
    values: DataFrame, by: Sequence[str], bucket_cols: Sequence[str]
) -> dict[SeriesKey, list[Row]]:
    summary = values.groupBy(*map(quote, by), "_coarse", *bucket_cols).agg(
        F.expr("count(1) AS n_rows"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )
    histograms = defaultdict(list)
    for row in sorted(
        collect_bounded(summary, MAX_HISTOGRAM_ROWS, "histogram buckets"),
        key=lambda row: row.low,
    ):
        histograms[tuple(row[: len(by)])].append(row)
    return histograms


def _refine_brackets(
    values: DataFrame, by: Sequence[str], brackets: Sequence[_Bracket]
) -> DataFrame:
    """Filter to the values within the brackets and assign them to finer buckets.

    In a small bracket, each distinct value gets its own bucket, which terminates the search.
    """
    values = values.select(*map(quote, by), "value", "_coarse")
    n_buckets = min(
        MAX_FINE_BUCKETS, max(MIN_FINE_BUCKETS, FINE_BUCKETS_PER_PASS // len(brackets))
    )
    dtypes = dict(values.dtypes)
    bounds_df = create_local_dataframe(
        values.sparkSession,
        [
            (index, b.coarse, b.low, b.high, b.n_rows <= n_buckets, *b.series)
            for index, b in enumerate(brackets)
        ],
        f"_bracket int, _within bigint, _low {dtypes['value']}, _high {dtypes['value']}, _few boolean"
        + "".join(f", _series_{index} {dtypes[name]}" for index, name in enumerate(by)),
    )
    join_conditions = ["_coarse = _within", "value BETWEEN _low AND _high"]
    join_conditions += [
        f"{quote(name)} <=> _series_{index}" for index, name in enumerate(by)
    ]
    refined_df = values.join(
        F.broadcast(bounds_df), F.expr(" AND ".join(join_conditions))
    ).selectExpr(
        *map(quote, values.columns),
        "_bracket",
        f"floor((value - _low) / (_high - _low) * {n_buckets}) AS _fine",
        "if(_few, value, NULL) AS _exact",
    )
    return (
        refined_df
        if all(bracket.n_rows <= n_buckets for bracket in brackets)
        else materialize(refined_df)
    )


def exact_quantiles(
    df: DataFrame, expressions: Mapping[str, str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute linearly interpolated quantiles of named SQL expressions of type double.

    The quantiles of an expression with no non-null values are None.
    """

    def get_adjacent_ranks(counts):
        return {
            series: {
                round_fn(p * (n - 1))
                for p in probabilities
                for round_fn in (floor, ceil)
            }
            for series, n in counts.items()
        }

    counts, rank_values = order_statistics(
        df.selectExpr(stack(dict(enumerate(expressions.values())))), get_adjacent_ranks
    )

    def interpolate_quantile(series, p):
        if series not in counts:
            return None
        position = p * (counts[series] - 1)
        low = rank_values[series, floor(position)]
        high = rank_values[series, ceil(position)]
        return low if low == high else low + (high - low) * (position - floor(position))

    return {
        name: [interpolate_quantile((index,), p) for p in probabilities]
        for index, name in enumerate(expressions)
    }
