"""Row numbering, running aggregates and top-k selection.

A window partitioned by class or study sends each whole group to one task. To avoid that skew, these operators
range-partition the rows into consecutive blocks, so a large group can span several partitions. Each partition is
processed independently, and only one partial aggregate row per group and partition is shared between them.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.scalars import nan_to_null
from tabloom.functions.sql import column
from tabloom.runtime import collect_bounded, create_local_dataframe, materialize

MAX_BLOCK_OFFSETS = 1_000_000


class RunningAggregate(NamedTuple):
    """An aggregate over ``value`` whose partial results can be merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: str | Column) -> RunningAggregate:
    """Define a running sum, which is 0 for an empty window."""
    return RunningAggregate(
        column(value),
        F.sum,
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


def running_count() -> RunningAggregate:
    """Define a running row count."""
    return running_sum(F.lit(1))


def running_min(value: str | Column) -> RunningAggregate:
    """Define a running minimum, which is null for an empty window."""
    return RunningAggregate(column(value), F.min, F.least)


def running_max(value: str | Column) -> RunningAggregate:
    """Define a running maximum, which is null for an empty window."""
    return RunningAggregate(column(value), F.max, F.greatest)


def _group(by: Sequence[str]) -> Column:
    """Pack the grouping columns into a struct for use as a null-safe join key."""
    return F.struct(*map(column, by)) if by else F.lit(0)


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    before: Mapping[str, RunningAggregate],
    overall: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add per-group aggregates over the strictly preceding rows (``before``) and over all rows (``overall``).

    ``order_by`` should be unique within each group. There is no limit on the number or size of groups.
    """
    overall = overall or {}
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumns(
            {"_group": _group(by), "_block": F.spark_partition_id()}
        )
    )
    partial_aggs = partitioned.groupBy("_group", "_block").agg(
        *(
            spec.aggregate(spec.value).alias(name)
            for name, spec in {**before, **overall}.items()
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_partitions = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cross_partition_aggs = partial_aggs.withColumns(
        {
            name: spec.aggregate(column(name)).over(preceding_partitions)
            for name, spec in before.items()
        }
        | {
            name: spec.aggregate(column(name)).over(group_window)
            for name, spec in overall.items()
        }
    )
    preceding_rows = (
        Window.partitionBy("_group", "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_aggs = {
        f"_{name}_in_block": spec.aggregate(spec.value).over(preceding_rows)
        for name, spec in before.items()
    }
    combined_aggs = {
        name: spec.combine(column(name), column(f"_{name}_in_block"))
        for name, spec in before.items()
    }
    # Apply the window first so the join can reuse its shuffle and sort.
    joined = partitioned.withColumns(local_aggs).join(
        cross_partition_aggs, ["_group", "_block"]
    )
    return joined.withColumns(combined_aggs).drop("_group", "_block", *local_aggs)


def with_position(
    df: DataFrame,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
    output: str = "position",
) -> DataFrame:
    """Add a zero-based row number, globally or within a small number of groups, using a single shuffle.

    Use ``with_running_aggregates`` when the number of groups grows with the data.
    """
    ordered = df.repartitionByRange(*by, *order_by).sortWithinPartitions(*by, *order_by)
    partitioned = materialize(
        ordered.withColumns(
            {
                "_group": _group(by),
                "_block": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned.groupBy("_group", "_block").agg(
        F.min("_serial").alias("_shift"), F.count("*").alias("n_rows")
    )
    rows_seen, offset_rows = Counter(), []
    for group, partition_id, first_row_id, n_rows in sorted(
        collect_bounded(partition_stats, MAX_BLOCK_OFFSETS, "blocks of classes"),
        key=lambda row: row["_block"],
    ):
        offset_rows.append((group, partition_id, rows_seen[group] - first_row_id))
        rows_seen[group] += n_rows
    offsets = create_local_dataframe(
        df.sparkSession, offset_rows, partition_stats.drop("n_rows").schema
    )
    joined = partitioned.join(F.broadcast(offsets), ["_group", "_block"])
    return joined.withColumn(output, F.expr("_serial + _shift")).drop(
        "_group", "_block", "_serial", "_shift"
    )


def numeric_sort_order(
    column_name: str, descending: bool = False, absolute: bool = False
) -> Column:
    """Build a sort expression on a numeric column or its absolute value, with nulls and NaNs always last."""
    sort_key = F.abs(nan_to_null(column_name)) if absolute else nan_to_null(column_name)
    return sort_key.desc_nulls_last() if descending else sort_key.asc_nulls_last()


def slice_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    start: int = 0,
    stop: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return rows ``start:stop`` of each group with their ``position``. Negative indices count from the end."""

    def resolve_index(index):
        return F.col("_n_rows") + index if index < 0 else F.lit(index)

    numbered = with_running_aggregates(
        df, by, order_by, {"position": running_count()}, {"_n_rows": running_count()}
    )
    filtered = numbered.filter(F.col("position") >= resolve_index(start))
    return (
        filtered
        if stop is None
        else filtered.filter(F.col("position") < resolve_index(stop))
    ).drop("_n_rows")


def top_rows(df: DataFrame, order_by: Sequence[str | Column], k: int) -> DataFrame:
    """Return the first ``k`` rows in sort order. Each task keeps its local top ``k``, avoiding a global sort."""
    return df.orderBy(*order_by).limit(k)


def top_fraction(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column], fraction: float
) -> DataFrame:
    """Return the first ``max(floor(fraction * n), 1)`` rows of each group of size ``n``, with their ``position``."""
    ratio = Fraction(str(fraction))
    ranked = with_running_aggregates(
        df, by, order_by, {"position": running_count()}, {"_n_rows": running_count()}
    )
    return ranked.filter(
        f"position < greatest(_n_rows * {ratio.numerator} DIV {ratio.denominator}, 1)"
    ).drop("_n_rows")
