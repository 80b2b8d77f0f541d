"""ROC AUC: the fraction of positive-negative pairs that a score ranks correctly, with ties counting as half.

Rows are aggregated into contiguous score ranges. Each range stores its class counts and the number of concordant pairs
within it (``_wins``), so the AUC needs only a cumulative count of negatives over each group's few ranges.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.metrics import accuracy, log_loss
from tabloom.functions.scalars import nan_to_null
from tabloom.functions.sql import quote

AUC_THRESHOLDS = 200


def _aggregate_by_score_level(
    df: DataFrame, label: str, level: Column, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate to one range per group and score level. Null scores are not counted, but their group is retained."""
    return (
        df.withColumn("_level", level)
        .groupBy(*by, "_level")
        .agg(
            F.expr(
                f"count_if({quote(label)} = 1 AND _level IS NOT NULL) AS _positives"
            ),
            F.expr(
                f"count_if({quote(label)} = 0 AND _level IS NOT NULL) AS _negatives"
            ),
            *extra_aggs,
        )
        .selectExpr("*", "_positives / 2 * _negatives AS _wins")
    )


def _merge_runs(score_ranges: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent score ranges that have the same ``_run``. The input must be sorted."""
    run_ids, positives, negatives, concordant_pairs = (
        score_ranges[name].to_numpy()
        for name in ("_run", "_positives", "_negatives", "_wins")
    )
    run_starts = np.flatnonzero(np.r_[True, run_ids[1:] != run_ids[:-1]])
    negatives_below = negatives.cumsum() - negatives
    negatives_below_in_run = negatives_below - negatives_below[run_starts].repeat(
        np.diff(np.r_[run_starts, len(run_ids)])
    )
    counts = {
        "_positives": positives,
        "_negatives": negatives,
        "_wins": concordant_pairs + positives * negatives_below_in_run.astype(float),
    }
    first_values = dict(
        zip(score_ranges.schema.names, score_ranges.take(run_starts).columns)
    )
    return pa.record_batch(
        first_values
        | {name: np.add.reduceat(values, run_starts) for name, values in counts.items()}
    )


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if merged := [_merge_runs(batch) for batch in batches if batch.num_rows]:
        yield _merge_runs(pa.concat_batches(merged))


def _with_negatives_below(score_ranges: DataFrame, by: Sequence[str]) -> DataFrame:
    preceding_ranges = (
        Window.partitionBy(*by)
        .orderBy("_level")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return score_ranges.withColumn(
        "_negatives_below", F.zeroifnull(F.sum("_negatives").over(preceding_ranges))
    )


def aggregate_score_ranges(
    df: DataFrame, label: str, score: str, by: Sequence[str], cut: float | None = None
) -> DataFrame:
    """Aggregate each group's scores into about one range per partition. No range crosses the ``cut`` threshold.

    ``_level`` holds the lowest score in each range.
    """
    group_exprs = [expr for name in by for expr in (F.col(name), F.isnull(name))]
    levels = _aggregate_by_score_level(
        df, label, nan_to_null(score), by
    ).repartitionByRange(*by, "_level")
    ordered = levels.sortWithinPartitions(*by, "_level").withColumn(
        "_run", F.xxhash64(*group_exprs, F.col("_level") > cut)
    )
    return _with_negatives_below(
        ordered.mapInArrow(_merge_partition, ordered.schema), by
    )


def auc_aggregates() -> list[Column]:
    """Return the ``n_positive``, ``n_negative`` and ``auc`` aggregate expressions over a group's score ranges."""
    concordant_pairs = "sum(_wins + double(_positives) * _negatives_below)"
    return [
        F.expr("sum(_positives) AS n_positive"),
        F.expr("sum(_negatives) AS n_negative"),
        F.expr(
            f"try_divide({concordant_pairs}, double(sum(_positives)) * sum(_negatives)) AS auc"
        ),
    ]


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC per group. The AUC is null if either class is absent."""
    return (
        aggregate_score_ranges(df, label, score, by).groupBy(*by).agg(*auc_aggregates())
    )


def _aggregate_score_bins(
    df: DataFrame,
    label: str,
    probability: str,
    by: Sequence[str],
    thresholds: int,
    *extra_aggs: Column,
) -> DataFrame:
    bin_index = F.ceil(nan_to_null(probability) * (thresholds - 1))
    return _with_negatives_below(
        _aggregate_by_score_level(df, label, bin_index, by, *extra_aggs), by
    )


def binned_auc(
    df: DataFrame,
    label: str,
    probability: str,
    by: Sequence[str],
    thresholds: int = AUC_THRESHOLDS,
) -> DataFrame:
    """Approximate the AUC at evenly spaced thresholds, reducing each group to one row per bin before the shuffle."""
    return (
        _aggregate_score_bins(df, label, probability, by, thresholds)
        .groupBy(*by)
        .agg(*auc_aggregates())
    )


def epoch_metrics(
    df: DataFrame, label: str, probability: str, by: Sequence[str]
) -> DataFrame:
    """Compute log ``loss``, ``accuracy`` and binned ``auc`` in a single pass, cheap enough to run every epoch."""
    bin_metrics = [
        log_loss(label, probability).alias("loss"),
        accuracy(label, probability).alias("accuracy"),
    ]
    n_rows = "(_positives + _negatives)"
    weighted_means = (
        F.expr(f"sum({name} * {n_rows}) / sum({n_rows}) AS {name}")
        for name in ("loss", "accuracy")
    )
    return (
        _aggregate_score_bins(df, label, probability, by, AUC_THRESHOLDS, *bin_metrics)
        .groupBy(*by)
        .agg(*weighted_means, *auc_aggregates())
    )
