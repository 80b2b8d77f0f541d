"""Cross-validation for any estimator. Models are fitted concurrently and evaluated in a single job."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched, chain
from math import ceil, sqrt
from typing import Any, NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.arrays import FEATURES, SCORE
from tabloom.functions.sql import column
from tabloom.runtime import (
    MAX_CONCURRENT_JOBS,
    map_concurrently,
    materialize,
    get_task_slots,
)

# Feature values per partition: fewer do not justify the task overhead, and more cause memory pressure.
MIN_PARTITION_VALUES = 400_000
MAX_PARTITION_VALUES = 16_000_000


class Split(NamedTuple):
    """Predicates that select the training and validation rows."""

    fitting: Column
    validating: Column


def holdout_splits(holdouts: Sequence[Column]) -> list[Split]:
    """Return one split per holdout flag."""
    return [Split(~is_holdout, is_holdout) for is_holdout in holdouts]


def fold_splits(fold: Column, n_folds: int) -> list[Split]:
    """Return one split per fold, using all other folds for training."""
    return holdout_splits([fold == fold_id for fold_id in range(n_folds)])


def materialize_training_table(
    df: DataFrame, key: Sequence[str], *columns: str, width: int | None = None
) -> DataFrame:
    """Materialize the key, features and ``columns`` for iterative training.

    Partitions are sized by workload: ``width`` is the number of values processed per row, by default the feature count.
    The partition count depends only on the data, and rows are partitioned and sorted by key, so row sampling is
    deterministic regardless of the cluster or input order.
    """
    train_df = df.select(*key, FEATURES, *columns)
    n_values = train_df.selectExpr(
        f"zeroifnull(sum({width or f'size({FEATURES})'}))"
    ).first()[0]
    n_partitions = max(
        1,
        ceil(sqrt(n_values / MIN_PARTITION_VALUES)),
        ceil(n_values / MAX_PARTITION_VALUES),
    )
    return materialize(
        train_df.repartition(n_partitions, *key).sortWithinPartitions(*key)
    )


def max_concurrent_fits(df: DataFrame) -> int:
    """Return how many fits on ``df`` saturate the cluster. More would only cache extra copies of the data."""
    return min(
        ceil(2 * get_task_slots(df.sparkSession) / max(df.rdd.getNumPartitions(), 1)),
        MAX_CONCURRENT_JOBS,
    )


def fit_concurrently(df: DataFrame, fit: Callable[[Any], Any], items: Iterable) -> list:
    """Call ``fit`` on each item, running up to ``max_concurrent_fits(df)`` at a time."""
    return map_concurrently(df.sparkSession, fit, items, max_concurrent_fits(df))


def cross_predict(
    estimators: Mapping[str, Estimator],
    df: DataFrame,
    label: str,
    splits: Sequence[Split],
    with_fitting: bool = False,
) -> DataFrame:
    """Fit each estimator on each split and score the validation rows, plus the training rows if ``with_fitting``.

    The result has the columns ``model``, ``split``, ``validating``, the label and ``score``. Group a report by the
    first three to get cross-validated metrics. An estimator with ``fit_subsets`` fits all splits in shared passes.
    """

    def score_split(name, split_id, model):
        split = splits[split_id]
        return model.transform(
            df.filter(
                split.validating | split.fitting if with_fitting else split.validating
            )
        ).select(
            F.lit(name).alias("model"),
            F.lit(split_id).alias("split"),
            split.validating.alias("validating"),
            column(label),
            SCORE,
        )

    def fit_and_score(job):
        name, split_ids = job
        estimator = estimators[name]
        subsets = [splits[split_id].fitting for split_id in split_ids]
        models = (
            estimator.fit_subsets(df, subsets)
            if len(subsets) > 1
            else [estimator.fit(df.filter(subsets[0]))]
        )
        return [
            score_split(name, split_id, model)
            for split_id, model in zip(split_ids, models)
        ]

    jobs = [
        (name, split_ids)
        for name, estimator in estimators.items()
        for split_ids in batched(
            range(len(splits)), len(splits) if hasattr(estimator, "fit_subsets") else 1
        )
    ]
    return reduce(
        DataFrame.union, chain.from_iterable(fit_concurrently(df, fit_and_score, jobs))
    )


def collect_split_metrics(report: DataFrame, *metrics: str) -> dict[str, list[float]]:
    """Collect metrics in split order from a report with one row per ``split``. Nulls become NaN."""
    rows = sorted(report.select("split", *metrics).collect())
    return {
        name: [float("nan") if row[name] is None else row[name] for row in rows]
        for name in metrics
    }


def pivot_metrics(
    report: DataFrame,
    metrics: Mapping[str, str],
    subset: Column,
    subsets: Sequence[str],
) -> DataFrame:
    """Pivot a report to one row per ``model`` and ``metric``, with one column of means per subset.

    ``metrics`` maps display names to columns of ``report``, and ``subset`` identifies the subset of each report row.
    """
    wide_df = report.select(
        "model",
        subset.alias("part"),
        *(column(col).alias(name) for name, col in metrics.items()),
    )
    long_df = wide_df.unpivot(["model", "part"], list(metrics), "metric", "value")
    return long_df.groupBy("model", "metric").pivot("part", list(subsets)).avg("value")
