"""Hyperparameter search analysis for DataFrames with the trial store schema.

There can be any number of studies, and their sizes can be heavily skewed, so no operator processes a whole study in a
single task. A trial is *scored* if it is complete and its first objective has a value.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.operators.joins import Lookup
from tabloom.operators.ranking import (
    running_max,
    running_min,
    running_count,
    running_sum,
    top_fraction,
    with_running_aggregates,
)
from tabloom.runtime import run_concurrently, materialize

STUDY_KEY = ["study_name"]
MAX_OBJECTIVES = 3

_TRIAL_ORDER = ["trial_number", "trial_id"]
_PARAMETER_KEY = ["study_name", "parameter"]
_BEST_TRIAL_EXPRS = [
    "best.score AS best_score",
    "best.trial_number AS best_trial_number",
]
_EXPLODE_PARAMS_SQL = """inline(concat(
    transform(map_entries(numeric_params), p -> struct(p.key AS parameter, p.value AS number, string(NULL) AS text)),
    transform(map_entries(text_params), p -> struct(p.key AS parameter, double(NULL) AS number, p.value AS text))
))"""


def with_score(trials: DataFrame) -> DataFrame:
    """Add ``score`` (null for unscored trials) and ``loss``, the score signed so that lower is always better."""
    return trials.selectExpr(
        "*",
        "if(trial_state = 'COMPLETE', nanvl(objectives[0].score, NULL), NULL) AS score",
        "if(objectives[0].direction = 'maximize', -score, score) AS loss",
    )


def _with_best_so_far(trials: DataFrame) -> DataFrame:
    scored = with_score(trials).filter("score IS NOT NULL")
    entries = scored.selectExpr(
        *STUDY_KEY, *_TRIAL_ORDER, "score", "struct(loss, trial_number, score) AS entry"
    )
    return with_running_aggregates(
        entries,
        STUDY_KEY,
        _TRIAL_ORDER,
        {"earlier": running_min("entry"), "position": running_count()},
    ).selectExpr(
        "*",
        "least(earlier, entry) AS best",
        "ifnull(entry.loss < earlier.loss, true) AS improved",
    )


def running_best(trials: DataFrame) -> DataFrame:
    """Return each scored trial with its study's running best score, the first trial to reach it, and ``improved``."""
    return _with_best_so_far(trials).selectExpr(
        *STUDY_KEY, "trial_number", "score", *_BEST_TRIAL_EXPRS, "improved"
    )


def best_trials(trials: DataFrame) -> DataFrame:
    """Return each study's trial counts, best score and the first trial to reach it. Supports streaming input."""
    return (
        with_score(trials)
        .groupBy(*STUDY_KEY)
        .agg(
            F.expr("count(1) AS n_trials"),
            F.expr("count(score) AS n_scored"),
            F.expr(
                "min(if(score IS NULL, NULL, struct(loss, trial_number, score))) AS best"
            ),
        )
        .selectExpr(*STUDY_KEY, "n_trials", "n_scored", *_BEST_TRIAL_EXPRS)
    )


def best_parameters(trials: DataFrame) -> DataFrame:
    """Return one row per ``parameter`` of each study's best scored trial, breaking ties by earliest trial."""
    best_trial_expr = "min_by(struct(trial_number, score, numeric_params, text_params), struct(loss, trial_number, trial_id))"
    best = (
        with_score(trials)
        .filter("score IS NOT NULL")
        .groupBy(*STUDY_KEY)
        .agg(F.expr(best_trial_expr).alias("best"))
    )
    return best.select(*STUDY_KEY, "best.*").selectExpr(
        *STUDY_KEY, "trial_number", "score", _EXPLODE_PARAMS_SQL
    )


def find_early_stopping_trials(
    trials: DataFrame, patience_values: Sequence[int]
) -> DataFrame:
    """Find the trial that would trigger early stopping for each study and ``patience``.

    ``stop_with_reset`` counts consecutive non-improving trials; ``stop_without_reset`` counts all of them.
    """
    progress = with_running_aggregates(
        _with_best_so_far(trials).select(
            *STUDY_KEY, "trial_number", "position", "improved"
        ),
        STUDY_KEY,
        ["position"],
        {
            "last_gain": running_max(F.expr("if(improved, position, NULL)")),
            "failures": running_sum(F.expr("int(NOT improved)")),
        },
    )
    stop_template = "min(trial_number) FILTER (WHERE NOT improved AND {} = patience)"
    return (
        progress.withColumn("patience", F.explode(F.lit(list(patience_values))))
        .groupBy(*STUDY_KEY, "patience")
        .agg(
            F.expr(stop_template.format("position - last_gain")).alias(
                "stop_with_reset"
            ),
            F.expr(stop_template.format("failures + 1")).alias("stop_without_reset"),
        )
    )


def top_trial_summary(trials: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Report each numeric parameter's range, median and best value over the top ``fraction`` of a study's trials."""
    trial_losses = with_score(trials).select(
        *STUDY_KEY, *_TRIAL_ORDER, "loss", "numeric_params"
    )
    top_trials = top_fraction(
        trial_losses, STUDY_KEY, [F.asc_nulls_last("loss"), *_TRIAL_ORDER], fraction
    ).filter("loss IS NOT NULL")
    param_values = top_trials.selectExpr(
        *STUDY_KEY, "position", "explode(numeric_params) AS (parameter, value)"
    )
    ranked = with_running_aggregates(
        param_values,
        _PARAMETER_KEY,
        ["value", "position"],
        {"smaller": running_count()},
        {"n": running_count()},
    )
    return ranked.groupBy(*_PARAMETER_KEY).agg(
        F.expr("count(1) AS n_values"),
        F.expr("max(value) FILTER (WHERE position = 0) AS best_value"),
        F.expr("min(value) AS minimum"),
        F.expr(
            "avg(value) FILTER (WHERE smaller IN ((n - 1) DIV 2, n DIV 2)) AS median"
        ),
        F.expr("max(value) AS maximum"),
    )


def parameter_importance(trials: DataFrame, bins: int = 5) -> DataFrame:
    """Compute the fraction of a study's score variance explained by each parameter (eta squared).

    Text parameters are grouped by value. Numeric parameters are grouped into ``bins`` equal-frequency bins, with ties
    kept in the same bin. The importance is null when all scores are equal.
    """
    value_stats = (
        with_score(trials)
        .filter("score IS NOT NULL")
        .selectExpr(*STUDY_KEY, "score", _EXPLODE_PARAMS_SQL)
        .groupBy(*_PARAMETER_KEY, "number", "text")
        .agg(
            F.expr("count(1) AS n"),
            F.expr("avg(score) AS mean"),
            F.expr("var_pop(score) AS variance"),
            F.expr("min(score) AS low"),
            F.expr("max(score) AS high"),
        )
    )
    overall_aggs = {
        "n_trials": running_sum("n"),
        "score_sum": running_sum(F.expr("n * mean")),
    }
    group_stats = (
        with_running_aggregates(
            value_stats,
            _PARAMETER_KEY,
            ["number", "text"],
            {"smaller": running_sum("n")},
            overall_aggs,
        )
        .filter("n_trials >= 2")
        .selectExpr("*", "mean - score_sum / n_trials AS deviation")
        .groupBy(
            *_PARAMETER_KEY,
            "n_trials",
            "text",
            F.expr(f"if(number IS NULL, 0, {bins} * smaller DIV n_trials)"),
        )
        .agg(
            F.expr("pow(sum(n * deviation), 2) / sum(n) AS explained"),
            F.expr("sum(n * (variance + deviation * deviation)) AS total"),
            F.expr("min(low) AS low"),
            F.expr("max(high) AS high"),
        )
    )
    importance_expr = """CASE WHEN min(low) = max(high) THEN NULL WHEN count(1) = 1 THEN 0D
        ELSE least(try_divide(sum(explained), sum(total)), 1D) END"""
    return group_stats.groupBy(*_PARAMETER_KEY, "n_trials").agg(
        F.expr(importance_expr).alias("importance")
    )


def _sweep_pareto_front(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep each study's non-dominated points. The input must be deduplicated and sorted by study and losses.

    In that order a point can only be dominated by an earlier one, so it is enough to track the 2D Pareto front of the
    (second, third) losses seen so far (Kung, Luccio and Preparata, 1975).
    """
    current_study = None
    front_second = []
    front_third = []
    for batch in batches:
        studies, _, second_losses, third_losses = (
            field.to_pylist() for field in batch["point"].flatten()
        )
        keep_mask = []
        for study, second_loss, third_loss in zip(studies, second_losses, third_losses):
            if study != current_study:
                current_study = study
                front_second = []
                front_third = []
            start = end = bisect_right(front_second, second_loss)
            keep_mask.append(start == 0 or front_third[start - 1] > third_loss)
            if keep_mask[-1]:
                while end < len(front_third) and front_third[end] >= third_loss:
                    end += 1
                front_second[start:end], front_third[start:end] = [second_loss], [
                    third_loss
                ]
        yield batch.filter(pa.array(keep_mask, pa.bool_()))


def _pareto_front_2d(points: DataFrame) -> DataFrame:
    """Compute the 2D Pareto front by keeping points whose second loss is below that of all points sorted earlier."""
    coordinates = points.select("point.*", "point", "earliest")
    with_min_loss = with_running_aggregates(
        coordinates, STUDY_KEY, ["loss_0", "loss_1"], {"lowest": running_min("loss_1")}
    )
    return with_min_loss.filter("lowest IS NULL OR loss_1 < lowest").select(
        "point", "earliest"
    )


def _pareto_front_3d(points: DataFrame) -> DataFrame:
    """Compute the 3D Pareto front of each range partition, then drop points dominated by earlier partitions.

    Each pair of partitions is compared at one level of a binary tree over a study's partitions. Partition order
    already accounts for the first loss, so a running minimum over the other two determines dominance, and the work
    grows only logarithmically with the partition count.
    """
    ordered = (
        points.select("point", "earliest")
        .repartitionByRange("point")
        .sortWithinPartitions("point")
    )
    local_fronts = ordered.mapInArrow(_sweep_pareto_front, ordered.schema)
    candidates = materialize(
        local_fronts.select(
            "point.*", "point", "earliest", F.spark_partition_id().alias("block")
        )
    )
    partition_bounds = candidates.groupBy(*STUDY_KEY).agg(
        F.min("block").alias("first"), F.max("block").alias("last")
    )
    candidates_by_level = (
        Lookup.of(partition_bounds.filter("first < last"), "study_name")
        .attach(candidates, ["point"])
        .selectExpr("*", "explode(sequence(0, length(bin(last - first)) - 1)) AS level")
        .selectExpr(
            "*",
            "shiftright(block - first, level + 1) AS node",
            "getbit(block - first, level) = 1 AS later",
        )
    )
    preceding_aggs = {"lowest": running_min(F.expr("if(later, NULL, loss_2)"))}
    with_min_loss = with_running_aggregates(
        candidates_by_level,
        [*STUDY_KEY, "level", "node"],
        ["loss_1", "loss_2", "later"],
        preceding_aggs,
    )
    return candidates.join(
        with_min_loss.filter("later AND lowest <= loss_2"), "point", "anti"
    ).select("point", "earliest")


def pareto_front(trials: DataFrame) -> DataFrame:
    """Return each study's Pareto-optimal completed trials, for up to three objectives."""
    losses_expr = "transform(objectives, o -> if(o.direction = 'maximize', 0 - o.score, 0 + o.score))"
    error_expr = f"raise_error('A front can have at most {MAX_OBJECTIVES} objectives')"
    padded_losses = ", ".join(
        f"zeroifnull(get(losses, {index})) AS loss_{index}"
        for index in range(MAX_OBJECTIVES)
    )
    eligible_trials = (
        trials.filter(
            "trial_state = 'COMPLETE' AND forall(objectives, o -> nanvl(o.score, NULL) IS NOT NULL)"
        )
        .selectExpr(
            "*",
            f"if(size(objectives) > {MAX_OBJECTIVES}, {error_expr}, {losses_expr}) AS losses",
        )
        .selectExpr(
            *STUDY_KEY,
            "trial_number",
            "objectives.score AS scores",
            f"struct(study_name, {padded_losses}) AS point",
        )
    )
    point_aggs = [
        F.min("trial_number").alias("earliest"),
        F.expr("max(size(scores)) < 3 AS flat"),
    ]
    points = materialize(eligible_trials.groupBy("point").agg(*point_aggs))
    front_2d, front_3d = run_concurrently(
        trials.sparkSession,
        lambda: _pareto_front_2d(points.filter("flat")),
        lambda: _pareto_front_3d(points.filter("NOT flat")),
    )
    front_lookup = Lookup.of(front_2d.union(front_3d), "point")
    first_trial_lookup = Lookup.of(
        front_lookup.table.groupBy("point.study_name").agg(
            F.min("earliest").alias("first")
        ),
        "study_name",
    )
    pareto_trials = front_lookup.attach(eligible_trials, ["trial_number"]).filter(
        "earliest IS NOT NULL"
    )
    return first_trial_lookup.attach(pareto_trials, ["trial_number"]).selectExpr(
        *STUDY_KEY, "trial_number", "scores", "trial_number = `first` AS is_first"
    )
