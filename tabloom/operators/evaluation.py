"""Model evaluation reports. Most accept ``by`` columns to evaluate many models, folds or days in a single job."""

from collections.abc import Callable, Sequence
from statistics import NormalDist

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions import metrics
from tabloom.functions.scalars import nan_to_null, safe_divide
from tabloom.functions.sql import column, literal, quote
from tabloom.operators.joins import join_group_summary
from tabloom.operators.profile import histograms
from tabloom.operators.ranking import running_sum, with_running_aggregates
from tabloom.operators.roc import auc_aggregates, aggregate_score_ranges, roc_auc
from tabloom.runtime import materialize

BLEND_WEIGHTS = (0.1, 0.3, 0.5, 0.7, 0.9, 1.0)


class AggregateEvaluator(Evaluator):
    """Wrap an aggregate metric over actual and predicted columns as an ``Evaluator`` for ``pyspark.ml.tuning``."""

    def __init__(
        self,
        metric: Callable[..., Column],
        actual: str,
        predicted: str,
        larger_is_better: bool,
        **kwargs,
    ):
        super().__init__()
        self.aggregate = metric(actual, predicted, **kwargs)
        self.larger_is_better = larger_is_better

    def _evaluate(self, dataset: DataFrame) -> float:
        return dataset.agg(self.aggregate).first()[0]

    def isLargerBetter(self) -> bool:
        return self.larger_is_better


def regression_metrics(
    df: DataFrame,
    actual: str,
    predicted: str,
    by: Sequence[str] = (),
    log_scale: bool = True,
) -> DataFrame:
    """Compute MSE, RMSE, MAE and R^2. With ``log_scale``, add MSLE and RMSLE, which reject negative values."""
    agg_exprs = {
        "n_rows": F.count("*"),
        "mse": metrics.mean_squared_error(actual, predicted),
        "rmse": F.sqrt(metrics.mean_squared_error(actual, predicted)),
        "mae": metrics.mean_absolute_error(actual, predicted),
        "r2": metrics.r_squared(actual, predicted),
    }
    if log_scale:
        agg_exprs["msle"] = metrics.mean_squared_log_error(actual, predicted)
        agg_exprs["rmsle"] = F.sqrt(agg_exprs["msle"])
    return df.groupBy(*by).agg(*(expr.alias(name) for name, expr in agg_exprs.items()))


def _confusion_counts(positives: str, negatives: str, predicted: str) -> list[Column]:
    outcomes = {
        "tp": (positives, 1),
        "fp": (negatives, 1),
        "fn": (positives, 0),
        "tn": (negatives, 0),
    }
    return [
        F.expr(
            f"zeroifnull(sum({count_expr}) FILTER (WHERE {predicted} = {value})) AS {name}"
        )
        for name, (count_expr, value) in outcomes.items()
    ]


def with_classification_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add the metrics derived from the confusion counts ``tp``, ``fp``, ``fn`` and ``tn``."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    precision = safe_divide(tp, tp + fp, 0.0)
    recall = safe_divide(tp, tp + fn, 0.0)
    return confusion_df.withColumns(
        {
            "accuracy": safe_divide(tp + tn, tp + fp + fn + tn, 0.0),
            "precision": precision,
            "recall": recall,
            **{f"f{beta}": metrics.f_beta(tp, fp, fn, beta) for beta in (1, 2, 3)},
            "macro_precision": (precision + safe_divide(tn, tn + fn, 0.0)) / 2,
            "macro_recall": (recall + safe_divide(tn, tn + fp, 0.0)) / 2,
            "macro_f1": (metrics.f_beta(tp, fp, fn) + metrics.f_beta(tn, fn, fp)) / 2,
        }
    )


def classification_metrics(
    df: DataFrame,
    label: str,
    predicted: str | Column,
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute binary confusion counts, accuracy, macro averages, and precision, recall and F1 to F3 for class 1.

    Classes must be 0 or 1, and 0/0 is treated as 0. ``extra_aggs`` are computed in the same pass.
    """
    counts = _confusion_counts(quote(label), f"1 - {quote(label)}", "_predicted")
    return with_classification_metrics(
        df.withColumn("_predicted", column(predicted))
        .groupBy(*by)
        .agg(*counts, *extra_aggs)
    )


def threshold_metrics(
    df: DataFrame, label: str, probability: str, thresholds: Sequence[float]
) -> DataFrame:
    """Compute ``classification_metrics`` and log loss for each ``threshold``, predicting class 1 at or above it."""
    return classification_metrics(
        df.withColumn(
            "threshold", F.explode(F.lit([float(value) for value in thresholds]))
        ),
        label,
        (nan_to_null(probability) >= F.col("threshold")).cast("int"),
        ["threshold"],
        [metrics.log_loss(label, probability).alias("log_loss")],
    )


def classifier_report(
    df: DataFrame, label: str, probability: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``auc`` and ``classification_metrics`` in one scoring pass, predicting class 1 above 0.5."""
    counts = _confusion_counts("_positives", "_negatives", "int(_level > 0.5)")
    score_ranges_df = aggregate_score_ranges(df, label, probability, by, cut=0.5)
    return with_classification_metrics(
        score_ranges_df.groupBy(*by).agg(*auc_aggregates(), *counts)
    )


def threshold_curve(
    df: DataFrame, label: str, probability: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and ``f2`` using each distinct ``probability`` as an inclusive threshold for class 1.

    Each row also has its group's ``roc_auc`` and ``best_threshold``, the largest threshold that maximizes F2.
    """
    classes = {"positives": 1, "negatives": 0}
    grouped = df.filter(nan_to_null(probability).isNotNull()).groupBy(
        *by, column(probability)
    )
    counts_df = grouped.agg(
        *(
            F.count_if(column(label) == value).alias(f"_{name}")
            for name, value in classes.items()
        )
    )
    running, totals = (
        {f"_{name}_{scope}": running_sum(f"_{name}") for name in classes}
        for scope in ("above", "overall")
    )
    confusion_df = with_running_aggregates(
        counts_df, by, [column(probability).desc()], running, totals
    ).selectExpr(
        *map(quote, [*by, probability]),
        "_positives_above + _positives AS tp",
        "_negatives_above + _negatives AS fp",
        "_positives_overall - tp AS fn",
        "_negatives_overall - fp AS tn",
        "(_positives_above + _positives / 2) * _negatives AS _wins",
    )
    curve_df = materialize(
        confusion_df.withColumn("f2", metrics.f_beta("tp", "fp", "fn", 2))
    )
    summary_df = curve_df.groupBy(*by).agg(
        F.max_by(column(probability), F.struct("f2", column(probability))).alias(
            "best_threshold"
        ),
        F.expr("try_divide(sum(_wins), double(max(tp)) * max(fp)) AS roc_auc"),
    )
    return join_group_summary(curve_df.drop("_wins"), summary_df, by)


def threshold_report(
    curve_df: DataFrame,
    probability: str,
    thresholds: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute metrics from a ``threshold_curve`` at each given threshold and at the best one, flagged ``is_best``."""
    stack_args = ", ".join(
        [
            "best_threshold, true",
            *(f"{literal(float(value))}, false" for value in thresholds),
        ]
    )
    threshold_filter = f"FILTER (WHERE {quote(probability)} >= threshold)"
    confusion_df = (
        curve_df.selectExpr(
            "*", f"stack({len(thresholds) + 1}, {stack_args}) AS (threshold, is_best)"
        )
        .groupBy(*by, "roc_auc", "threshold", "is_best")
        .agg(
            F.expr(f"zeroifnull(max(tp) {threshold_filter}) AS tp"),
            F.expr(f"zeroifnull(max(fp) {threshold_filter}) AS fp"),
            F.expr(f"ifnull(min(fn) {threshold_filter}, max(tp)) AS fn"),
            F.expr(f"ifnull(min(tn) {threshold_filter}, max(fp)) AS tn"),
        )
    )
    return with_classification_metrics(confusion_df)


def argmax_class(scores: str) -> Column:
    """Return the zero-based index of the highest score in an array, taking the first on ties."""
    return F.expr(
        f"int(array_position({quote(scores)}, array_max({quote(scores)}))) - 1"
    )


def multiclass_report(
    df: DataFrame, label: str, scores: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and macro-averaged precision, recall, F1 and one-vs-rest AUC over the observed classes.

    ``label`` is a zero-based class index, and ``scores`` is an array with one score per class.
    """
    pred_df = df.select(
        *by,
        column(label).alias("_label"),
        argmax_class(scores).alias("_chosen"),
        column(scores),
    )
    long_df = pred_df.select(
        "*", F.posexplode(column(scores)).alias("_class", "_score")
    )
    long_df = long_df.withColumn("_member", F.expr("int(_label = _class)"))
    keys = [*by, "_class"]
    metrics_df = classification_metrics(
        long_df, "_member", F.expr("int(_chosen = _class)"), keys
    )
    observed_df = join_group_summary(
        metrics_df, roc_auc(long_df, "_member", "_score", keys), keys
    ).filter("tp + fn > 0")
    macro_averages = (
        F.avg(name).alias(f"macro_{name}")
        for name in ("precision", "recall", "f1", "auc")
    )
    return observed_df.groupBy(*by).agg(
        F.expr("sum(tp) / sum(tp + fn) AS accuracy"), *macro_averages
    )


def residual_summary(
    df: DataFrame,
    actual: str,
    predicted: str,
    by: Sequence[str] = (),
    confidence: float = 0.95,
    log_scale: bool = True,
) -> DataFrame:
    """Compute ``regression_metrics``, value ranges, and a normal interval's ``margin`` and ``coverage`` per group."""
    axes = {
        "residual": column(actual) - column(predicted),
        "prediction": column(predicted),
    }
    stats_df = df.groupBy(*by).agg(
        (
            NormalDist().inv_cdf((1 + confidence) / 2) * F.stddev_pop(axes["residual"])
        ).alias("margin"),
        *(F.min(values).alias(f"lowest_{axis}") for axis, values in axes.items()),
        *(F.max(values).alias(f"highest_{axis}") for axis, values in axes.items()),
    )
    covered = column(actual).between(
        column(predicted) - F.col("margin"), column(predicted) + F.col("margin")
    )
    joined_df = join_group_summary(
        df.select(*by, column(actual), column(predicted)), stats_df, by
    )
    coverage_df = joined_df.groupBy(*stats_df.columns).agg(
        F.avg(covered.cast("double")).alias("coverage")
    )
    return join_group_summary(
        regression_metrics(df, actual, predicted, by, log_scale), coverage_df, by
    )


def _equal_width_bin(axis: str, value: Column, bins: int) -> Column:
    """Return the value's equal-width bin index over the axis range, or the middle bin if the range has zero width."""
    low = F.col(f"lowest_{axis}")
    high = F.col(f"highest_{axis}")
    fraction = F.when(low < high, (value - low) / (high - low)).otherwise(0.5)
    return F.when(
        value.isNotNull(),
        F.least(F.floor(fraction * bins), F.lit(bins - 1)).cast("int"),
    )


def with_residual_summary(
    df: DataFrame,
    summary_df: DataFrame,
    actual: str,
    predicted: str,
    by: Sequence[str] = (),
    bins: int = 50,
) -> DataFrame:
    """Join the group's ``residual_summary`` and add each row's ``residual``, bin indices and interval bounds."""
    residual = column(actual) - column(predicted)
    return join_group_summary(df, summary_df, by).withColumns(
        {
            "residual": residual,
            "residual_bin": _equal_width_bin("residual", residual, bins),
            "prediction_bin": _equal_width_bin("prediction", column(predicted), bins),
            "lower_bound": column(predicted) - F.col("margin"),
            "upper_bound": column(predicted) + F.col("margin"),
        }
    )


def residual_bins(
    residuals_df: DataFrame,
    summary_df: DataFrame,
    actual: str,
    predicted: str,
    by: Sequence[str] = (),
    bins: int = 50,
) -> DataFrame:
    """Aggregate ``with_residual_summary`` output to counts and means per group, axis and bin, including empty bins."""
    mean_cols = {
        "mean_actual": actual,
        "mean_prediction": predicted,
        "mean_residual": "residual",
    }
    long_df = residuals_df.selectExpr(
        "*",
        "stack(2, 'residual', residual_bin, 'prediction', prediction_bin) AS (axis, bin)",
    )
    bin_stats_df = long_df.groupBy(*by, "axis", "bin").agg(
        F.count("*").alias("n_rows"),
        *(F.avg(column(col)).alias(name) for name, col in mean_cols.items()),
    )
    axes_df = summary_df.selectExpr(
        *by, "explode(array('residual', 'prediction')) AS axis"
    )
    grid_df = axes_df.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
    return join_group_summary(grid_df, bin_stats_df, grid_df.columns).fillna(
        0, ["n_rows"]
    )


def residual_diagnostics(
    df: DataFrame, actual: str, predicted: str, bins: int = 50
) -> DataFrame:
    """Compute counts and mean actual, predicted and residual values in equal-width residual and prediction bins."""
    pred_df = df.select(
        column(actual).alias("actual"), column(predicted).alias("prediction")
    )
    mean_cols = {f"mean_{name}": name for name in ("actual", "prediction", "residual")}
    residuals_df = pred_df.selectExpr("*", "actual - prediction AS residual")
    binned_df = histograms(residuals_df, ["residual", "prediction"], bins, mean_cols)
    return binned_df.withColumnRenamed("column_name", "axis").drop("bin_high")


def with_prediction_interval(
    df: DataFrame, actual: str, predicted: str, confidence: float = 0.95
) -> DataFrame:
    """Add a normal prediction interval, a ``covered`` flag for actual values inside it, and overall coverage."""
    residual_std = (
        df.agg(F.stddev_pop(column(actual) - column(predicted))).first()[0] or 0.0
    )
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * residual_std
    lower = column(predicted) - margin
    upper = column(predicted) + margin
    covered = column(actual).between(lower, upper)
    coverage = df.agg(F.avg(covered.cast("double"))).first()[0]
    return df.withColumns(
        {
            "lower_bound": lower,
            "upper_bound": upper,
            "covered": covered,
            "coverage": F.lit(coverage).cast("double"),
        }
    )


def blend_predictions(base: str, correction: str, weight: float) -> Column:
    """Add a weighted correction to the base prediction, clipping negative results to 0."""
    return F.greatest(column(base) + weight * column(correction), F.lit(0.0))


def search_blend_weights(
    df: DataFrame,
    actual: str,
    base: str,
    correction: str,
    weights: Sequence[float] = BLEND_WEIGHTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute RMSLE and gain over the base for each blend ``weight`` in one pass. Ties go to the smaller weight."""
    entries = (
        F.struct(
            metrics.rmsle(actual, blend_predictions(base, correction, weight)).alias(
                "rmsle"
            ),
            F.lit(float(weight)).alias("weight"),
        )
        for weight in weights
    )
    errors_df = df.groupBy(*by).agg(
        metrics.rmsle(actual, base).alias("base_rmsle"),
        F.array(*entries).alias("entries"),
    )
    return errors_df.selectExpr("*", "inline(entries)").selectExpr(
        *by,
        "weight",
        "rmsle",
        "base_rmsle",
        "try_divide(100 * (base_rmsle - rmsle), base_rmsle) AS gain_percent",
        "weight = array_min(entries).weight AS is_best",
    )
