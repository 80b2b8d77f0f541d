"""Model-agnostic evaluation of predictions stored in Parquet. ``by`` specifies the columns to group metrics by."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabloom.operators.evaluation import (
    residual_bins,
    residual_summary,
    threshold_curve,
    threshold_report,
    with_residual_summary,
)
from tabloom.operators.joins import join_group_summary
from tabloom.runtime import run_concurrently, materialize, resolve_output_folder
from tabloom.sources.csv_files import write_report


def evaluate_regression(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    actual: str = "actual",
    predicted: str = "prediction",
    by: Sequence[str] = (),
    confidence: float = 0.95,
    bins: int = 50,
    log_scale: bool = True,
) -> DataFrame:
    """Add the residual, bin and prediction interval to each row, along with error metrics and interval coverage.

    ``report`` contains the error metrics and coverage, and ``bins`` contains the data for residual plots. Negative
    values fail the job unless ``log_scale`` is disabled.
    """
    folder = resolve_output_folder(spark, output_dir, "evaluate_regression")
    predictions_df = spark.read.parquet(input_dir)
    summary_df = materialize(
        residual_summary(predictions_df, actual, predicted, by, confidence, log_scale)
    )
    residuals_df = with_residual_summary(
        predictions_df, summary_df, actual, predicted, by, bins
    )
    run_concurrently(
        spark,
        lambda: write_report(summary_df, f"{folder}/report"),
        lambda: write_report(
            residual_bins(residuals_df, summary_df, actual, predicted, by, bins),
            f"{folder}/bins",
        ),
    )
    return residuals_df


def evaluate_thresholds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    label: str = "label",
    probability: str = "probability",
    by: Sequence[str] = (),
    thresholds: Sequence[float] = (0.5,),
) -> DataFrame:
    """Add confusion counts and F2 using each row's probability as the threshold, and identify the best threshold.

    ``report`` contains the AUC, plus precision, recall and F-scores at the best threshold and the given ``thresholds``.
    """
    scores_df = spark.read.parquet(input_dir)
    curve_df = materialize(threshold_curve(scores_df, label, probability, by))
    folder = resolve_output_folder(spark, output_dir, "evaluate_thresholds")
    write_report(
        threshold_report(curve_df, probability, thresholds, by), f"{folder}/report"
    )
    return join_group_summary(scores_df, curve_df, [*by, probability])
