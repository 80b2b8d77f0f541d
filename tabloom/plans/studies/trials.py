"""Reports on saved hyperparameter tuning studies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabloom.operators.trials import (
    best_parameters,
    parameter_importance,
    pareto_front,
    find_early_stopping_trials,
    running_best,
    top_trial_summary,
)
from tabloom.sources.files import exists
from tabloom.sources.tables import read_table
from tabloom.sources.trial_store import TrialStore, from_parameter_columns


def read_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Read a tuning job's ``trials`` store from the folder, falling back to the ``tuning_trials`` table."""
    if exists(spark, f"{folder}/trials"):
        return TrialStore(spark, f"{folder}/trials").trials()
    return from_parameter_columns(read_table(spark, folder, "tuning_trials"))


def trial_running_best(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each study's running best score at every trial."""
    return running_best(read_trials(spark, input_dir))


def trial_best_parameters(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the parameters of each study's best trial for refitting."""
    return best_parameters(read_trials(spark, input_dir))


def trial_patience_stop(
    spark: SparkSession, input_dir: str, patiences: Sequence[int] = (25, 100, 200)
) -> DataFrame:
    """Find where early stopping would have ended each study, with and without resetting on improvement."""
    return find_early_stopping_trials(read_trials(spark, input_dir), patiences)


def trial_pareto_front(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the Pareto-optimal (non-dominated) trials of each study."""
    return pareto_front(read_trials(spark, input_dir))


def trial_top_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each parameter over the top 10% of a study's trials, to narrow the next search space."""
    return top_trial_summary(read_trials(spark, input_dir))


def trial_parameter_importance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much of a study's score variance each parameter explains."""
    return parameter_importance(read_trials(spark, input_dir))
