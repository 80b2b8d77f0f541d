"""Streaming summaries of hyperparameter tuning studies, updated as trials arrive."""

from pyspark.sql import DataFrame, SparkSession

from tabloom.operators.trials import STUDY_KEY, best_trials
from tabloom.streaming.feeds import FILES_PER_BATCH, read_file_stream, upsert_stream


def stream_best_trials(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each study's trial counts and best trial. The state store holds one row per study."""
    trials = read_file_stream(spark, input_dir, "tuning_trials", files_per_batch)
    return upsert_stream(best_trials(trials), STUDY_KEY, output_dir, every)
