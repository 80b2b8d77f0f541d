"""Fraud scores and daily fraud flag metrics for the payment stream.

Payments can be redelivered at any time and late arrivals must still count, so no watermark is used. The deduplication
state holds one key per payment, stored in RocksDB on executor disks unless the session configures another state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.arrays import SCORE
from tabloom.functions.metrics import f_beta
from tabloom.functions.scalars import safe_divide, threshold_score
from tabloom.stages import load_stage
from tabloom.streaming.feeds import (
    FILES_PER_BATCH,
    append_stream,
    read_file_stream,
    upsert_stream,
)

HOURS_PER_DAY = 24


def with_day_no(payments: DataFrame) -> DataFrame:
    """Add ``day_no``, the zero-based day index of each payment."""
    return payments.withColumn(
        "day_no", F.expr(f"int(floor((step - 1L) / {HOURS_PER_DAY}))")
    )


def daily_flag_metrics(payments: DataFrame) -> DataFrame:
    """Compute daily class balance and metrics for the bank's fraud flag from deduplicated batch or streaming input."""
    payments_by_day = with_day_no(payments).groupBy("day_no")
    return payments_by_day.agg(
        F.expr("count(1) AS n_payments"),
        F.expr("count_if(isfraud = 1) AS n_fraud"),
        F.expr("count_if(isflaggedfraud = 1) AS n_flagged"),
        F.expr("count_if(isfraud = 1 AND isflaggedfraud = 1) AS n_caught"),
    ).withColumns(
        {
            "flag_precision": safe_divide("n_caught", "n_flagged", 0.0),
            "flag_recall": safe_divide("n_caught", "n_fraud", 0.0),
            "flag_f2": f_beta(
                "n_caught",
                F.expr("n_flagged - n_caught"),
                F.expr("n_fraud - n_caught"),
                2,
            ),
        }
    )


def stream_fraud_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Score payments with a saved ridge classifier, writing each exactly once across redeliveries and restarts."""
    scored_df = load_stage(spark, model_dir).transform(
        read_file_stream(spark, input_dir, "payments", files_per_batch)
    )
    predictions = scored_df.select(
        "txn_id", SCORE, threshold_score(SCORE, 0.0, inclusive=False).alias("predicted")
    )
    return append_stream(predictions.dropDuplicates(["txn_id"]), output_dir, every)


def stream_daily_flag_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the daily class balance and the precision, recall and F2 of the bank's fraud flag."""
    raw_payments = read_file_stream(spark, input_dir, "payments", files_per_batch)
    payments = raw_payments.select(
        "txn_id", "step", "isfraud", "isflaggedfraud"
    ).dropDuplicates(["txn_id"])
    return upsert_stream(daily_flag_metrics(payments), ["day_no"], output_dir, every)
