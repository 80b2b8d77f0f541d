import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabloom.operators.trials import best_trials
from tabloom.plans.payments.fraud import fraud_train_ridge
from tabloom.sources.keyed_table import KeyedTable
from tabloom.sources.tables import PAYMENT_MONEY, read_table
from tabloom.streaming.fraud import stream_daily_flag_metrics, stream_fraud_scores
from tabloom.streaming.studies import stream_best_trials
from tests import brute_force
from tests.helpers import assert_close, load, to_pandas

PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def write_feed_slice(tables_dir, table_name, feed_dir, start, stop):
    """Write a table slice to the streaming source directory; `start` and `stop` are fractions of the row count."""
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        table[round(start * len(table)) : round(stop * len(table))],
        feed_dir / f"{start}-{stop}.parquet",
    )
    return str(feed_dir)


def state_is_in_rocksdb(output_dir):
    return any((output_dir / "checkpoint" / "state").rglob("*.changelog"))


def test_payments_are_scored_exactly_once_across_redeliveries_and_restarts(
    spark, odd_tables, tmp_path
):
    fraud_train_ridge(spark, odd_tables, f"{tmp_path}/model")
    for start, stop in [(0.4, 1), (0, 0.6)]:
        feed_dir = write_feed_slice(
            odd_tables, "payments", tmp_path / "feed", start, stop
        )
        result = stream_fraud_scores(
            spark, feed_dir, f"{tmp_path}/scores", f"{tmp_path}/model"
        )
    result = to_pandas(result, "txn_id")
    payments = load(odd_tables, "payments")
    features = brute_force.encode_features(payments, payments, PAYMENT_MONEY, ["type"])
    scaled_features = brute_force.standardise(features, features)
    weights, intercept = brute_force.fit_linear_model(
        scaled_features, 2 * payments.isfraud - 1, ridge=1.0
    )
    assert_close(result.score, scaled_features @ weights + intercept)
    assert (result.predicted == (result.score > 0)).all() and state_is_in_rocksdb(
        tmp_path / "scores"
    )


def test_batch_replay_after_crash_is_idempotent(
    spark, odd_tables, tmp_path, monkeypatch
):
    for start, stop in [(0, 0.7), (0.5, 1)]:
        feed_dir = write_feed_slice(
            odd_tables, "payments", tmp_path / "feed", start, stop
        )
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(table, batch_df):
        original_upsert(table, batch_df)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        stream_daily_flag_metrics(
            spark, feed_dir, f"{tmp_path}/days", files_per_batch=1
        )
    result = to_pandas(
        stream_daily_flag_metrics(
            spark, feed_dir, f"{tmp_path}/days", files_per_batch=1
        ),
        "day_no",
    )
    payments = (
        load(odd_tables, "payments")
        .eval("caught = isfraud * isflaggedfraud")
        .assign(n=1)
    )
    expected = payments.groupby((payments.step - 1) // 24)[
        ["n", "isfraud", "isflaggedfraud", "caught"]
    ].sum()
    assert_close(
        result[["day_no", "n_payments", "n_fraud", "n_flagged", "n_caught"]],
        expected.reset_index(),
    )
    assert_close(
        result.flag_f2,
        5
        * expected.caught
        / np.maximum(4 * expected.isfraud + expected.isflaggedfraud, 1),
    )
    assert (
        state_is_in_rocksdb(tmp_path / "days")
        and spark.conf.get(PROVIDER, None) is None
    )


def test_stream_uses_configured_state_store_provider(spark, odd_tables, tmp_path):
    spark.conf.set(PROVIDER, spark.conf.get(PROVIDER))
    try:
        stream_daily_flag_metrics(
            spark,
            write_feed_slice(odd_tables, "payments", tmp_path / "feed", 0, 0.1),
            f"{tmp_path}/days",
        )
    finally:
        spark.conf.unset(PROVIDER)
    assert not state_is_in_rocksdb(tmp_path / "days")


def test_stream_best_trials_matches_batch_result(spark, odd_tables, tmp_path):
    for start, stop in [(0.5, 1), (0, 0.5)]:
        feed_dir = write_feed_slice(
            odd_tables, "tuning_trials", tmp_path / "feed", start, stop
        )
        result = stream_best_trials(spark, feed_dir, f"{tmp_path}/best")
    assert sorted(result.collect()) == sorted(
        best_trials(read_table(spark, odd_tables, "tuning_trials")).collect()
    )
