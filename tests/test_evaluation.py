import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import TrainValidationSplit
from pyspark.sql import functions as F

from tabloom.functions import metrics
from tabloom.operators import evaluation, roc
from tabloom.plans.predictions import evaluate_regression, evaluate_thresholds
from tabloom.runtime import create_local_dataframe
from tests import brute_force
from tests.helpers import assert_close, read_csv_folder


def test_regression_metrics_match_known_values(spark):
    df = create_local_dataframe(
        spark, [(0.0, 1.0), (1.0, 1.0), (3.0, 1.0)], "y double, p double"
    )
    report = evaluation.regression_metrics(df, "y", "p").first()
    assert_close(
        [report.mse, report.mae, report.r2, report.rmsle],
        [5 / 3, 1, -1 / 14, 0.565952],
        1e-6,
    )
    assert evaluation.regression_metrics(df, "p", "y").first().r2 is None
    assert evaluation.regression_metrics(df.limit(0), "y", "p").collect() == [
        (0, *[None] * 6)
    ]


def test_log_scale_metrics_reject_negative_values(spark):
    df = create_local_dataframe(spark, [(1.0, -0.5)], "y double, p double")
    with pytest.raises(PySparkException, match="0 or more"):
        evaluation.regression_metrics(df, "y", "p").collect()


def test_classification_metrics_match_known_values(spark):
    df = create_local_dataframe(spark, [(1, 1), (0, 1), (1, 0), (1, 0)], "y int, p int")
    report = evaluation.classification_metrics(df, "y", "p").first()
    assert_close(
        [report.precision, report.recall, report.f1, report.f2],
        [0.5, 1 / 3, 0.4, 5 / 14],
    )
    assert_close(report.macro_f1, 0.2)


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    rows = [
        ("a", 0, 0.1),
        ("a", 0, 0.5),
        ("a", 1, 0.5),
        ("a", 1, 0.9),
        ("b", 1, 0.3),
        ("b", 0, float("nan")),
    ]
    df = create_local_dataframe(spark, rows, "g string, y int, p double")
    for auc_fn in (roc.roc_auc, roc.binned_auc):
        assert sorted(auc_fn(df, "y", "p", ["g"]).collect()) == [
            ("a", 2, 2, 0.875),
            ("b", 1, 0, None),
        ]


def test_auc_is_exact_across_blocks(spark, like_a_cluster):
    rng = np.random.default_rng(0)
    scores = np.where(rng.random(3_000) < 0.4, 0.25, rng.random(3_000).round(3))
    labels = (rng.random(3_000) < scores).astype(int)
    report = evaluation.classifier_report(
        create_local_dataframe(spark, zip(labels, scores), "y int, p double"), "y", "p"
    ).first()
    assert_close(report.auc, brute_force.auc(labels, scores))
    assert_close(report.f3, brute_force.f_score(labels, scores > 0.5, beta=3))


def test_epoch_metrics_weight_rows_equally(spark):
    df = create_local_dataframe(
        spark, [("a", 1, 0.9)] * 3 + [("a", 0, 0.6)], "g string, y int, p double"
    )
    report = roc.epoch_metrics(df, "y", "p", ["g"]).first()
    assert_close(
        [report.loss, report.accuracy, report.auc],
        [-(3 * np.log(0.9) + np.log(0.4)) / 4, 0.75, 1],
    )


def test_blend_search_breaks_ties_by_smallest_weight(spark):
    df = create_local_dataframe(
        spark, [(2.0, 2.0, 0.0)], "y double, base double, correction double"
    )
    result = evaluation.search_blend_weights(
        df, "y", "base", "correction", [0.5, 0.1]
    ).collect()
    assert result == [(0.5, 0, 0, None, False), (0.1, 0, 0, None, True)]


def test_custom_evaluator_works_with_mllib_tuning(spark):
    df = spark.range(0, 60, 1, 1).select(
        array_to_vector(F.array("id")).alias("features"), F.expr("3D * id AS label")
    )
    estimator = LinearRegression()
    evaluator = evaluation.AggregateEvaluator(
        metrics.mean_absolute_error, "label", "prediction", larger_is_better=False
    )
    grid = [{estimator.regParam: 100.0}, {estimator.regParam: 0.001}]
    tuned = TrainValidationSplit(
        estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator, seed=1
    ).fit(df)
    assert tuned.bestModel.getRegParam() == 0.001


PREDICTIONS = [(1.0, 2.0), (3.0, 2.0), (5.0, 6.0), (13.0, 6.0)]
SCORES = [(1, 0.9), (0, 0.6), (1, 0.6), (0, 0.2), (0, 0.1)]


def test_residual_diagnostics_match_known_values(spark):
    report = evaluation.residual_diagnostics(
        create_local_dataframe(spark, PREDICTIONS, "y double, p double"),
        "y",
        "p",
        bins=2,
    )
    assert sorted(report.collect()) == [
        ("prediction", 0, 2, 2, 2, 2, 0),
        ("prediction", 1, 4, 2, 9, 6, 3),
        ("residual", 0, -1, 3, 3, 10 / 3, -1 / 3),
        ("residual", 1, 3, 1, 13, 6, 7),
    ]


def test_prediction_intervals_match_known_values(spark):
    result = evaluation.with_prediction_interval(
        create_local_dataframe(spark, PREDICTIONS, "y double, p double"), "y", "p"
    )
    margin = 1.959963985 * 10.75**0.5
    assert_close(
        sorted(result.collect()),
        [(y, p, p - margin, p + margin, y != 13, 0.75) for y, p in PREDICTIONS],
    )


def test_threshold_metrics_match_known_values(spark):
    report = evaluation.threshold_metrics(
        create_local_dataframe(spark, SCORES, "y int, p double"), "y", "p", [0.6, 0.7]
    )
    loss = -np.log([0.9, 0.4, 0.6, 0.8, 0.9]).mean()
    rows = report.select("threshold", "tp", "fp", "fn", "tn", "log_loss").collect()
    assert_close(sorted(rows), [(0.6, 2, 1, 0, 2, loss), (0.7, 1, 0, 1, 3, loss)])


def test_evaluate_regression_accepts_arbitrary_prediction_table(
    spark, like_a_cluster, tmp_path
):
    rows = [("a", *row) for row in PREDICTIONS] + [(None, 4.0, 3.0)]
    create_local_dataframe(
        spark, rows, "part string, y double, p double"
    ).write.parquet(f"{tmp_path}/in")
    result = evaluate_regression(
        spark, f"{tmp_path}/in", tmp_path, "y", "p", ["part"], confidence=0.5, bins=4
    )
    expected = [
        (1, 0, 0.75, 2.5),
        (3, 1, 0.75, 2.5),
        (4, 2, 0, 1),
        (5, 0, 0.75, 2.5),
        (13, 3, 0.75, 2.5),
    ]
    assert (
        sorted(result.select("y", "residual_bin", "coverage", "mae").collect())
        == expected
    )
    bins = (
        read_csv_folder(tmp_path / "bins")
        .query("part == 'a'")
        .sort_values(["axis", "bin"])
    )
    assert bins.n_rows.tolist() == [2, 0, 0, 2, 2, 1, 0, 1]


def test_evaluate_thresholds_accepts_arbitrary_probability_table(spark, tmp_path):
    create_local_dataframe(spark, SCORES, "y int, p double").write.parquet(
        f"{tmp_path}/in"
    )
    result = evaluate_thresholds(
        spark, f"{tmp_path}/in", tmp_path, "y", "p", thresholds=[0.15, 0.95]
    )
    assert set(result.filter("p = 0.6").drop("y").collect()) == {
        (0.6, 2, 1, 0, 2, 10 / 11, 0.6, 5.5 / 6)
    }
    report = read_csv_folder(tmp_path / "report").sort_values("threshold")[
        ["threshold", "tp", "fp", "fn", "tn"]
    ]
    assert_close(report, [(0.15, 2, 2, 0, 1), (0.6, 2, 1, 0, 2), (0.95, 0, 0, 2, 3)])
