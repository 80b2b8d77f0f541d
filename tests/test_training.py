"""Tests for solvers, early stopping, monitored training and hyperparameter search."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabloom.features.expand import PolynomialFeatures, PolynomialFeaturesModel
from tabloom.models import bags, linear, term_network
from tabloom.models.linear import SupportVectorClassifier, solve_linear
from tabloom.models.monitor import TrainingSchedule, TrainingRun
from tabloom.models.network import DenseClassifier, halving_widths
from tabloom.models.term_network import TermExamples
from tabloom.models.tokens import TokenWeights, fit_token_classifier
from tabloom.operators.moments import Moments, matrix_moments
from tabloom.plans.studies.trials import trial_running_best
from tabloom.runtime import create_local_dataframe
from tests import brute_force
from tests.helpers import assert_close, to_pandas


def test_collinear_and_constant_features_get_minimum_norm_weights():
    a, b, noise = np.random.default_rng(0).normal(size=(3, 50))
    x = np.column_stack([a, 1_000 * a, np.full(50, 0.1), b])
    y = 3 * a - b + noise
    weights, intercept = solve_linear(Moments(*matrix_moments(np.column_stack([x, y]))))
    expected_weights, expected_intercept = brute_force.fit_linear_model(x, y)
    assert_close([*weights, intercept], [*expected_weights, expected_intercept])
    assert weights[2] == 0


def test_only_rows_near_decision_boundary_are_support_vectors(spark):
    df = create_local_dataframe(
        spark,
        [([float(x)], int(x > 0)) for x in range(-20, 21) if x],
        "features array<double>, y int",
    )
    predictions = (
        SupportVectorClassifier("y", c=10).fit(df.coalesce(1)).transform(df).collect()
    )
    assert all((row.score > 0) == row.y for row in predictions)
    assert {abs(row.features[0]) for row in predictions if abs(row.score) <= 1} == {
        1,
        2,
    }


def test_layer_widths_halve_down_to_minimum():
    assert halving_widths(100, 4, minimum=25) == [100, 50, 25, 25]


def test_solvers_raise_on_non_convergence(spark, monkeypatch):
    df = create_local_dataframe(
        spark,
        [([x, x + x % 2], int(x > 3)) for x in range(9)],
        "features array<double>, y int",
    )
    with pytest.raises(ArithmeticError, match="2 passes"):
        linear.minimise_loss(
            linear.pack_examples(df, "y")[0],
            linear.logistic_loss,
            lambda x: x,
            1,
            1e-9,
            max_passes=2,
        )
    monkeypatch.setattr(linear, "MAX_COORDINATE_SWEEPS", 2)
    with pytest.raises(ArithmeticError, match="2 sweeps"):
        linear.LinearRegressor("y", linear.lasso(0.001)).fit(df)


def test_token_classifier_learns_opposite_weights_for_distant_token_ids(
    spark, like_a_cluster, tmp_path
):
    rows = [(i, [2 + i % 2 * 2**18, 7], i % 2) for i in range(40)]
    df = create_local_dataframe(
        spark, rows, "id bigint, token_ids array<bigint>, y int"
    )
    checkpoints = []
    run = TrainingRun(spark, str(tmp_path))
    model = fit_token_classifier(
        df, "id", "y", F.expr("id < 8"), run, TrainingSchedule(2), checkpoints.append
    )
    weights = dict(model.weights.collect())
    assert (
        weights[2] < -1
        and weights[2 + 2**18] == pytest.approx(-weights[2])
        and len(checkpoints) == 2
    )


def test_bag_of_words_dot_product_joins_each_token_once_per_block(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(bags, "TOKENS_PER_BLOCK", 200)
    rows = [(i, [5, 5, 6, 9]) for i in range(100)] + [
        (100, []),
        (101, None),
        (102, [6]),
        (102, [6]),
        (None, [5]),
    ]
    df = create_local_dataframe(spark, rows, "id bigint, token_ids array<bigint>")
    weights_df = create_local_dataframe(
        spark,
        [(bags.INTERCEPT, 0.5), (5, 1.0), (6, -2.0), (7, 3.0)],
        "token bigint, weight double",
    )
    block_counts_df = bags.BagBlocks.of(df, "id").weighed(
        weights_df, lambda *block: {"n": [block[-1].num_rows]}, "n bigint"
    )
    assert [row.n for row in block_counts_df.collect()] == [3, 3, 3]
    sublinear_tf = 1 + np.log(2)
    log_odds = np.array(
        [0.5 + (sublinear_tf - 2) / np.sqrt(sublinear_tf**2 + 2)] * 100
        + [0.5, 0.5, -3, -3]
    )
    assert_close(
        to_pandas(TokenWeights(weights_df, "id").transform(df), "id").score,
        1 / (1 + np.exp(-log_odds)),
    )


def make_train_epoch_stub(losses):
    def train_epoch(weights, learning_rate):
        epoch = 1 if weights is None else int(weights[0]) + 1
        return np.array([epoch]), {"validation_loss": losses[epoch - 1]}

    return train_epoch


@pytest.mark.parametrize("stops", [[], [1], [2, 3, 6]])
def test_learning_rate_decay_and_early_stopping_persist_across_restarts(
    spark, tmp_path, stops
):
    train_epoch = make_train_epoch_stub([5, 5, 6, 4, 4, 7, 8, 0])
    schedule = TrainingSchedule(epochs=10, learning_rate=3e-6)
    for stop_after in [*stops, None, None]:
        best_weights = TrainingRun(spark, str(tmp_path)).train(
            train_epoch, schedule, stop_after
        )
    history = pd.read_csv(tmp_path / "log.csv")
    assert best_weights.tolist() == [4] and history.epoch.tolist() == list(range(1, 8))
    assert_close(history.learning_rate * 1e6, [3, 3, 3, 1.5, 1.5, 1.5, 1])


def test_training_run_can_resume_from_best_epoch(spark, tmp_path):
    initial_weights, best_epochs = [], []

    def train_epoch(weights, learning_rate):
        initial_weights.append(None if weights is None else weights.item())
        return np.array([len(initial_weights)]), {
            "validation_loss": [5, 3, 4, 4.5, 2][len(initial_weights) - 1]
        }

    for stop_after in (4, None):
        run = TrainingRun(spark, str(tmp_path), from_best=True)
        run.train(train_epoch, TrainingSchedule(5), stop_after, best_epochs.extend)
    assert initial_weights == [None, 1, 2, 3, 2] and best_epochs == [1, 2, 5]


def test_resuming_with_different_hyperparameters_raises(spark, tmp_path):
    df = spark.range(0, 20, 1, 1).selectExpr(
        "id", "array(double(id)) AS features", "int(id % 2) AS y"
    )
    fit_args = (
        df,
        F.expr("id < 5"),
        TrainingRun(spark, str(tmp_path)),
        TrainingSchedule(1),
    )
    DenseClassifier("y", [2], steps=1).fit_monitored(*fit_args)
    for classifier in (
        DenseClassifier("y", [3], steps=1),
        DenseClassifier("y", [2], steps=1, seed=1),
    ):
        with pytest.raises(ValueError, match="new name or folder"):
            classifier.fit_monitored(*fit_args)


def test_fit_on_terms_matches_explicit_expansion_without_materializing_it(
    spark, monkeypatch
):
    features_expr = "array(hash(id) / 2e9, hash(id, 1) / 2e9, id % 2) AS features"
    df = spark.range(0, 1_500, 1, 2).selectExpr(
        "id", features_expr, "int(hash(id) / 2e9 * hash(id, 1) > hash(id, 2)) AS y"
    )
    poly_model = PolynomialFeatures(4, standardise=True).fit(df)
    classifier = DenseClassifier("y", [4, 2], steps=8)
    expected = to_pandas(
        classifier.fit(poly_model.transform(df)).transform(poly_model.transform(df)),
        "id",
    ).score
    monkeypatch.setattr(PolynomialFeaturesModel, "_transform", None)
    assert_close(
        to_pandas(classifier.fit_on_terms(df, poly_model).transform(df), "id").score,
        expected,
    )


def quadratic_objective(params):
    return {"loss": [(params["x"] - 1) ** 2, float("nan")], "size": [params["n"]]}


def test_interaction_network_stores_only_raw_features_and_rejects_wrong_feature_count(
    spark,
):
    df = spark.range(0, 200, 1, 1).selectExpr(
        "transform(sequence(1, 22), n -> hash(id, n) / 2e9) features", "id % 2 y"
    )
    poly_model = PolynomialFeatures(3, interaction_only=True).fit(df)
    assert (
        sum(
            len(row.block)
            for row in TermExamples.of(df, "y", poly_model, 16).blocks.blocks.collect()
        )
        < 200 * 30 * 8
    )
    model = DenseClassifier("y", [2], steps=1).fit_on_terms(df, poly_model)
    with pytest.raises(PySparkException, match="Expected 22 features"):
        model.transform(df.selectExpr("slice(features, 1, 21) AS features")).collect()


def test_indicator_terms_are_not_materialized_per_row(spark, like_a_cluster):
    features_expr = "array(hash(id) / 2e9, id % 2, hash(id, 1) / 2e9, if(id % 3 = 0, 1.4, -0.7), 5) AS features"
    df = spark.range(0, 1_800, 1, 3).selectExpr(
        "id", features_expr, "int(hash(id) * (id % 2) > hash(id, 2)) AS y"
    )
    poly_model = PolynomialFeatures(3, interaction_only=True).fit(df)
    classifier = DenseClassifier("y", [3], steps=5)
    expansion = term_network._PolynomialExpansion(poly_model)
    feature_matrix = np.stack(to_pandas(df, "id").features)
    passes = expansion.passes(
        expansion.groups(feature_matrix), [(np.ones((25, 3)), np.ones(3))]
    )
    assert (
        sum(term_values.size for *_, chunks in passes for _, term_values in chunks)
        == 1_800 * 4
    )
    expected = to_pandas(
        classifier.fit(poly_model.transform(df)).transform(poly_model.transform(df)),
        "id",
    ).score
    assert_close(
        to_pandas(classifier.fit_on_terms(df, poly_model).transform(df), "id").score,
        expected,
    )
