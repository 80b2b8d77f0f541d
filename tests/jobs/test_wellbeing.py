from itertools import combinations, combinations_with_replacement

import numpy as np
import pandas as pd
import pytest

from tabloom.plans.wellbeing import depression
from tabloom.plans.wellbeing import answers as jobs
from tabloom.sources.tables import ANSWER_FEATURES
from tests import brute_force
from tests.helpers import (
    assert_stratified,
    assert_close,
    load,
    read_csv_folder,
    to_pandas,
)


def polynomial_features(matrix, degree, combinations_fn):
    terms = [
        term
        for order in range(1, degree + 1)
        for term in combinations_fn(range(matrix.shape[1]), order)
    ]
    return np.column_stack(
        [np.asarray(matrix, float)[:, term].prod(axis=1) for term in terms]
    )


@pytest.fixture(scope="module")
def answers(odd_tables):
    return load(odd_tables, "survey_answers")


@pytest.fixture(scope="module")
def ten_nearest(answers):
    return brute_force.neighbours(answers[ANSWER_FEATURES], 10)


def test_exact_neighbours(spark, odd_tables, answers, ten_nearest):
    result = to_pandas(
        jobs.answer_nearest_neighbours(spark, odd_tables), "id", "neighbour_rank"
    )
    indices, distances = ten_nearest
    assert (
        result.neighbour_id.tolist()
        == answers.id.to_numpy()[indices[:, :5]].ravel().tolist()
    )
    assert_close(result.distance, distances[:, :5].ravel())


def test_approximate_neighbours_have_high_recall(
    spark, odd_tables, answers, ten_nearest
):
    result = to_pandas(
        jobs.answer_approx_neighbours(spark, odd_tables), "id", "neighbour_rank"
    )
    assert result.neighbour_rank.tolist() == list(range(1, 11)) * len(answers)
    assert (result.id != result.neighbour_id).all() and not result.duplicated(
        ["id", "neighbour_id"]
    ).any()
    points = answers.set_index("id")[ANSWER_FEATURES]
    deltas = (
        points.loc[result.id].to_numpy() - points.loc[result.neighbour_id].to_numpy()
    )
    assert_close(result.distance, np.linalg.norm(deltas, axis=1))
    assert (result.distance <= np.repeat(ten_nearest[1][:, -1], 10)).mean() >= 0.9


def test_folds_are_balanced_and_shuffled(spark, odd_tables):
    result = to_pandas(jobs.answer_fold_assignment(spark, odd_tables), "id")
    splits = np.array_split(np.arange(len(result)), 100)
    assert result.consecutive_fold.tolist() == [
        fold for fold, indices in enumerate(splits) for _ in indices
    ]
    for rows in (result, *(rows for _, rows in result.groupby("depression"))):
        assert np.ptp(np.bincount(rows.stratified_fold, minlength=50)) <= 1
        assert (rows.stratified_fold.diff() % 50).isin([0, 1]).mean() < 0.2


def test_polynomial_expansion_before_and_after_scaling(spark, odd_tables, answers):
    result = to_pandas(jobs.answer_polynomial_features(spark, odd_tables), "id")
    raw = answers[ANSWER_FEATURES]
    expanded = polynomial_features(raw, 2, combinations_with_replacement)
    assert_close(
        np.stack(result.expanded_scaled), brute_force.standardise(expanded, expanded)
    )
    assert_close(
        np.stack(result.scaled_interactions),
        polynomial_features(brute_force.standardise(raw, raw), 3, combinations),
    )


def test_adasyn_oversamples_in_proportion_to_majority_neighbours(
    spark, odd_tables, answers, ten_nearest, tmp_path
):
    samples = to_pandas(
        jobs.answer_adasyn(spark, odd_tables, tmp_path), "parent_id", "sample_no"
    )
    is_positive = answers.depression.to_numpy() == 1
    minority = answers[is_positive].set_index("id")[ANSWER_FEATURES]
    majority_counts = (~is_positive[ten_nearest[0][is_positive, :5]]).sum(axis=1)
    quotas = np.rint(
        (len(answers) - 2 * len(minority)) * majority_counts / majority_counts.sum()
    ).astype(int)
    expected = [
        (parent_id, i + 1)
        for parent_id, quota in zip(minority.index, quotas)
        for i in range(quota)
    ]
    assert list(zip(samples.parent_id, samples.sample_no)) == expected
    nearest_ids = dict(
        zip(
            minority.index,
            minority.index.to_numpy()[brute_force.neighbours(minority, 5)[0]],
        )
    )
    assert all(
        neighbour_id in nearest_ids[parent_id]
        for parent_id, neighbour_id in zip(samples.parent_id, samples.neighbour_id)
    )
    parents = minority.loc[samples.parent_id].to_numpy()
    neighbours = minority.loc[samples.neighbour_id].to_numpy()
    assert_close(
        np.stack(samples.features),
        parents + samples.fraction.to_numpy()[:, None] * (neighbours - parents),
    )
    shares = (
        read_csv_folder(tmp_path / "class_shares").set_index("stage").positive_share
    )
    assert_close(
        shares[["before", "after"]],
        [is_positive.mean(), np.r_[is_positive, np.ones(len(samples))].mean()],
    )


def test_ridge_cross_validation_matches_per_fold_refit(spark, odd_tables, answers):
    result = to_pandas(
        depression.depression_ridge_cross_validation(spark, odd_tables), "fold"
    )
    folds = answers.groupby("depression").cumcount().to_numpy() % 50
    y = answers.depression.to_numpy() == 1
    features = polynomial_features(answers[ANSWER_FEATURES], 2, combinations)
    assert result.fold.tolist() == list(range(50))
    for fold, *metrics in result.itertuples(index=False):
        is_test = folds == fold
        scaled = brute_force.standardise(features, features[~is_test])
        weights, intercept = brute_force.fit_linear_model(
            scaled[~is_test], 2.0 * y[~is_test] - 1, ridge=1.0
        )
        y_pred = scaled @ weights + intercept > 0
        is_correct = y_pred == y
        true_positives = (y_pred & y)[is_test].sum()
        precision = true_positives / max(y_pred[is_test].sum(), 1)
        recall = true_positives / max(y[is_test].sum(), 1)
        f1 = brute_force.f_score(y[is_test], y_pred[is_test])
        assert_close(
            metrics,
            [
                is_test.sum(),
                is_correct[~is_test].mean(),
                is_correct[is_test].mean(),
                precision,
                recall,
                f1,
            ],
        )


@pytest.mark.trains(job=depression.depression_model_comparison)
def test_all_classifiers_meet_min_auc_on_holdout(tables, trained):
    result, output = trained
    labels = load(tables, "survey_answers").depression
    assert_stratified(result.held_out, labels, 0.2)
    report = read_csv_folder(output / "holdout_report").set_index("model")
    for model, threshold in {"ridge": 0, "forest": 0.5, "dropout": 0.5}.items():
        scores = result[f"{model}_score"][result.held_out]
        assert brute_force.auc(labels[result.held_out], scores) >= 0.78
        assert report.f1[model] == pytest.approx(
            brute_force.f_score(labels[result.held_out], scores > threshold)
        )
    assert sorted(read_csv_folder(output / "fold_report").model) == ["forest", "ridge"]


@pytest.mark.trains(job=depression.depression_monitored_training)
def test_resumed_training_history_matches_uninterrupted_run(spark, tables, trained):
    resumed, output = trained
    uninterrupted = to_pandas(
        depression.depression_train_network(spark, tables, epochs=4), "epoch"
    )
    assert (
        resumed.resumed.tolist() == (resumed.epoch > 2).tolist()
        and not uninterrupted.resumed.any()
    )
    history_cols = ["epoch", "learning_rate", "train_loss", "validation_loss"]
    assert_close(resumed[history_cols][:4], uninterrupted[history_cols], 1e-12)
    assert_close(
        pd.read_csv(output / "training" / "log.csv")[history_cols],
        resumed[history_cols],
    )
    labels = load(tables, "survey_answers").depression
    positive_rate = labels[len(labels) * 4 // 5 :].mean()
    baseline_loss = -positive_rate * np.log(positive_rate) - (
        1 - positive_rate
    ) * np.log(1 - positive_rate)
    assert (
        resumed.validation_loss[resumed.is_best].item()
        == resumed.validation_loss.min()
        < baseline_loss
    )
