from collections import Counter
from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
import pytest

from tabloom.plans.loans import models, networks, preparation, sampling
from tabloom.sources.tables import LOAN_CATEGORICAL, LOAN_NUMERIC
from tests import brute_force
from tests.helpers import (
    assert_stratified,
    assert_close,
    load,
    read_csv_folder,
    to_pandas,
)

LABEL = "loan_status"


def load_loans(data_dir, *sources):
    frames = [
        load(data_dir, name).rename(columns={"row_no": "id"}).assign(source=name)
        for name in sources
    ]
    return pd.concat(frames).sort_values(["source", "id"], ignore_index=True)


def feature_crosses(row):
    non_null_cols = [name for name in LOAN_CATEGORICAL if row[name] is not None]
    return [(a, b, row[a], row[b]) for a, b in combinations(non_null_cols, 2)]


def assert_prepared(result, loans, train, selected_crosses, tolerance):
    assert result.id.tolist() == loans.id.tolist()
    assert_close(result[LOAN_NUMERIC], loans[LOAN_NUMERIC], tolerance)
    assert_close(
        result.income_to_loan_ratio,
        loans.person_income / loans.loan_amnt.replace(0, np.nan),
        tolerance,
    )
    assert_close(
        result.age_emp_length, loans.person_age * loans.person_emp_length, tolerance
    )
    grade_codes = {
        grade: code
        for code, grade in enumerate(sorted(train.loan_grade.dropna().unique()))
    }
    assert_close(result.grade_code, loans.loan_grade.map(grade_codes))
    assert_close(
        result.default_flag, loans.cb_person_default_on_file.map({"Y": 1, "N": 0})
    )
    categories = {
        name: set(train[name].dropna())
        for name in ("person_home_ownership", "loan_intent")
    }
    for indicators, row in zip(result.indicators, loans.to_dict("records")):
        one_hot_names = [
            f"{name}={row[name]}"
            for name in categories
            if row[name] in categories[name]
        ]
        cross_names = [
            f"{a}={x}&{b}={y}"
            for a, b, x, y in feature_crosses(row)
            if (a, b, x, y) in selected_crosses
        ]
        assert list(indicators) == sorted(one_hot_names + cross_names)


def test_training_table_is_imputed_filtered_encoded_and_balanced(
    spark, odd_tables, tmp_path
):
    result = to_pandas(
        preparation.loan_prepare_training(spark, odd_tables, tmp_path), "source", "id"
    )
    loans = load_loans(odd_tables, "loan_train", "loan_archive")
    loans[LOAN_NUMERIC] = brute_force.impute_by_regression(
        loans[LOAN_NUMERIC], ridge=1.0
    )
    inliers = loans[
        brute_force.iqr_inlier_mask(
            loans, LOAN_NUMERIC, {"person_income": 6, "loan_amnt": 3}
        )
    ]
    counts = Counter(
        cross
        for row in inliers[inliers[LABEL] == 1].to_dict("records")
        for cross in feature_crosses(row)
    )
    assert_prepared(
        result, inliers, inliers, {cross for cross, n in counts.items() if n >= 5}, 1e-8
    )

    output, output_32bit = (
        read_csv_folder(tmp_path / name) for name in ("training", "training_32bit")
    )
    assert (~output.is_synthetic).sum() == len(inliers)
    assert output[LABEL].sum() == pytest.approx(
        0.3 * (inliers[LABEL] == 0).sum(), rel=0.25
    )
    assert (output[output.is_synthetic][LABEL] == 1).all() and output.is_synthetic.any()
    assert output.filter(like="=").isin([0, 1]).all(axis=None)
    assert (
        output[~output.is_synthetic].filter(like="=").sum().sum()
        == result.indicators.map(len).sum()
    )
    assert list(output_32bit.columns) == list(output.columns) and sorted(
        output_32bit.id
    ) == sorted(output.id)


def test_scoring_table_uses_only_training_state(spark, odd_tables, tmp_path):
    result = to_pandas(
        preparation.loan_prepare_scoring(spark, odd_tables, tmp_path), "id"
    )
    train = load_loans(odd_tables, "loan_train", "loan_archive")
    test = load(odd_tables, "loan_test")
    imputed = brute_force.impute_by_regression(
        train[LOAN_NUMERIC], test[LOAN_NUMERIC], ridge=1.0
    )
    test[LOAN_NUMERIC] = imputed[len(train) :]
    counts = Counter(
        cross for row in train.to_dict("records") for cross in feature_crosses(row)
    )
    for pair in combinations(LOAN_CATEGORICAL, 2):
        del counts[
            max(
                (cross for cross in counts if cross[:2] == pair),
                key=lambda cross: (-counts[cross], cross),
            )
        ]
    assert_prepared(result, test, train, counts, 1e-6)
    headers = [
        list(read_csv_folder(tmp_path / name).columns)
        for name in ("training", "scoring")
    ]
    assert headers[0] == [*headers[1], LABEL]


def test_ridge_and_lasso_impute_all_missing_values(spark, odd_tables):
    result = to_pandas(
        preparation.loan_impute_ridge_lasso(spark, odd_tables)
    ).set_index(["row_no", "feature"])
    archive = load(odd_tables, "loan_archive")
    row_idx, col_idx = np.nonzero(archive[LOAN_NUMERIC].isna())
    missing_cells = list(zip(archive.row_no[row_idx], np.array(LOAN_NUMERIC)[col_idx]))
    assert len(result) == len(missing_cells)
    for name, penalty in {
        "ridge_value": {"ridge": 1.0},
        "lasso_value": {"l1": 1.0},
    }.items():
        expected = brute_force.impute_by_regression(archive[LOAN_NUMERIC], **penalty)
        assert_close(result.loc[missing_cells, name], expected[row_idx, col_idx])


def test_train_and_test_schemas_are_compared_and_aligned(spark, odd_tables, tmp_path):
    result = to_pandas(
        preparation.loan_schema_alignment(spark, odd_tables, tmp_path)
    ).set_index("column_name")
    train, test = (
        loans[["id", *LOAN_NUMERIC]].join(
            brute_force.indicators(loans, loans, LOAN_CATEGORICAL)
        )
        for loans in (load(odd_tables, "loan_train"), load(odd_tables, "loan_test"))
    )
    status = dict.fromkeys(train, "missing") | {
        name: "both" if name in train else "extra" for name in test
    }
    assert result.status.to_dict() == status
    assert (result.train_type.isna() == (result.status == "extra")).all()
    assert (result.test_type.isna() == (result.status == "missing")).all()
    nonzero_counts = (test.reindex(columns=train.columns).fillna(0) != 0).sum()
    assert_close(result.aligned_nonzero, nonzero_counts.reindex(result.index))
    assert_close(
        (pd.read_parquet(tmp_path / "aligned").fillna(0) != 0).sum(), nonzero_counts
    )


def test_repeated_splits_are_exact_stratified_and_independent(spark, odd_tables):
    result = to_pandas(sampling.loan_repeated_splits(spark, odd_tables))
    test_id_sets = [
        set(split.id[split.is_test]) for _, split in result.groupby("split_no")
    ]
    assert [len(ids) for ids in test_id_sets] == [
        ceil(3 * len(load(odd_tables, "loan_train")) / 10)
    ] * 5
    assert_stratified(result.is_test, result.split_no * 2 + result[LABEL], 0.3)
    assert all(
        0.2 < len(a & b) / len(a) < 0.4 for a, b in combinations(test_id_sets, 2)
    )


@pytest.mark.parametrize(
    "job", [sampling.loan_smote, sampling.loan_borderline_svm_smote]
)
def test_smote_samples_are_collinear_with_parent_and_minority_neighbour(
    spark, odd_tables, tmp_path, job
):
    samples = to_pandas(job(spark, odd_tables, tmp_path), "sample_no")
    loans = load(odd_tables, "loan_train")
    features = brute_force.impute_missing(loans, loans, LOAN_NUMERIC).set_index("id")[
        LOAN_NUMERIC
    ]
    minority = features[loans[LABEL].to_numpy() == 1]
    assert samples.sample_no.tolist() == list(
        range(1, len(loans) - 2 * len(minority) + 1)
    )
    parents = minority.loc[samples.parent_id].to_numpy()
    neighbours = minority.loc[samples.neighbour_id].to_numpy()
    assert_close(
        np.stack(samples.features),
        parents + samples.fraction.to_numpy()[:, None] * (neighbours - parents),
    )
    k_distance = pd.Series(
        brute_force.neighbours(minority, 10)[1][:, -1], minority.index
    )
    assert (
        np.linalg.norm(neighbours - parents, axis=1)
        <= k_distance[samples.parent_id] + 1e-9
    ).all()
    assert (samples.parent_id != samples.neighbour_id).all()
    is_interp = pd.Series(True, samples.index)
    if "n_majority" in samples:
        n_majority = (
            loans[LABEL].to_numpy()[brute_force.neighbours(features, 10)[0]] == 0
        ).sum(axis=1)
        assert (
            samples.n_majority.tolist()
            == pd.Series(n_majority, features.index)[samples.parent_id].tolist()
        )
        assert samples.n_majority.max() < 10
        is_interp = samples.n_majority >= 5
    assert (
        samples.fraction[is_interp].between(0, 1, "left").all()
        and abs(samples.fraction[is_interp].mean() - 0.5) < 0.05
    )
    assert samples.fraction[~is_interp].between(-0.5, 0, "right").all()
    balanced = pd.read_parquet(tmp_path / "balanced")
    assert balanced[LABEL].mean() == 0.5 and balanced.is_synthetic.sum() == len(samples)


def test_logistic_regression_matches_newton_solver(spark, odd_tables):
    train = load(odd_tables, "loan_train")
    test = load(odd_tables, "loan_test")
    encoded = [
        brute_force.encode_features(pdf, train, LOAN_NUMERIC, LOAN_CATEGORICAL)
        for pdf in (train, test)
    ]
    x, x_test = (
        np.c_[brute_force.standardise(pdf, encoded[0]), np.ones(len(pdf))]
        for pdf in encoded
    )
    weights = np.zeros(x.shape[1])
    penalty = np.diag([*np.ones(x.shape[1] - 1), 0])
    for _ in range(200):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= (
            np.linalg.solve(
                x.T * (p * (1 - p)) @ x + penalty,
                x.T @ (p - train[LABEL]) + penalty @ weights,
            )
            / 2
        )
    result = to_pandas(models.loan_logistic_fit(spark, odd_tables), "id")
    assert_close(result.probability, 1 / (1 + np.exp(-x_test @ weights)))


@pytest.mark.trains(job=models.loan_model_comparison)
def test_all_compared_models_meet_minimum_auc(trained):
    result = trained[0].set_index(["metric", "model"])
    assert result.shape == (16, 3) and result.stack().between(0, 1).all()
    assert result.loc["roc_auc"].min(axis=None) >= 0.8


@pytest.mark.trains(job=models.loan_boosted_submission)
def test_boosted_trees_score_every_loan(tables, trained):
    result, output_dir = trained
    loans = load_loans(tables, "loan_train", "loan_archive", "loan_test")
    assert (
        result.id.tolist() == loans.id.tolist()
        and result.probability.between(0, 1).all()
    )
    assert (
        result.predicted == (result.probability > 0.5)
    ).all() and not result.held_out[loans[LABEL].isna()].any()
    assert_stratified(result.held_out, loans[LABEL], 0.3)
    min_auc = 0.9 if loans[LABEL].count() >= 20_000 else 0.8
    assert (
        brute_force.auc(
            loans[LABEL][result.held_out], result.probability[result.held_out]
        )
        >= min_auc
    )
    for name, column in {
        "probabilities": "probability",
        "classes": "predicted",
    }.items():
        exported = read_csv_folder(output_dir / name).sort_values("id")
        assert list(exported.columns) == ["id", "y_pred"]
        assert_close(exported.y_pred, result[column][result.source == "loan_test"])


@pytest.mark.trains(job=models.loan_boosted_tuning, trials=1)
def test_boosted_tuning_resumes_and_selects_best_trial(spark, tables, trained):
    first_run, output_dir = trained
    result = to_pandas(
        models.loan_boosted_tuning(spark, tables, output_dir), "trial_number"
    )
    assert (
        result.trial_number.tolist() == [0, 1, 2]
        and result.mean_auc[0] == first_run.mean_auc[0]
    )
    assert len(list((output_dir / "trials").glob("*-load"))) == 3
    assert (
        result.max_depth.between(7, 25).all()
        and result.learning_rate.between(0.01, 0.1).all()
    )
    assert_close(np.stack(result.fold_auc).mean(axis=1), result.mean_auc)
    assert (
        result.is_best.sum() == 1
        and result.mean_auc[result.is_best].item() == result.mean_auc.max() >= 0.7
    )


def check_split_and_get_holdout(result, data_dir, outlier_cols, holdout_fraction):
    """Validate a submission's outlier and holdout flags, and return its holdout rows with their labels."""
    loans = load_loans(data_dir, "loan_train", "loan_test")
    train = load(data_dir, "loan_train")
    assert result.id.tolist() == loans.id.tolist()
    result[LABEL], is_labelled = loans[LABEL], result.source == "loan_train"
    is_inlier = brute_force.iqr_inlier_mask(
        brute_force.impute_missing(train, train, LOAN_NUMERIC), outlier_cols
    )
    assert (
        result.outlier[is_labelled].tolist() == (~is_inlier).tolist()
        and not result.outlier[~is_labelled].any()
    )
    is_labelled_inlier = is_labelled & ~result.outlier
    assert_stratified(
        result.held_out[is_labelled_inlier],
        result[LABEL][is_labelled_inlier],
        holdout_fraction,
    )
    assert not result.held_out[~is_labelled_inlier].any()
    return result[result.held_out]


@pytest.mark.trains(job=models.loan_oversampled_submission)
def test_oversampled_trees_meet_minimum_f1(tables, trained):
    result, output_dir = trained
    holdout = check_split_and_get_holdout(result, tables, LOAN_NUMERIC, 0.3)
    f1 = brute_force.f_score(holdout[LABEL], holdout.predicted)
    assert result.predicted.isin([0, 1]).all() and f1 >= (
        0.5 if result[LABEL].count() >= 15_000 else 0.35
    )
    assert read_csv_folder(output_dir / "holdout_report").f1.item() == pytest.approx(f1)
    assert list(read_csv_folder(output_dir / "classes").columns) == ["id", LABEL]


@pytest.mark.trains(job=networks.loan_screened_network_submission)
def test_screened_network_selects_features_correlated_with_label(tables, trained):
    result, output_dir = trained
    holdout = check_split_and_get_holdout(result, tables, LOAN_NUMERIC[4:6], 0.3)
    train = load(tables, "loan_train")
    correlations = brute_force.encode_features(
        train, train, LOAN_NUMERIC, LOAN_CATEGORICAL
    ).corrwith(train[LABEL])
    assert (
        set(result.n_selected) == {(correlations.abs() >= 0.1).sum()}
        and result.probability.between(0, 1).all()
    )
    assert brute_force.auc(holdout[LABEL], holdout.probability) >= 0.75
    log_loss = -np.log(
        np.where(holdout[LABEL] == 1, holdout.probability, 1 - holdout.probability)
    ).mean()
    assert read_csv_folder(
        output_dir / "holdout_report"
    ).log_loss.item() == pytest.approx(log_loss)


@pytest.mark.trains(job=networks.loan_grade_multiclass_network)
def test_network_predicts_grades(tables, trained):
    result, _ = trained
    grades = load(tables, "loan_train").loan_grade.dropna().to_numpy()
    probabilities = np.stack(result.probabilities)
    assert_close(probabilities.sum(axis=1), 1)
    assert (
        result.predicted_grade.tolist()
        == np.unique(grades)[probabilities.argmax(axis=1)].tolist()
    )
    assert_stratified(result.held_out, grades, 0.3)
    assert (result.predicted_grade == grades)[result.held_out].mean() >= 0.7
