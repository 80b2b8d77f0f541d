from math import ceil

import numpy as np
import pytest

from tabloom.plans.payments import fraud, profiles
from tabloom.sources.tables import PAYMENT_MONEY
from tests import brute_force
from tests.helpers import (
    assert_stratified,
    assert_close,
    load,
    read_csv_folder,
    to_pandas,
)


def test_approximate_quartiles_are_within_rank_error(spark, odd_tables):
    payments = load(odd_tables, "payments")
    result = profiles.payment_approx_quartiles(spark, odd_tables).collect()
    assert [row.column_name for row in result] == PAYMENT_MONEY
    for row in result:
        values = payments[row.column_name].dropna()
        assert row.n_present == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), (row.q1, row.median, row.q3)):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1
        margin = 1.5 * (row.q3 - row.q1)
        assert (row.fence_low, row.fence_high) == (row.q1 - margin, row.q3 + margin)


def test_approximate_distinct_counts_and_low_cardinality_flags(spark, odd_tables):
    exact_counts = load(odd_tables, "payments").nunique()
    result = to_pandas(
        profiles.payment_approx_cardinality(spark, odd_tables)
    ).set_index("column_name")
    assert (
        (result.approx_distinct - exact_counts).abs()
        <= np.maximum(0.05 * exact_counts, 1)
    ).all()
    assert result.low_cardinality.to_dict() == (exact_counts <= 10).to_dict()


def test_vif_matches_per_feature_regression(spark, odd_tables):
    result = (
        to_pandas(profiles.payment_variance_inflation(spark, odd_tables))
        .set_index("feature")
        .vif
    )
    pdf = load(odd_tables, "payments").dropna(subset=["type", *PAYMENT_MONEY])
    features = pdf[["step", *PAYMENT_MONEY, "isflaggedfraud"]].join(
        brute_force.indicators(pdf, pdf, ["type"])
    )
    assert list(result.index) == list(features)
    for name, target in features.items():
        predictors = features.drop(columns=name).to_numpy(float)
        ss_residual = np.square(
            target - predictors @ np.linalg.lstsq(predictors, target)[0]
        ).sum()
        ss_total = np.square(
            target if name.startswith("type=") else target - target.mean()
        ).sum()
        assert_close(
            result[name],
            ss_total / ss_residual if ss_residual > 1e-10 * ss_total > 0 else np.nan,
        )


def test_stratified_split_preserves_fraud_rate(spark, odd_tables):
    result = to_pandas(profiles.payment_stratified_split(spark, odd_tables), "txn_id")
    is_test = result.subset.to_numpy() == "test"
    assert result.txn_id.tolist() == load(odd_tables, "payments").txn_id.tolist()
    assert is_test.sum() == ceil(len(result) / 5)
    assert_stratified(is_test, result.isfraud, 0.2)
    assert all(0.15 < chunk.mean() < 0.25 for chunk in np.array_split(is_test, 4))


def test_zero_balances_are_imputed_by_regression(spark, odd_tables, tmp_path):
    result = to_pandas(
        fraud.fraud_prepare_features(spark, odd_tables, tmp_path), "txn_id"
    )
    payments = load(odd_tables, "payments")
    amounts = payments[PAYMENT_MONEY].replace(0, np.nan)
    impute_cols = amounts.columns[amounts.isna().any()]
    amounts[impute_cols] = brute_force.impute_by_regression(
        amounts[impute_cols], sweeps=10, tolerance=1e-3, floor=0
    )
    assert_close(result[PAYMENT_MONEY], amounts, 1e-6)
    assert_close(result.old_balance_diff, result.newbalanceorig - result.oldbalanceorg)
    assert_close(result.new_balance_diff, result.newbalancedest - result.oldbalancedest)
    assert_close(
        np.stack(result.type_flags),
        brute_force.indicators(payments, payments, ["type"]),
    )
    report = read_csv_folder(tmp_path / "zero_report").set_index("column_name")
    assert (
        report.zeros_before.to_dict() == (payments[PAYMENT_MONEY] == 0).sum().to_dict()
    )
    assert report.zeros_after.to_dict() == (result[PAYMENT_MONEY] == 0).sum().to_dict()


@pytest.mark.trains(job=fraud.fraud_saved_study_refit)
def test_first_pareto_optimal_trial_is_refitted(tables, trained):
    result, output_dir = trained
    trials = load(tables, "tuning_trials").query(
        "study_name == 'fraud_main' and trial_state == 'COMPLETE'"
    )
    scores = np.array(
        [[objective["score"] for objective in row] for row in trials.objectives], float
    )
    pareto_mask = [
        not np.isnan(s).any() and not ((scores >= s).all(1) & (scores > s).any(1)).any()
        for s in scores
    ]
    assert set(result.trial_number) == {trials.trial_number[pareto_mask].min()}
    labels = load(tables, "payments").isfraud
    assert_stratified(result.held_out, labels, 0.4)
    auc = brute_force.auc(labels[result.held_out], result.probability[result.held_out])
    assert (
        auc >= (0.88 if len(labels) >= 50_000 else 0.7)
        and (result.predicted == (result.probability > 0.5)).all()
    )
    assert read_csv_folder(output_dir / "holdout_report").auc.item() == pytest.approx(
        auc
    )


def test_unknown_study_returns_no_rows(spark, tables):
    assert fraud.fraud_saved_study_refit(
        spark, tables, study_name="no such study"
    ).isEmpty()


@pytest.mark.trains(job=fraud.fraud_threshold_evaluation)
def test_every_probability_is_evaluated_as_threshold(trained):
    result, output_dir = trained
    assert_stratified(result.held_out, result.isfraud, 0.4)
    assert len(read_csv_folder(output_dir / "report")) == 4
    for _, split in result.groupby("held_out"):
        tn, fn = (
            np.searchsorted(np.sort(p), split.probability)
            for _, p in split.probability.groupby(split.isfraud)
        )
        tp = split.isfraud.sum() - fn
        fp = (1 - split.isfraud).sum() - tn
        assert_close(
            split[["tp", "fp", "fn", "tn", "f2"]].T,
            [tp, fp, fn, tn, 5 * tp / (5 * tp + 4 * fn + fp)],
        )
        threshold = max(zip(split.f2, split.probability))[1]
        auc = brute_force.auc(split.isfraud, split.probability)
        assert_close(
            split[["best_threshold", "roc_auc"]].drop_duplicates(), [[threshold, auc]]
        )
        assert auc >= (0.88 if len(result) >= 50_000 else 0.7)


@pytest.mark.parametrize(
    "seed",
    [
        pytest.param(
            n, marks=pytest.mark.trains(job=fraud.fraud_tuned_detection, seed=n)
        )
        for n in (42, 7)
    ],
)
def test_both_tuned_models_meet_minimum_f2(tables, trained, seed):
    result, output_dir = trained
    labels = load(tables, "payments").isfraud
    assert_stratified(result.held_out, labels, 0.2)
    for metric in ("f2", "recall"):
        probability = result[f"{metric}_probability"]
        f2 = brute_force.f_score(
            labels[result.held_out], probability[result.held_out] > 0.5, beta=2
        )
        assert probability.between(0, 1).all() and f2 >= (
            0.5 if len(labels) >= 50_000 else 0.3
        )
        assert read_csv_folder(
            output_dir / f"{metric}_report"
        ).f2.item() == pytest.approx(f2)


def test_unknown_metric_raises_value_error(spark, tables):
    with pytest.raises(ValueError, match="Unknown measure"):
        fraud.fraud_tuned_detection(spark, tables, measures=["speed"])
