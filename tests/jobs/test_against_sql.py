"""Compare jobs that can be expressed in plain SQL against the reference SQL files stored alongside them."""

import inspect
from pathlib import Path

import pytest

from tabloom import plans
from tabloom.__main__ import find_jobs
from tests.helpers import assert_same_rows, physical_plan, run_sql

KEYS = {
    "car_category_drift": ["column_name", "value"],
    "car_prepare_features": ["id", "feature"],
    "car_value_counts": ["column_name", "value_rank"],
    "fraud_roc_auc": ["score_column"],
    "loan_class_balance": ["source"],
    "loan_cleaning_impact": ["feature", "statistic"],
    "loan_correlation_screen": ["feature"],
    "loan_drop_collinear": ["feature"],
    "loan_encode_categories": ["source", "id"],
    "loan_iqr_filter": ["id"],
    "loan_null_profile": ["source", "column_name"],
    "loan_ordered_holdout": ["id"],
    "loan_pair_slices": ["slice_name", "column_a", "column_b", "row_position"],
    "loan_positive_pairs": ["column_a", "column_b", "value_a", "value_b"],
    "payment_account_count_encoding": ["txn_id"],
    "payment_describe": ["column_name"],
    "payment_histograms": ["column_name", "bin"],
    "payment_zero_profile": ["column_name"],
    "policy_boxplot_stats": ["column_name"],
    "policy_column_profile": ["column_name"],
    "policy_correlation_matrix": ["column_a", "column_b"],
    "policy_head_tail": ["part", "id"],
    "policy_impute_mean_mode": ["id"],
    "policy_scale_features": ["id"],
    "review_clean_words": ["review_id"],
    "review_corpus_export": ["line"],
    "review_csv_round_trip": ["review_id"],
    "review_word_encodings": ["review_id"],
    "review_word_vocabulary": ["word"],
    "trial_best_parameters": ["study_name", "parameter"],
    "trial_parameter_importance": ["study_name", "parameter"],
    "trial_pareto_front": ["study_name", "trial_number"],
    "trial_patience_stop": ["study_name", "patience"],
    "trial_running_best": ["study_name", "trial_number"],
    "trial_top_summary": ["study_name", "parameter"],
}


def test_every_sql_file_is_compared():
    assert {path.stem for path in Path(plans.__file__).parent.rglob("*.sql")} == set(
        KEYS
    )


@pytest.mark.parametrize("name", KEYS)
def test_job_matches_reference_sql(spark, odd_tables, name):
    job = find_jobs()[name]
    sql = (
        Path(inspect.getfile(job)).with_name(f"{name}.sql").read_text(encoding="utf-8")
    )
    result_df = job(spark, odd_tables)
    assert not any(
        operator in physical_plan(result_df)
        for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
    assert_same_rows(result_df, run_sql(sql, odd_tables), KEYS[name])
