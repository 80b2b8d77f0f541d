import csv
import io
import json
import re
from collections import Counter
from math import ceil

import numpy as np
import pandas as pd
import pytest

from tabloom.plans.insurance import levels
from tabloom.plans.insurance import policies as jobs
from tabloom.sources.tables import POLICY_CATEGORICAL, POLICY_NUMERIC
from tests import brute_force
from tests.helpers import (
    assert_stratified,
    assert_close,
    assert_same_rows,
    load,
    read_csv_folder,
    to_pandas,
)

TARGET = "premium_amount"
NULL_MARKERS = ("", "NA", "N/A", "None", "NaN", "null")
UPLOAD_COLUMNS = {
    "id": int,
    "age": float,
    "annual_income": float,
    "policy_type": str,
    "insurance_duration": float,
    "policy_start_date": str,
    "customer_feedback": str,
    TARGET: float,
}


def parse_uploads(data_dir):
    for upload in load(data_dir, "policy_files").itertuples():
        header, *records = [
            record
            for record in csv.reader(io.StringIO(upload.content, newline=""))
            if record
        ] or [[]]
        yield upload.file_id, [
            name.lower().replace(" ", "_") for name in header
        ], records


def field_kind(field):
    if field in NULL_MARKERS:
        return "missing"
    if re.fullmatch(r"[+-]?[0-9]+", field):
        return "integer"
    return (
        "decimal"
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", field)
        else "text"
    )


def encode_policy_features(pdf, train):
    return brute_force.encode_features(
        pdf, train, POLICY_NUMERIC, POLICY_CATEGORICAL, fill_categories=True
    )


def rank_by_magnitude(scores):
    return sorted(scores.index, key=lambda name: (-round(abs(scores[name]), 9), name))


def baseline_rmsle(actual):
    return np.log1p(actual).std(ddof=0)


def test_csv_ingest_casts_types_and_quarantines_invalid_records(
    spark, odd_tables, tmp_path
):
    invalid_kinds = {int: ("decimal", "text"), float: ("text",), str: ()}
    expected = []
    for file_id, header, records in parse_uploads(odd_tables):
        for record_no, record in enumerate(records, 1):
            fields = dict.fromkeys(UPLOAD_COLUMNS, "") | dict(zip(header, record))
            malformed = any(
                field_kind(fields[name]) in invalid_kinds[dtype]
                for name, dtype in UPLOAD_COLUMNS.items()
            )
            status = (
                "bad_width"
                if len(record) != len(header)
                else "bad_number" if malformed else "ok"
            )
            values = {
                name: (
                    dtype(fields[name])
                    if status == "ok" and fields[name] not in NULL_MARKERS
                    else None
                )
                for name, dtype in UPLOAD_COLUMNS.items()
            }
            expected.append(
                {"file_id": file_id, "record_no": record_no, "status": status} | values
            )
    assert_same_rows(
        jobs.policy_csv_ingest(spark, odd_tables, tmp_path),
        expected,
        ["file_id", "record_no"],
    )
    status_counts = Counter(row["status"] for row in expected)
    assert len(pd.read_parquet(tmp_path / "policies")) == status_counts.pop("ok")
    assert Counter(pd.read_parquet(tmp_path / "quarantine").reason) == status_counts


def test_upload_schema_is_inferred_from_all_fields(spark, odd_tables):
    counts = Counter()
    for _, header, records in parse_uploads(odd_tables):
        counts.update((name, "files") for name in header)
        for record in (record for record in records if len(record) == len(header)):
            counts.update(zip(header, map(field_kind, record)))
    result = jobs.policy_csv_schema_inference(spark, odd_tables).collect()
    assert {row.column_name for row in result} == {name for name, _ in counts if name}
    for row in result:
        kinds = ("files", "missing", "integer", "decimal", "text")
        assert [row[f"n_{kind}"] for kind in kinds] == [
            counts[row.column_name, kind] for kind in kinds
        ]
        numeric_type = "bigint" if row.n_integer and not row.n_decimal else "double"
        assert row.inferred_type == ("string" if row.n_text else numeric_type)
        default_role = "categorical" if row.n_text else "numeric"
        assert row.column_role == {"id": "key", TARGET: "target"}.get(
            row.column_name, default_role
        )


def test_local_outlier_factors(spark, odd_tables):
    train = load(odd_tables, "policies").dropna(subset=TARGET)
    factors = brute_force.local_outlier_factors(
        brute_force.impute_missing(train, train, POLICY_NUMERIC)[POLICY_NUMERIC], 35
    )
    result = to_pandas(jobs.policy_local_outlier_factor(spark, odd_tables), "id")
    assert_close(result.outlier_factor, factors)
    assert result.is_outlier.tolist() == (factors > 1.5).tolist()


def test_pca_scores_and_loadings_match_reference(spark, odd_tables):
    policies = load(odd_tables, "policies")
    features = encode_policy_features(policies, policies.dropna(subset=TARGET))
    is_labelled = policies[TARGET].notna()
    scaled = brute_force.standardise(features, features[is_labelled])
    components, _, k = brute_force.fit_pca(scaled[is_labelled])
    scores = to_pandas(jobs.policy_principal_components(spark, odd_tables), "id").scores
    assert_close(np.stack(scores), scaled @ components[:k].T)
    loadings = pd.Series(np.abs(components[0]), features.columns)
    ranking = to_pandas(
        jobs.policy_select_by_loading(spark, odd_tables), "feature_rank"
    )
    assert ranking.feature.tolist() == rank_by_magnitude(loadings)
    assert_close(ranking.abs_loading, loadings[ranking.feature])
    assert ranking.selected.tolist() == [rank < k for rank in range(len(loadings))]


def test_random_split_has_exact_sizes(spark, odd_tables):
    result = to_pandas(jobs.policy_random_split(spark, odd_tables), "id")
    n_rows = load(odd_tables, "policies")[TARGET].count()
    sizes = result.subset.value_counts()
    assert (len(result), sizes.test, sizes.validation) == (
        n_rows,
        ceil(n_rows / 5),
        ceil((n_rows - sizes.test) / 5),
    )
    assert all(
        0.12 < chunk.mean() < 0.28
        for chunk in np.array_split(result.subset.to_numpy() == "test", 4)
    )


def test_prepared_datasets_contain_selected_features_of_inliers(
    spark, odd_tables, tmp_path
):
    policies = load(odd_tables, "policies")
    cleaned = brute_force.impute_missing(
        policies, policies.dropna(subset=TARGET), POLICY_NUMERIC, POLICY_CATEGORICAL
    )
    discrete_cols = [
        name
        for name in POLICY_NUMERIC
        if cleaned.dropna(subset=TARGET)[name].nunique() <= 10
    ]
    cleaned[discrete_cols] = np.trunc(cleaned[discrete_cols])
    labelled = cleaned.dropna(subset=TARGET)
    cleaned = cleaned.drop(
        labelled.index[
            brute_force.local_outlier_factors(labelled[POLICY_NUMERIC], 35) > 1.5
        ]
    )
    features = encode_policy_features(cleaned, cleaned.dropna(subset=TARGET))
    train = features[cleaned[TARGET].notna()]
    components, _, k = brute_force.fit_pca(brute_force.standardise(train, train))
    selected_cols = rank_by_magnitude(pd.Series(components[0], features.columns))[:k]

    result = to_pandas(jobs.premium_prepare_datasets(spark, odd_tables, tmp_path), "id")
    assert result.id.tolist() == cleaned.id.tolist()
    assert_close(np.stack(result.features), features[selected_cols])
    assert list(read_csv_folder(tmp_path / "training").columns) == [
        "id",
        *selected_cols,
        TARGET,
    ]
    scores = (
        read_csv_folder(tmp_path / "scoring_components")
        .sort_values("id")
        .filter(like="pc_")
    )
    assert_close(
        scores,
        brute_force.standardise(features[cleaned[TARGET].isna()], train)
        @ components[:k].T,
    )


@pytest.fixture(scope="module")
def linear_predictions(odd_tables):
    policies = load(odd_tables, "policies")
    is_labelled = policies[TARGET].notna()
    for name in POLICY_CATEGORICAL:
        policies[name] = policies[name].where(
            policies[name].isin(policies[name][is_labelled]), None
        )
    features = encode_policy_features(policies, policies[is_labelled])
    scaled = brute_force.standardise(features, features[is_labelled])
    weights, intercept = brute_force.fit_linear_model(
        scaled[is_labelled], policies[TARGET][is_labelled]
    )
    return policies.assign(prediction=scaled @ weights + intercept)


@pytest.mark.trains(job=levels.policy_multiclass_classification)
def test_multiclass_models_predict_policy_type(tables, trained):
    result, output_dir = trained
    labels = load(tables, "policies").policy_type.dropna().to_numpy()
    assert sorted(read_csv_folder(output_dir / "holdout_report").model) == [
        "forest",
        "logistic",
        "svm",
        "tree",
    ]
    for _, group in result.groupby("model"):
        scores, classes, held_out = (
            np.stack(group.scores),
            np.unique(labels),
            group.held_out.to_numpy(),
        )
        assert group.policy_type.tolist() == list(labels)
        assert group.predicted.tolist() == list(classes[scores.argmax(axis=1)])
        assert_stratified(held_out, labels, 0.2)
        actual, predicted = labels[held_out], group.predicted[held_out].to_numpy()
        f1 = np.mean(
            [brute_force.f_score(actual == name, predicted == name) for name in classes]
        )
        auc = np.mean(
            [
                brute_force.auc(actual == name, column)
                for name, column in zip(classes, scores[held_out].T)
            ]
        )
        metrics = group[["accuracy", "macro_f1", "macro_auc"]].drop_duplicates()
        assert_close(metrics, [[(actual == predicted).mean(), f1, auc]])
        assert auc >= (0.58 if len(labels) >= 15_000 else 0.5)
