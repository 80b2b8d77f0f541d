from math import ceil

import numpy as np
import pandas as pd
import pytest

from tabloom.plans.cars import listings, prices
from tabloom.sources.tables import CAR_CATEGORICAL, CAR_NUMERIC
from tests import brute_force
from tests.helpers import assert_close, load, to_pandas


@pytest.mark.parametrize(
    "job, penalties",
    [
        (prices.car_linear_ridge_fit, {"linear": {}, "ridge": {"ridge": 200}}),
        (
            prices.car_lasso_elastic_net_fit,
            {"lasso": {"l1": 200}, "elastic_net": {"l1": 1.5, "l2": 8.5}},
        ),
    ],
)
def test_coefficients_match_reference_solver(spark, odd_tables, job, penalties):
    result = to_pandas(job(spark, odd_tables)).set_index(["model", "term"]).coefficient
    train = load(odd_tables, "car_listings").dropna(subset="price")
    freqs = {
        name: train.groupby(name, dropna=False).id.transform("size") / len(train)
        for name in CAR_CATEGORICAL
    }
    features = brute_force.impute_missing(train, train, CAR_NUMERIC)[CAR_NUMERIC].join(
        pd.DataFrame(freqs)
    )
    for model, penalty in penalties.items():
        scaled = brute_force.standardise(features, features)
        weights, intercept = brute_force.fit_linear_model(
            scaled, train.price, **penalty
        )
        assert_close(result[model][["intercept", *features]], [intercept, *weights])
        assert (result[model][features.columns] == 0).tolist() == (
            weights == 0
        ).tolist()


def test_kernel_regression_outperforms_median_baseline(spark, odd_tables):
    result = to_pandas(prices.car_kernel_regression(spark, odd_tables), "id")
    cars = load(odd_tables, "car_listings")
    assert (
        result.priced.tolist() == cars.price.notna().tolist()
        and result.prediction.notna().all()
    )
    assert (
        (result.held_out & result.priced).sum()
        == result.held_out.sum()
        == ceil(result.priced.sum() / 5)
    )
    actual = cars.price[result.held_out]
    assert (result.prediction - actual).abs().mean() <= 0.75 * (
        actual - actual.median()
    ).abs().mean()
    predictions_by_features = result.prediction.groupby(
        [cars.model_year, cars.mileage, cars.brand]
    )
    assert (predictions_by_features.nunique() == 1).all()


def test_weakly_regularised_models_outperform_constant_models(spark, odd_tables):
    result = (
        to_pandas(prices.car_model_comparison(spark, odd_tables))
        .set_index(["model", "fold"])
        .sort_index()
    )
    n_labelled = load(odd_tables, "car_listings").price.count()
    n_train = n_labelled - ceil(n_labelled / 5)
    assert result.n_rows.tolist() == [ceil(n_train / 2), n_train // 2] * 5
    mse = result.mse.unstack("model")
    assert_close(mse.lasso, mse.elastic_net)
    assert mse[["linear", "ridge", "kernel"]].lt(mse.lasso, axis=0).all(axis=None)


def test_forest_rmsle_decreases_with_depth(spark, odd_tables):
    rmsle = to_pandas(
        prices.car_forest_regression(spark, odd_tables), "max_depth"
    ).holdout_rmsle
    assert (
        rmsle.is_monotonic_decreasing
        and rmsle.max() < np.log1p(load(odd_tables, "car_listings").price).std()
    )


def test_spelling_variants_are_grouped(spark, tmp_path):
    brands = [
        "Citro\u00ebn",
        "Citro\u00ebn",
        "citroen ",
        "CITROE\u0308N",
        "Other",
        None,
        "",
        " ",
    ]
    pd.DataFrame({"id": range(len(brands)), "brand": brands}).to_parquet(
        tmp_path / "car_listings.parquet"
    )
    result = sorted(
        map(tuple, listings.car_spelling_variants(spark, tmp_path).collect())
    )
    assert result == [
        ("brand", "", "", 2, 1),
        ("brand", "citroen", "Citro\u00ebn", 3, 2),
    ]
