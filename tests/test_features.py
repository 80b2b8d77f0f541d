import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline

from tabloom.features import encode, impute
from tabloom.features.components import PCA
from tabloom.features.expand import PolynomialFeaturesModel
from tabloom.features.routing import ColumnTransformer
from tabloom.features.scale import FeatureScaler, MinMaxScaler, StandardScaler
from tabloom.runtime import create_local_dataframe
from tabloom.stages import is_saved, load_stage, save_stage
from tests import brute_force
from tests.helpers import assert_close, to_pandas

SCHEMA = "id int, x double, constant double, kind string"


@pytest.fixture
def training(spark):
    kinds = ["b", "a", "b", "a", "A", None]
    return create_local_dataframe(
        spark,
        zip(range(6), [1.0, 2.0, 3.0, None, float("nan"), None], [0.1] * 6, kinds),
        SCHEMA,
    )


@pytest.fixture
def scoring(spark):
    return create_local_dataframe(
        spark, [(0, 5.0, 2.1, "new"), (1, None, None, None), (2, 1.0, 0.1, "A")], SCHEMA
    )


def outputs(estimator, training_df, scoring_df):
    model = estimator.fit(training_df)
    return (
        to_pandas(model.transform(scoring_df), "id")[model.outputs].to_numpy().tolist()
    )


def test_imputers_fill_missing_values_with_mean_or_smallest_mode(training, scoring):
    assert outputs(impute.MeanImputer(["x", "constant"]), training, scoring)[1] == [
        2.0,
        0.1,
    ]
    assert outputs(impute.ModeImputer(["kind"]), training, scoring) == [
        ["new"],
        ["a"],
        ["A"],
    ]
    assert impute.MeanImputer(["x"]).fit(training.where("id > 2")).values == {"x": None}


def test_scalers_use_population_statistics_and_do_not_clip(training, scoring):
    expected_z_scores = [[3 * 1.5**0.5, 2], [None, None], [-(1.5**0.5), 0]]
    assert_close(
        outputs(StandardScaler(["x", "constant"]), training, scoring), expected_z_scores
    )
    assert_close(
        outputs(MinMaxScaler(["x", "constant"]), training, scoring),
        [[2, 2], [None, None], [0, 0]],
    )


def test_encoders_are_case_sensitive_and_handle_unseen_categories(training, scoring):
    assert outputs(encode.OneHotEncoder(["kind"]), training, scoring) == [
        [0, 0, 0],
        [0, 0, 0],
        [1, 0, 0],
    ]
    fallback_encoder = encode.OneHotEncoder(
        ["kind"], missing="commonest", unseen="commonest", exclude=["kind=b"]
    )
    assert outputs(fallback_encoder, training, scoring) == [[0, 1], [0, 1], [1, 0]]
    assert encode.OrdinalEncoder(["kind"]).fit(training).codes("kind") == {
        "A": 0,
        "a": 1,
        "b": 2,
    }
    assert outputs(encode.OrdinalEncoder(["kind"], unknown=-1), training, scoring) == [
        [-1],
        [-1],
        [0],
    ]


def test_one_hot_encoder_rejects_high_cardinality_columns(training, monkeypatch):
    monkeypatch.setattr(encode, "MAX_CATEGORIES", 2)
    with pytest.raises(ValueError, match="CountEncoder"):
        encode.OneHotEncoder(["kind"]).fit(training)


def test_count_encoder_computes_frequencies_without_broadcast(
    training, scoring, like_a_cluster
):
    assert_close(
        outputs(encode.CountEncoder(["kind"], ["id"]), training, scoring),
        [[0], [None], [1 / 5]],
    )
    assert_close(
        outputs(encode.CountEncoder(["kind"], ["id"], True), training, scoring),
        [[0], [1 / 6], [1 / 6]],
    )


@pytest.mark.parametrize("floor", [None, 0.0])
def test_iterative_imputer_matches_brute_force_over_multiple_iterations(
    spark, monkeypatch, floor
):
    monkeypatch.setattr(impute, "MAX_REPLAYED_STEPS", 5)
    rng = np.random.default_rng(0)
    values = rng.normal(size=(200, 1)) + 0.3 * rng.normal(size=(200, 3))
    values[rng.random((200, 3)) < [0.4, 0.1, 0.3]] = np.nan
    df = create_local_dataframe(
        spark,
        ((*row, None) for row in values),
        "a double, b double, c double, empty double",
    ).coalesce(2)
    model = impute.IterativeImputer(
        df.columns, max_sweeps=6, tolerance=1e-9, floor=floor
    ).fit(df)
    expected = brute_force.impute_by_regression(
        values, sweeps=6, tolerance=1e-9, floor=-np.inf if floor is None else 0
    )
    assert_close(model.transform(df).collect(), np.c_[expected, np.full(200, np.nan)])


def test_polynomial_terms_are_ordered_by_degree(spark):
    df = create_local_dataframe(spark, [([2.0, 5.0],)], "features array<double>")
    assert PolynomialFeaturesModel(2, 2).transform(df).first().features == [
        2,
        5,
        4,
        10,
        25,
    ]
    interaction_model = PolynomialFeaturesModel(
        2, 2, interaction_only=True, include_bias=True
    )
    assert interaction_model.transform(df).first().features == [1, 2, 5, 10]
    assert interaction_model.term_names(["x", "y"]) == ["1", "x", "y", "x*y"]
    with pytest.raises(PySparkException, match="Expected 3 features but found 2"):
        PolynomialFeaturesModel(3, 2).transform(df).collect()


def test_pipeline_output_is_unchanged_after_save_and_load(
    spark, training, scoring, tmp_path
):
    estimators = [
        impute.MeanImputer(["x"]),
        encode.OneHotEncoder(["kind"]),
        encode.CountEncoder(["kind"], ["id"], True),
    ]
    model = Pipeline(
        stages=[ColumnTransformer(estimators), FeatureScaler(), PCA(2)]
    ).fit(training)
    assert model.stages[0].names == [
        "x",
        "kind=A",
        "kind=a",
        "kind=b",
        "kind_frequency",
    ]
    path = f"{tmp_path}/model"
    assert not is_saved(spark, path)
    save_stage(spark, model, path)
    reloaded = load_stage(spark, path)
    assert (
        is_saved(spark, path)
        and reloaded.transform(scoring).collect() == model.transform(scoring).collect()
    )
    with pytest.raises(ValueError, match="kind"):
        reloaded.transform(scoring.drop("kind"))


def test_loads_latest_complete_model_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_stage(spark, tmp_path)
    for value in (1.0, 2.0):
        save_stage(spark, impute.ImputerModel({"x": value}), tmp_path)
    (tmp_path / "000003").mkdir()
    assert load_stage(spark, tmp_path) == impute.ImputerModel({"x": 2.0})
