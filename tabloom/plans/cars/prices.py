"""Regression models for used-car prices."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.features.encode import CountEncoder
from tabloom.features.impute import MeanImputer
from tabloom.features.routing import ColumnTransformer, RoutedFeatures
from tabloom.features.scale import StandardScaler
from tabloom.functions.arrays import FEATURES, SCORE, feature_array, append_to_features
from tabloom.functions.draws import DEFAULT_SEED
from tabloom.functions.metrics import rmsle
from tabloom.models.kernel import KernelRegressor
from tabloom.models.linear import (
    NO_PENALTY,
    LinearRegressor,
    Penalty,
    elastic_net,
    lasso,
    ridge,
    solve_linear,
)
from tabloom.models.trees import ForestRegressor
from tabloom.models.validation import (
    cross_predict,
    fold_splits,
    materialize_training_table,
)
from tabloom.operators.correlation import select_by_threshold, target_correlations
from tabloom.operators.evaluation import AggregateEvaluator, regression_metrics
from tabloom.operators.moments import compute_moments
from tabloom.operators.splits import random_holdout, shuffled_folds
from tabloom.plans.cars.listings import (
    NON_FEATURE_COLUMNS,
    clean_listings,
    encode_listings,
    feature_columns,
    read_listings,
)
from tabloom.runtime import (
    run_concurrently,
    create_local_dataframe,
    map_concurrently,
    materialize,
    ensure_min_partitions,
)
from tabloom.sources.tables import CAR_CATEGORICAL, CAR_NUMERIC

PENALTIES = {
    "linear": NO_PENALTY,
    "ridge": ridge(200),
    "lasso": lasso(200),
    "elastic_net": elastic_net(10, 0.15),
}


def _fit_frequency_encoder(
    train_df: DataFrame, columns: Sequence[str]
) -> RoutedFeatures:
    count_encoder = CountEncoder(columns, ["id"], count_nulls=True)
    return ColumnTransformer(
        [MeanImputer(CAR_NUMERIC, fallback=0.0), count_encoder]
    ).fit(train_df)


def _fit_coefficients(
    spark: SparkSession, input_dir: str, penalties: Mapping[str, Penalty]
) -> DataFrame:
    priced_df = read_listings(spark, input_dir).filter("priced")
    moments = compute_moments(
        _fit_frequency_encoder(priced_df, CAR_CATEGORICAL).transform(priced_df),
        append_to_features("price"),
    )
    rows = []
    for model_name, penalty in penalties.items():
        weights, _ = solve_linear(moments, penalty, moments.inverse_std[:-1])
        coefficients = [moments.mean[-1], *(weights * moments.std[:-1])]
        rows += [
            (model_name, *term)
            for term in zip(["intercept", *CAR_NUMERIC, *CAR_CATEGORICAL], coefficients)
        ]
    return create_local_dataframe(
        spark, rows, "model string, term string, coefficient double"
    )


def car_linear_ridge_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit least-squares and ridge price models and return their standardised coefficients."""
    return _fit_coefficients(
        spark, input_dir, {name: PENALTIES[name] for name in ("linear", "ridge")}
    )


def car_lasso_elastic_net_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit lasso and elastic-net price models and return their standardised coefficients (0 for dropped features)."""
    return _fit_coefficients(
        spark, input_dir, {name: PENALTIES[name] for name in ("lasso", "elastic_net")}
    )


def car_kernel_regression(
    spark: SparkSession, input_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict each listing's price from year, mileage and brand frequency using outlier-robust kernel regression."""
    listings = read_listings(spark, input_dir)
    is_holdout = F.col("priced") & random_holdout(
        listings.filter("priced"), ["id"], 0.2, seed=seed
    )
    listings = listings.withColumn("held_out", is_holdout)
    train_filter = "priced AND NOT held_out"
    encoded_df = _fit_frequency_encoder(
        listings.filter(train_filter), ["brand"]
    ).transform(ensure_min_partitions(listings))
    encoded_df = materialize(
        encoded_df.select(*NON_FEATURE_COLUMNS, "held_out", FEATURES)
    )
    scored_df = (
        KernelRegressor("price", seed=seed)
        .fit(encoded_df.filter(train_filter))
        .transform(encoded_df)
    )
    return scored_df.select(
        "id", "priced", "held_out", F.col(SCORE).alias("prediction")
    )


def car_forest_regression(
    spark: SparkSession,
    input_dir: str,
    trees: int = 20,
    depths: Sequence[int] = (3, 5, 8),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a random forest price model for each depth and return its holdout RMSLE."""
    priced_df = read_listings(spark, input_dir).filter("priced")
    priced_df = priced_df.withColumn(
        "held_out", random_holdout(priced_df, ["id"], 0.2, seed=seed)
    )
    encoded_df = _fit_frequency_encoder(
        priced_df.filter("NOT held_out"), CAR_CATEGORICAL
    ).transform(priced_df)
    features_df = materialize_training_table(
        encoded_df,
        ["id"],
        "price",
        "held_out",
        width=len(CAR_NUMERIC + CAR_CATEGORICAL),
    )
    evaluator = AggregateEvaluator(rmsle, "price", SCORE, larger_is_better=False)

    def evaluate_depth(depth):
        forest = ForestRegressor("price", trees, depth, seed=seed).fit(
            features_df.filter("NOT held_out")
        )
        return depth, evaluator.evaluate(
            forest.transform(features_df.filter("held_out"))
        )

    return create_local_dataframe(
        spark,
        map_concurrently(spark, evaluate_depth, depths),
        "max_depth int, holdout_rmsle double",
    )


def car_model_comparison(
    spark: SparkSession, input_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare five regressors of standardised price by two-fold cross-validation on features correlated with price."""
    priced_df = read_listings(spark, input_dir).filter("priced")

    def select_features():
        numeric_pipeline = Pipeline(
            stages=[MeanImputer(CAR_NUMERIC, fallback=0.0), StandardScaler(["price"])]
        )
        encoded_df = materialize(
            encode_listings(
                clean_listings(numeric_pipeline.fit(priced_df).transform(priced_df))
            )
        )
        columns = feature_columns(encoded_df)
        selected_features = select_by_threshold(
            target_correlations(encoded_df, list(columns.values()), "price"),
            0.1,
            inclusive=False,
        )
        return encoded_df.select(
            "id",
            "price",
            feature_array([columns[label] for label in selected_features]).alias(
                FEATURES
            ),
        )

    def assign_folds():
        is_holdout = random_holdout(priced_df, ["id"], 0.2, seed=seed)
        return F.when(
            ~is_holdout,
            shuffled_folds(priced_df.filter(~is_holdout), ["id"], 2, seed=seed),
        )

    features_df, fold_col = run_concurrently(spark, select_features, assign_folds)
    models = {"kernel": KernelRegressor("price", seed=seed)}
    models |= {
        name: LinearRegressor("price", penalty) for name, penalty in PENALTIES.items()
    }
    scored_df = cross_predict(
        models,
        features_df.withColumn("fold", fold_col),
        "price",
        fold_splits(F.col("fold"), 2),
    )
    metrics_df = regression_metrics(
        scored_df, "price", SCORE, ["model", "split"], log_scale=False
    )
    return metrics_df.selectExpr("model", "split AS fold", "n_rows", "mse")
