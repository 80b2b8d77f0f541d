"""Nearest neighbours, fold assignment, polynomial features and oversampling for the well-being survey answers."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from tabloom.features.expand import PolynomialFeatures
from tabloom.features.scale import FeatureScaler
from tabloom.functions.arrays import FEATURES, feature_array
from tabloom.functions.draws import DEFAULT_SEED
from tabloom.operators.neighbours import knn_join
from tabloom.operators.oversampling import (
    adasyn,
    append_synthetic_samples,
    class_balance,
)
from tabloom.operators.splits import consecutive_folds, shuffled_folds
from tabloom.runtime import (
    run_concurrently,
    map_concurrently,
    materialize,
    resolve_output_folder,
)
from tabloom.sources.csv_files import write_report
from tabloom.sources.saved import save_table
from tabloom.sources.tables import ANSWER_FEATURES, read_table

LABEL = "depression"


def read_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the survey answers and add an unscaled ``features`` array."""
    return read_table(spark, folder, "survey_answers").withColumn(
        FEATURES, feature_array(ANSWER_FEATURES)
    )


def answer_nearest_neighbours(
    spark: SparkSession, input_dir: str, neighbours: int = 5
) -> DataFrame:
    """Find the exact nearest neighbours of every answer."""
    return knn_join(read_answers(spark, input_dir), neighbours)


def answer_approx_neighbours(
    spark: SparkSession, input_dir: str, neighbours: int = 10, recall: float = 0.95
) -> DataFrame:
    """Find approximate nearest neighbours of every answer in one pass, targeting a recall of at least ``recall``."""
    return knn_join(read_answers(spark, input_dir), neighbours, recall=recall)


def answer_fold_assignment(
    spark: SparkSession, input_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign every answer to one of 100 consecutive folds and to one of 50 shuffled, stratified folds."""
    answers_df = read_answers(spark, input_dir)
    consecutive_fold, stratified_fold = run_concurrently(
        spark,
        lambda: consecutive_folds(answers_df, "id", 100),
        lambda: shuffled_folds(answers_df, ["id"], 50, LABEL, seed),
    )
    return answers_df.select(
        "id",
        LABEL,
        consecutive_fold.alias("consecutive_fold"),
        stratified_fold.alias("stratified_fold"),
    )


def answer_polynomial_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build two feature sets: standardised degree-2 polynomial terms, and degree-3 interactions of scaled features."""
    answers_df = read_answers(spark, input_dir)
    estimators = {
        "expanded_scaled": PolynomialFeatures(2, standardise=True),
        "scaled_interactions": Pipeline(
            stages=[FeatureScaler(), PolynomialFeatures(3, interaction_only=True)]
        ),
    }
    expanded_df = answers_df
    for name, model in zip(
        estimators,
        map_concurrently(
            spark, lambda estimator: estimator.fit(answers_df), estimators.values()
        ),
    ):
        raw_df = expanded_df.withColumn(FEATURES, feature_array(ANSWER_FEATURES))
        expanded_df = model.transform(raw_df).withColumnRenamed(FEATURES, name)
    return expanded_df.select("id", *estimators)


def answer_adasyn(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Oversample the minority class with ADASYN, and write the ``balanced`` table and its ``class_shares``."""
    folder = resolve_output_folder(spark, output_dir, "answer_adasyn")
    answers_df = read_answers(spark, input_dir)
    synthetic_df = materialize(adasyn(answers_df, LABEL, seed=seed))
    balanced_df = save_table(
        append_synthetic_samples(answers_df, synthetic_df, LABEL), f"{folder}/balanced"
    )
    write_report(class_balance(balanced_df, LABEL), f"{folder}/class_shares")
    return synthetic_df
