"""Dense neural networks for predicting the loan label and loan grade."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.features.encode import OneHotEncoder, OrdinalEncoder
from tabloom.features.expand import PolynomialFeatures
from tabloom.features.impute import MeanImputer
from tabloom.features.routing import ColumnTransformer, Passthrough
from tabloom.features.scale import FeatureScaler
from tabloom.functions.arrays import SCORE
from tabloom.functions.draws import DEFAULT_SEED
from tabloom.functions.metrics import accuracy, log_loss
from tabloom.models.monitor import TrainingSchedule, TrainingRun
from tabloom.models.network import DenseClassifier, halving_widths
from tabloom.models.search import Integers, Study
from tabloom.models.validation import max_concurrent_fits, materialize_training_table
from tabloom.operators.correlation import select_by_threshold, target_correlations
from tabloom.operators.splits import leading_rows, random_holdout, repeated_holdouts
from tabloom.plans.budgets import full_run
from tabloom.plans.loans.datasets import (
    TRAINING_FILTER,
    LABELLED_FILTER,
    SCORING_FILTER,
    compact_encoder,
    prepare_loans,
)
from tabloom.plans.loans.preparation import KEY, LABEL
from tabloom.runtime import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    ensure_min_partitions,
)
from tabloom.sources.csv_files import export_predictions, write_report
from tabloom.sources.tables import LOAN_CATEGORICAL, LOAN_NUMERIC, read_table
from tabloom.sources.trial_store import TrialStore


@full_run(trials=500, first_width=(100, 250), layers=(2, 15), steps=(26, 45))
def loan_tuned_network_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study_name: str = "loan_network",
    trials: int = 3,
    first_width: tuple[int, int] = (8, 16),
    layers: tuple[int, int] = (2, 3),
    steps: tuple[int, int] = (10, 20),
    patience: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune a dense network on interaction terms up to degree three, refit the best model, and export ``probabilities``.

    The search stops once ``patience`` trials, not necessarily consecutive, have failed to improve the validation loss.
    """
    folder = resolve_output_folder(spark, output_dir, "loan_tuned_network_submission")
    loans = prepare_loans(spark, input_dir, LOAN_NUMERIC, 0.1, seed)
    loans = (
        Pipeline(stages=[compact_encoder(), FeatureScaler()])
        .fit(loans.filter(TRAINING_FILTER))
        .transform(loans)
    )
    train_df = loans.filter(TRAINING_FILTER)
    poly_expansion = PolynomialFeatures(3, interaction_only=True).fit(train_df)
    features_df = materialize_training_table(
        train_df, ["id"], LABEL, width=len(poly_expansion.terms())
    )
    is_validation = leading_rows(train_df, "id", 0.2)
    search_space = {
        "first_width": Integers(*first_width),
        "layers": Integers(*layers),
        "steps": Integers(*steps),
    }
    objectives = {"loss": "minimize", "accuracy": "maximize"}

    def build_network(first_width, layers, steps):
        return DenseClassifier(
            LABEL, halving_widths(first_width, layers, minimum=2), steps, seed=seed
        )

    def evaluate(params):
        validation_scored_df = (
            build_network(**params)
            .fit_on_terms(features_df.filter(~is_validation), poly_expansion)
            .transform(features_df.filter(is_validation))
        )
        val_loss, val_accuracy = validation_scored_df.agg(
            log_loss(LABEL, SCORE), accuracy(LABEL, SCORE)
        ).first()
        return {"loss": [val_loss], "accuracy": [val_accuracy]}

    study = Study(
        TrialStore(spark, f"{folder}/trials"),
        study_name,
        search_space,
        objectives,
        seed,
    )
    history = study.run(
        evaluate,
        trials,
        patience,
        reset=False,
        at_once=max_concurrent_fits(features_df),
    )
    model = build_network(**study.best(history).params).fit_on_terms(
        features_df, poly_expansion
    )
    scored_df = model.transform(ensure_min_partitions(loans))
    result_df = materialize(
        scored_df.select(*KEY, "outlier", "held_out", F.col(SCORE).alias("probability"))
    )
    export_predictions(
        result_df.filter(SCORING_FILTER),
        f"{folder}/probabilities",
        "id",
        "probability",
        LABEL,
    )
    return result_df


@full_run(widths=(2000, 1000, 500, 250, 125, 75), epochs=200, patience=75)
def loan_screened_network_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    widths: Sequence[int] = (16, 8),
    epochs: int = 12,
    steps_per_epoch: int = 6,
    patience: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a dense network on a degree-four polynomial expansion of label-correlated features; export ``probabilities``.

    A validation split of 20% of the training rows is used for early stopping and to select the best epoch's weights.
    """
    folder = resolve_output_folder(
        spark, output_dir, "loan_screened_network_submission"
    )
    loans = prepare_loans(
        spark, input_dir, ["loan_int_rate", "loan_percent_income"], 0.3, seed
    )
    labelled_df = loans.filter(LABELLED_FILTER)
    encoder_model = ColumnTransformer(
        [Passthrough(LOAN_NUMERIC), OneHotEncoder(LOAN_CATEGORICAL)]
    ).fit(labelled_df)
    selected_features = select_by_threshold(
        target_correlations(
            encoder_model.transform(labelled_df), encoder_model.columns, LABEL
        ),
        0.1,
    )
    loans = (
        encoder_model.keeping(selected_features)
        .transform(loans)
        .withColumn("n_selected", F.lit(len(selected_features)))
    )
    train_df = loans.filter(TRAINING_FILTER)
    poly_expansion, is_validation = run_concurrently(
        spark,
        lambda: PolynomialFeatures(
            4, include_bias=not selected_features, standardise=True
        ).fit(train_df),
        lambda: repeated_holdouts(train_df, ["id"], 0.2, 1, LABEL, seed)[0],
    )
    network = DenseClassifier(LABEL, widths, steps_per_epoch, seed=seed)
    training_run = TrainingRun(spark, f"{folder}/training")
    features_df = materialize_training_table(
        train_df, ["id"], LABEL, width=len(poly_expansion.terms())
    )
    model = network.fit_monitored_on_terms(
        features_df,
        poly_expansion,
        is_validation,
        training_run,
        TrainingSchedule(epochs, patience=patience),
    )
    scored_df = model.transform(ensure_min_partitions(loans)).withColumnRenamed(
        SCORE, "probability"
    )
    scored_df = materialize(
        scored_df.select(
            *KEY, "n_selected", "outlier", "held_out", "probability", LABEL
        )
    )
    holdout_loss_df = scored_df.filter("held_out").agg(
        log_loss(LABEL, "probability").alias("log_loss")
    )
    run_concurrently(
        spark,
        lambda: write_report(holdout_loss_df, f"{folder}/holdout_report"),
        lambda: export_predictions(
            scored_df.filter(SCORING_FILTER),
            f"{folder}/probabilities",
            "id",
            "probability",
            LABEL,
        ),
    )
    return scored_df.drop(LABEL)


@full_run(first_width=200, layers=3, steps=300)
def loan_grade_multiclass_network(
    spark: SparkSession,
    input_dir: str,
    first_width: int = 50,
    layers: int = 2,
    steps: int = 40,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict each graded loan's grade from its numeric features with a dense network."""
    graded_df = read_table(spark, input_dir, "loan_train").filter(
        "loan_grade IS NOT NULL"
    )
    label_encoder, is_holdout = run_concurrently(
        spark,
        lambda: OrdinalEncoder(["loan_grade"]).fit(graded_df),
        lambda: random_holdout(graded_df, ["id"], 0.3, "loan_grade", seed),
    )
    grades = label_encoder.categories["loan_grade"]
    loans = label_encoder.transform(graded_df).withColumn("held_out", is_holdout)
    preprocessor = Pipeline(
        stages=[
            ColumnTransformer([MeanImputer(LOAN_NUMERIC, fallback=0.0)]),
            FeatureScaler(),
        ]
    )
    loans = preprocessor.fit(loans.filter("NOT held_out")).transform(loans)
    hidden_widths = halving_widths(first_width, layers, minimum=25)
    train_df = materialize_training_table(
        loans.filter("NOT held_out"),
        ["id"],
        "loan_grade_code",
        width=2 * sum(hidden_widths),
    )
    scored_df = (
        DenseClassifier("loan_grade_code", hidden_widths, steps, len(grades), seed)
        .fit(train_df)
        .transform(loans)
    )
    prediction_col = F.lit(grades)[
        F.expr(f"array_position({SCORE}, array_max({SCORE})) - 1")
    ]
    return scored_df.select(
        "id",
        "held_out",
        F.col(SCORE).alias("probabilities"),
        prediction_col.alias("predicted_grade"),
    )
