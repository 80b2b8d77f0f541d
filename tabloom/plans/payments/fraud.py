"""Feature engineering, training and scoring for fraud detection. Redelivered payments are deduplicated."""

import re
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.features.encode import OneHotEncoder
from tabloom.features.impute import IterativeImputer, MeanImputer
from tabloom.features.routing import ColumnTransformer, Passthrough
from tabloom.functions.arrays import SCORE
from tabloom.functions.draws import DEFAULT_SEED
from tabloom.functions.metrics import f_beta
from tabloom.functions.scalars import threshold_score, zero_to_null
from tabloom.functions.sql import quote
from tabloom.models.linear import RidgeClassifier
from tabloom.models.search import Integers, Study, Uniform
from tabloom.models.trees import BoostedClassifier
from tabloom.models.validation import (
    cross_predict,
    max_concurrent_fits,
    holdout_splits,
    collect_split_metrics,
    materialize_training_table,
)
from tabloom.operators.evaluation import classification_metrics, classifier_report
from tabloom.operators.profile import unpivot_numeric, zero_profile
from tabloom.operators.roc import roc_auc
from tabloom.operators.splits import random_holdout, repeated_holdouts
from tabloom.operators.trials import pareto_front
from tabloom.plans.budgets import full_run
from tabloom.plans.predictions import evaluate_thresholds
from tabloom.plans.studies.trials import read_trials
from tabloom.runtime import (
    run_concurrently,
    create_local_dataframe,
    map_concurrently,
    materialize,
    resolve_output_folder,
)
from tabloom.sources.csv_files import write_report
from tabloom.sources.saved import save_table
from tabloom.sources.tables import PAYMENT_MONEY, read_payments
from tabloom.sources.trial_store import TrialStore
from tabloom.stages import save_stage

LABEL = "isfraud"
KEY = ["txn_id"]
# Fraud occurs in the extreme tails of the monetary columns, which coarse bins would merge with legitimate payments.
TREE_BINS = 128
# Prevent deep trees from overfitting with one leaf per fraudulent payment.
MIN_LEAF_ROWS = 5
# Match the F2 metric, which weights a false negative four times as heavily as a false positive.
FRAUD_WEIGHT = 4.0
# Defaults for hyperparameters missing from a saved trial.
DEFAULT_TRIAL = {
    "learning_rate": 0.3,
    "n_estimators": 100,
    "subsample": 1.0,
    "gamma": 0.0,
}

_BALANCE_CHANGES = {
    "old_balance_diff": "newbalanceorig - oldbalanceorg",
    "new_balance_diff": "newbalancedest - oldbalancedest",
}


def _load_payments(spark: SparkSession, input_dir: str) -> DataFrame:
    return materialize(
        read_payments(
            spark, input_dir, "step", "type", *PAYMENT_MONEY, "isflaggedfraud", LABEL
        )
    )


def _replace_zeros_with_nulls(payments_df: DataFrame) -> DataFrame:
    """Replace monetary zeros with nulls, since the feed reports an unknown amount or balance as 0."""
    return payments_df.withColumns({name: zero_to_null(name) for name in PAYMENT_MONEY})


def _with_balance_changes(payments_df: DataFrame) -> DataFrame:
    return payments_df.withColumns(
        {name: F.expr(expr) for name, expr in _BALANCE_CHANGES.items()}
    )


def _build_encoder(*passthrough_cols: str) -> ColumnTransformer:
    return ColumnTransformer(
        [
            MeanImputer(PAYMENT_MONEY, fallback=0.0),
            OneHotEncoder(["type"]),
            Passthrough(list(passthrough_cols)),
        ]
    )


def _build_boosted_classifier(seed: int, **params) -> BoostedClassifier:
    fixed_params = {
        "min_leaf_rows": MIN_LEAF_ROWS,
        "max_bins": TREE_BINS,
        "positive_weight": FRAUD_WEIGHT,
    }
    return BoostedClassifier(LABEL, **params, **fixed_params, seed=seed)


def fraud_prepare_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Iteratively impute missing amounts and balances, and build the numeric feature table for fraud models.

    ``zero_report`` contains each monetary column's zero count before and after imputation.
    """
    payments_df = _load_payments(spark, input_dir)
    imputer = IterativeImputer(PAYMENT_MONEY, floor=0.0, only_incomplete=True)
    preprocessor = (
        ColumnTransformer([imputer, OneHotEncoder(["type"])])
        .fit(_replace_zeros_with_nulls(payments_df))
        .routes
    )
    type_flags_expr = f"CAST(array({', '.join(map(quote, preprocessor.stages[1].outputs))}) AS ARRAY<INT>) AS type_flags"
    features_df = _with_balance_changes(
        preprocessor.transform(_replace_zeros_with_nulls(payments_df))
    ).selectExpr(
        *KEY,
        "step",
        *PAYMENT_MONEY,
        *_BALANCE_CHANGES,
        type_flags_expr,
        "isflaggedfraud",
        LABEL,
    )
    zeros_before_df, zeros_after_df = (
        zero_profile(df, PAYMENT_MONEY).select(
            "column_name", F.col("n_zero").alias(name)
        )
        for name, df in {
            "zeros_before": payments_df,
            "zeros_after": features_df,
        }.items()
    )
    folder = resolve_output_folder(spark, output_dir, "fraud_prepare_features")
    write_report(
        zeros_before_df.join(zeros_after_df, "column_name"), f"{folder}/zero_report"
    )
    return features_df


def fraud_roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each monetary column and the bank's own flag as standalone fraud scores."""
    score_cols = [*PAYMENT_MONEY, "isflaggedfraud"]
    unpivoted_df = unpivot_numeric(
        read_payments(spark, input_dir, *score_cols, LABEL), score_cols, LABEL
    )
    return roc_auc(
        unpivoted_df.withColumnRenamed("column_name", "score_column"),
        LABEL,
        "value",
        ["score_column"],
    )


def fraud_train_ridge(spark: SparkSession, input_dir: str, model_dir: str) -> DataFrame:
    """Fit the ridge classifier that scores the live feed, save it with its encoder, and return its coefficients."""
    model = Pipeline(stages=[_build_encoder(), RidgeClassifier(LABEL)]).fit(
        _load_payments(spark, input_dir)
    )
    save_stage(spark, model, model_dir)
    encoder, classifier = model.stages
    rows = [
        ("intercept", classifier.intercept),
        *zip(encoder.names, classifier.weights),
    ]
    return create_local_dataframe(spark, rows, "term string, weight double")


def fraud_saved_study_refit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study_name: str = "fraud_main",
    use_min_gain: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Refit boosted trees with the first Pareto-optimal trial of a saved study, and write a ``holdout_report``.

    Return an empty DataFrame if there is no such trial. With ``use_min_gain``, the trial's ``gamma`` is used as the
    minimum split gain.
    """

    def get_first_pareto_trial():
        trials_df = read_trials(spark, input_dir).filter(
            F.col("study_name") == study_name
        )
        first_trial_df = (
            pareto_front(trials_df).filter("is_first").select("trial_number")
        )
        return (
            trials_df.join(first_trial_df, "trial_number")
            .filter("trial_state = 'COMPLETE'")
            .orderBy("trial_id")
            .first()
        )

    def encode_payments():
        payments_df = _load_payments(spark, input_dir)
        payments_df = _replace_zeros_with_nulls(
            payments_df.withColumn(
                "held_out", random_holdout(payments_df, KEY, 0.4, LABEL, seed)
            )
        )
        encoder = _build_encoder("step", "isflaggedfraud", *_BALANCE_CHANGES).fit(
            payments_df.filter("NOT held_out")
        )
        return encoder.transform(
            _with_balance_changes(encoder.routes.stages[0].transform(payments_df))
        )

    trial, payments_df = run_concurrently(
        spark, get_first_pareto_trial, encode_payments
    )
    if trial is None:
        return create_local_dataframe(
            spark,
            [],
            "txn_id bigint, trial_number bigint, held_out boolean, probability double, predicted int",
        )
    params = DEFAULT_TRIAL | trial.numeric_params
    model = BoostedClassifier(
        LABEL,
        trees=round(params["n_estimators"]),
        max_depth=6,
        max_bins=TREE_BINS,
        learning_rate=params["learning_rate"],
        row_share=params["subsample"],
        min_gain=params["gamma"] if use_min_gain else 0.0,
        seed=seed,
    ).fit(materialize_training_table(payments_df.filter("NOT held_out"), KEY, LABEL))
    scored_df = materialize(
        model.transform(payments_df).select(*KEY, "held_out", SCORE, LABEL)
    )
    folder = resolve_output_folder(spark, output_dir, "fraud_saved_study_refit")
    write_report(
        classifier_report(scored_df.filter("held_out"), LABEL, SCORE, ["held_out"]),
        f"{folder}/holdout_report",
    )
    return scored_df.select(
        *KEY,
        F.lit(trial.trial_number).cast("bigint").alias("trial_number"),
        "held_out",
        F.col(SCORE).alias("probability"),
        threshold_score(SCORE, 0.5, inclusive=False).alias("predicted"),
    )


@full_run(trees=200)
def fraud_threshold_evaluation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trees: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit boosted trees, write their ``probabilities``, and evaluate each threshold on training and holdout sets."""
    folder = resolve_output_folder(spark, output_dir, "fraud_threshold_evaluation")
    payments_df = _load_payments(spark, input_dir)
    payments_df = payments_df.withColumn(
        "held_out", random_holdout(payments_df, KEY, 0.4, LABEL, seed)
    )
    encoded_df = (
        _build_encoder("step", "isflaggedfraud")
        .fit(payments_df.filter("NOT held_out"))
        .transform(payments_df)
    )
    model = _build_boosted_classifier(seed, trees=trees).fit(
        materialize_training_table(encoded_df.filter("NOT held_out"), KEY, LABEL)
    )
    scored_df = model.transform(encoded_df)
    save_table(
        scored_df.selectExpr(*KEY, LABEL, "held_out", f"{SCORE} AS probability"),
        f"{folder}/probabilities",
    )
    return evaluate_thresholds(
        spark, f"{folder}/probabilities", folder, LABEL, by=["held_out"]
    )


def _metric_column(name: str) -> Column:
    """Return a fraud-class metric column: ``precision``, ``recall``, or any F-score such as ``f2`` or ``f0_5``."""
    if beta_match := re.fullmatch(r"f(\d+(_\d+)?)", name):
        return f_beta("tp", "fp", "fn", float(beta_match[1].replace("_", ".")))
    if name not in ("precision", "recall"):
        raise ValueError(
            f"Unknown measure {name!r}; use precision, recall or an F-score such as f2 or f0_5"
        )
    return F.col(name)


@full_run(trials=50, trees=(60, 600))
def fraud_tuned_detection(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study_name: str = "fraud_boosted_trees",
    measures: Sequence[str] = ("f2", "recall"),
    trials: int = 3,
    trees: tuple[int, int] = (6, 10),
    min_gain: tuple[float, float] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune boosted trees on five stratified splits, refit the best trial per metric, and evaluate on a holdout set.

    All metrics in ``measures`` share the same trials. Each produces a ``<measure>_probability`` column and a
    ``<measure>_report``. If a ``min_gain`` range is given, the minimum split gain is also tuned.
    """
    folder = resolve_output_folder(spark, output_dir, "fraud_tuned_detection")
    metric_exprs = {name: _metric_column(name) for name in measures}
    payments_df = _load_payments(spark, input_dir)
    payments_df = payments_df.withColumn(
        "held_out", random_holdout(payments_df, KEY, 0.2, LABEL, seed)
    )
    train_df = payments_df.filter("NOT held_out")
    encoder, holdout_flags = run_concurrently(
        spark,
        lambda: _build_encoder("step", "isflaggedfraud").fit(train_df),
        lambda: repeated_holdouts(train_df, KEY, 0.2, 5, LABEL, seed),
    )
    encoded_train_df = materialize_training_table(
        encoder.transform(train_df), KEY, LABEL
    )
    search_space = {
        "trees": Integers(*trees),
        "max_depth": Integers(3, 10),
        "learning_rate": Uniform(0.0001, 0.3, log=True),
        "row_share": Uniform(0.5, 1.0),
    } | ({"min_gain": Uniform(*min_gain)} if min_gain else {})

    def build_classifier(params):
        return _build_boosted_classifier(seed, **params)

    def evaluate(params):
        scores_df = cross_predict(
            {"boosted": build_classifier(params)},
            encoded_train_df,
            LABEL,
            holdout_splits(holdout_flags),
        )
        metrics_df = classification_metrics(
            scores_df, LABEL, threshold_score(SCORE, 0.5, inclusive=False), ["split"]
        )
        return collect_split_metrics(metrics_df.withColumns(metric_exprs), *measures)

    study = Study(
        TrialStore(spark, f"{folder}/trials"),
        study_name,
        search_space,
        dict.fromkeys(measures, "maximize"),
        seed,
    )
    history = study.run(evaluate, trials, at_once=max_concurrent_fits(encoded_train_df))
    best_trial_by_metric = {name: study.best(history, name).number for name in measures}
    trial_numbers = sorted(set(best_trial_by_metric.values()))
    scored_df = encoder.transform(payments_df)
    for trial_number, model in zip(
        trial_numbers,
        map_concurrently(
            spark,
            lambda n: build_classifier(history[n].params).fit(encoded_train_df),
            trial_numbers,
        ),
    ):
        scored_df = model.transform(scored_df).withColumnRenamed(
            SCORE, f"trial_{trial_number}"
        )
    probability_exprs = (
        f"trial_{trial_number} AS {name}_probability"
        for name, trial_number in best_trial_by_metric.items()
    )
    scored_df = materialize(
        scored_df.selectExpr(*KEY, "held_out", *probability_exprs, LABEL)
    )

    def write_holdout_report(metric):
        report_df = classifier_report(
            scored_df.filter("held_out"), LABEL, f"{metric}_probability", ["held_out"]
        )
        write_report(report_df, f"{folder}/{metric}_report")

    map_concurrently(spark, write_holdout_report, measures)
    return scored_df.drop(LABEL)
