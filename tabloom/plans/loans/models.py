"""Model comparison, hyperparameter tuning and scoring for linear and tree-based loan classifiers."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.arrays import SCORE
from tabloom.functions.draws import DEFAULT_SEED
from tabloom.functions.scalars import threshold_score
from tabloom.models.linear import LogisticClassifier
from tabloom.models.search import Integers, Study, Uniform
from tabloom.models.trees import BoostedClassifier, ForestClassifier
from tabloom.models.validation import (
    Split,
    cross_predict,
    max_concurrent_fits,
    fold_splits,
    holdout_splits,
    collect_split_metrics,
    pivot_metrics,
    materialize_training_table,
)
from tabloom.operators.evaluation import classification_metrics, classifier_report
from tabloom.operators.joins import union_sources
from tabloom.operators.oversampling import append_synthetic_samples, borderline_smote
from tabloom.operators.roc import roc_auc
from tabloom.operators.splits import repeated_holdouts, shuffled_folds
from tabloom.plans.budgets import full_run
from tabloom.plans.loans.datasets import (
    TRAINING_FILTER,
    LABELLED_FILTER,
    SCORING_FILTER,
    compact_encoder,
    prepare_loans,
    indicator_encoder,
    with_holdout_and_features,
)
from tabloom.plans.loans.preparation import KEY, LABEL, read_labelled_loans
from tabloom.runtime import (
    run_concurrently,
    create_local_dataframe,
    materialize,
    resolve_output_folder,
)
from tabloom.sources.csv_files import export_predictions, write_report
from tabloom.sources.tables import LOAN_NUMERIC, read_table
from tabloom.sources.trial_store import TrialStore

# Prevent deep trees from creating leaves with only a few rows.
MIN_LEAF_ROWS = 20


def loan_logistic_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a regularised logistic regression to convergence and score the new applications."""
    pipeline = Pipeline(stages=[indicator_encoder(), LogisticClassifier(LABEL)])
    scored_df = pipeline.fit(read_table(spark, input_dir, "loan_train")).transform(
        read_table(spark, input_dir, "loan_test")
    )
    return scored_df.select("id", F.col(SCORE).alias("probability"))


@full_run(trees=100)
def loan_model_comparison(
    spark: SparkSession, input_dir: str, trees: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare logistic regression, a random forest and two boosted models on five shared splits and a holdout."""
    loans = with_holdout_and_features(read_labelled_loans(spark, input_dir), seed)
    features_df = materialize_training_table(loans, KEY, LABEL, "held_out")
    is_holdout = F.col("held_out")
    validation_flags = repeated_holdouts(
        features_df.filter(~is_holdout), KEY, 0.3, 5, LABEL, seed
    )
    splits = [
        Split(~is_holdout & ~flag, ~is_holdout & flag) for flag in validation_flags
    ] + holdout_splits([is_holdout])
    models = {
        "boosted_long": BoostedClassifier(LABEL, round(2.5 * trees), seed=seed),
        "boosted": BoostedClassifier(LABEL, trees, seed=seed),
        "forest": ForestClassifier(LABEL, trees, seed=seed),
        "logistic": LogisticClassifier(LABEL, tolerance=1e-4),
    }
    scored_df = cross_predict(models, features_df, LABEL, splits, with_fitting=True)
    pivot_col = F.expr(
        f"""CASE WHEN split < {len(validation_flags)} THEN if(validating, 'validation_score', 'train_score')
        WHEN validating THEN 'test_score' END"""
    )
    return pivot_metrics(
        classifier_report(scored_df, LABEL, SCORE, ["model", "split", "validating"]),
        {
            "roc_auc": "auc",
            "f1": "macro_f1",
            "precision": "macro_precision",
            "recall": "macro_recall",
        },
        pivot_col,
        ["train_score", "validation_score", "test_score"],
    )


@full_run(trees=250)
def loan_boosted_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trees: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit boosted trees on the labelled loans, and export ``probabilities`` and ``classes`` for the applications."""
    folder = resolve_output_folder(spark, output_dir, "loan_boosted_submission")
    applications = union_sources(
        {"loan_test": read_table(spark, input_dir, "loan_test")}
    )
    combined_df = read_labelled_loans(spark, input_dir).unionByName(
        applications, allowMissingColumns=True
    )
    loans = with_holdout_and_features(materialize(combined_df), seed)
    train_df = materialize_training_table(
        loans.filter(f"{LABELLED_FILTER} AND NOT held_out"), KEY, LABEL
    )
    scored_df = (
        BoostedClassifier(LABEL, trees, seed=seed).fit(train_df).transform(loans)
    )
    prediction_col = threshold_score(SCORE, 0.5, inclusive=False).alias("predicted")
    result_df = materialize(
        scored_df.select(
            *KEY, "held_out", F.col(SCORE).alias("probability"), prediction_col
        )
    )
    run_concurrently(
        spark,
        lambda: export_predictions(
            result_df.filter(SCORING_FILTER),
            f"{folder}/probabilities",
            "id",
            "probability",
            "y_pred",
        ),
        lambda: export_predictions(
            result_df.filter(SCORING_FILTER),
            f"{folder}/classes",
            "id",
            "predicted",
            "y_pred",
        ),
    )
    return result_df


@full_run(trials=600, trees=(150, 500))
def loan_boosted_tuning(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study_name: str = "loan_boosted_trees",
    trials: int = 3,
    trees: tuple[int, int] = (6, 10),
    patience: int = 200,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune boosted trees for five-fold cross-validated AUC. Rerunning with the same output folder resumes the study."""
    store = TrialStore(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'loan_boosted_tuning')}/trials",
    )
    loans = with_holdout_and_features(
        read_labelled_loans(spark, input_dir), seed
    ).filter("NOT held_out")
    features_df = materialize_training_table(
        loans.withColumn("fold", shuffled_folds(loans, KEY, 5, LABEL, seed)),
        KEY,
        LABEL,
        "fold",
    )
    search_space = {
        "trees": Integers(*trees),
        "max_depth": Integers(7, 25),
        "learning_rate": Uniform(0.01, 0.1, log=True),
        "row_share": Uniform(0.75, 1.0),
        "column_share": Uniform(0.5, 1.0),
    }

    def evaluate(params):
        model = BoostedClassifier(
            LABEL, **params, min_leaf_rows=MIN_LEAF_ROWS, seed=seed
        )
        scored_df = cross_predict(
            {"boosted": model}, features_df, LABEL, fold_splits(F.col("fold"), 5)
        )
        return collect_split_metrics(roc_auc(scored_df, LABEL, SCORE, ["split"]), "auc")

    study = Study(store, study_name, search_space, {"auc": "maximize"}, seed)
    history = study.run(
        evaluate, trials, patience, at_once=max_concurrent_fits(features_df)
    )
    best_trial = study.best(history)
    return create_local_dataframe(
        spark,
        [
            (
                t.number,
                *map(t.params.get, search_space),
                t.measures["auc"],
                t.scores["auc"],
                t is best_trial,
            )
            for t in history
        ],
        """trial_number int, n_trees int, max_depth int, learning_rate double, row_share double, column_share double,
        fold_auc array<double>, mean_auc double, is_best boolean""",
    )


@full_run(trials=50, splits=20, trees=(10, 1000))
def loan_oversampled_submission(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study_name: str = "loan_oversampled_trees",
    trials: int = 3,
    splits: int = 2,
    trees: tuple[int, int] = (10, 20),
    min_gain: tuple[float, float] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Filter outliers, oversample, tune boosted trees for F3, precision and recall, and export ``classes``.

    Synthetic rows are never used for validation and are excluded from any split whose validation set contains their
    parent row. If a ``min_gain`` range is given, the minimum gain required to split a tree node is also tuned.
    """
    folder = resolve_output_folder(spark, output_dir, "loan_oversampled_submission")
    loans = prepare_loans(spark, input_dir, LOAN_NUMERIC, 0.3, seed)
    loans = compact_encoder().fit(loans.filter(TRAINING_FILTER)).transform(loans)
    train_df = loans.filter(TRAINING_FILTER)
    synthetic_df, validation_flags = run_concurrently(
        spark,
        lambda: materialize(borderline_smote(train_df, LABEL, seed=seed)),
        lambda: repeated_holdouts(train_df, ["id"], 0.1, splits, LABEL, seed),
    )
    oversampled_df = materialize_training_table(
        append_synthetic_samples(train_df, synthetic_df, LABEL),
        ["id", "sample_no"],
        LABEL,
        "is_synthetic",
    )
    cv_splits = [
        Split(~flag, flag & ~F.col("is_synthetic")) for flag in validation_flags
    ]
    search_space = {
        "trees": Integers(*trees),
        "learning_rate": Uniform(0.1, 0.5),
        "row_share": Uniform(0.5, 1.0),
    }
    search_space |= {"min_gain": Uniform(*min_gain)} if min_gain else {}
    objectives = dict.fromkeys(["f3", "precision", "recall"], "maximize")
    prediction_col = threshold_score(SCORE, 0.5, inclusive=False)

    def evaluate(params):
        cv_scored_df = cross_predict(
            {"boosted": BoostedClassifier(LABEL, **params, seed=seed)},
            oversampled_df,
            LABEL,
            cv_splits,
        )
        return collect_split_metrics(
            classification_metrics(cv_scored_df, LABEL, prediction_col, ["split"]),
            *objectives,
        )

    study = Study(
        TrialStore(spark, f"{folder}/trials"),
        study_name,
        search_space,
        objectives,
        seed,
        {"splits": splits},
    )
    best_trial = study.best(
        study.run(evaluate, trials, at_once=max_concurrent_fits(oversampled_df)),
        *objectives,
    )
    scored_df = (
        BoostedClassifier(LABEL, **best_trial.params, seed=seed)
        .fit(oversampled_df)
        .transform(loans)
    )
    scored_df = materialize(
        scored_df.select(
            *KEY, "outlier", "held_out", prediction_col.alias("predicted"), SCORE, LABEL
        )
    )
    report_df = classifier_report(
        scored_df.filter("held_out"), LABEL, SCORE, ["held_out"]
    )
    run_concurrently(
        spark,
        lambda: write_report(report_df, f"{folder}/holdout_report"),
        lambda: export_predictions(
            scored_df.filter(SCORING_FILTER),
            f"{folder}/classes",
            "id",
            "predicted",
            LABEL,
        ),
    )
    return scored_df.drop(SCORE, LABEL)
