"""Classifiers for the depression label in the well-being survey answers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.features.expand import PolynomialFeatures
from tabloom.features.scale import FeatureScaler
from tabloom.functions.arrays import FEATURES, SCORE, append_to_features
from tabloom.functions.draws import DEFAULT_SEED
from tabloom.functions.metrics import accuracy, log_loss
from tabloom.functions.scalars import threshold_score
from tabloom.models.linear import RidgeClassifier
from tabloom.models.monitor import TrainingSchedule, TrainingRun, find_best_epoch
from tabloom.models.network import DenseClassifier, halving_widths
from tabloom.models.search import Integers, Study
from tabloom.models.sweeps import cross_validate_ridge_classifier
from tabloom.models.trees import DropoutBoosting, ForestClassifier
from tabloom.models.validation import (
    cross_predict,
    max_concurrent_fits,
    fold_splits,
    materialize_training_table,
)
from tabloom.operators.correlation import select_by_threshold
from tabloom.operators.evaluation import classification_metrics
from tabloom.operators.moments import compute_moments
from tabloom.operators.oversampling import adasyn, append_synthetic_samples
from tabloom.operators.ranking import with_position
from tabloom.operators.splits import (
    random_holdout,
    random_subsets,
    shuffled_folds,
    trailing_rows,
)
from tabloom.plans.budgets import full_run
from tabloom.plans.wellbeing.answers import LABEL, read_answers
from tabloom.runtime import (
    run_concurrently,
    create_local_dataframe,
    map_concurrently,
    materialize,
    resolve_output_folder,
)
from tabloom.sources.csv_files import write_report
from tabloom.sources.trial_store import TrialStore
from tabloom.stages import save_stage

_METRICS = ["accuracy", "precision", "recall", "f1"]


def depression_ridge_cross_validation(
    spark: SparkSession, input_dir: str, folds: int = 50
) -> DataFrame:
    """Cross-validate a ridge classifier on pairwise interactions, assigning folds round-robin by id in each class."""
    answers_df = read_answers(spark, input_dir).select("id", LABEL, FEATURES)
    numbered_df = with_position(answers_df, ["id"], [LABEL])
    expanded_df = (
        PolynomialFeatures(2, interaction_only=True)
        .fit(answers_df)
        .transform(numbered_df)
    )
    report_df = cross_validate_ridge_classifier(
        expanded_df, LABEL, F.col("position") % folds
    )
    return report_df.groupBy("fold").agg(
        F.expr("max(tp + fp + fn + tn) FILTER (WHERE validating) AS n_rows"),
        F.expr("max(accuracy) FILTER (WHERE NOT validating) AS train_accuracy"),
        *(
            F.expr(f"max({name}) FILTER (WHERE validating) AS val_{name}")
            for name in _METRICS
        ),
    )


@full_run(forest_trees=250, boosted_trees=50, folds=50)
def depression_model_comparison(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    forest_trees: int = 20,
    boosted_trees: int = 8,
    folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score the answers with ridge, random forest and dropout boosting classifiers trained on pairwise interactions.

    ``holdout_report`` evaluates all three on a 20% holdout set. ``fold_report`` cross-validates the first two.
    """
    folder, answers_df = resolve_output_folder(
        spark, output_dir, "depression_model_comparison"
    ), read_answers(spark, input_dir)
    answers_df = answers_df.withColumn(
        "held_out", random_holdout(answers_df, ["id"], 0.2, LABEL, seed)
    )
    poly_model, fold = run_concurrently(
        spark,
        lambda: PolynomialFeatures(2, interaction_only=True, standardise=True).fit(
            answers_df.filter("NOT held_out")
        ),
        lambda: shuffled_folds(
            answers_df.filter("NOT held_out"), ["id"], folds, LABEL, seed
        ),
    )
    expanded_df = poly_model.transform(answers_df.withColumn("fold", fold))
    features_df = materialize_training_table(
        expanded_df, ["id"], LABEL, "held_out", "fold", width=len(poly_model.terms())
    )
    train_df = features_df.filter("NOT held_out")
    forest = ForestClassifier(LABEL, forest_trees, impurity="entropy", seed=seed)
    estimators = {
        "ridge": RidgeClassifier(LABEL),
        "forest": forest,
        "dropout": DropoutBoosting(LABEL, boosted_trees, seed=seed),
    }
    predictions_sql = "stack(3, 'ridge', ridge_score > 0, 'forest', forest_score > 0.5, 'dropout', dropout_score >= 0.5)"

    def score_and_report():
        scored_df = features_df
        models = map_concurrently(
            spark, lambda estimator: estimator.fit(train_df), estimators.values()
        )
        for name, model in zip(estimators, models):
            scored_df = model.transform(scored_df).withColumnRenamed(
                SCORE, f"{name}_score"
            )
        scored_df = materialize(scored_df.drop(FEATURES, "fold"))
        predictions_df = scored_df.filter("held_out").selectExpr(
            LABEL, f"{predictions_sql} AS (model, positive)"
        )
        report_df = classification_metrics(
            predictions_df, LABEL, F.expr("int(positive)"), ["model"]
        )
        write_report(report_df.select("model", *_METRICS), f"{folder}/holdout_report")
        return scored_df.drop(LABEL)

    def cross_validate():
        scores_df = cross_predict(
            {"forest": forest}, train_df, LABEL, fold_splits(F.col("fold"), folds)
        )
        reports = [
            classification_metrics(
                scores_df,
                LABEL,
                threshold_score(SCORE, 0.5, inclusive=False),
                ["model", "split"],
            ),
            cross_validate_ridge_classifier(train_df, LABEL, F.col("fold"))
            .filter("validating")
            .withColumn("model", F.lit("ridge")),
        ]
        fold_metrics_df = reduce(
            DataFrame.union,
            (report_df.select("model", *_METRICS) for report_df in reports),
        )
        mean_metrics_df = fold_metrics_df.groupBy("model").agg(
            *(F.avg(name).alias(name) for name in _METRICS)
        )
        write_report(mean_metrics_df, f"{folder}/fold_report")

    return run_concurrently(spark, score_and_report, cross_validate)[0]


@full_run(trials=500, first_width=(100, 1000), layers=(2, 10), steps=(10, 1000))
def depression_network_tuning(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study_name: str = "depression_network",
    trials: int = 3,
    first_width: tuple[int, int] = (32, 64),
    layers: tuple[int, int] = (2, 3),
    steps: tuple[int, int] = (10, 20),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Oversample the training set, select and expand its features, and tune a dense network.

    The trial with the lowest validation loss is refitted to score every answer, and is evaluated in ``test_report``.
    """
    folder, answers_df = resolve_output_folder(
        spark, output_dir, "depression_network_tuning"
    ), read_answers(spark, input_dir)
    subset = random_subsets(
        answers_df, ["id"], {"test": 0.3, "validation": 0.3}, LABEL, seed
    )
    answers_df = answers_df.select("id", subset.alias("subset"), LABEL, FEATURES)
    train_df = answers_df.filter("subset = 'train'")
    balanced_df = materialize(
        append_synthetic_samples(train_df, adasyn(train_df, LABEL, seed=seed), LABEL)
    )
    correlations = compute_moments(balanced_df, append_to_features(LABEL)).correlation[
        -1, :-1
    ]
    selected_features = select_by_threshold(
        {f"{FEATURES}[{index}]": r for index, r in enumerate(correlations)}, 0.08
    )
    selected_array = F.expr(
        f"CAST(array({', '.join(selected_features)}) AS ARRAY<DOUBLE>)"
    )
    balanced_df, answers_df = (
        df.withColumn(FEATURES, selected_array) for df in (balanced_df, answers_df)
    )
    poly_model = PolynomialFeatures(
        2, include_bias=not selected_features, standardise=True
    ).fit(balanced_df)
    values_per_row = len(poly_model.terms()) + 2 * max(first_width)
    train_features_df, answers_df = run_concurrently(
        spark,
        lambda: materialize_training_table(
            poly_model.transform(balanced_df),
            ["id", "sample_no"],
            LABEL,
            width=values_per_row,
        ),
        lambda: materialize(poly_model.transform(answers_df)),
    )
    search_space = {
        "first_width": Integers(*first_width),
        "layers": Integers(*layers),
        "steps": Integers(*steps),
    }
    eval_sets = {
        "validation_loss": answers_df.filter("subset = 'validation'"),
        "train_loss": train_features_df,
    }

    def fit(first_width, layers, steps):
        return DenseClassifier(
            LABEL, halving_widths(first_width, layers, minimum=25), steps, seed=seed
        ).fit(train_features_df)

    def evaluate(params):
        model = fit(**params)
        return {
            name: model.transform(df).agg(log_loss(LABEL, SCORE)).first()
            for name, df in eval_sets.items()
        }

    study = Study(
        TrialStore(spark, f"{folder}/trials"),
        study_name,
        search_space,
        dict.fromkeys(eval_sets, "minimize"),
        seed,
    )
    scored_df = fit(
        **study.best(
            study.run(evaluate, trials, at_once=max_concurrent_fits(train_features_df))
        ).params
    ).transform(answers_df)
    metrics = [
        log_loss(LABEL, SCORE).alias("log_loss"),
        accuracy(LABEL, SCORE).alias("accuracy"),
    ]
    write_report(
        scored_df.filter("subset = 'test'").agg(*metrics), f"{folder}/test_report"
    )
    return scored_df.select("id", "subset", F.col(SCORE).alias("probability"))


def depression_train_network(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    widths: Sequence[int] = (16,),
    epochs: int = 10,
    steps_per_epoch: int = 4,
    learning_rate: float = 1.0,
    stop_after: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a network, validating each epoch on the last 20% of rows by id, and return the training history.

    Training stops after epoch ``stop_after`` if given. Rerunning with the same output folder resumes from the last
    saved epoch. The best epoch's weights are saved to ``model``.
    """
    folder = resolve_output_folder(spark, output_dir, "depression_train_network")
    answers_df = read_answers(spark, input_dir)
    is_validation = trailing_rows(answers_df, "id", 0.2)
    scaler_model = FeatureScaler().fit(answers_df.filter(~is_validation))
    scaled_df = materialize_training_table(
        scaler_model.transform(answers_df), ["id"], LABEL
    )
    run = TrainingRun(spark, f"{folder}/training")
    network = DenseClassifier(LABEL, widths, steps_per_epoch, seed=seed)
    best_model = network.fit_monitored(
        scaled_df,
        is_validation,
        run,
        TrainingSchedule(epochs, learning_rate),
        stop_after=stop_after,
    )
    save_stage(spark, PipelineModel([scaler_model, best_model]), f"{folder}/model")
    history = run.history()
    return create_local_dataframe(
        spark,
        [
            (*entry.values(), entry["epoch"] == find_best_epoch(history))
            for entry in history
        ],
        "epoch int, resumed boolean, learning_rate double, train_loss double, validation_loss double, is_best boolean",
    )


def depression_monitored_training(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_sitting: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the network up to epoch ``first_sitting``, then resume in a second run using only the saved state."""
    folder = resolve_output_folder(spark, output_dir, "depression_monitored_training")
    depression_train_network(
        spark, input_dir, folder, stop_after=first_sitting, seed=seed
    )
    return depression_train_network(spark, input_dir, folder, seed=seed)
