"""Multiclass classification of policyholders from demographic, lifestyle and health data."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.features.encode import OneHotEncoder, OrdinalEncoder
from tabloom.features.impute import MeanImputer
from tabloom.features.routing import ColumnTransformer
from tabloom.features.scale import FeatureScaler
from tabloom.functions.arrays import FEATURES, SCORE
from tabloom.functions.draws import DEFAULT_SEED
from tabloom.models.linear import LogisticClassifier, SupportVectorClassifier
from tabloom.models.multiclass import OneVsRestClassifier
from tabloom.models.trees import ForestClassifier
from tabloom.models.validation import fit_concurrently, materialize_training_table
from tabloom.operators.evaluation import argmax_class, multiclass_report
from tabloom.operators.joins import union_sources
from tabloom.operators.splits import random_holdout
from tabloom.plans.budgets import full_run
from tabloom.runtime import run_concurrently, materialize, resolve_output_folder
from tabloom.sources.csv_files import write_report
from tabloom.sources.tables import POLICY_CATEGORICAL, POLICY_NUMERIC, read_table

MIN_LEAF_ROWS = 20


@full_run(trees=200)
def policy_multiclass_classification(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    label: str = "policy_type",
    trees: int = 30,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict a multiclass label with logistic regression, a decision tree, a random forest and an SVM.

    Each model scores every policy with a non-null ``label``. ``holdout_report`` compares the models on a stratified
    20% holdout using macro-averaged precision, recall, F1 and AUC.
    """
    labelled_df = read_table(spark, input_dir, "policies").filter(
        F.col(label).isNotNull()
    )
    label_encoder, is_holdout = run_concurrently(
        spark,
        lambda: OrdinalEncoder([label]).fit(labelled_df),
        lambda: random_holdout(labelled_df, ["id"], 0.2, label, seed),
    )
    classes, (encoded_label,) = label_encoder.categories[label], label_encoder.outputs
    policies = label_encoder.transform(labelled_df).withColumn("held_out", is_holdout)
    numeric_cols, categorical_cols = (
        [name for name in names if name != label]
        for names in (POLICY_NUMERIC, POLICY_CATEGORICAL)
    )
    encoder = ColumnTransformer(
        [
            MeanImputer(numeric_cols, fallback=0.0),
            OneHotEncoder(categorical_cols, missing="commonest"),
        ]
    )
    preprocessor = Pipeline(stages=[encoder, FeatureScaler()]).fit(
        policies.filter("NOT held_out")
    )
    features_df = materialize_training_table(
        preprocessor.transform(policies), ["id"], label, "held_out", encoded_label
    )
    tree_params = {
        "min_leaf_rows": MIN_LEAF_ROWS,
        "n_classes": len(classes),
        "seed": seed,
    }
    models = {
        "logistic": OneVsRestClassifier(
            LogisticClassifier(encoded_label, tolerance=1e-6), len(classes)
        ),
        "tree": ForestClassifier(encoded_label, trees=1, max_depth=5, **tree_params),
        "forest": ForestClassifier(encoded_label, trees, max_depth=8, **tree_params),
        "svm": OneVsRestClassifier(
            SupportVectorClassifier(encoded_label), len(classes)
        ),
    }
    model_outputs = fit_concurrently(
        features_df,
        lambda model: model.fit(features_df.filter("NOT held_out")).transform(
            features_df
        ),
        models.values(),
    )
    scored_df = materialize(
        union_sources(dict(zip(models, model_outputs)), "model").drop(FEATURES)
    )
    report_df = materialize(
        multiclass_report(scored_df.filter("held_out"), encoded_label, SCORE, ["model"])
    )
    write_report(
        report_df,
        f"{resolve_output_folder(spark, output_dir, 'policy_multiclass_classification')}/holdout_report",
    )
    prediction_col = F.lit(classes)[argmax_class(SCORE)].alias("predicted")
    return scored_df.join(F.broadcast(report_df), "model", "left").select(
        "model",
        "id",
        label,
        "held_out",
        F.col(SCORE).alias("scores"),
        prediction_col,
        "accuracy",
        "macro_f1",
        "macro_auc",
    )
