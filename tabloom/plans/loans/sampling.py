"""Train/test splitting and oversampling for the labelled loans."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.features.impute import MeanImputer
from tabloom.features.routing import ColumnTransformer
from tabloom.functions.arrays import FEATURES
from tabloom.functions.draws import DEFAULT_SEED
from tabloom.operators.oversampling import (
    append_synthetic_samples,
    borderline_smote,
    smote,
)
from tabloom.operators.ranking import with_position
from tabloom.operators.splits import repeated_holdouts
from tabloom.plans.loans.preparation import LABEL
from tabloom.runtime import materialize, resolve_output_folder
from tabloom.sources.saved import save_table
from tabloom.sources.tables import LOAN_NUMERIC, read_table


def loan_repeated_splits(
    spark: SparkSession, input_dir: str, repeats: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate independent stratified 70/30 splits for repeated holdout validation."""
    loans_df = read_table(spark, input_dir, "loan_train")
    holdout_flags = repeated_holdouts(loans_df, ["id"], 0.3, repeats, LABEL, seed)
    splits_df = loans_df.select(
        "id", LABEL, F.posexplode(F.array(*holdout_flags)).alias("split_no", "is_test")
    )
    return splits_df.select("split_no", "id", LABEL, "is_test")


def loan_ordered_holdout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign row numbers in id order and flag the first and last 20% as alternative validation sets."""
    ids_df = read_table(spark, input_dir, "loan_train").select("id")
    n_rows = ids_df.count()
    return with_position(ids_df, ["id"], output="row_position").selectExpr(
        "*",
        f"row_position < {n_rows // 5} AS in_head",
        f"row_position >= {4 * n_rows // 5} AS in_tail",
    )


def _oversample(
    spark: SparkSession, input_dir: str, folder: str, sampler: Callable, seed: int
) -> DataFrame:
    loans_df = read_table(spark, input_dir, "loan_train")
    imputed_df = (
        ColumnTransformer([MeanImputer(LOAN_NUMERIC, fallback=0.0)])
        .fit(loans_df)
        .transform(loans_df)
    )
    features_df = imputed_df.select("id", FEATURES, LABEL)
    synthetic_df = materialize(sampler(features_df, LABEL, seed=seed))
    save_table(
        append_synthetic_samples(features_df, synthetic_df, LABEL), f"{folder}/balanced"
    )
    return synthetic_df


def loan_smote(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Oversample the minority class with SMOTE and write the ``balanced`` table."""
    return _oversample(
        spark,
        input_dir,
        resolve_output_folder(spark, output_dir, "loan_smote"),
        smote,
        seed,
    )


def loan_borderline_svm_smote(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Oversample loans near the class boundary with borderline SMOTE and write the ``balanced`` table."""
    folder = resolve_output_folder(spark, output_dir, "loan_borderline_svm_smote")
    return _oversample(spark, input_dir, folder, borderline_smote, seed)
