"""Feature encoders and holdout splits shared by the loan models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.features.encode import OneHotEncoder, OrdinalEncoder
from tabloom.features.impute import MeanImputer
from tabloom.features.routing import ColumnTransformer, Passthrough
from tabloom.operators.outliers import QuartileFilter
from tabloom.operators.splits import random_holdout
from tabloom.plans.loans.preparation import KEY, LABEL, read_train_and_test
from tabloom.runtime import materialize
from tabloom.sources.tables import LOAN_CATEGORICAL, LOAN_NUMERIC

SCORING_FILTER = "source = 'loan_test'"
LABELLED_FILTER = "source != 'loan_test'"
TRAINING_FILTER = f"{LABELLED_FILTER} AND NOT outlier AND NOT held_out"


def indicator_encoder() -> ColumnTransformer:
    """Build a transformer that mean-imputes numeric columns and one-hot encodes categorical columns."""
    return ColumnTransformer(
        [MeanImputer(LOAN_NUMERIC, fallback=0.0), OneHotEncoder(LOAN_CATEGORICAL)]
    )


def compact_encoder() -> ColumnTransformer:
    """Build an encoder that is ordinal for the grade and one-hot for other categories, dropping the RENT baseline."""
    one_hot_cols = [name for name in LOAN_CATEGORICAL if name != "loan_grade"]
    one_hot_encoder = OneHotEncoder(
        one_hot_cols, exclude=["person_home_ownership=RENT"]
    )
    return ColumnTransformer(
        [
            OrdinalEncoder(["loan_grade"], unknown=-1),
            one_hot_encoder,
            Passthrough(LOAN_NUMERIC),
        ]
    )


def with_holdout_and_features(loans: DataFrame, seed: int) -> DataFrame:
    """Flag a stratified 30% holdout of labelled rows, fit the encoder on the other 70%, and encode all rows."""
    is_holdout = F.expr(LABELLED_FILTER) & random_holdout(
        loans.filter(LABELLED_FILTER), KEY, 0.3, LABEL, seed
    )
    loans = loans.withColumn("held_out", is_holdout)
    return (
        indicator_encoder()
        .fit(loans.filter(f"{LABELLED_FILTER} AND NOT held_out"))
        .transform(loans)
    )


def prepare_loans(
    spark: SparkSession,
    input_dir: str,
    outlier_cols: Sequence[str],
    holdout_fraction: float,
    seed: int,
) -> DataFrame:
    """Read labelled and scoring rows, impute numeric columns, and flag labelled rows as ``outlier`` or ``held_out``."""
    loans = read_train_and_test(spark, input_dir)
    loans = (
        MeanImputer(LOAN_NUMERIC, fallback=0.0)
        .fit(loans.filter(LABELLED_FILTER))
        .transform(loans)
    )
    is_inlier = QuartileFilter(outlier_cols).fit(loans.filter(LABELLED_FILTER)).inside()
    loans = loans.withColumn("outlier", F.expr(LABELLED_FILTER) & ~is_inlier)
    is_labelled_inlier = F.expr(f"{LABELLED_FILTER} AND NOT outlier")
    is_holdout = is_labelled_inlier & random_holdout(
        loans.filter(is_labelled_inlier), ["id"], holdout_fraction, LABEL, seed
    )
    return materialize(loans.withColumn("held_out", is_holdout))
