"""Preprocess raw loan applications into numeric feature tables for training and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.features.encode import (
    Indicators,
    ObservedCrossEncoder,
    OneHotEncoder,
    OrdinalEncoder,
    PositiveCrossEncoder,
)
from tabloom.features.impute import IterativeImputer, MeanImputer
from tabloom.features.routing import ColumnTransformer, Passthrough, RoutedFeatures
from tabloom.functions.arrays import FEATURES, feature_array
from tabloom.functions.draws import DEFAULT_SEED
from tabloom.functions.scalars import map_values, safe_divide
from tabloom.functions.sql import literal, quote
from tabloom.models.linear import Penalty, lasso, ridge
from tabloom.operators.joins import union_sources
from tabloom.operators.outliers import QuartileFilter
from tabloom.operators.oversampling import adasyn
from tabloom.operators.profile import zero_profile
from tabloom.operators.ranking import with_position
from tabloom.operators.schema import (
    align_columns,
    fields_by_label,
    downcast_types,
    require_same_columns,
    schema_diff,
)
from tabloom.runtime import (
    run_concurrently,
    create_local_dataframe,
    map_concurrently,
    materialize,
    resolve_output_folder,
)
from tabloom.sources.csv_files import write_csv_tables
from tabloom.sources.saved import save_table
from tabloom.sources.tables import LOAN_CATEGORICAL, LOAN_NUMERIC, read_table

LABEL = "loan_status"
KEY = ["source", "id"]
# Incomes and loan amounts are skewed, so their outlier bounds are wider than the standard 1.5 * IQR.
IQR_MULTIPLIER_OVERRIDES = {"person_income": 6.0, "loan_amnt": 3.0}

_DERIVED_COLUMNS = ["income_to_loan_ratio", "age_emp_length"]


def read_labelled_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Union the current and archived labelled loans by column name, keyed by source and id."""
    archive_df = read_table(spark, folder, "loan_archive").withColumnRenamed(
        "row_no", "id"
    )
    return union_sources(
        {
            "loan_train": read_table(spark, folder, "loan_train"),
            "loan_archive": archive_df,
        }
    )


def read_train_and_test(spark: SparkSession, folder: str) -> DataFrame:
    """Union the current labelled loans and the applications to score, keyed by source and id."""
    return union_sources(
        {name: read_table(spark, folder, name) for name in ("loan_train", "loan_test")}
    )


def _regression_imputer(penalty: Penalty) -> IterativeImputer:
    return IterativeImputer(LOAN_NUMERIC, penalty, max_sweeps=1500, tolerance=0.1)


def _category_encoder(
    cross_encoder: PositiveCrossEncoder | ObservedCrossEncoder,
) -> ColumnTransformer:
    one_hot_encoder = OneHotEncoder(["person_home_ownership", "loan_intent"])
    return ColumnTransformer(
        [OrdinalEncoder(["loan_grade"]), one_hot_encoder, cross_encoder]
    )


def _encode(
    imputed_df: DataFrame, encoder: RoutedFeatures
) -> tuple[DataFrame, list[str]]:
    """Add derived and encoded columns, and return the DataFrame along with all feature column names."""
    indicator_stages = [
        stage for stage in encoder.routes.stages if isinstance(stage, Indicators)
    ]
    encoded_df = encoder.routes.transform(imputed_df).withColumns(
        {
            "income_to_loan_ratio": safe_divide("person_income", "loan_amnt"),
            "age_emp_length": F.expr("person_age * person_emp_length"),
            "grade_code": F.col("loan_grade_code"),
            "default_flag": map_values("cb_person_default_on_file", {"Y": 1, "N": 0}),
            "indicators": F.sort_array(
                F.concat(*(stage.active_labels() for stage in indicator_stages))
            ),
        }
    )
    indicator_cols = [name for stage in indicator_stages for name in stage.outputs]
    return encoded_df, [
        *LOAN_NUMERIC,
        *_DERIVED_COLUMNS,
        "grade_code",
        "default_flag",
        *indicator_cols,
    ]


def _generate_synthetic_loans(
    inliers_df: DataFrame,
    encoder: RoutedFeatures,
    k: int,
    positive_ratio: float,
    seed: int,
) -> DataFrame:
    """Generate ADASYN samples matching the encoded feature schema, rounding integer columns."""
    encoded_df, feature_cols = _encode(with_position(inliers_df, KEY), encoder)
    imputed_df = (
        MeanImputer([*_DERIVED_COLUMNS, "grade_code", "default_flag"], fallback=0.0)
        .fit(encoded_df)
        .transform(encoded_df)
    )
    features_df = materialize(
        imputed_df.fillna(0.0).select(
            "position", feature_array(feature_cols).alias(FEATURES), LABEL
        )
    )
    dtypes = dict(encoded_df.dtypes)
    feature_exprs = (
        (
            f"int(rint({FEATURES}[{index}]))"
            if dtypes[name] == "int"
            else f"{FEATURES}[{index}]"
        )
        + f" AS {quote(name)}"
        for index, name in enumerate(feature_cols)
    )
    synthetic_df = materialize(
        adasyn(features_df, LABEL, "position", k, positive_ratio, seed).filter(
            f"{LABEL} = 1"
        )
    )
    return synthetic_df.selectExpr(
        "'synthetic' AS source",
        "xxhash64(parent_id, sample_no) AS id",
        *feature_exprs,
        LABEL,
    )


def loan_prepare_training(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    neighbours: int = 250,
    positive_ratio: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Impute, filter, encode and oversample both labelled loan sources into one training table.

    The output table has one binary column per indicator, plus flagged synthetic positives up to ``positive_ratio`` of
    the negative count. It is written to CSV as ``training`` and, with 32-bit features, as ``training_32bit``. The
    returned DataFrame contains only non-synthetic rows, with their active indicators listed by name.
    """
    folder = resolve_output_folder(spark, output_dir, "loan_prepare_training")
    labelled_df = read_labelled_loans(spark, input_dir)
    imputed_df = materialize(
        _regression_imputer(ridge(1.0)).fit(labelled_df).transform(labelled_df)
    )
    inliers_df = (
        QuartileFilter(LOAN_NUMERIC, wider=IQR_MULTIPLIER_OVERRIDES)
        .fit(imputed_df)
        .transform(imputed_df)
    )
    encoder = _category_encoder(PositiveCrossEncoder(LOAN_CATEGORICAL, LABEL)).fit(
        inliers_df
    )
    encoded_df, feature_cols = _encode(inliers_df, encoder)
    original_df = encoded_df.selectExpr(
        *KEY, *map(quote, feature_cols), LABEL, "false AS is_synthetic"
    )
    balanced_df = original_df.union(
        _generate_synthetic_loans(
            inliers_df, encoder, neighbours, positive_ratio, seed
        ).selectExpr("*", "true")
    )
    write_csv_tables(
        folder,
        training=balanced_df,
        training_32bit=downcast_types(balanced_df, keep=["id"]),
    )
    return encoded_df.select(
        *KEY,
        *LOAN_NUMERIC,
        *_DERIVED_COLUMNS,
        "grade_code",
        "default_flag",
        "indicators",
        LABEL,
    )


def loan_prepare_scoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess new applications with an imputer and encoder fitted only on the labelled loans.

    Both tables are checked for matching columns and written to CSV with 32-bit features, as ``training`` and
    ``scoring``. The returned DataFrame contains the applications, with their active indicators listed by name.
    """
    folder = resolve_output_folder(spark, output_dir, "loan_prepare_scoring")
    labelled_df = read_labelled_loans(spark, input_dir)
    applications_df = read_table(spark, input_dir, "loan_test")
    estimators = [
        _regression_imputer(ridge(1.0)),
        _category_encoder(ObservedCrossEncoder(LOAN_CATEGORICAL)),
    ]
    imputer, encoder = map_concurrently(
        spark, lambda estimator: estimator.fit(labelled_df), estimators
    )
    train_df, feature_cols = _encode(imputer.transform(labelled_df), encoder)
    scoring_df, _ = _encode(
        materialize(imputer.transform(union_sources({"loan_test": applications_df}))),
        encoder,
    )
    tables = {
        "training": downcast_types(
            train_df.selectExpr(*KEY, *map(quote, feature_cols), LABEL), keep=["id"]
        ),
        "scoring": downcast_types(
            scoring_df.selectExpr(*KEY, *map(quote, feature_cols)), keep=["id"]
        ),
    }
    require_same_columns(*tables.values(), ignore=[LABEL])
    write_csv_tables(folder, **tables)
    result_df = scoring_df.select(
        "id",
        *LOAN_NUMERIC,
        *_DERIVED_COLUMNS,
        "grade_code",
        "default_flag",
        "indicators",
    )
    return downcast_types(result_df, keep=["id"])


def loan_impute_ridge_lasso(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare iterative ridge and lasso imputation for each missing numeric value in the archived loans."""
    archive_df = read_table(spark, input_dir, "loan_archive").select(
        "row_no", *LOAN_NUMERIC
    )
    penalties = {"ridge_value": ridge(1.0), "lasso_value": lasso(1.0)}
    imputers = map_concurrently(
        spark,
        lambda penalty: _regression_imputer(penalty).fit(archive_df),
        penalties.values(),
    )
    incomplete_df = archive_df.withColumn(
        "observed", feature_array(LOAN_NUMERIC)
    ).filter("exists(observed, x -> x IS NULL)")
    observed_exprs = {
        name: F.expr(f"observed[{index}]") for index, name in enumerate(LOAN_NUMERIC)
    }
    for name, imputer in zip(penalties, imputers):
        incomplete_df = imputer.transform(
            incomplete_df.withColumns(observed_exprs)
        ).withColumn(name, feature_array(LOAN_NUMERIC))
    unpivoted_df = incomplete_df.selectExpr(
        "*", f"array({', '.join(map(literal, LOAN_NUMERIC))}) AS feature"
    ).selectExpr(
        "row_no", "inline(arrays_zip(feature, observed, ridge_value, lasso_value))"
    )
    return unpivoted_df.filter("observed IS NULL AND ridge_value IS NOT NULL").drop(
        "observed"
    )


def loan_encoder() -> ColumnTransformer:
    """Build the loan encoder: ordinal for grade, one-hot for other categoricals, passthrough for numeric columns.

    The fitted model exposes the ordered feature ``names``, and its first stage exposes the grade ``codes``.
    """
    one_hot_cols = [name for name in LOAN_CATEGORICAL if name != "loan_grade"]
    return ColumnTransformer(
        [
            OrdinalEncoder(["loan_grade"]),
            OneHotEncoder(one_hot_cols),
            Passthrough(LOAN_NUMERIC),
        ]
    )


def loan_encode_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode labelled loans and new applications with a single encoder fitted on the labelled loans."""
    encoder = loan_encoder().fit(read_table(spark, input_dir, "loan_train"))
    return encoder.transform(read_train_and_test(spark, input_dir)).select(
        *KEY, FEATURES
    )


def loan_schema_alignment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report schema drift between separately encoded training and scoring tables; save the latter as ``aligned``."""

    def encode_independently(table_name):
        loans_df = read_table(spark, input_dir, table_name).drop(LABEL)
        return (
            OneHotEncoder(LOAN_CATEGORICAL)
            .fit(loans_df)
            .transform(loans_df)
            .drop(*LOAN_CATEGORICAL)
        )

    train_df, scoring_df = run_concurrently(
        spark,
        lambda: encode_independently("loan_train"),
        lambda: encode_independently("loan_test"),
    )
    folder = resolve_output_folder(spark, output_dir, "loan_schema_alignment")
    aligned_df = save_table(
        align_columns(scoring_df, train_df.schema), f"{folder}/aligned"
    )
    column_profiles = zip(
        fields_by_label(aligned_df.schema),
        zero_profile(aligned_df, aligned_df.columns).collect(),
    )
    nonzero_counts = [(label, row.n_nonzero) for label, row in column_profiles]
    return schema_diff(train_df, scoring_df).join(
        create_local_dataframe(
            spark, nonzero_counts, "column_name string, aligned_nonzero bigint"
        ),
        "column_name",
        "left",
    )
