"""Ingest, profile and preprocess insurance policies. Priced policies are used for training, the rest for scoring."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.features.components import PCAModel, PCA
from tabloom.features.encode import OneHotEncoder
from tabloom.features.impute import MeanImputer, ModeImputer
from tabloom.features.routing import ColumnTransformer, Passthrough, RoutedFeatures
from tabloom.features.scale import MinMaxScaler, StandardScaler
from tabloom.functions.arrays import FEATURES, feature_array
from tabloom.functions.draws import DEFAULT_SEED
from tabloom.functions.scalars import nan_to_null, has_value
from tabloom.functions.sql import quote
from tabloom.operators.correlation import correlation_matrix, rank_by_magnitude
from tabloom.operators.joins import union_sources
from tabloom.operators.outliers import with_outlier_factor
from tabloom.operators.profile import (
    boxplot_stats,
    column_profile,
    low_cardinality_columns,
)
from tabloom.operators.ranking import top_rows
from tabloom.operators.schema import require_same_columns
from tabloom.operators.splits import random_subsets
from tabloom.runtime import (
    run_concurrently,
    create_local_dataframe,
    materialize,
    resolve_output_folder,
    ensure_min_partitions,
)
from tabloom.sources.csv_files import write_csv_tables
from tabloom.sources.csv_uploads import infer_upload_schema, parse_uploads, read_uploads
from tabloom.sources.files import exists
from tabloom.sources.saved import save_table
from tabloom.sources.tables import POLICY_CATEGORICAL, POLICY_NUMERIC, read_table

TARGET = "premium_amount"
UPLOAD_SCHEMA = """id bigint, age double, annual_income double, policy_type string, insurance_duration double,
    policy_start_date string, customer_feedback string, premium_amount double"""


def policy_encoder(unseen: str = "none") -> ColumnTransformer:
    """Build a transformer that mean-imputes numeric columns and one-hot encodes categories, with nulls as the mode."""
    one_hot_encoder = OneHotEncoder(
        POLICY_CATEGORICAL, missing="commonest", unseen=unseen
    )
    return ColumnTransformer(
        [MeanImputer(POLICY_NUMERIC, fallback=0.0), one_hot_encoder]
    )


def _read_policy_uploads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read raw uploads from the ``policy_files`` folder if it exists, otherwise from the table of the same name."""
    folder = f"{input_dir}/policy_files"
    uploads_df = (
        read_uploads(spark, folder)
        if exists(spark, folder)
        else read_table(spark, input_dir, "policy_files")
    )
    return ensure_min_partitions(uploads_df)


def _fit_imputers(priced_df: DataFrame, fallback: float | None = None) -> PipelineModel:
    return (
        ColumnTransformer(
            [MeanImputer(POLICY_NUMERIC, fallback), ModeImputer(POLICY_CATEGORICAL)]
        )
        .fit(priced_df)
        .routes
    )


def _components(priced_df: DataFrame) -> tuple[RoutedFeatures, PCAModel]:
    encoder_model = policy_encoder().fit(priced_df)
    return encoder_model, PCA().fit(encoder_model.transform(priced_df))


def policy_csv_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw CSV uploads into a typed ``policies`` table and write malformed records to ``quarantine``."""
    folder = resolve_output_folder(spark, output_dir, "policy_csv_ingest")
    parsed_df = materialize(
        parse_uploads(_read_policy_uploads(spark, input_dir), UPLOAD_SCHEMA)
    )
    lineage_cols = ["file_id", "file_name", "record_no"]
    malformed_df = parsed_df.filter("status != 'ok'").selectExpr(
        *lineage_cols, "status AS reason", "record"
    )
    run_concurrently(
        spark,
        lambda: save_table(
            parsed_df.filter("status = 'ok'").drop("status", "record"),
            f"{folder}/policies",
        ),
        lambda: save_table(malformed_df, f"{folder}/quarantine"),
    )
    return parsed_df.drop("file_name", "record")


def policy_csv_schema_inference(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer a unified schema and column roles from all raw CSV uploads, with the evidence for each inferred type."""
    return infer_upload_schema(_read_policy_uploads(spark, input_dir), "id", TARGET)


def policy_head_tail(spark: SparkSession, input_dir: str, n_rows: int = 5) -> DataFrame:
    """Return the first and last ``n_rows`` policies by id, as a sanity check on newly delivered data."""
    policies = read_table(spark, input_dir, "policies")
    policies = policies.withColumns(
        {name: nan_to_null(name) for name in [*POLICY_NUMERIC, TARGET]}
    )
    previews = {
        "head": top_rows(policies, ["id"], n_rows),
        "tail": top_rows(policies, [F.desc("id")], n_rows),
    }
    return union_sources(previews, "part")


def policy_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each column's type, role, missing values and distinct values."""
    return column_profile(read_table(spark, input_dir, "policies"), "id", TARGET)


def policy_boxplot_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric column."""
    return boxplot_stats(
        read_table(spark, input_dir, "policies"), [*POLICY_NUMERIC, TARGET]
    )


def policy_correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the correlation matrix of numeric and one-hot encoded columns, without imputing missing values."""
    policies = read_table(spark, input_dir, "policies")
    encoder_model = OneHotEncoder(POLICY_CATEGORICAL).fit(policies)
    return correlation_matrix(
        encoder_model.transform(policies),
        [*POLICY_NUMERIC, TARGET, *encoder_model.outputs],
    )


def policy_impute_mean_mode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing values in all policies with the means and modes of the priced policies."""
    policies = read_table(spark, input_dir, "policies")
    imputed_df = _fit_imputers(policies.filter(has_value(TARGET))).transform(policies)
    return imputed_df.select("id", *POLICY_NUMERIC, *POLICY_CATEGORICAL)


def policy_scale_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardise and min-max scale the numeric features of all policies, fitting the scalers on priced policies."""
    policies = read_table(spark, input_dir, "policies")
    scalers = ColumnTransformer(
        [
            StandardScaler(POLICY_NUMERIC, "_standard"),
            MinMaxScaler(POLICY_NUMERIC, "_minmax"),
        ]
    )
    scaler_model = scalers.fit(policies.filter(has_value(TARGET)))
    return scaler_model.transform(policies).select("id", *scaler_model.columns)


def policy_local_outlier_factor(
    spark: SparkSession, input_dir: str, neighbours: int = 35
) -> DataFrame:
    """Compute the local outlier factor (LOF) of each priced policy."""
    priced_df = read_table(spark, input_dir, "policies").filter(has_value(TARGET))
    features_df = (
        ColumnTransformer([MeanImputer(POLICY_NUMERIC, fallback=0.0)])
        .fit(priced_df)
        .transform(priced_df)
    )
    return with_outlier_factor(features_df, neighbours).select(
        "id", "outlier_factor", "is_outlier"
    )


def policy_principal_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Project all policies onto the principal components that explain 95% of the variance in priced policies."""
    policies = read_table(spark, input_dir, "policies")
    encoder_model, pca_model = _components(policies.filter(has_value(TARGET)))
    return pca_model.transform(encoder_model.transform(policies)).selectExpr(
        "id", "components AS scores"
    )


def policy_select_by_loading(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank features by absolute loading on the first principal component and select the top k, given k components."""
    encoder_model, pca_model = _components(
        read_table(spark, input_dir, "policies").filter(has_value(TARGET))
    )
    loadings = pca_model.first_loadings(encoder_model.names)
    selected_features = pca_model.leading_features(encoder_model.names)
    rows = [
        (name, loadings[name], rank, name in selected_features)
        for rank, name in enumerate(rank_by_magnitude(loadings), 1)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "feature string, abs_loading double, feature_rank int, selected boolean",
    )


def policy_random_split(
    spark: SparkSession, input_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign 20% of the priced policies to the test set and 20% of the remainder to the validation set."""
    priced_df = read_table(spark, input_dir, "policies").filter(has_value(TARGET))
    subset_col = random_subsets(
        priced_df, ["id"], {"test": 0.2, "validation": 0.2}, seed=seed
    )
    return priced_df.select("id", subset_col.alias("subset"))


def premium_prepare_datasets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    neighbours: int = 35,
) -> DataFrame:
    """Impute missing values, drop local outliers from the priced policies, and select features by PCA loading.

    Writes ``training`` and ``scoring`` CSV tables of the selected features, plus a version of each with PCA scores.
    Low-cardinality numeric features are treated as counts, so their imputed means are truncated to whole numbers.
    """
    folder = resolve_output_folder(spark, output_dir, "premium_prepare_datasets")
    policies = read_table(spark, input_dir, "policies").drop("policy_start_date")
    is_priced = has_value(TARGET)
    imputed_df = _fit_imputers(policies.filter(is_priced), fallback=0.0).transform(
        policies
    )
    count_cols = low_cardinality_columns(imputed_df.filter(is_priced), POLICY_NUMERIC)
    imputed_df = imputed_df.withColumns(
        {name: F.expr(f"{name} - {name} % 1") for name in count_cols}
    )
    lof_df = with_outlier_factor(
        imputed_df.filter(is_priced).withColumn(
            FEATURES, feature_array(POLICY_NUMERIC)
        ),
        neighbours,
    )
    inliers_df = lof_df.filter("NOT is_outlier").select(*imputed_df.columns)
    cleaned_df = materialize(
        inliers_df.union(imputed_df.filter(~is_priced)).withColumn(
            TARGET, nan_to_null(TARGET)
        )
    )

    encoder_model = ColumnTransformer(
        [Passthrough(POLICY_NUMERIC), OneHotEncoder(POLICY_CATEGORICAL)]
    ).fit(cleaned_df.filter(is_priced))
    pca_model = PCA().fit(encoder_model.transform(cleaned_df.filter(is_priced)))
    feature_selector = encoder_model.keeping(
        pca_model.leading_features(encoder_model.names)
    )
    features_df = pca_model.transform(encoder_model.transform(cleaned_df))
    component_exprs = [
        f"components[{index}] AS pc_{index + 1}" for index in range(len(pca_model.axes))
    ]
    tables = {}
    for suffix, columns in {
        "": list(map(quote, feature_selector.columns)),
        "_components": component_exprs,
    }.items():
        train_df = features_df.filter(is_priced).selectExpr("id", *columns, TARGET)
        scoring_df = features_df.filter(~is_priced).selectExpr("id", *columns)
        require_same_columns(train_df, scoring_df, ignore=[TARGET])
        tables |= {f"training{suffix}": train_df, f"scoring{suffix}": scoring_df}
    write_csv_tables(folder, **tables)
    return feature_selector.transform(cleaned_df).select("id", FEATURES, TARGET)
