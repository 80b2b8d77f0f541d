"""Data quality, cleaning impact and feature selection reports for loans."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.features.encode import OneHotEncoder, count_value_pairs
from tabloom.features.impute import MeanImputer, ModeImputer
from tabloom.features.routing import ColumnTransformer, Passthrough
from tabloom.operators.correlation import (
    find_collinear_columns,
    rank_by_magnitude,
    select_by_threshold,
    select_top,
    target_correlations,
)
from tabloom.operators.joins import union_sources
from tabloom.operators.outliers import QuartileFilter
from tabloom.operators.profile import describe_filter_impact, null_profile
from tabloom.operators.ranking import slice_rows
from tabloom.plans.loans.preparation import (
    LABEL,
    IQR_MULTIPLIER_OVERRIDES,
    read_labelled_loans,
)
from tabloom.runtime import create_local_dataframe, map_concurrently, materialize
from tabloom.sources.tables import LOAN_CATEGORICAL, LOAN_NUMERIC, read_table


def loan_positive_pairs(
    spark: SparkSession, input_dir: str, min_positives: int = 5
) -> DataFrame:
    """Find category value pairs with at least ``min_positives`` positives after imputation and outlier removal."""
    loans_df = materialize(read_table(spark, input_dir, "loan_train").drop("id"))
    pipeline = Pipeline(
        stages=[
            MeanImputer(LOAN_NUMERIC),
            ModeImputer(LOAN_CATEGORICAL),
            QuartileFilter(LOAN_NUMERIC),
        ]
    )
    cleaned_df = pipeline.fit(loans_df).transform(loans_df)
    return count_value_pairs(cleaned_df, LOAN_CATEGORICAL, LABEL).filter(
        f"n_positive >= {min_positives}"
    )


def loan_pair_slices(spark: SparkSession, input_dir: str, n: int = 10) -> DataFrame:
    """Rank value pairs by count per categorical column pair, and return two slices: ``[:-1]`` and ``[n:n + 1]``."""
    counts_df = materialize(
        count_value_pairs(read_labelled_loans(spark, input_dir), LOAN_CATEGORICAL)
    )
    partition_cols = ["column_a", "column_b"]
    value_cols = ["value_a", "value_b"]
    bounds = {"all_but_last": (0, -1), "nth": (n, n + 1)}
    slices = {
        name: slice_rows(
            counts_df, [F.desc("n_rows"), *value_cols], *bounds[name], by=partition_cols
        )
        for name in bounds
    }
    sliced_df = union_sources(slices, "slice_name")
    return sliced_df.selectExpr(
        "slice_name", *partition_cols, "position AS row_position", *value_cols, "n_rows"
    )


def loan_null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count nulls per column in each loan table to identify which columns need imputation."""
    table_names = ("loan_train", "loan_archive", "loan_test")
    return union_sources(
        {name: null_profile(read_table(spark, input_dir, name)) for name in table_names}
    )


def loan_class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the positive class rate of each labelled source before and after outlier removal."""
    loans_df = read_labelled_loans(spark, input_dir)
    imputed_df = MeanImputer(LOAN_NUMERIC).fit(loans_df).transform(loans_df)
    flagged_df = imputed_df.withColumn(
        "kept",
        QuartileFilter(LOAN_NUMERIC, wider=IQR_MULTIPLIER_OVERRIDES)
        .fit(imputed_df)
        .inside(),
    )
    return flagged_df.groupBy("source").agg(
        F.expr("count(1) AS n_rows"),
        F.expr(f"avg({LABEL}) AS positive_share"),
        F.expr("count_if(kept) AS n_kept"),
        F.expr(f"avg({LABEL}) FILTER (WHERE kept) AS kept_positive_share"),
    )


def loan_cleaning_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each numeric feature's summary statistics before and after outlier removal."""
    loans_df = read_table(spark, input_dir, "loan_train")
    imputed_df = MeanImputer(LOAN_NUMERIC).fit(loans_df).transform(loans_df)
    return describe_filter_impact(
        imputed_df,
        LOAN_NUMERIC,
        QuartileFilter(LOAN_NUMERIC, wider=IQR_MULTIPLIER_OVERRIDES)
        .fit(imputed_df)
        .inside(),
    )


def loan_iqr_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which feature makes each loan an outlier, under standard IQR bounds and a stricter upper bound."""
    loans_df = read_table(spark, input_dir, "loan_train")
    standard_filter, strict_filter = map_concurrently(
        spark,
        lambda anchor: QuartileFilter(LOAN_NUMERIC, upper_anchor=anchor).fit(loans_df),
        ["q3", "q1"],
    )
    return loans_df.select(
        "id",
        standard_filter.dropped_by().alias("dropped_by"),
        strict_filter.dropped_by().alias("dropped_by_tight"),
    )


def loan_correlation_screen(
    spark: SparkSession, input_dir: str, threshold: float = 0.1
) -> DataFrame:
    """Rank features by absolute correlation with the label, flagging the top ten and those above ``threshold``."""
    loans_df = read_table(spark, input_dir, "loan_train")
    encoder = ColumnTransformer(
        [Passthrough(LOAN_NUMERIC), OneHotEncoder(LOAN_CATEGORICAL)]
    ).fit(loans_df)
    correlations = target_correlations(
        encoder.transform(loans_df), encoder.columns, LABEL
    )
    above_threshold = select_by_threshold(correlations, threshold)
    top_ten = select_top(correlations, 10)
    rows = [
        (name, correlations[name], rank, name in above_threshold, name in top_ten)
        for rank, name in enumerate(rank_by_magnitude(correlations), 1)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "feature string, r double, feature_rank int, passes boolean, in_top_ten boolean",
    )


def loan_drop_collinear(
    spark: SparkSession, input_dir: str, threshold: float = 0.8
) -> DataFrame:
    """List the subsequent features collinear with each encoded feature, and flag it as dropped if there are any."""
    loans_df = read_table(spark, input_dir, "loan_train")
    encoder = ColumnTransformer(
        [MeanImputer(LOAN_NUMERIC, fallback=0.0), OneHotEncoder(LOAN_CATEGORICAL)]
    ).fit(loans_df)
    collinear_by_feature = find_collinear_columns(
        encoder.transform(loans_df), encoder.columns, threshold
    )
    rows = [
        (name, collinear_cols, bool(collinear_cols))
        for name, collinear_cols in collinear_by_feature.items()
    ]
    return create_local_dataframe(
        spark, rows, "feature string, collinear_with array<string>, dropped boolean"
    )
