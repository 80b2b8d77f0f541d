"""Profiling, encoding and splitting jobs for the payment feed. Redelivered payments are deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from tabloom.features.encode import CountEncoder, OneHotEncoder
from tabloom.functions.draws import DEFAULT_SEED
from tabloom.operators.correlation import variance_inflation_factors
from tabloom.operators.profile import (
    approx_quartiles,
    cardinality_report,
    describe,
    histograms,
    zero_profile,
)
from tabloom.operators.splits import random_subsets
from tabloom.runtime import materialize
from tabloom.sources.tables import PAYMENT_MONEY, read_payments, read_table


def payment_describe(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise every numeric column with counts, zero counts, moments and exact quartiles."""
    numeric_cols = ["step", *PAYMENT_MONEY, "isfraud", "isflaggedfraud"]
    return describe(
        materialize(read_payments(spark, input_dir, *numeric_cols).drop("txn_id")),
        numeric_cols,
    )


def payment_zero_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the zeros in each monetary column, which represent missing values."""
    return zero_profile(read_payments(spark, input_dir, *PAYMENT_MONEY), PAYMENT_MONEY)


def payment_histograms(
    spark: SparkSession, input_dir: str, bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram for each monetary column."""
    return histograms(
        materialize(read_payments(spark, input_dir, *PAYMENT_MONEY).drop("txn_id")),
        PAYMENT_MONEY,
        bins,
    )


def payment_approx_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the quartiles and outlier bounds of each monetary column in a single pass."""
    return approx_quartiles(
        read_payments(spark, input_dir, *PAYMENT_MONEY), PAYMENT_MONEY
    )


def payment_approx_cardinality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each column's cardinality to help choose an encoding. Distinct counts need no deduplication."""
    return cardinality_report(read_table(spark, input_dir, "payments"))


def payment_variance_inflation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each feature's variance inflation factor (VIF), excluding payments with missing values."""
    numeric_cols = ["step", *PAYMENT_MONEY, "isflaggedfraud"]
    complete_df = (
        read_table(spark, input_dir, "payments")
        .select("txn_id", "type", *numeric_cols)
        .dropna()
    )
    type_encoder = OneHotEncoder(["type"]).fit(complete_df)
    return variance_inflation_factors(
        type_encoder.transform(complete_df.distinct()),
        [*numeric_cols, *type_encoder.outputs],
    )


def payment_account_count_encoding(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the payer and payee account ids with their frequencies and log counts."""
    accounts_df = materialize(
        read_payments(spark, input_dir, "nameorig", "namedest").toDF(
            "txn_id", "orig", "dest"
        )
    )
    encoded_df = (
        CountEncoder(["orig", "dest"], ["txn_id"])
        .fit(accounts_df)
        .transform(accounts_df)
    )
    return encoded_df.drop("orig", "dest")


def payment_stratified_split(
    spark: SparkSession, input_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Create an 80/20 train/test split of the payments, stratified by the fraud label."""
    payments_df = materialize(read_payments(spark, input_dir, "isfraud"))
    return payments_df.withColumn(
        "subset",
        random_subsets(payments_df, ["txn_id"], {"test": 0.2}, "isfraud", seed),
    )
