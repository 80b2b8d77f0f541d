"""Category profiling and feature preparation for used-car listings."""

import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.features.encode import CountEncoder, OneHotEncoder
from tabloom.features.routing import ColumnTransformer
from tabloom.functions.scalars import has_value, map_column, normalize_category
from tabloom.functions.sql import number, quote, stack
from tabloom.operators.profile import (
    category_counts,
    category_drift,
    low_cardinality_columns,
    value_counts,
)
from tabloom.operators.schema import fields_by_label
from tabloom.runtime import resolve_output_folder
from tabloom.sources.saved import save_table
from tabloom.sources.tables import CAR_CATEGORICAL, CAR_NUMERIC, read_table

# Placeholders that sellers enter for unknown values, and the fill value for missing entries.
DASH = "\N{EN DASH}"
UNKNOWN_FUEL = (DASH, "not supported")
UNREPORTED = "none reported"

_FREQUENCY_ENCODED_COLUMNS = ["brand", "model"]
NON_FEATURE_COLUMNS = ["id", "priced", "price"]


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Read all listings, adding a ``priced`` flag that is true for training rows and false for scoring rows."""
    return read_table(spark, folder, "car_listings").withColumn(
        "priced", has_value("price")
    )


def clean_listings(listings: DataFrame) -> DataFrame:
    """Lowercase inconsistently cased columns and replace placeholders and missing values with explicit categories."""
    normalized_cols = {
        name: normalize_category(name, missing=UNREPORTED) for name in CAR_CATEGORICAL
    } | {
        "fuel_type": normalize_category(
            "fuel_type", lower=True, placeholders=UNKNOWN_FUEL, missing="other"
        ),
        "accident": normalize_category("accident", lower=True, missing=UNREPORTED),
        "transmission": normalize_category(
            "transmission", placeholders=[DASH], missing=UNREPORTED
        ),
    }
    return listings.withColumns(normalized_cols)


def encode_listings(cleaned_df: DataFrame) -> DataFrame:
    """Encode all listings as numeric columns, fitting the encoders on the priced listings.

    Low-cardinality string columns are one-hot encoded and the rest are frequency encoded. Brand and model also get
    log-count features.
    """
    train_df = cleaned_df.filter("priced")
    one_hot_cols = low_cardinality_columns(train_df, CAR_CATEGORICAL)
    frequency_cols = [name for name in CAR_CATEGORICAL if name not in one_hot_cols]
    count_encoder = CountEncoder(
        list(dict.fromkeys(frequency_cols + _FREQUENCY_ENCODED_COLUMNS)), ["id"]
    )
    encoder_model = (
        ColumnTransformer([OneHotEncoder(one_hot_cols), count_encoder])
        .fit(train_df)
        .routes
    )
    return encoder_model.transform(cleaned_df).selectExpr(
        *NON_FEATURE_COLUMNS,
        *CAR_NUMERIC,
        *(f"{name}_frequency AS {name}" for name in frequency_cols),
        *(
            f"{name}_log_count AS {name}_value_counts"
            for name in _FREQUENCY_ENCODED_COLUMNS
        ),
        *map(quote, encoder_model.stages[0].outputs),
    )


def feature_columns(encoded_df: DataFrame) -> dict[str, str]:
    """Map each feature label to its column name in the encoded listings."""
    return {
        label: field.name
        for label, field in fields_by_label(encoded_df.schema).items()
        if label not in NON_FEATURE_COLUMNS
    }


def car_value_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the count and proportion of each value in every string column, most frequent first."""
    return value_counts(read_listings(spark, input_dir), CAR_CATEGORICAL)


def car_category_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find category values that occur only in the training (priced) set or only in the scoring set."""
    listings = read_listings(spark, input_dir).withColumn(
        "side", F.expr("if(priced, 'train', 'score')")
    )
    return category_drift(listings, CAR_CATEGORICAL, "side")


def _normalize_spelling(value: str) -> str:
    base_chars = (
        c for c in unicodedata.normalize("NFKD", value) if not unicodedata.combining(c)
    )
    return " ".join("".join(base_chars).casefold().split())


def car_spelling_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find values that differ only in case, accents or whitespace and should be merged during cleaning."""
    counts_df = category_counts(
        read_listings(spark, input_dir), CAR_CATEGORICAL
    ).filter("value IS NOT NULL")
    normalized_df = counts_df.withColumn(
        "plain", map_column("value", _normalize_spelling, "string")
    )
    variants_df = normalized_df.groupBy("column_name", "plain").agg(
        F.expr("min_by(value, struct(-n_rows, value)) AS usual_spelling"),
        F.expr("count(1) AS n_spellings"),
        F.expr("sum(n_rows) - max(n_rows) AS n_unusual_rows"),
    )
    return variants_df.filter("n_spellings > 1")


def car_prepare_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and encode the listings, then write a numeric ``features`` table partitioned by ``priced``.

    Returns one row per listing and feature, omitting one-hot indicators that are 0.
    """
    encoded_df = encode_listings(clean_listings(read_listings(spark, input_dir)))
    saved_df = save_table(
        encoded_df,
        f"{resolve_output_folder(spark, output_dir, 'car_prepare_features')}/features",
        ["priced"],
    )
    feature_exprs = {
        label: number(name) for label, name in feature_columns(encoded_df).items()
    }
    unpivoted_df = saved_df.selectExpr("id", "priced", stack(feature_exprs, "feature"))
    return unpivoted_df.filter("value <=> 1 OR NOT contains(feature, '=')")
