"""Schemas, column groups and readers for the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabloom.sources.csv_files import read_csv
from tabloom.sources.files import exists
from tabloom.stages import require_columns

_LOAN_FEATURES = """person_age int, person_income bigint, person_home_ownership string, person_emp_length double,
    loan_intent string, loan_grade string, loan_amnt bigint, loan_int_rate double, loan_percent_income double,
    cb_person_default_on_file string, cb_person_cred_hist_length int"""

SCHEMAS = {
    "loan_train": f"id bigint, {_LOAN_FEATURES}, loan_status int",
    "loan_test": f"id bigint, {_LOAN_FEATURES}",
    "loan_archive": f"row_no bigint, {_LOAN_FEATURES}, loan_status int",
    "payments": """txn_id bigint, step int, type string, amount double, nameorig string, oldbalanceorg double,
        newbalanceorig double, namedest string, oldbalancedest double, newbalancedest double, isfraud int,
        isflaggedfraud int, arrived_at timestamp""",
    "policies": """id bigint, age double, annual_income double, dependents double, health_score double,
        previous_claims double, vehicle_age double, credit_score double, insurance_duration double, gender string,
        marital_status string, education string, occupation string, area string, policy_type string, smoker string,
        property_type string, policy_start_date string, premium_amount double""",
    "policy_files": "file_id bigint, file_name string, content string",
    "car_listings": """id bigint, brand string, model string, model_year int, mileage bigint, fuel_type string,
        engine string, transmission string, ext_col string, int_col string, accident string, clean_title string,
        price double""",
    "survey_answers": """id bigint, age int, is_female int, is_student int, pressure int, satisfaction int,
        sleep_hours double, work_hours double, diet_score int, money_stress int, family_history int, town_size int,
        consent int, depression int""",
    "movie_reviews": "review_id bigint, text string, label int",
    "tuning_trials": """trial_id bigint, study_name string, trial_number bigint, trial_state string,
        objectives array<struct<metric: string, direction: string, score: double>>, params_learning_rate double,
        params_n_estimators double, params_max_depth double, params_subsample double, params_colsample_bytree double,
        params_gamma double, params_reg_alpha double, params_reg_lambda double, params_units double,
        params_n_layers double, params_optimizer string, started_at timestamp, finished_at timestamp""",
    "word_pieces": "piece_id bigint, piece string, embedding array<float>",
    "entity_terms": "term_id bigint, term string, entity_label string",
    "text_network": "network_id bigint, onnx_model binary",
}

LOAN_NUMERIC = [
    "person_age",
    "person_income",
    "person_emp_length",
    "loan_amnt",
    "loan_int_rate",
    "loan_percent_income",
    "cb_person_cred_hist_length",
]
LOAN_CATEGORICAL = [
    "person_home_ownership",
    "loan_intent",
    "loan_grade",
    "cb_person_default_on_file",
]

PAYMENT_MONEY = [
    "amount",
    "oldbalanceorg",
    "newbalanceorig",
    "oldbalancedest",
    "newbalancedest",
]

POLICY_NUMERIC = [
    "age",
    "annual_income",
    "dependents",
    "health_score",
    "previous_claims",
    "vehicle_age",
    "credit_score",
    "insurance_duration",
]
POLICY_CATEGORICAL = [
    "gender",
    "marital_status",
    "education",
    "occupation",
    "area",
    "policy_type",
    "smoker",
    "property_type",
]

CAR_NUMERIC = ["model_year", "mileage"]
CAR_CATEGORICAL = [
    "brand",
    "model",
    "fuel_type",
    "engine",
    "transmission",
    "ext_col",
    "int_col",
    "accident",
    "clean_title",
]

ANSWER_FEATURES = [
    "age",
    "is_female",
    "is_student",
    "pressure",
    "satisfaction",
    "sleep_hours",
    "work_hours",
    "diet_score",
    "money_stress",
    "family_history",
    "town_size",
    "consent",
]


def read_table(
    spark: SparkSession, input_dir: str, name: str, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema, falling back to ``<name>.csv`` if only that exists.

    Spark reads missing Parquet columns as nulls, so ``required_cols`` is validated against the file schema.
    """
    parquet_path = f"{input_dir}/{name}.parquet"
    csv_path = f"{input_dir}/{name}.csv"
    if not exists(spark, parquet_path) and exists(spark, csv_path):
        return read_csv(spark, csv_path, SCHEMAS[name])
    if required_cols:
        require_columns(spark.read.parquet(parquet_path), required_cols)
    return spark.read.schema(SCHEMAS[name]).parquet(parquet_path)


def read_payments(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated payments, selecting ``txn_id`` and the given columns.

    Redelivered rows are exact duplicates, so a hash aggregate over just the selected columns removes them.
    """
    return (
        read_table(spark, input_dir, "payments").select("txn_id", *columns).distinct()
    )
