"""Read and write CSV files with a header row. Quotes are escaped by doubling, and quoted fields may span lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tabloom.functions.sql import column, literal, quote
from tabloom.runtime import map_concurrently
from tabloom.sources.files import safe_overwrite_writer

# Field values that are read as null.
NULL_TOKENS = ("", "NA", "N/A", "None", "NaN", "null")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # With the default value, the reader drops a NUL character next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def replace_null_tokens_sql(
    field_sql: str, null_tokens: Sequence[str] = NULL_TOKENS
) -> str:
    """Return a SQL expression that converts a raw field to NULL if it matches one of ``null_tokens``."""
    return f"if({field_sql} IN ({', '.join(map(literal, null_tokens))}), NULL, {field_sql})"


def write_csv(df: DataFrame, folder: str) -> None:
    """Write one CSV file with a header per partition, preserving text exactly and overwriting previous output."""
    safe_overwrite_writer(df, folder).options(
        **_CSV_OPTIONS, lineSep="\n", emptyValue=""
    ).csv(folder)


def write_csv_tables(folder: str, **tables: DataFrame) -> None:
    """Write several tables concurrently, each to a subfolder named after the table."""
    spark = next(iter(tables.values())).sparkSession
    map_concurrently(
        spark, lambda name: write_csv(tables[name], f"{folder}/{name}"), tables
    )


def read_written_csv(
    spark: SparkSession, folder: str, schema: str | StructType
) -> DataFrame:
    """Read the output of ``write_csv``, preserving text exactly. Only empty fields are read as null."""
    # An explicit line separator stops the parser from rewriting CRLF inside quoted fields.
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True, lineSep="\n")
        .schema(schema)
        .csv(folder)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    null_tokens: Sequence[str] = NULL_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a common header and cast them to ``schema``. A mismatched header fails the job.

    Columns are matched by name, ignoring case and treating spaces as underscores. Extra columns, such as a saved row
    index, are dropped. Disable ``multi_line`` for files without quoted line breaks so that Spark can split large files.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line)
    # Spark generates a name for each unnamed column, which would then fail its own header validation on every file.
    header = [
        "" if name == f"_c{index}" else name
        for index, name in enumerate(reader.csv(path).columns)
    ]
    raw_df = reader.csv(
        path,
        StructType([StructField(name, StringType()) for name in header]),
        enforceSchema=False,
    )
    source_columns = {normalize_name(name): name for name in raw_df.columns}
    missing_columns = [
        name for name in schema.names if normalize_name(name) not in source_columns
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    return raw_df.selectExpr(
        *(
            f"CAST({replace_null_tokens_sql(quote(source_columns[normalize_name(field.name)]), null_tokens)} "
            f"AS {field.dataType.simpleString()}) AS {quote(field.name)}"
            for field in schema
        )
    )


def normalize_name(name: str) -> str:
    """Lowercase a column name and replace spaces with underscores."""
    return name.lower().replace(" ", "_")


def export_predictions(
    df: DataFrame, folder: str, key_col: str, prediction_col: str, output_col: str
) -> None:
    """Write the key and prediction columns as CSV, renaming the prediction column to ``output_col``."""
    write_csv(
        df.select(column(key_col), column(prediction_col).alias(output_col)), folder
    )


def write_report(report_df: DataFrame, folder: str) -> None:
    """Write an aggregated report as a single CSV file."""
    write_csv(report_df.repartition(1), folder)
