"""Parse CSV uploads whose headers differ from file to file.

Spark's CSV reader applies one header to a whole folder and cannot tell which record of which file was malformed. Here
each row holds one file's ``content``, and built-in regex functions split it into numbered records and fields.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

from tabloom.functions.sql import literal, quote
from tabloom.sources.csv_files import replace_null_tokens_sql

# Possessive quantifiers never backtrack, so matching is linear in the length of a file.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_BOM_PATTERN = r"\A\x{FEFF}"


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as one row with ``file_id`` (a hash of the name), ``file_name`` and ``content``."""
    return spark.read.text(folder, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_name) AS file_id",
        "_metadata.file_name AS file_name",
        "value AS content",
    )


def _split_fields_sql(record_sql: str) -> str:
    """Return a SQL expression that splits a record into unquoted fields."""
    unquoted_sql = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"transform(regexp_extract_all({record_sql} || ',', {literal(f'({_FIELD_PATTERN}),')}), field -> {unquoted_sql})"


def _split_records(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty record, with its ``fields`` and its file's normalised ``header`` (record 0)."""
    content_sql = f"regexp_replace(content, {literal(_BOM_PATTERN)}, '')"
    header_sql = f"transform({_split_fields_sql('get(records, 0)')}, name -> replace(lower(name), ' ', '_'))"
    return (
        files_df.selectExpr(
            "*",
            f"array_remove(regexp_extract_all({content_sql}, {literal(_RECORD_PATTERN)}), '') AS records",
        )
        .selectExpr("*", f"{header_sql} AS header")
        .selectExpr(
            "* EXCEPT (content, records)",
            "posexplode_outer(records) AS (record_no, record)",
        )
        .filter("record_no IS NOT NULL")
        .selectExpr("*", f"{_split_fields_sql('record')} AS fields")
    )


def parse_uploads(files_df: DataFrame, schema: str | StructType) -> DataFrame:
    """Validate and cast every data record in ``files_df`` against a schema, matching fields by header name.

    ``status`` is ``bad_width`` if a record's field count differs from its header's, ``bad_number`` if a numeric column
    has an invalid value, and ``ok`` otherwise. Only ``ok`` records have parsed values; ``record`` keeps the raw text.
    The columns of ``files_df`` other than ``content`` identify the file and are passed through.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def extract_field_sql(field: StructField) -> str:
        value_sql = (
            f"get(fields, int(array_position(header, {literal(field.name)})) - 1)"
        )
        return f"{replace_null_tokens_sql(value_sql)} AS {quote(field.name)}"

    def try_cast_sql(field: StructField) -> str:
        return f"TRY_CAST({quote(field.name)} AS {field.dataType.simpleString()})"

    def is_malformed_sql(field: StructField) -> str:
        pattern = (
            _INTEGER_PATTERN
            if isinstance(field.dataType, IntegralType)
            else _NUMBER_PATTERN
        )
        name = quote(field.name)
        return f"({name} IS NOT NULL AND ({name} NOT RLIKE {literal(pattern)} OR {try_cast_sql(field)} IS NULL))"

    id_columns = [
        *(quote(name) for name in files_df.columns if name != "content"),
        "record_no",
    ]
    numeric_fields = [
        field for field in schema if isinstance(field.dataType, NumericType)
    ]
    bad_number_sql = " OR ".join(map(is_malformed_sql, numeric_fields)) or "false"
    status_sql = f"CASE WHEN bad_width THEN 'bad_width' WHEN {bad_number_sql} THEN 'bad_number' ELSE 'ok' END"
    return (
        _split_records(files_df)
        .filter("record_no > 0")
        .selectExpr(
            *id_columns,
            "record",
            "size(fields) != size(header) AS bad_width",
            *map(extract_field_sql, schema),
        )
        .selectExpr("*", f"{status_sql} AS status")
        .selectExpr(
            *id_columns,
            "status",
            *(
                f"if(status = 'ok', {try_cast_sql(field)}, NULL) AS {quote(field.name)}"
                for field in schema
            ),
            "record",
        )
    )


def infer_upload_schema(
    files_df: DataFrame, key: str | None = None, target: str | None = None
) -> DataFrame:
    """Infer the type and role of every named column in the uploaded files, with counts of each kind of value.

    A column is a ``string`` if it contains any text, a ``bigint`` if it contains only integers, and a ``double``
    otherwise. Records with the wrong field count are ignored.
    """
    kind_sql = f"""CASE WHEN record_no = 0 THEN if(position + 1 = array_position(header, column_name), 'files', NULL)
        WHEN {replace_null_tokens_sql("field")} IS NULL THEN 'missing'
        WHEN field RLIKE {literal(_INTEGER_PATTERN)} THEN 'integer'
        WHEN field RLIKE {literal(_NUMBER_PATTERN)} THEN 'decimal' ELSE 'text' END"""
    kinds = ("files", "missing", "integer", "decimal", "text")
    valid_fields_sql = "if(size(fields) = size(header), fields, NULL)"
    return (
        _split_records(files_df)
        .selectExpr(
            "record_no",
            "header",
            f"posexplode({valid_fields_sql}) AS (position, field)",
        )
        .selectExpr("header[position] AS column_name", f"{kind_sql} AS kind")
        .filter("column_name != ''")
        .groupBy("column_name")
        .agg(*(F.expr(f"count_if(kind = '{name}') AS n_{name}") for name in kinds))
        .selectExpr(
            "*",
            "CASE WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_decimal = 0 THEN 'bigint' ELSE 'double' END "
            "AS inferred_type",
            f"CASE WHEN column_name = {literal(key)} THEN 'key' WHEN column_name = {literal(target)} THEN 'target' "
            "WHEN n_text > 0 THEN 'categorical' ELSE 'numeric' END AS column_role",
        )
    )
