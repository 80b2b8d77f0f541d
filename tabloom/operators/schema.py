"""Schema utilities for column names, roles and types. None of these functions scan data."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from tabloom.functions.sql import column, quote
from tabloom.runtime import create_local_dataframe
from tabloom.sources.csv_files import normalize_name

LABEL_METADATA_KEY = "label"
_DOWNCAST_TYPES = {"bigint": "int", "double": "float", "boolean": "int"}
_UNSAFE_NAME_PATTERN = re.compile(r"[\x00-\x1f]|\$(?=\{)")


def normalize_names(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with underscores."""
    names = [normalize_name(name) for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"Normalising makes column names collide: {df.columns}")
    return df.toDF(*names)


def make_unique_names(labels: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Generate unique, sanitized column names for labels derived from data.

    Spark resolves names case-insensitively, so ``home=RENT`` and ``home=rent`` would collide; the later one gets a
    numeric suffix. A column whose name differs from its label keeps the label in its metadata.
    """
    used_names = {name.casefold() for name in taken}
    names = []
    for label in labels:
        name = base_name = _UNSAFE_NAME_PATTERN.sub("_", label)
        suffix = 1
        while name.casefold() in used_names:
            suffix += 1
            name = f"{base_name}~{suffix}"
        used_names.add(name.casefold())
        names.append(name)
    return names


def fields_by_label(schema: StructType) -> dict[str, StructField]:
    """Return the fields in schema order, keyed by original label or, if there is none, by name."""
    return {
        field.metadata.get(LABEL_METADATA_KEY, field.name): field for field in schema
    }


def column_roles(
    schema: StructType, key: str | None = None, target: str | None = None
) -> dict[str, str]:
    """Map each column to its role: ``key``, ``target``, or otherwise ``numeric`` or ``categorical`` by data type."""
    explicit_roles = {key: "key", target: "target"}
    return {
        field.name: explicit_roles.get(
            field.name,
            "numeric" if isinstance(field.dataType, NumericType) else "categorical",
        )
        for field in schema
    }


def downcast_types(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast 64-bit numbers to 32 bits and booleans to 0/1, except for columns in ``keep``. Overflow fails the job."""
    return df.selectExpr(
        *(
            (
                f"CAST({quote(name)} AS {_DOWNCAST_TYPES[dtype]}) AS {quote(name)}"
                if dtype in _DOWNCAST_TYPES and name not in keep
                else quote(name)
            )
            for name, dtype in df.dtypes
        )
    )


def _compare_schemas(
    train: StructType, test: StructType, ignore: Sequence[str]
) -> list[tuple]:
    train_types, test_types = (
        {
            label: field.dataType.simpleString()
            for label, field in fields_by_label(schema).items()
        }
        for schema in (train, test)
    )
    status = dict.fromkeys(train_types, "missing") | {
        label: "both" if label in train_types else "extra" for label in test_types
    }
    return [
        (label, train_types.get(label), test_types.get(label), status[label])
        for label in status
        if label not in ignore
    ]


def schema_diff(
    train: DataFrame, test: DataFrame, ignore: Sequence[str] = ()
) -> DataFrame:
    """Report each column's train and test types and its status: ``both``, ``missing`` from ``test``, or ``extra``."""
    rows = _compare_schemas(train.schema, test.schema, ignore)
    return create_local_dataframe(
        train.sparkSession,
        rows,
        "column_name string, train_type string, test_type string, status string",
    )


def require_same_columns(
    train: DataFrame, test: DataFrame, ignore: Sequence[str] = ()
) -> None:
    """Raise ``ValueError`` listing any missing or extra columns in ``test``, excluding those in ``ignore``."""
    rows = _compare_schemas(train.schema, test.schema, ignore)
    missing, extra = (
        [label for label, *_, status in rows if status == mismatch_status]
        for mismatch_status in ("missing", "extra")
    )
    if missing or extra:
        raise ValueError(
            f"The scoring table does not match the training table: missing {missing}, extra {extra}"
        )


def align_columns(df: DataFrame, target: StructType) -> DataFrame:
    """Reorder and cast columns to the ``target`` schema, dropping extra columns and filling missing ones with 0."""
    source_fields = fields_by_label(df.schema)
    return df.select(
        *(
            (column(source_fields[label].name) if label in source_fields else F.lit(0))
            .cast(field.dataType.simpleString())
            .alias(field.name, metadata=field.metadata or None)
            for label, field in fields_by_label(target).items()
        )
    )
