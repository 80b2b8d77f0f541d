"""Skew-resistant joins and unions."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tabloom.functions.sql import column, literal, quote
from tabloom.runtime import materialize, get_shuffle_partitions

KEY_BUCKETS = 1 << 16
SALTS_PER_PARTITION = 4
MAX_SALTS = KEY_BUCKETS // 4
ROW_OVERHEAD_BYTES = 16


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def _field_size_sql(field: StructField) -> str:
    name = quote(field.name)
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + zeroifnull(octet_length({name}))"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"16L + 8L * zeroifnull(array_size({name}))"
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return f"8L + 4L * zeroifnull(octet_length(to_json({name})))"
    return "8L"


def row_size_sql(schema: StructType) -> str:
    """Build a SQL expression that conservatively estimates a row's in-memory size in bytes."""
    return " + ".join([str(ROW_OVERHEAD_BYTES), *map(_field_size_sql, schema)])


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per join key, plus its row count and estimated size."""

    table: DataFrame
    key: str
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Lookup":
        """Materialize ``df`` and compute its size statistics."""
        table = materialize(df)
        return cls(
            table,
            key,
            *table.selectExpr(
                "count(1)", f"zeroifnull(sum({row_size_sql(table.schema)}))"
            ).first(),
        )

    def attach(
        self,
        df: DataFrame,
        salt_cols: Sequence[str],
        required: bool = False,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Left join the lookup table to ``df``. Unmatched keys produce nulls, or fail the job if ``required``.

        The lookup is broadcast only if it fits within the broadcast threshold. Otherwise a shuffle join is used, with
        hot keys salted by a hash of ``salt_cols``, which should distinguish rows that share a key. Hot keys are
        detected by scanning ``df``; pass ``keys`` to scan a cheaper source of the same key column instead.
        """
        lookup_df = (
            self.table.withColumn("_found", F.lit(True)) if required else self.table
        )
        if self.n_bytes <= get_broadcast_threshold(df.sparkSession):
            joined = df.join(F.broadcast(lookup_df), self.key, "left")
        else:
            joined = _salted_left_join(
                df, lookup_df, self.key, salt_cols, df if keys is None else keys
            )
        if required:
            message = f"concat('No lookup entry for ', ifnull(CAST({quote(self.key)} AS STRING), 'null'))"
            joined = joined.filter(f"ifnull(_found, raise_error({message}))")
        value_cols = [name for name in self.table.columns if name != self.key]
        return joined.selectExpr(*map(quote, df.columns + value_cols))


def _salt_count_sql(keys: DataFrame, bucket_sql: str) -> str:
    """Build SQL for a bucket's salt count: a power of two that keeps the rows per salt well below a partition's."""
    buckets, counts = map(
        np.asarray, keys.groupBy(F.expr(bucket_sql)).count().toArrow().columns
    )
    n_partitions = get_shuffle_partitions(keys.sparkSession)
    salt_counts = 2 ** np.ceil(
        np.log2(
            counts / counts.sum() * min(SALTS_PER_PARTITION * n_partitions, MAX_SALTS)
        )
    )
    cases = [
        f"WHEN {bucket_sql} IN ({', '.join(map(str, buckets[salt_counts == n_salts]))}) THEN {int(n_salts)}"
        for n_salts in np.unique(salt_counts[salt_counts > 1])
    ]
    return f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1"


def _salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    keys: DataFrame,
) -> DataFrame:
    """Run a shuffle join that salts hot keys, including null, into groups of roughly equal size.

    Rows are counted per hash bucket of the join key, so the histogram is bounded regardless of key cardinality. Only
    lookup rows in skewed buckets are replicated, once per salt.
    """
    bucket_sql = (
        f"pmod(hash(TRY_CAST({quote(key)} AS {dict(df.dtypes)[key]})), {KEY_BUCKETS})"
    )
    n_salts_sql = _salt_count_sql(keys, bucket_sql)
    left = df.selectExpr(
        "*", f"pmod(hash({', '.join(map(quote, salt_cols))}), {n_salts_sql}) AS _lane"
    )
    right = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {n_salts_sql} - 1)) AS _lane"
    )
    return left.join(right.hint("merge"), [key, "_lane"], "left").drop("_lane")


def join_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add or replace columns of ``df`` with the per-group values in ``summary``, using a null-safe join on ``by``."""
    group_key = F.struct(*map(column, by)) if by else F.lit(0)
    value_cols = [name for name in summary.columns if name not in by]
    keyed_df = df.drop(*value_cols).withColumn("_group", group_key)
    hashable_cols = [
        name for name, data_type in keyed_df.dtypes if "map<" not in data_type
    ]
    lookup = Lookup.of(
        summary.select(group_key.alias("_group"), *map(column, value_cols)), "_group"
    )
    return lookup.attach(keyed_df, hashable_cols).drop("_group")


def join_columns(df: DataFrame, other: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add or replace columns of ``df`` with those of ``other``, joining on a key that is unique in both."""
    if (
        not other.groupBy(*map(column, key_cols))
        .count()
        .filter("`count` > 1")
        .isEmpty()
    ):
        raise ValueError(f"The attached table repeats values of {list(key_cols)}")
    value_cols = [name for name in other.columns if name not in key_cols]
    joined = df.drop(*value_cols).join(other, list(key_cols), "left")
    return joined.selectExpr(*map(quote, dict.fromkeys(df.columns + value_cols)))


def union_sources(
    sources: Mapping[str, DataFrame], source_col: str = "source"
) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null.

    ``source_col`` records the table each row came from.
    """
    tagged_dfs = [
        df.selectExpr(f"{literal(name)} AS {quote(source_col)}", "*")
        for name, df in sources.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
