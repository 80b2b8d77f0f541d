"""Read and write intermediate tables and text corpora shared between jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.functions.sql import column
from tabloom.runtime import map_concurrently
from tabloom.sources.files import (
    is_write_complete,
    list_names,
    read_bytes,
    safe_overwrite_writer,
)

BYTE_ORDER_MARK = "\ufeff"


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and return the saved table."""
    safe_overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_or_compute(
    spark: SparkSession,
    path: str,
    compute: Callable[[], DataFrame],
    force: bool = False,
) -> DataFrame:
    """Load the table at ``path``. Compute and save it first if it is missing or incomplete, or ``force`` is set."""
    return (
        save_table(compute(), path)
        if force or not is_write_complete(spark, path)
        else spark.read.parquet(path)
    )


def write_corpus(df: DataFrame, text_col: str, path: str) -> None:
    """Write the non-null values of ``text_col`` as newline-delimited UTF-8 text files."""
    safe_overwrite_writer(
        df.select(column(text_col)).filter(column(text_col).isNotNull()), path
    ).text(path, lineSep="\n")


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_corpus`` into a DataFrame with a single ``line`` column.

    Spark strips U+FEFF from the start of a file as a byte order mark. Here it is part of the data, so it is restored.
    """
    bom = BYTE_ORDER_MARK.encode()
    file_names = list_names(spark, path)
    prefixes = map_concurrently(
        spark, lambda name: read_bytes(spark, f"{path}/{name}", len(bom)), file_names
    )
    bom_files = [name for name, prefix in zip(file_names, prefixes) if prefix == bom]
    lines = spark.read.text(path).selectExpr(
        "value AS line", "_metadata.file_name", "_metadata.file_block_start"
    )
    if not bom_files:
        return lines.select("line")
    in_bom_block = F.col("file_name").isin(bom_files) & (F.col("file_block_start") == 0)
    is_first_line = (
        F.row_number().over(Window.partitionBy("file_name").orderBy("serial")) == 1
    )
    restored_line = F.concat(
        F.when(is_first_line, BYTE_ORDER_MARK).otherwise(""), "line"
    )
    indexed_lines = lines.filter(in_bom_block).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    return (
        lines.filter(~in_bom_block)
        .select("line")
        .union(indexed_lines.select(restored_line))
    )


def write_shards(
    batched_df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    batches_per_group: int = 256,
) -> None:
    """Write Parquet shards sorted by ``batch_no`` and ``slot``, without splitting a batch across files."""
    sharded_df = batched_df.repartition(
        *partition_by, F.expr(f"batch_no DIV {batches_per_group}")
    )
    save_table(
        sharded_df.sortWithinPartitions(*partition_by, "batch_no", "slot"),
        path,
        partition_by,
    )
