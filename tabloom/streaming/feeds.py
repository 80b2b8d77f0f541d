"""Streaming Parquet source, with append and upsert sinks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tabloom.sources.keyed_table import KeyedTable
from tabloom.sources.tables import SCHEMAS

FILES_PER_BATCH = 1_000
# State never expires, so store it on disk in RocksDB. Changelog checkpointing writes only each micro-batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files in ``path`` using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _run(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None,
) -> None:
    """Run a streaming query with ``STATE_SETTINGS`` as defaults, restoring the session config once it starts."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    df: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Append a stream to ``<output_dir>/table`` with exactly-once semantics and return the table.

    The query stops after processing all available data, unless given a trigger interval such as ``every="1 minute"``.
    """
    writer = df.writeStream.format("parquet").option("path", f"{output_dir}/table")
    _run(df.sparkSession, writer, f"{output_dir}/checkpoint", every)
    return df.sparkSession.read.schema(df.schema).parquet(f"{output_dir}/table")


def upsert_stream(
    agg_df: DataFrame,
    key_cols: Sequence[str],
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into ``<output_dir>/table`` and return the table.

    Rows hold totals rather than deltas, so replaying a micro-batch after a failure is idempotent.
    """
    table = KeyedTable(
        agg_df.sparkSession, f"{output_dir}/table", agg_df.schema, key_cols
    )
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    _run(agg_df.sparkSession, writer, f"{output_dir}/checkpoint", every)
    return table.read()
