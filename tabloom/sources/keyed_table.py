"""Upserts on plain Parquet."""

import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tabloom.runtime import create_local_dataframe
from tabloom.sources.files import complete_subfolders, next_subfolder_number

LOADS_PER_SNAPSHOT = 64


class KeyedTable:
    """A persistent merge-on-read table with one row per key. Supports one writer process at a time.

    Each load is written to its own folder and becomes visible only when the write completes, so write cost scales with
    the load rather than the table, and an interrupted load has no effect. Reads deduplicate by key, keeping the row
    with the highest ``precedence`` and breaking ties by latest load. Loads are periodically compacted into a snapshot,
    and readers skip everything before it. Nothing is deleted; a storage lifecycle policy can expire folders older than
    the latest snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        precedence: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.precedence = precedence
        self._writing = threading.Lock()

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows`` as a new load. Repeating the most recent load is idempotent."""
        with self._writing:
            self._write(rows, "load")
            if len(self._live_folders()) > LOADS_PER_SNAPSHOT:
                self._write(self.read(), "snapshot")

    def read(self, where: Column | None = None) -> DataFrame:
        """Return the current rows. ``where`` is pushed down, so it may only use columns that never change for a key."""
        folders = self._live_folders()
        storage_schema = StructType([*self.schema, StructField("_load", LongType())])
        df = (
            self.spark.read.schema(storage_schema).parquet(*folders)
            if folders
            else create_local_dataframe(self.spark, [], storage_schema)
        )
        dedup_window = Window.partitionBy(*self.key).orderBy(
            *map(F.desc, [*self.precedence, "_load"])
        )
        ranked_df = (df if where is None else df.filter(where)).withColumn(
            "_rank", F.row_number().over(dedup_window)
        )
        return ranked_df.filter("_rank = 1").drop("_rank", "_load")

    def _live_folders(self) -> list[str]:
        folders = []
        for folder in complete_subfolders(self.spark, self.path):
            folders.append(folder)
            if folder.endswith("snapshot"):
                break
        return folders

    def _write(self, rows: DataFrame, kind: str) -> None:
        load_number = next_subfolder_number(self.spark, self.path)
        load_df = rows.select(
            *self.schema.names, F.lit(load_number).cast("bigint").alias("_load")
        )
        load_df.write.parquet(
            f"{self.path}/{load_number:012d}-{uuid.uuid4().hex[:8]}-{kind}"
        )
