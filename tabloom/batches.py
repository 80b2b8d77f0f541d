"""Aggregations computed with NumPy within each partition and merged across partitions."""

import pickle
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from tabloom.runtime import materialize

MERGE_FAN_IN = 64


def reduce_batches(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], Any],
    merge: Callable[[Any, Any], Any],
) -> Any | None:
    """Reduce the Arrow batches of ``df`` to one fixed-size summary. Return None if ``df`` is empty.

    Each task merges its own batches. With many partitions, the partial summaries are tree-aggregated on the executors
    to limit how many any one process receives. A summary must consist of built-in containers and NumPy arrays.
    """

    def combine(left, right):
        return right if left is None else left if right is None else merge(left, right)

    def summarise_partition(batches):
        summary = reduce(
            combine, (summarise(batch) for batch in batches if batch.num_rows), None
        )
        yield pa.record_batch({"summary": [pickle.dumps(summary)]})

    def merge_row(acc, row):
        return combine(acc, pickle.loads(row.summary))

    summaries_df = df.mapInArrow(summarise_partition, "summary binary")
    if summaries_df.rdd.getNumPartitions() <= MERGE_FAN_IN:
        return reduce(merge_row, summaries_df.collect(), None)
    return summaries_df.rdd.treeAggregate(None, merge_row, combine, depth=3)


def _deserialize_summaries(batch: pa.RecordBatch):
    return (pickle.loads(block.as_buffer()) for block in batch.column(0))


@dataclass(frozen=True)
class PackedBatches:
    """A table materialized for iterative fitting, with one row of serialized NumPy arrays per Arrow batch.

    Converting rows to Arrow costs far more than the computation in each pass, so the conversion is done only once.
    """

    blocks: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        prepare: Callable[[pa.RecordBatch], Any],
        batches_per_block: int = 1,
    ) -> "PackedBatches":
        """Apply ``prepare`` to up to ``batches_per_block`` batches at a time and write a reliable checkpoint."""

        def pack_partition(batches):
            for group in batched(
                (batch for batch in batches if batch.num_rows), batches_per_block
            ):
                yield pa.record_batch(
                    {"block": [pickle.dumps(prepare(pa.concat_batches(group)))]}
                )

        return cls(materialize(df.mapInArrow(pack_partition, "block binary")))

    def reduce(
        self, summarise: Callable[[Any], Any], merge: Callable[[Any, Any], Any]
    ) -> Any | None:
        """Reduce all blocks to one summary. See ``reduce_batches``."""
        return reduce_batches(
            self.blocks,
            lambda batch: reduce(merge, map(summarise, _deserialize_summaries(batch))),
            merge,
        )

    def to_frame(self, to_columns: Callable[[Any], Mapping], schema: str) -> DataFrame:
        """Build a DataFrame from the columns that ``to_columns`` returns for each block."""

        def unpack_partition(batches):
            return (
                pa.record_batch(to_columns(block))
                for batch in batches
                for block in _deserialize_summaries(batch)
            )

        return self.blocks.mapInArrow(unpack_partition, schema)

    def updated(self, update: Callable[[Any], Any]) -> "PackedBatches":
        """Apply ``update`` to each block and return the materialized result."""
        updated_df = self.to_frame(
            lambda block: {"block": [pickle.dumps(update(block))]}, "block binary"
        )
        return PackedBatches(materialize(updated_df))
