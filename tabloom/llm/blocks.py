"""Block-based shuffle for small records.

Some steps shuffle one small record per word or byte of the corpus. Storing each as a Spark row would multiply the
data size and dominate the run time. Instead, each task packs all its records for a shard into a single row. With very
many shards these rows would shrink back to single records, so the shuffle then runs in stages with bounded fan-out.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.vectors import mix64, find_run_boundaries, sum_by_key
from tabloom.runtime import get_task_slots

BLOCK_SCHEMA = "shard bigint, block binary"
RECORDS_PER_BUNDLE = 500_000
RECORDS_PER_SHARD = 1_000_000
FAN_OUT = 1_024
# Sentinel in a uint16 array for a value that does not fit and is stored separately.
UINT16_OVERFLOW_MARKER = 0xFFFF

Arrays = tuple[np.ndarray, ...]
Reducer = Callable[[int, Iterator[Arrays]], Iterable[pa.RecordBatch]]


def _compress_array(array: np.ndarray) -> tuple[str, int, bytes]:
    byte_planes = (
        np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T.ravel()
    )
    return (
        array.dtype.str,
        len(array),
        pa.compress(byte_planes, "zstd", asbytes=True) if len(array) else b"",
    )


def _decompress_array(kind: str, length: int, data: bytes) -> np.ndarray:
    array = np.empty(length, kind)
    if length:
        byte_planes = np.frombuffer(
            pa.decompress(data, array.nbytes, "zstd"), np.uint8
        ).reshape(-1, length)
        for target, plane in zip(
            array.view(np.uint8).reshape(length, -1).T, byte_planes
        ):
            target[:] = plane
    return array


def _downcast_integers(array: np.ndarray) -> Arrays:
    """Split a mostly small-valued int64 array into uint16 and overflow arrays. Leave other arrays unchanged."""
    if array.dtype == np.int64:
        overflow = array.view(np.uint64) >= UINT16_OVERFLOW_MARKER
        if 2 * np.count_nonzero(overflow) < len(array):
            return np.minimum(array.view(np.uint64), UINT16_OVERFLOW_MARKER).astype(
                np.uint16
            ), array.compress(overflow)
    return (array,)


def _restore_integers(
    array: np.ndarray, overflow_values: np.ndarray | None = None
) -> np.ndarray:
    if overflow_values is None:
        return array
    restored = array.astype(np.int64)
    restored[np.flatnonzero(array == UINT16_OVERFLOW_MARKER)] = overflow_values
    return restored


def serialize_block(*arrays: np.ndarray) -> bytes:
    """Serialize 1-D arrays into a compressed block, grouping bytes by significance to improve compression."""
    return pickle.dumps(
        [
            [_compress_array(part) for part in _downcast_integers(array)]
            for array in arrays
        ]
    )


def deserialize_block(block: bytes) -> Arrays:
    """Deserialize a compressed block into its arrays."""
    return tuple(
        _restore_integers(*(_decompress_array(*part) for part in parts))
        for parts in pickle.loads(block)
    )


def concatenate_blocks(blocks: Iterable[Arrays]) -> Arrays:
    """Concatenate the records of several blocks into one block."""
    return tuple(map(np.concatenate, zip(*blocks)))


def bundles(
    blocks: Iterable[Arrays], min_records: int = RECORDS_PER_BUNDLE
) -> Iterator[Arrays]:
    """Coalesce small blocks into bundles of at least ``min_records`` records. The last bundle may be smaller."""
    pending, n_records = [], 0
    for block in blocks:
        pending.append(block)
        n_records += len(block[0])
        if n_records >= min_records:
            yield concatenate_blocks(pending)
            pending, n_records = [], 0
    if pending:
        yield concatenate_blocks(pending)


def sum_blocks(blocks: Iterable[Arrays]) -> Arrays:
    """Sum values by key (the first array), aggregating incrementally so that hot keys use no extra memory."""
    totals = []
    for bundle in bundles(blocks):
        totals = [sum_by_key(*concatenate_blocks([*totals, bundle]))]
    return totals[0]


def _partition_records(
    shard_ids: np.ndarray, arrays: Arrays, stride: int
) -> pa.RecordBatch:
    """Build one block per ``stride`` consecutive shards. Records keep their shard ID if more shuffle stages follow."""
    targets, arrays = (
        (shard_ids, arrays)
        if stride == 1
        else (shard_ids // stride, (shard_ids, *arrays))
    )
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    bounds = find_run_boundaries(targets[order])
    blocks = (
        serialize_block(*(array[order[start:end]] for array in arrays))
        for start, end in zip(bounds, bounds[1:])
    )
    block_targets = targets[order[bounds[:-1]]].astype(np.int64)
    return pa.record_batch(
        {"shard": block_targets, "block": pa.array(blocks, pa.binary())}
    )


def _repartition_blocks(
    stride: int, _: int, blocks: Iterator[Arrays]
) -> Iterator[pa.RecordBatch]:
    return (
        _partition_records(shard_ids, arrays, stride)
        for shard_ids, *arrays in bundles(blocks)
    )


def _reduce_sorted(blocks: DataFrame, reducer: Reducer, schema: str) -> DataFrame:
    def reduce_partition(batches):
        rows = (
            (shard.as_py(), block)
            for batch in batches
            for shard, block in zip(batch["shard"], batch["block"])
        )
        for shard, group in groupby(rows, itemgetter(0)):
            yield from reducer(
                shard, (deserialize_block(block.as_buffer()) for _, block in group)
            )

    return blocks.mapInArrow(reduce_partition, schema)


@dataclass(frozen=True)
class Shards:
    """A shuffle into ``count`` shards: ``scatter`` partitions each task's records and ``reduce`` processes each shard.

    A record's shard must depend only on the record itself, so that partitioning is deterministic across task retries.
    """

    count: int

    @classmethod
    def holding(cls, spark: SparkSession, n_records: float) -> "Shards":
        """Choose a shard count that uses every core and keeps each shard small enough for one task."""
        return cls(max(2 * get_task_slots(spark), ceil(n_records / RECORDS_PER_SHARD)))

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Hash each key to its shard ID."""
        return ((mix64(keys) >> 32) * np.uint64(self.count) >> 32).view(np.int64)

    def scatter(self, shard_ids: np.ndarray, *arrays: np.ndarray) -> pa.RecordBatch:
        """Partition records by shard ID into ``BLOCK_SCHEMA`` rows for the shuffle."""
        return _partition_records(shard_ids, arrays, self._strides()[0])

    def reduce(
        self,
        blocks: DataFrame,
        reducer: Reducer,
        schema: str,
        leading: DataFrame | None = None,
    ) -> DataFrame:
        """Call ``reducer(shard, blocks)`` for each non-empty shard, passing an iterator over its blocks.

        A shard's block in ``leading`` comes first, so a reducer can load a lookup table before streaming the records.
        """
        for stride in self._strides()[1:]:
            shuffled_df = blocks.repartition(
                "shard", F.spark_partition_id() % (stride * FAN_OUT)
            )
            blocks = _reduce_sorted(
                shuffled_df.sortWithinPartitions("shard"),
                partial(_repartition_blocks, stride),
                BLOCK_SCHEMA,
            )
        ranked_df = blocks.selectExpr("shard", "block", "1 AS rank")
        if leading is not None:
            ranked_df = leading.selectExpr("shard", "block", "0 AS rank").unionByName(
                ranked_df
            )
        return _reduce_sorted(
            ranked_df.repartition("shard").sortWithinPartitions("shard", "rank"),
            reducer,
            schema,
        )

    def _strides(self) -> list[int]:
        """Return the number of shards that one block covers at each shuffle stage."""
        strides = [1]
        while strides[0] * FAN_OUT < self.count:
            strides.insert(0, strides[0] * FAN_OUT)
        return strides
