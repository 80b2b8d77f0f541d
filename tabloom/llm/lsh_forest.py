"""An LSH forest (Bawa, Condie and Ganesan, 2005) stored as sorted tables.

Each tree sorts the documents by their MinHash signature, starting at a different band, so that documents with a long
common prefix are adjacent. Documents that share a tree's first band form a bucket (the ``region`` column). A small
bucket is a single leaf. A large one is split on successive signature values until its leaves are small enough.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloom.llm.corpus import checkpoint_and_cleanup
from tabloom.llm.minhash import VALUES_PER_BAND

LEAF_SIZE = 4


def find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``region`` and the next two bands for each tree in which a document shares its bucket."""
    entries = signatures.selectExpr(
        "doc_id", "signature", "posexplode(signature) AS (tree, band)"
    ).selectExpr(
        "doc_id",
        "xxhash64(tree, band) AS region",
        "signature[(tree + 1) % size(signature)] AS second",
        "signature[(tree + 2) % size(signature)] AS third",
    )
    shared_buckets = checkpoint_and_cleanup(
        entries.groupBy("region").count().filter("count > 1").drop("count")
    )
    return checkpoint_and_cleanup(entries.join(shared_buckets, "region"))


def _generate_candidate_pairs(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield pairs of sorted entries that share a leaf or are adjacent in a bucket, with their common prefix length."""
    buckets = entries["region"].to_numpy()
    doc_ids = entries["doc_id"].to_numpy()
    values = (
        np.column_stack([entries["second"], entries["third"]]).astype(">i8").view(">u2")
    )
    extra_prefix_lengths = np.cumprod(values[1:] == values[:-1], axis=1).sum(axis=1)
    adjacent_prefix_lengths = (buckets[1:] == buckets[:-1]) * (
        VALUES_PER_BAND + extra_prefix_lengths
    )
    # Find the maximum depth at which each entry's subtree is still too large for a leaf.
    window_prefix_lengths = sliding_window_view(
        np.pad(adjacent_prefix_lengths, LEAF_SIZE), LEAF_SIZE
    ).min(axis=1)
    split_depths = sliding_window_view(window_prefix_lengths, LEAF_SIZE + 1).max(axis=1)
    prefix_lengths = adjacent_prefix_lengths
    for step in range(1, LEAF_SIZE):
        indices = np.flatnonzero(
            prefix_lengths > (split_depths[step:] if step > 1 else 0)
        )
        yield pa.record_batch(
            {
                "a": doc_ids[indices],
                "b": doc_ids[indices + step],
                "prefix": prefix_lengths[indices],
            }
        )
        prefix_lengths = np.minimum(prefix_lengths[:-1], adjacent_prefix_lengths[step:])


def find_prefix_neighbours(entries: DataFrame, n_neighbours: int) -> DataFrame:
    """Return each document's top neighbours, by total prefix length over all trees, as distinct pairs ``a < b``."""

    def generate_pairs(batches):
        carryover = []
        for batch in batches:
            yield from _generate_candidate_pairs(pa.concat_batches([*carryover, batch]))
            carryover = [batch.slice(batch.num_rows - 1)]

    sort_keys = ["region", "second", "third", F.xxhash64("region", "doc_id")]
    sorted_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    candidate_pairs = sorted_entries.mapInArrow(
        generate_pairs, "a long, b long, prefix long"
    )
    symmetric_pairs = candidate_pairs.selectExpr(
        "stack(2, a, b, b, a) AS (a, b)", "prefix"
    ).repartition("a")
    prefix_totals = symmetric_pairs.groupBy("a", "b").agg(
        F.sum("prefix").alias("prefix")
    )
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("prefix"), "b"))
    nearest = prefix_totals.withColumn("place", rank).filter(
        F.col("place") <= n_neighbours
    )
    return nearest.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
