"""Sparse bag-of-words matrices, one per block of rows, and their products with a weight table.

Tokens are deduplicated within each block, so a product joins one weight per (block, token) instead of per (row, token),
and shuffling a block costs a few bytes per entry. During training, the matrices are cached once and not reshuffled;
only the weights and the few non-token columns are transferred.
"""

import pickle
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.sql import column
from tabloom.operators.joins import Lookup, get_broadcast_threshold
from tabloom.runtime import cached, materialize, get_task_slots

TOKEN_IDS = "token_ids"
# Every bag implicitly contains this token once; its weight is the intercept.
INTERCEPT = -1
TOKENS_PER_BLOCK = 1_000_000
# Intermediate arrays are many times larger than the stored entries, so a task processes only this many at once.
ENTRIES_PER_CHUNK = 1 << 15

# Products are summed as fixed-point integers, so identical bags get identical sums regardless of token order.
_FIXED_POINT_SCALE = 2**40
_BLOCK_SCHEMA = "block bigint, matrix binary, rows binary"


def _iter_entry_chunks(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, slice]]:
    """Chunk rows of the given sizes without splitting any, yielding each entry's row index and the chunk's slice."""
    offsets = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
    chunk_starts = np.flatnonzero(
        np.diff(offsets[:-1] // ENTRIES_PER_CHUNK, prepend=-1)
    )
    for start, end in pairwise([*chunk_starts, len(sizes)]):
        yield np.repeat(np.arange(start, end), sizes[start:end]), slice(
            offsets[start], offsets[end]
        )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


class Bags(NamedTuple):
    """A block's sparse count matrix: sorted ``tokens``, entries per row, and each entry's token index and count."""

    tokens: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> "Bags":
        """Build the matrix by counting the tokens in each list."""
        encoded = token_lists.flatten().dictionary_encode()
        tokens, ranks = np.unique_inverse(
            encoded.dictionary.to_numpy().astype(np.int64)
        )
        codes = encoded.indices.to_numpy()
        sizes = np.zeros(len(token_lists), int)
        parts = []
        for rows, chunk in _iter_entry_chunks(
            token_lists.value_lengths().fill_null(0).to_numpy()
        ):
            flat_indices, counts = np.unique(
                rows * len(tokens) + ranks[codes[chunk]], return_counts=True
            )
            rows, token_indices = np.divmod(flat_indices, max(len(tokens), 1))
            np.add.at(sizes, rows, 1)
            parts.append((_downcast_counts(token_indices), _downcast_counts(counts)))
        return cls(tokens, _downcast_counts(sizes), *map(np.concatenate, zip(*parts)))

    def entries(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, token indices and values by chunk. Values are ``1 + log(count)``, L2-normalized by row."""
        for rows, chunk in _iter_entry_chunks(self.sizes):
            values = 1 + np.log(self.counts[chunk], dtype=float)
            yield rows, self.places[chunk], values / np.sqrt(
                np.bincount(rows, values**2)[rows]
            )

    def times(self, weights: pa.Table, keys: pa.ChunkedArray) -> np.ndarray:
        """Multiply by ``weights`` and return, per row, the sum over rows with its key. Unknown tokens have weight 0."""
        weight_indices = pc.index_in(
            np.append(self.tokens, INTERCEPT), weights["token"].combine_chunks()
        )
        block_weights = weights["weight"].take(weight_indices).fill_null(0).to_numpy()
        key_indices = (
            keys.combine_chunks().dictionary_encode("encode").indices.to_numpy()
        )
        sums = np.zeros(len(keys), int)
        for rows, token_indices, values in self.entries():
            np.add.at(
                sums,
                key_indices[rows],
                (values * block_weights[token_indices] * _FIXED_POINT_SCALE).astype(
                    np.int64
                ),
            )
        np.add.at(sums, key_indices, int(block_weights[-1] * _FIXED_POINT_SCALE))
        return sums[key_indices] / _FIXED_POINT_SCALE


def _deserialize_block(serialized: pa.Table) -> tuple[int, Bags, pa.Table]:
    matrix, rows = (
        pickle.loads(serialized[name][0].as_buffer()) for name in ("matrix", "rows")
    )
    return serialized["block"][0].as_py(), Bags(*matrix), rows


def _serialize_block(block: int, bags: Bags, rows: pa.Table) -> dict:
    return {
        "block": [block],
        "matrix": [pickle.dumps(tuple(bags))],
        "rows": [pickle.dumps(rows)],
    }


@dataclass(frozen=True)
class BagBlocks:
    """A table partitioned by block id, with one row per block: its id, its ``Bags`` and its non-token columns.

    ``changed`` holds updated values of those columns. Once cached, ``uses`` holds the (block, token) pairs.
    """

    blocks: DataFrame
    n_tasks: int
    changed: DataFrame | None = None
    uses: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "BagBlocks":
        """Hash-partition ``df`` into blocks by ``key``. The input is scanned twice, so it should be cheap to read."""
        n_tokens = df.selectExpr(
            f"zeroifnull(sum(zeroifnull(array_size({TOKEN_IDS})) + 1))"
        ).first()[0]
        n_blocks = max(1, ceil(n_tokens / TOKENS_PER_BLOCK))
        n_tasks = max(min(n_blocks, get_task_slots(df.sparkSession)), n_blocks // 16)
        row_hash = F.when(column(key).isNull(), F.xxhash64(TOKEN_IDS)).otherwise(
            F.xxhash64(column(key))
        )

        def build_block(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by(key).combine_chunks()
            other_columns = rows.drop_columns(["_block", TOKEN_IDS])
            return pa.table(
                _serialize_block(
                    rows["_block"][0].as_py(),
                    Bags.of(rows[TOKEN_IDS].chunk(0)),
                    other_columns,
                )
            )

        partitioned_df = df.withColumn(
            "_block", F.pmod(row_hash, n_blocks)
        ).repartition(n_tasks, "_block")
        return cls(
            partitioned_df.groupBy("_block")
            .applyInArrow(build_block, _BLOCK_SCHEMA)
            .repartition(n_tasks, "block"),
            n_tasks,
        )

    @contextmanager
    def kept(self) -> Iterator["BagBlocks"]:
        """Cache the blocks for repeated passes. Spark tracks a cache's partitioning, so joins do not reshuffle it."""
        partitioned_df = materialize(self.blocks).repartition(self.n_tasks, "block")
        with cached(partitioned_df.sortWithinPartitions("block")) as blocks:
            blocks.count()
            block_tokens = (
                replace(self, blocks=blocks)._uses().repartition(self.n_tasks, "token")
            )
            with cached(block_tokens.sortWithinPartitions("token")) as block_tokens:
                yield replace(self, blocks=blocks, uses=block_tokens)

    def to_frame(
        self, columns: Callable[[int, Bags, pa.Table], Mapping], schema: str
    ) -> DataFrame:
        """Apply ``columns`` to each block and return the results as a DataFrame."""
        return (
            self._current()
            .groupBy("block")
            .applyInArrow(
                lambda serialized: pa.table(columns(*_deserialize_block(serialized))),
                schema,
            )
        )

    def rows(self, schema: str) -> DataFrame:
        """Return the non-token columns listed in ``schema``."""
        names = [field.split()[0] for field in schema.split(",")]

        def deserialize_rows(batches):
            for rows in (rows for batch in batches for rows in batch["rows"]):
                yield from pickle.loads(rows.as_buffer()).select(names).to_batches()

        return (
            (self.changed or self.blocks)
            .select("rows")
            .mapInArrow(deserialize_rows, schema)
        )

    def weighed(
        self, weights: DataFrame, columns: Callable[..., Mapping], schema: str
    ) -> DataFrame:
        """Like ``to_frame``, but also pass ``columns`` a table with the ``weight`` of each ``token`` in the block.

        If their measured size is within the broadcast threshold, the weights are sent to every task to avoid a shuffle.
        """
        lookup = Lookup.of(weights, "token")
        if lookup.n_bytes <= get_broadcast_threshold(weights.sparkSession):
            collected_weights = lookup.table.toArrow().combine_chunks()
            return self.to_frame(
                lambda *block: columns(*block, collected_weights), schema
            )

        def apply_with_weights(
            serialized: pa.Table, block_weights: pa.Table
        ) -> pa.Table:
            return pa.table(columns(*_deserialize_block(serialized), block_weights))

        # Each token appears once per block, so frequent tokens do not skew the join.
        block_weights_df = (
            (self.uses or self._uses())
            .join(lookup.table.hint("merge"), "token")
            .repartition(self.n_tasks, "block")
        )
        left, right = (
            side.toDF(*side.columns).groupBy("block")
            for side in (self._current(), block_weights_df)
        )
        return left.cogroup(right).applyInArrow(apply_with_weights, schema)

    def updated(
        self, weights: DataFrame, update: Callable[[Bags, pa.Table, pa.Table], pa.Table]
    ) -> "BagBlocks":
        """Apply ``update`` to each block's bags, columns and weights; return a copy with the results materialized."""

        def update_block(block, bags, rows, block_weights):
            return {
                "block": [block],
                "rows": [pickle.dumps(update(bags, rows, block_weights))],
            }

        return replace(
            self,
            changed=materialize(
                self.weighed(weights, update_block, "block bigint, rows binary")
            ),
        )

    def _current(self) -> DataFrame:
        if self.changed is None:
            return self.blocks
        return self.blocks.drop("rows").join(
            self.changed.repartition(self.n_tasks, "block").hint("merge"), "block"
        )

    def _uses(self) -> DataFrame:
        def list_block_tokens(block, bags, _):
            return {
                "block": np.full(len(bags.tokens) + 1, block),
                "token": np.append(bags.tokens, INTERCEPT),
            }

        return self.to_frame(list_block_tokens, "block bigint, token bigint")
