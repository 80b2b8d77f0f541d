"""A k-nearest-neighbour join by Euclidean distance that avoids a cross join.

1. Rows with duplicate features are limited to the ``k + 1`` lowest ids, since ties are broken by lowest id. Spark
   applies this limit before the shuffle, so a large group of duplicates costs no more than a small one.
2. A k-d tree built from a bounded sample partitions the space into cells with similar row counts.
3. Each query is matched against the candidates in its own cell, which bounds the distance to its ``k``-th neighbour.
4. The query is then forwarded only to the other cells within that bound, and the top ``k`` matches are kept.

Both inputs to a task are bounded: a cell with too many candidates is hash-partitioned into several blocks, and a block
with too many queries is salted (the ``lane`` column).

Approximate search skips step 4, along with its checkpoint and shuffles. Instead, candidates near a cell boundary are
replicated to nearby cells, with just enough overlap for a sample of rows to reach the target recall in their own cells.
"""

from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.arrays import FEATURES, to_matrix
from tabloom.functions.draws import DEFAULT_SEED, keyed_hash, keyed_index, keyed_uniform
from tabloom.functions.sql import column
from tabloom.operators.cells import (
    KDTree,
    build_tree,
    find_cells_within_radius,
    assign_cells,
    nearest,
    estimate_overlap_margins,
)
from tabloom.runtime import materialize, get_task_slots

SMALL_CELL_COUNT = 8
MIN_CELL_ROWS = 2_048
TARGET_CELL_ROWS = 65_536
SAMPLE_ROWS_PER_CELL = 128
MIN_SAMPLE_ROWS_PER_CELL = 16
# Limits on the number of values in the sample, in each input to a task, and in a task's matches.
SAMPLE_VALUES = 1 << 24
TASK_VALUES = 1 << 24
TASK_MATCHES = 1 << 22
PROBE_ROWS = 512
# Above this average number of cells per candidate, forwarding queries is cheaper than replicating candidates.
MAX_REPLICATION_FACTOR = 4
APPROXIMATE_RADIUS_FACTOR = 0.5

_TASK_KEYS = ["block", "lane"]
_MATCHES_SCHEMA = (
    "id bigint, neighbours array<struct<squared: double, id: bigint, mark: boolean>>"
)
_FORWARDING_SCHEMA = "features array<double>, radius double, onward array<bigint>"


class _BlockIndex(NamedTuple):
    """A mapping from each k-d tree cell to the contiguous range of block ids that holds its candidates."""

    tree: KDTree
    first: np.ndarray
    count: np.ndarray

    def home(self, points: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        cells = assign_cells(self.tree, points)
        return self.first[cells] + hashes % self.count[cells]

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        point_idx, cells = find_cells_within_radius(self.tree, points, radius)
        count = self.count[cells]
        return point_idx.repeat(count), (
            self.first[cells] - count.cumsum() + count
        ).repeat(count) + np.arange(count.sum())


@dataclass(frozen=True)
class NeighbourIndex:
    """A block-partitioned spatial index for finding the ``k`` nearest neighbours of a DataFrame of queries."""

    k: int
    candidates: DataFrame
    n_candidates: int
    blocks: _BlockIndex
    block_rows: int
    lane_rows: int
    sample: np.ndarray

    @classmethod
    def build(
        cls,
        df: DataFrame,
        k: int,
        key: str = "id",
        mark: Column | None = None,
        task_rows: int | None = None,
    ) -> "NeighbourIndex":
        """Build an index on the ``features`` column. ``key`` must be a unique integer column.

        ``mark`` is a predicate whose value is returned with each neighbour, which avoids a join back to ``df``.
        ``task_rows`` overrides the maximum number of candidates, and of queries, per task.
        """
        mark_col = F.lit(False) if mark is None else mark.eqNullSafe(True)
        points = df.select(
            column(key).cast("bigint").alias("id"), FEATURES, mark_col.alias("mark")
        )
        fingerprint = (
            F.expr(keyed_hash([FEATURES], seed, "copies")) for seed in (0, 1)
        )
        dup_rank = F.row_number().over(Window.partitionBy(*fingerprint).orderBy("id"))
        candidates = materialize(
            points.withColumn("copy_no", dup_rank)
            .filter(f"copy_no <= {k + 1}")
            .drop("copy_no")
        )
        n_rows, n_features = candidates.selectExpr(
            "count(1)", f"greatest(max(size({FEATURES})), 1)"
        ).first()

        block_rows = task_rows or TASK_VALUES // n_features
        target_rows = min(
            max(n_rows // SMALL_CELL_COUNT, MIN_CELL_ROWS), TARGET_CELL_ROWS
        )
        cell_rows = min(max(target_rows, 8 * k), block_rows)
        fraction = min(
            1.0,
            SAMPLE_ROWS_PER_CELL / cell_rows,
            SAMPLE_VALUES / n_features / max(n_rows, 1),
        )
        sampling_df = candidates.select(
            FEATURES, keyed_uniform(["id"], DEFAULT_SEED, "cells").alias("draw")
        )
        sample = to_matrix(
            sampling_df.filter(F.col("draw") < fraction)
            .toArrow()
            .sort_by("draw")[FEATURES]
        )
        samples_per_cell = max(MIN_SAMPLE_ROWS_PER_CELL, ceil(cell_rows * fraction))
        tree = build_tree(sample, samples_per_cell)
        n_blocks = np.where(
            tree.axis < 0, np.ceil(tree.n_points / fraction / block_rows).clip(min=1), 0
        ).astype(np.int64)
        rows_per_salt = min(
            ceil(1.5 * samples_per_cell / fraction), block_rows, TASK_MATCHES // (k + 1)
        )
        return cls(
            k,
            candidates,
            n_rows,
            _BlockIndex(tree, n_blocks.cumsum() - n_blocks, n_blocks),
            block_rows,
            rows_per_salt,
            sample,
        )

    def search(
        self, queries: DataFrame, key: str = "id", reach: float = 1.0
    ) -> DataFrame:
        """Return each query's ``id`` and ``neighbours`` (``squared`` distance, ``id`` and ``mark``), nearest first.

        Self-matches are excluded, and ties are broken by lowest id. A ``reach`` below 1 prunes cells beyond that
        fraction of the search radius, so a returned neighbour is at most ``1 / reach`` times as far as the true one.
        """
        candidates = self._locate(self.candidates)
        local_matches = self._meet(
            self._first_visits(queries, key), candidates, reach, go_on=True
        )
        if self.blocks.count.sum() == 1:
            return local_matches.selectExpr(
                "id", f"slice(neighbours, 1, {self.k}) AS neighbours"
            )
        local_matches = materialize(local_matches)
        forwarded_queries = local_matches.select(
            "id", FEATURES, "radius", F.explode("onward").alias("block")
        )
        remote_matches = (
            self._meet(forwarded_queries, candidates, reach)
            .selectExpr("id", "explode(neighbours) AS found")
            .withColumn(
                "place",
                F.row_number().over(
                    Window.partitionBy("id").orderBy("found.squared", "found.id")
                ),
            )
            .filter(f"place <= {self.k}")
            .groupBy("id")
            .agg(F.collect_list("found").alias("others"))
        )
        merged_sql = (
            "if(others IS NULL, neighbours, sort_array(concat(neighbours, others)))"
        )
        return local_matches.join(remote_matches, "id", "left").selectExpr(
            "id", f"slice({merged_sql}, 1, {self.k}) AS neighbours"
        )

    def search_approximately(
        self, queries: DataFrame, key: str = "id", recall: float = 0.95
    ) -> DataFrame:
        """Run a single-pass approximation of ``search`` that roughly meets or exceeds the target ``recall``.

        Recall is estimated on indexed rows, so it holds for similarly distributed queries. Falls back to forwarding
        queries if overlapping cells would be too large for their tasks, or too small to hold ``k`` neighbours.
        """
        tree = self.blocks.tree
        if (
            len(tree.axis) > 1
            and self.blocks.count.max() == 1
            and tree.n_points.min() > self.k
        ):
            radii = estimate_overlap_margins(
                tree, self.sample, *self._true_pairs(self.sample[:PROBE_ROWS]), recall
            )
            if self._can_lend(radii):
                matches = self._meet(
                    self._first_visits(queries, key),
                    self._lend(radii),
                    APPROXIMATE_RADIUS_FACTOR,
                )
                return matches.selectExpr(
                    "id", f"slice(neighbours, 1, {self.k}) AS neighbours"
                )
        return self.search(queries, key, APPROXIMATE_RADIUS_FACTOR)

    def _true_pairs(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each indexed point in ``probes`` with its exact neighbours, without shuffling the candidates."""
        n_nearest = self.k + 1

        def scan_partition(batches):
            radius = np.full(len(probes), np.inf)
            for batch in (batch.sort_by("id") for batch in batches if batch.num_rows):
                (probe_idx, point_idx, sq_dist), radius = nearest(
                    probes, radius, _to_complete_matrix(batch[FEATURES]), n_nearest
                )
                neighbour_cols = {
                    name: batch[name].take(point_idx) for name in ("id", FEATURES)
                }
                yield pa.record_batch(
                    {"probe": probe_idx.astype(np.int64), "squared": sq_dist}
                    | neighbour_cols
                )

        matches = self.candidates.mapInArrow(
            scan_partition,
            f"probe bigint, squared double, id bigint, {FEATURES} array<double>",
        )
        ranked = matches.withColumn(
            "place",
            F.row_number().over(Window.partitionBy("probe").orderBy("squared", "id")),
        )
        pairs = (
            ranked.filter(f"place > 1 AND place <= {n_nearest}")
            .select("probe", FEATURES)
            .toArrow()
        )
        return probes[pairs["probe"].to_numpy()], to_matrix(pairs[FEATURES])

    def _can_lend(self, radii: np.ndarray) -> bool:
        def find_replica_cells(points):
            return find_cells_within_radius(
                self.blocks.tree, points, radii[assign_cells(self.blocks.tree, points)]
            )[1]

        probes = self.sample[:PROBE_ROWS]
        if len(find_replica_cells(probes)) > MAX_REPLICATION_FACTOR * len(probes):
            return False
        return (
            np.bincount(find_replica_cells(self.sample)).max() / len(self.sample)
            <= self.block_rows / self.n_candidates
        )

    def _lend(self, radii: np.ndarray) -> DataFrame:
        """Replicate each candidate to every ``block`` within the overlap radius set for its cell."""
        blocks = self.blocks

        @F.arrow_udf("array<bigint>")
        def find_replica_blocks(features: pa.Array) -> pa.Array:
            points = to_matrix(features)
            point_idx, block_ids = blocks.within(
                points, radii[assign_cells(blocks.tree, points)]
            )
            return _group_by_query(point_idx, pa.array(block_ids), len(points))

        # explode_outer avoids an inferred empty-array filter, which would evaluate the UDF again.
        return self.candidates.withColumn(
            "lent", F.explode_outer(find_replica_blocks(FEATURES))
        ).withColumn("block", F.zeroifnull("lent"))

    def _first_visits(self, queries: DataFrame, key: str) -> DataFrame:
        assigned_queries = self._locate(
            queries.select(column(key).cast("bigint").alias("id"), FEATURES)
        )
        return assigned_queries.withColumn("radius", F.lit(float("inf")))

    def _locate(self, points: DataFrame) -> DataFrame:
        blocks = self.blocks
        hashed_id = F.expr(keyed_hash(["id"], DEFAULT_SEED, "block"))
        if len(blocks.count) == 1:
            return points.withColumn("block", F.pmod(hashed_id, int(blocks.count[0])))

        @F.arrow_udf("bigint")
        def assign_block(features: pa.Array, hashes: pa.Array) -> pa.Array:
            return pa.array(blocks.home(to_matrix(features), hashes.to_numpy()))

        # A non-nullable join key avoids an inferred null filter, which would evaluate the UDF again.
        return points.withColumn(
            "block", F.zeroifnull(assign_block(FEATURES, hashed_id))
        )

    def _meet(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        reach: float,
        go_on: bool = False,
    ) -> DataFrame:
        """Match each query against its block's candidates. If ``go_on``, also return the blocks to search next."""
        # Safe to broadcast: there is one row per block, and each block represents thousands of rows.
        salt_counts = F.broadcast(
            queries.groupBy("block").agg(
                F.expr(f"ceil(count(1) / {self.lane_rows}) AS n_lanes")
            )
        )
        salt = keyed_index(["id"], DEFAULT_SEED, "lane", F.col("n_lanes"))
        salted_queries = (
            queries.join(salt_counts, "block")
            .withColumn("lane", salt)
            .select(*_TASK_KEYS, "id", FEATURES, "radius")
        )
        salted_candidates = candidates.join(salt_counts, "block").selectExpr(
            "block",
            "explode(sequence(0L, n_lanes - 1)) AS lane",
            "id",
            FEATURES,
            "mark",
        )
        # The search is CPU-bound, so set the partition count explicitly rather than let AQE coalesce by data size.
        slots = get_task_slots(queries.sparkSession)
        n_blocks = int(self.blocks.count.sum())
        n_tasks = max(slots, 4 * min(slots, n_blocks), n_blocks // 4)
        left, right = (
            df.toDF(*df.columns).repartition(n_tasks, *_TASK_KEYS).groupBy(*_TASK_KEYS)
            for df in (salted_queries, salted_candidates)
        )
        blocks, k = self.blocks if go_on else None, self.k

        def match_cogroup(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return _match_block(queries, candidates, k, reach, blocks)

        return left.cogroup(right).applyInArrow(
            match_cogroup,
            f"{_MATCHES_SCHEMA}, {_FORWARDING_SCHEMA}" if go_on else _MATCHES_SCHEMA,
        )


def _to_complete_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    points = to_matrix(features)
    if np.isnan(points).any():
        raise ValueError("Fill the gaps before searching for neighbours")
    return points


def _group_by_query(
    query_idx: np.ndarray, items: pa.Array, n_queries: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(query_idx, np.arange(n_queries + 1)).astype(np.int32), items
    )


def _match_block(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    reach: float,
    blocks: _BlockIndex | None,
) -> pa.Table:
    """Find the ``k + 1`` nearest candidates for each query, then drop self-matches."""
    if not queries.num_rows:
        return pa.table({})
    candidates = candidates.sort_by("id")
    query_points = _to_complete_matrix(queries[FEATURES])
    candidate_points = _to_complete_matrix(candidates[FEATURES]).reshape(
        candidates.num_rows, query_points.shape[1]
    )
    (query_idx, point_idx, sq_dist), radius = nearest(
        query_points, queries["radius"].to_numpy(), candidate_points, k + 1, reach
    )
    ids = candidates["id"].to_numpy()
    marks = candidates["mark"].to_numpy()
    not_self = ids[point_idx] != queries["id"].to_numpy()[query_idx]
    query_idx = query_idx[not_self]
    point_idx = point_idx[not_self]
    sq_dist = sq_dist[not_self]
    matches = pa.StructArray.from_arrays(
        [sq_dist, ids[point_idx], marks[point_idx]], ["squared", "id", "mark"]
    )
    result = {
        "id": queries["id"],
        "neighbours": _group_by_query(query_idx, matches, len(query_points)),
    }
    if blocks is not None:
        query_idx, block_ids = blocks.within(query_points, radius * reach**2)
        is_remote = block_ids != queries["block"][0].as_py()
        next_blocks = _group_by_query(
            query_idx[is_remote], pa.array(block_ids[is_remote]), len(query_points)
        )
        result |= {FEATURES: queries[FEATURES], "radius": radius, "onward": next_blocks}
    return pa.table(result)


def explode_neighbours(found: DataFrame) -> DataFrame:
    """Explode search results into rows of ``id``, 1-based ``neighbour_rank``, ``neighbour_id`` and ``distance``."""
    return found.selectExpr(
        "id", "posexplode(neighbours) AS (place, found)"
    ).selectExpr(
        "id",
        "place + 1 AS neighbour_rank",
        "found.id AS neighbour_id",
        "sqrt(found.squared) AS distance",
    )


def knn_join(df: DataFrame, k: int, key: str = "id", recall: float = 1.0) -> DataFrame:
    """Join each row to its ``k`` nearest other rows by ``features``. The join is approximate if ``recall`` < 1."""
    index = NeighbourIndex.build(df, k, key)
    return explode_neighbours(
        index.search(df, key)
        if recall == 1
        else index.search_approximately(df, key, recall)
    )
