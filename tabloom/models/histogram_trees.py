"""Histogram-based regression trees. Each pass over the data grows one tree level for several fits at once.

A task builds histograms only for the nodes whose rows it holds, and finds the best split locally if it holds all of a
node's rows. Only the remaining, partial histograms are sent over the network. Once there are too many, the rows are
repartitioned to co-locate small nodes, so a deep tree costs about one shuffle instead of one histogram per node and
partition.

Large tables use histogram subtraction: only the smaller sibling is aggregated, and the larger sibling's histogram is
obtained by subtracting that result from the parent's.
"""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from tabloom.batches import MERGE_FAN_IN
from tabloom.models.tree_draws import sample_feature_subsets, generate_seeds
from tabloom.runtime import map_concurrently

BLOCK_ROWS = 1 << 17
MAX_TRANSFERRED_BINS = 1 << 15
# If a pass could send more bins than this to the driver, merge them on the executors first.
MAX_COLLECTED_BINS = 1 << 23
MAX_BUNDLE_BINS = 128
# A shuffle is not worth its cost when fewer levels than this remain.
MIN_LEVELS_AFTER_SHUFFLE = 3
# Smaller nodes are cheap to aggregate directly, and are sensitive to rounding error in their ancestors' histograms.
MIN_SUBTRACTION_ROWS = 1 << 12
# For a node that meets both thresholds, a full column scan is faster than per-row lookups.
MIN_SCAN_FRACTION = 1 / 32
MIN_SCAN_ROWS = 1 << 10
EPSILON = np.finfo(float).eps

# A block of rows: bin indices by feature, binary labels, targets, and the ID of a node that each row has reached.
Rows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# Statistics are always four sums: weights, weighted targets, weighted squared targets, and row count.
_SPLIT_DTYPE = np.dtype(
    [
        ("node", int),
        ("gain", float),
        ("feature", int),
        ("bin", int),
        ("sides", float, (2, 4)),
    ]
)


class Tree(NamedTuple):
    """Array-backed tree. Rows go to ``left + 1`` if ``feature`` exceeds ``cut``. Leaves point to themselves."""

    left: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def leaves(
        self, columns: np.ndarray, start_nodes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf ID of each row, given a matrix of shape ``(n_features, n_rows)``."""
        flat_values = columns.ravel()
        n_rows = columns.shape[1]
        left = self.left.astype(int)
        offsets = self.feature.astype(int) * n_rows
        leaves, rows = (
            (start_nodes, np.arange(n_rows))
            if start_nodes is not None and start_nodes.any()
            else self._swept(columns)
        )
        leaves = leaves.astype(int)
        nodes = leaves.take(rows)
        while len(rows):
            left_children = left.take(nodes)
            is_active = left_children != nodes
            if 2 * np.count_nonzero(is_active) <= len(rows):
                leaves[rows] = nodes
                rows = rows[is_active]
                nodes = nodes[is_active]
                left_children = left_children[is_active]
            nodes = left_children + (
                flat_values.take(offsets.take(nodes) + rows) > self.cut.take(nodes)
            )
        return leaves

    def _swept(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route rows from the root using full column scans, stopping at the first leaf or small node.

        Return each row's node ID and the indices of the rows that have not reached a leaf.
        """
        n_rows = columns.shape[1]
        node_type = np.min_scalar_type(len(self.left)).type
        node_ids = np.zeros(n_rows, node_type)
        is_active = np.zeros(n_rows, bool)
        stack = [(0, np.ones(n_rows, bool))]
        min_rows = max(MIN_SCAN_ROWS, MIN_SCAN_FRACTION * n_rows)
        while stack:
            node, node_mask = stack.pop()
            if (left := self.left[node]) != node:
                if np.count_nonzero(node_mask) >= min_rows:
                    right_mask = node_mask & (
                        columns[self.feature[node]] > self.cut[node]
                    )
                    stack += (left, node_mask ^ right_mask), (left + 1, right_mask)
                    continue
                is_active |= node_mask
            node_ids += node_mask.view(np.uint8) * node_type(node)
        return node_ids, np.flatnonzero(is_active)


def _variance(
    weight: np.ndarray, target_sum: np.ndarray, sum_squares: np.ndarray, _: np.ndarray
) -> np.ndarray:
    weight = np.where(weight == 0, np.inf, weight)
    return (sum_squares - target_sum * target_sum / weight) / weight


def _merge_summaries(
    first: tuple[list, dict], second: tuple[list, dict]
) -> tuple[list, dict]:
    return first[0] + second[0], first[1] | {
        node: first[1].get(node, 0) + sums for node, sums in second[1].items()
    }


def _take_rows(rows: Rows, indices: np.ndarray) -> Rows:
    return tuple(array.take(indices, axis=-1) for array in rows)


def _concatenate_rows(chunks) -> Rows:
    ordered = [rows for _, rows in sorted(chunks, key=lambda chunk: chunk[0])]
    return tuple(np.concatenate(columns, axis=-1) for columns in zip(*ordered))


@dataclass(frozen=True)
class TreeGrower:
    """Grow trees on features with ``n_bins`` bins each, randomly sampling ``n_features`` features per node.

    Floating-point rounding breaks ties between equally good splits. Unless ``large`` is set, sums are accumulated row
    by row as in MLlib, so that both choose the same split.
    """

    n_bins: tuple[int, ...]
    n_features: int
    max_depth: int
    min_leaf_rows: int
    min_gain: float
    positive_weight: float
    large: bool

    @property
    def bin_type(self) -> np.dtype:
        return np.min_scalar_type(max(self.n_bins))

    def bundles(self) -> list[list[int]]:
        """Group low-cardinality features into bundles, each aggregated in one pass as a joint histogram."""
        bundles = []
        for feature in np.argsort(self.n_bins, kind="stable").tolist():
            if (
                self.large
                and bundles
                and prod(self.n_bins[f] for f in [*bundles[-1], feature])
                <= MAX_BUNDLE_BINS
            ):
                bundles[-1].append(feature)
            else:
                bundles.append([feature])
        return bundles

    def grow_in_place(self, block: Rows, seed: int) -> Tree:
        """Grow a tree locally from a single block that holds all the training rows."""
        state = _Growth(self, seed)
        while state.level:
            state.split(*state.level.summary(block))
        return state.tree


def grow_trees(
    spark: SparkSession, blocks: RDD, growers: Sequence[TreeGrower], seed: int
) -> list[Tree]:
    """Grow one tree per grower, maximising the reduction in target variance at each split.

    ``blocks`` is an RDD of ``(fit_id, Rows)`` pairs, where ``fit_id`` is an index into ``growers``.
    """
    states = {fit_id: _Growth(grower, seed) for fit_id, grower in enumerate(growers)}

    def finish_tree(fit_id):
        state, fit_blocks = states[fit_id], blocks
        with ExitStack() as shuffle_cleanup:
            while state.level:
                fit_blocks, state.crowded = (
                    state.level.gathered(fit_blocks, fit_id),
                    False,
                )
                shuffle_cleanup.callback(
                    fit_blocks.persist(StorageLevel.MEMORY_AND_DISK).unpersist
                )
                _grow_until_shuffle_needed(fit_blocks, {fit_id: state})

    with ExitStack() as cleanup:
        cleanup.callback(blocks.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
        _grow_until_shuffle_needed(blocks, states)
        map_concurrently(
            spark,
            finish_tree,
            [fit_id for fit_id, state in states.items() if state.level],
        )
    return [state.tree for state in states.values()]


def _grow_until_shuffle_needed(blocks: RDD, states: Mapping[int, "_Growth"]) -> None:
    """Grow all trees by one level per pass, until each is complete or needs its rows repartitioned."""
    while levels := {
        fit_id: state.level
        for fit_id, state in states.items()
        if state.level and not state.crowded
    }:
        local_splits, merged_histograms = _summarise_levels(blocks, levels)
        for fit_id in levels:
            histograms = {
                node_idx: sums
                for (key, node_idx), sums in merged_histograms.items()
                if key == fit_id
            }
            states[fit_id].split(
                [splits for key, splits in local_splits if key == fit_id], histograms
            )


def _summarise_levels(blocks: RDD, levels: Mapping[int, "_Level"]) -> tuple[list, dict]:
    """Aggregate the block summaries for one level per fit, keying each entry by its fit ID."""

    def summarise_partition(partition):
        for fit_id, block in partition:
            if fit_id in levels:
                local_splits, histograms = levels[fit_id].summary(block)
                yield [(fit_id, splits) for splits in local_splits], {
                    (fit_id, node_idx): sums for node_idx, sums in histograms.items()
                }

    n_tasks = blocks.getNumPartitions()
    summaries = blocks.mapPartitions(summarise_partition)
    n_bins = sum(
        (len(level.nodes) - len(level.derived)) * sum(level.grower.n_bins)
        for level in levels.values()
    )
    merge_on_driver = n_tasks <= MERGE_FAN_IN and (
        n_tasks * len(levels) <= MERGE_FAN_IN or n_tasks * n_bins <= MAX_COLLECTED_BINS
    )
    return (
        summaries.reduce(_merge_summaries)
        if merge_on_driver
        else summaries.treeReduce(_merge_summaries)
    )


class _Growth:
    """Training state for one ``tree``.

    ``level`` is the next level to aggregate, or None once the tree is complete. If ``crowded`` is set, the rows should
    be repartitioned first.
    """

    def __init__(self, grower: TreeGrower, seed: int):
        self._grower = grower
        self._seed = seed
        self._levels_left = grower.max_depth
        self._n_drawn = 1
        self.tree = self._leaves(0, np.zeros(1))
        self.crowded = False
        self._inherited = {}
        self.level = _Level(
            grower,
            self.tree._replace(value=None),
            np.zeros(1, int),
            None,
            generate_seeds(seed, 1),
            {},
        )

    def split(self, local_splits: list, merged_histograms: dict) -> None:
        """Split the current level's nodes using the merged block summaries, then advance to their children."""
        level, tree = self.level, self.tree
        histograms = {
            node_idx: sums
            for node_idx, sums in merged_histograms.items()
            if node_idx < len(level.seeds)
        }
        for node_idx, sibling_idx in level.derived.items():
            difference = self._inherited[node_idx] - merged_histograms[sibling_idx]
            histograms[node_idx] = np.where(difference[3] > 0, difference, 0)
        splits = level.splits(local_splits, histograms)
        if level.sums is None and len(splits):
            weight, target_sum, *_ = splits["sides"][0].sum(axis=0)
            tree.value[0] = target_sum / weight
        splits = splits[(splits["gain"] > 0) & (self._levels_left > 0)]
        parents = level.nodes[splits["node"]]
        sums = splits["sides"].reshape(-1, 4).T
        first_child = len(tree.left)
        tree = Tree(
            *map(
                np.concatenate, zip(tree, self._leaves(first_child, sums[1] / sums[0]))
            )
        )
        tree.left[parents] = first_child + 2 * np.arange(len(splits))
        tree.feature[parents], tree.cut[parents] = splits["feature"], splits["bin"]
        self.tree, self.level, self._levels_left = tree, None, self._levels_left - 1
        n_transferred_bins = len(histograms) * sum(self._grower.n_bins)
        self.crowded = (
            n_transferred_bins > MAX_TRANSFERRED_BINS
            and self._levels_left >= MIN_LEVELS_AFTER_SHUFFLE
        )
        if self._levels_left > 0:
            self._descend(
                first_child,
                sums,
                [histograms.get(node_idx) for node_idx in splits["node"].tolist()],
            )

    def _descend(
        self,
        first: int,
        sums: np.ndarray,
        parent_histograms: Sequence[np.ndarray | None],
    ) -> None:
        """Build the next level from the sibling pairs starting at node ``first``, using any known parent histograms."""
        # Assign feature sampling seeds in reverse node order.
        impure = np.flatnonzero(abs(_variance(*sums)) >= EPSILON)[::-1]
        seeds = generate_seeds(self._seed, self._n_drawn + len(impure))[self._n_drawn :]
        sizes = sums[3]
        can_split = sizes[impure] >= 2 * self._grower.min_leaf_rows
        child_to_idx = {
            child: node_idx for node_idx, child in enumerate(impure[can_split].tolist())
        }
        derived = {}
        self._n_drawn, self._inherited = self._n_drawn + len(impure), {}
        for child in impure[
            can_split & (sizes[impure] >= MIN_SUBTRACTION_ROWS) & self._grower.large
        ].tolist():
            sibling = child ^ 1
            histogram = parent_histograms[child // 2]
            if histogram is not None and (sizes[child], child) > (
                sizes[sibling],
                sibling,
            ):
                derived[child_to_idx[child]] = child_to_idx.setdefault(
                    sibling, len(child_to_idx)
                )
                self._inherited[child_to_idx[child]] = histogram
        if child_to_idx:
            children = np.array(list(child_to_idx))
            structure = self.tree._replace(value=None)
            self.level = _Level(
                self._grower,
                structure,
                first + children,
                sums[:, children],
                seeds[can_split],
                derived,
            )

    def _leaves(self, first: int, values: np.ndarray) -> Tree:
        features = np.zeros(len(values), np.min_scalar_type(len(self._grower.n_bins)))
        thresholds = np.full(
            len(values), max(self._grower.n_bins), self._grower.bin_type
        )
        return Tree(
            np.arange(first, first + len(values), dtype=np.int32),
            features,
            thresholds,
            values,
        )


@dataclass(frozen=True)
class _Level:
    """The candidate ``nodes`` to split next, with their ``sums`` (None for the root) and feature sampling seeds.

    ``derived`` maps the index of each node computed by histogram subtraction to its sibling's index. Siblings that are
    needed only for subtraction come last and have no seed.
    """

    grower: TreeGrower
    tree: Tree
    nodes: np.ndarray
    sums: np.ndarray | None
    seeds: np.ndarray
    derived: Mapping[int, int]

    def splits(self, split_batches: list, histograms: dict) -> np.ndarray:
        """Return each node's best split from the merged block summaries, ordered by index in ``nodes``."""
        if histograms:
            split_batches = [
                *split_batches,
                self._best(
                    np.array(list(histograms)),
                    np.stack(list(histograms.values()), axis=1),
                ),
            ]
        splits = np.concatenate(split_batches)
        return splits[np.argsort(splits["node"])]

    def gathered(self, blocks: RDD, fit_id: int) -> RDD:
        """Repartition this level's rows by node into balanced blocks. Only nodes larger than a block span several."""
        sizes = self.sums[3].astype(int)
        n_tasks = blocks.getNumPartitions()
        block_size = min(BLOCK_ROWS, -(-sizes.sum() // n_tasks))
        start_blocks = (np.cumsum(sizes) - sizes) // block_size
        block_counts = -(-sizes // block_size)

        def assign_blocks(partition_id, partition):
            for block_idx, block in enumerate(
                block for key, block in partition if key == fit_id
            ):
                rows, node_indices = replace(self, derived={})._open(block)
                block_ids = (
                    start_blocks[node_indices]
                    + np.arange(len(node_indices)) % block_counts[node_indices]
                )
                order = np.argsort(block_ids, kind="stable")
                unique_ids, starts = np.unique(block_ids[order], return_index=True)
                for block_id, row_indices in zip(
                    unique_ids.tolist(), np.split(order, starts[1:])
                ):
                    yield block_id, (
                        (partition_id, block_idx),
                        _take_rows(rows, row_indices),
                    )

        grouped = blocks.mapPartitionsWithIndex(assign_blocks).groupByKey(n_tasks, int)
        return grouped.values().map(lambda chunks: (fit_id, _concatenate_rows(chunks)))

    def _open(self, block: Rows) -> tuple[Rows, np.ndarray]:
        """Return the rows that belong to directly aggregated nodes, and each row's index into ``nodes``."""
        bins, labels, targets, start_nodes = block
        node_ids = self.tree.leaves(bins, start_nodes)
        node_to_idx = np.full(len(self.tree.left), -1)
        node_to_idx[self.nodes] = np.arange(len(self.nodes))
        node_to_idx[self.nodes[list(self.derived)]] = -1
        rows = (bins, labels, targets, node_ids)
        is_active = (node_to_idx >= 0).take(node_ids)
        *rest, node_ids = (
            rows if is_active.all() else _take_rows(rows, np.flatnonzero(is_active))
        )
        return (*rest, node_ids.astype(np.int32)), node_to_idx.take(node_ids)

    def summary(self, block: Rows) -> tuple[list, dict]:
        """Return the best splits for nodes fully contained in the block, and partial histograms for the others."""
        ((features, labels, targets, _), node_indices), grower = (
            self._open(block),
            self.grower,
        )
        sizes = np.bincount(node_indices, minlength=len(self.nodes))
        positive_weight = grower.positive_weight
        present = np.flatnonzero(sizes)
        slots = (np.cumsum(sizes > 0) - 1).take(node_indices)
        # Pack targets and their squares into the real and imaginary parts to sum both in one pass.
        terms = targets.astype(complex)
        positives = np.flatnonzero(labels & (positive_weight != 1))
        terms.real[positives] *= positive_weight
        terms.imag = terms.real * targets
        offsets = np.cumsum([0, *grower.n_bins])
        offset_cache = {}
        histograms = np.empty((len(present), 4, offsets[-1]))
        for bundle in grower.bundles():
            shape = [grower.n_bins[feature] for feature in bundle]
            codes = features[bundle[0]]
            for feature in bundle[1:]:
                codes = codes * grower.n_bins[feature] + features[feature]
            if (n_codes := prod(shape)) not in offset_cache:
                offset_cache = {n_codes: slots * n_codes}
            flat_bins, totals = offset_cache[n_codes] + codes, np.zeros(
                len(present) * n_codes, complex
            )
            np.add.at(totals, flat_bins, terms)
            n_rows, n_positive = (
                np.bincount(bins, minlength=len(totals))
                for bins in (flat_bins, flat_bins.take(positives))
            )
            sums = np.array(
                [
                    n_rows - n_positive + positive_weight * n_positive,
                    totals.real,
                    totals.imag,
                    n_rows,
                ]
            )
            for i, feature in enumerate(bundle):
                sums = sums.reshape(4, len(present), shape[i], prod(shape[i + 1 :]))
                histograms[:, :, offsets[feature] : offsets[feature + 1]] = sums.sum(
                    axis=3
                ).swapaxes(0, 1)
                sums = sums.sum(axis=2)
        is_local = sizes == (-1 if self.sums is None else self.sums[3])
        is_local[list(self.derived.values())] = False
        is_local = is_local[present]
        partial_histograms = {
            int(present[slot]): histograms[slot].copy()
            for slot in np.flatnonzero(~is_local)
        }
        return [
            self._best(present[is_local], histograms[is_local].swapaxes(0, 1))
        ], partial_histograms

    def _best(self, node_indices: np.ndarray, histograms: np.ndarray) -> np.ndarray:
        """Return each node's highest-gain split among its sampled features. Ties go to the feature sampled first."""
        grower = self.grower
        slots = np.arange(len(node_indices))
        best = np.zeros((len(grower.n_bins), len(node_indices)), _SPLIT_DTYPE)
        if not len(node_indices):
            return best[0]
        parent_impurity = (
            None if self.sums is None else _variance(*self.sums[:, node_indices])
        )
        for feature, (start, end) in enumerate(
            pairwise(np.cumsum([0, *grower.n_bins]))
        ):
            left = histograms[:, :, start:end].cumsum(axis=2)
            right = left[:, :, -1:] - left
            if parent_impurity is None and end - start > 1:
                parent_impurity = _variance(*(left + right)[:, :, 0])
            weight = left[0] + right[0]
            gains = 0 if parent_impurity is None else parent_impurity[:, None]
            gains = (
                gains
                - left[0] / weight * _variance(*left)
                - right[0] / weight * _variance(*right)
            )
            gains[
                (np.minimum(left[3], right[3]) < grower.min_leaf_rows)
                | (gains < grower.min_gain)
            ] = -np.inf
            bins, splits = gains.argmax(axis=1), best[feature]
            splits["node"], splits["gain"], splits["feature"], splits["bin"] = (
                node_indices,
                gains[slots, bins],
                feature,
                bins,
            )
            splits["sides"][:, 0], splits["sides"][:, 1] = (
                left[:, slots, bins].T,
                right[:, slots, bins].T,
            )
        sampled_features = sample_feature_subsets(
            self.seeds[node_indices], len(grower.n_bins), grower.n_features
        )
        return best[
            sampled_features[
                slots, best["gain"][sampled_features, slots[:, None]].argmax(axis=1)
            ],
            slots,
        ]
