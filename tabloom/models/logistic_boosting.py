"""Gradient boosting with logistic loss, on binned rows stored in blocks at about one byte per feature.

Fits on multiple subsets of a table, such as validation splits, share all scans and passes. Each fit still derives its
bins, samples and trees from its own rows only.
"""

import pickle
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter, or_

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.arrays import (
    FEATURES,
    SCORE,
    validate_feature_count,
    get_feature_count,
    map_matrix,
    to_matrix,
)
from tabloom.functions.sql import column
from tabloom.models.histogram_trees import (
    BLOCK_ROWS,
    EPSILON,
    Rows,
    Tree,
    TreeGrower,
    grow_trees,
)
from tabloom.models.tree_draws import sample_row_ids
from tabloom.runtime import get_shared_folder
from tabloom.stages import Fitted

MIN_BINNING_ROWS = 10_000
TREES_PER_CHECKPOINT = 25

_LOG_TWO = 6.93147180369123816490e-01, 1.90821492927058770002e-10
_EXP_SERIES = (
    4.13813679705723846039e-08,
    -1.65339022054652515390e-06,
    6.61375632143793436117e-05,
    -2.77777777770155933842e-03,
    1.66666666666666019037e-01,
)


def _portable_exp(x: np.ndarray) -> np.ndarray:
    """Compute exp(x) bit-identically on every platform, since the last bit breaks ties between equally good splits."""
    exponent = np.trunc(x / np.log(2) + np.copysign(0.5, x))
    high = x - exponent * _LOG_TWO[0]
    low = exponent * _LOG_TWO[1]
    remainder = high - low
    correction = remainder - remainder * remainder * np.polyval(
        _EXP_SERIES, remainder * remainder
    )
    with np.errstate(over="ignore"):
        return np.ldexp(
            1 - ((low - remainder * correction / (2 - correction)) - high),
            exponent.astype(np.int32),
        )


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, n_bins: int
) -> np.ndarray:
    """Return the midpoints between sampled values that split them into bins of roughly equal weight."""
    distinct, inverse = np.unique_inverse(values[values != 0])
    counts = np.bincount(inverse, weights[values != 0]).astype(float)
    if (zero_weight := expected_weight - counts.sum()) > EPSILON * len(inverse) * 100:
        idx = np.searchsorted(distinct, 0)
        distinct = np.insert(distinct, idx, 0)
        counts = np.insert(counts, idx, zero_weight)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    cumulative_counts = np.cumsum(counts).tolist()
    edge_indices = []
    target = stride = expected_weight / n_bins
    for idx in range(len(midpoints)):
        if abs(cumulative_counts[idx] - target) < abs(
            cumulative_counts[idx + 1] - target
        ):
            edge_indices.append(idx)
            target += stride
    return midpoints[edge_indices]


@dataclass(frozen=True)
class LabelledRows:
    """Rows of ``features``, a 0/1 ``label`` and ``in_<fit>`` flags, with each fit's row count per partition."""

    rows: DataFrame
    width: int
    n_rows: int
    sizes: Sequence[Mapping[int, int]]
    n_positive: Sequence[int]

    @classmethod
    def of(
        cls, df: DataFrame, label: str, subsets: Sequence[Column] = ()
    ) -> "LabelledRows":
        """Build the training rows for one fit per condition in ``subsets``, or for a single fit on all rows."""
        subsets = subsets or [F.lit(True)]
        flags = [
            subset.eqNullSafe(True).alias(f"in_{fit}")
            for fit, subset in enumerate(subsets)
        ]
        df = df.filter(reduce(or_, subsets))
        n_features = get_feature_count(df)
        features = (
            validate_feature_count(n_features).cast("array<double>").alias(FEATURES)
        )
        labelled_df = df.select(
            features, column(label).cast("double").alias("label"), *flags
        )
        count_exprs = (
            F.array(
                *(
                    F.expr(f"count_if(in_{fit} AND {condition})")
                    for fit in range(len(subsets))
                )
            )
            for condition in ("true", "label = 0", "label = 1")
        )
        counts_df = (
            labelled_df.withColumn("part", F.spark_partition_id())
            .groupBy("part")
            .agg(F.count("*"), *count_exprs)
        )
        partition_ids, totals, sizes, negatives, positives = zip(*counts_df.collect())
        if not np.sum(sizes, axis=0).all():
            raise ValueError("There are no rows to fit on")
        if np.sum(negatives) + np.sum(positives) < np.sum(sizes):
            raise ValueError("Labels must be 0 or 1")
        sizes = [dict(zip(partition_ids, fit_sizes)) for fit_sizes in zip(*sizes)]
        return cls(
            labelled_df,
            n_features,
            sum(totals),
            sizes,
            np.sum(positives, axis=0).tolist(),
        )

    def count(self, fit: int) -> int:
        """Return the row count of the given fit."""
        return sum(self.sizes[fit].values())

    def cuts(
        self, max_bins: int, positive_weight: float, seed: int
    ) -> list[list[np.ndarray]]:
        """Compute bin edges per fit and feature, from a sample whose size depends only on the number of bins."""
        counts = [self.count(fit) for fit in range(len(self.sizes))]
        fractions = [
            min(1.0, max(min(max_bins, n_rows) ** 2, MIN_BINNING_ROWS) / n_rows)
            for n_rows in counts
        ]
        samples = self._samples(fractions, seed)
        bin_edges = []
        for fit, (n_rows, n_positive, fraction) in enumerate(
            zip(counts, self.n_positive, fractions)
        ):
            sample, n_bins = samples.filter(samples["fit"].to_numpy() == fit), min(
                max_bins, n_rows
            )
            weights = np.where(sample["label"].to_numpy(), positive_weight, 1.0)
            expected_weight = fraction * (
                n_rows - n_positive + positive_weight * n_positive
            )
            bin_edges.append(
                [
                    _compute_bin_edges(values, weights, expected_weight, n_bins)
                    for values in to_matrix(sample[FEATURES]).T
                ]
            )
        return bin_edges

    def _samples(self, fractions: Sequence[float], seed: int) -> pa.Table:
        """Sample a fraction of the rows of each ``fit``, selecting them by their position within that fit."""
        sampled_ids = [
            sample_row_ids(sizes, fraction, seed) if fraction < 1 else None
            for sizes, fraction in zip(self.sizes, fractions)
        ]

        def sample_partition(batches):
            n_seen = [0] * len(sampled_ids)
            for batch in (batch for batch in batches if batch.num_rows):
                for fit, row_ids in enumerate(sampled_ids):
                    indices = np.flatnonzero(
                        batch[f"in_{fit}"].to_numpy(zero_copy_only=False)
                    )
                    first_id, n_seen[fit] = (batch["part"][0].as_py() << 33) + n_seen[
                        fit
                    ], n_seen[fit] + len(indices)
                    if row_ids is not None:
                        indices = indices[
                            np.sort(
                                row_ids[
                                    (row_ids >= first_id)
                                    & (row_ids < first_id + len(indices))
                                ]
                            )
                            - first_id
                        ]
                    yield batch.select([FEATURES, "label"]).take(indices).append_column(
                        "fit", np.full(len(indices), fit)
                    )

        df = self.rows.withColumn("part", F.spark_partition_id())
        return df.mapInArrow(
            sample_partition, f"{FEATURES} array<double>, label double, fit bigint"
        ).toArrow()

    def binned(
        self,
        bin_edges: Sequence[Sequence[np.ndarray]],
        bin_dtype: np.dtype,
        row_share: float,
        seeds: Sequence[int],
    ) -> RDD:
        """Return blocks of (bins by feature, labels, sampling mask with one bit per seed, zero margins, fit index)."""
        # Search each value once in the merged edges of all fits, then map it to each fit's bin with a lookup table.
        merged_edges = [
            np.unique(np.concatenate(feature_edges))
            for feature_edges in zip(*bin_edges)
        ]
        lookups = [
            [
                np.r_[np.searchsorted(edges, merged), len(edges)].astype(bin_dtype)
                for edges, merged in zip(fit_edges, merged_edges)
            ]
            for fit_edges in bin_edges
        ]

        def encode_batch(batch):
            columns = np.ascontiguousarray(to_matrix(batch[FEATURES]).T)
            labels = batch["label"].to_numpy() == 1
            if not np.isfinite(columns).all():
                raise ValueError("Features must not be null, NaN or infinite")
            merged_bins = [
                np.searchsorted(*pair) for pair in zip(merged_edges, columns)
            ]
            encoded_by_fit = []
            for fit, tables in enumerate(lookups):
                indices = np.flatnonzero(
                    batch[f"in_{fit}"].to_numpy(zero_copy_only=False)
                )
                encoded_by_fit.append(
                    (
                        np.array(list(map(np.take, tables, merged_bins))).take(
                            indices, axis=1
                        ),
                        labels.take(indices),
                    )
                )
            return np.packbits(to_matrix(batch["drawn"]), axis=1).T, *encoded_by_fit

        def pack_blocks(batches):
            non_empty_batches = (batch for batch in batches if batch.num_rows)
            unused_masks = [[]] * len(lookups)
            for _, block_batches in groupby(
                non_empty_batches, lambda batch: batch["place"][0].as_py() // BLOCK_ROWS
            ):
                masks, *encoded_by_fit = zip(*map(encode_batch, block_batches))
                for fit, encoded in enumerate(encoded_by_fit):
                    bins, labels = (
                        np.concatenate(arrays, axis=-1) for arrays in zip(*encoded)
                    )
                    # A fit's n-th row uses the partition's n-th random draw, regardless of the rows in other fits.
                    sample_mask, *unused_masks[fit] = np.hsplit(
                        np.hstack([*unused_masks[fit], *masks]), [len(labels)]
                    )
                    yield pa.record_batch(
                        {
                            "block": [
                                pickle.dumps(
                                    (bins, labels, sample_mask.copy(), 0.0, fit)
                                )
                            ]
                        }
                    )

        get_shared_folder(self.rows.sparkSession)
        sample_flags = F.array(*(F.rand(seed + 1) < row_share for seed in seeds))
        df = self.rows.withColumns(
            {"drawn": sample_flags, "place": F.monotonically_increasing_id()}
        )
        return df.mapInArrow(pack_blocks, "block binary").rdd.map(
            lambda row: pickle.loads(row.block)
        )


def _compute_pseudo_residuals(block: tuple, number: int) -> tuple[int, Rows]:
    """Return the fit index and a tree's sampled rows. Targets are -1/1 labels for tree 0, then negative gradients."""
    bins, labels, sample_mask, margins, fit = block
    indices = np.flatnonzero(sample_mask[number // 8] & 128 >> number % 8 > 0)
    signs = 2.0 * labels.take(indices) - 1
    targets = (
        4 * signs / (1 + _portable_exp(2 * signs * margins.take(indices)))
        if number
        else signs
    )
    return fit, (
        bins.take(indices, axis=1),
        signs > 0,
        targets,
        np.zeros(len(indices), np.uint8),
    )


def _update_margins(block: tuple, trees: Sequence[Tree]) -> tuple:
    bins, labels, sample_mask, margins, fit = block
    return (
        bins,
        labels,
        sample_mask,
        margins + trees[fit].value.take(trees[fit].leaves(bins)),
        fit,
    )


def fit_boosted_trees(
    spark: SparkSession,
    blocks: RDD,
    n_rows: int,
    growers: Sequence[TreeGrower],
    learning_rate: float,
    seeds: Sequence[int],
) -> list[list[Tree]]:
    """Train one tree per fit and seed on ``n_rows`` rows in binned ``blocks``. Values include the learning rate."""
    # A single-block table has nothing to merge, so each tree takes one task instead of one job per level.
    is_single_block = blocks.getNumPartitions() == 1 and n_rows <= BLOCK_ROWS
    if is_single_block and len(growers) > 1:
        blocks = blocks.keyBy(itemgetter(-1)).partitionBy(len(growers), int).values()

    def fit_round(residuals_rdd, seed):
        if not is_single_block:
            return grow_trees(spark, residuals_rdd, growers, seed)
        trees_rdd = residuals_rdd.map(
            lambda block: tuple(growers[block[0]].grow_in_place(block[1], seed))
        )
        return [Tree(*fields) for fields in trees_rdd.collect()]

    rounds, persisted_rdds = [], []
    try:
        for round_idx, seed in enumerate(seeds):
            blocks = (
                blocks.map(partial(_update_margins, trees=rounds[-1]))
                if rounds
                else blocks
            )
            persisted_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if round_idx and round_idx % TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
                blocks.count()
            trees = fit_round(
                blocks.map(partial(_compute_pseudo_residuals, number=round_idx)), seed
            )
            rounds.append(
                [tree._replace(value=tree.value * learning_rate) for tree in trees]
                if round_idx
                else trees
            )
            if round_idx:
                persisted_rdds.pop(0).unpersist()
    finally:
        for blocks in persisted_rdds:
            blocks.unpersist()
    return list(map(list, zip(*rounds)))


@dataclass
class LogisticTrees(Fitted):
    """Score rows with the probability of class 1. Trees are ``Tree`` fields as lists, with feature-value thresholds."""

    width: int
    trees: list[list[list]]

    @classmethod
    def of(
        cls, trees: Sequence[Tree], bin_edges: Sequence[np.ndarray]
    ) -> "LogisticTrees":
        """Build a model from trees trained on bins, converting their splits to feature values using ``bin_edges``."""
        padded_length = max(map(len, bin_edges)) + 2
        thresholds = np.array(
            [
                np.pad(edges, (0, padded_length - len(edges)), constant_values=np.inf)
                for edges in bin_edges
            ]
        )
        converted_trees = (
            tree._replace(cut=thresholds[tree.feature, tree.cut]) for tree in trees
        )
        return cls(
            len(bin_edges),
            [[field.tolist() for field in tree] for tree in converted_trees],
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        trees = [
            Tree(*map(np.array, tree, (np.int32, np.int32, float, float)))
            for tree in self.trees
        ]

        def predict_proba(features):
            columns = np.ascontiguousarray(features.T, float)
            columns = np.where(np.isnan(columns), np.inf, columns)
            margins = sum(tree.value.take(tree.leaves(columns)) for tree in trees)
            return 1 - 1 / (1 + _portable_exp(2 * margins))

        return df.withColumn(
            SCORE,
            map_matrix(validate_feature_count(self.width), predict_proba, "double"),
        )
