"""Dense networks on the polynomial expansion of a small number of features.

The expanded terms take about 100 times the memory of the features, and MLlib would cache them. This module stores only
the features. Each pass expands small chunks of rows inside the tasks, which return partial loss and gradient sums.

Low-cardinality features, such as indicators, are constant within large groups of rows. They are folded into the first
layer's weights once per group, so only the remaining features need to be expanded per row.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from math import ceil, comb, sqrt
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.batches import PackedBatches
from tabloom.features.expand import PolynomialFeaturesModel
from tabloom.functions.arrays import (
    SCORE,
    validate_feature_count,
    map_matrix,
    iter_row_chunks,
    to_matrix,
)
from tabloom.functions.sql import column
from tabloom.stages import Fitted

# Minimum number of expanded term values that justifies the overhead of a task.
MIN_TASK_TERMS = 5_000_000
BATCHES_PER_BLOCK = 12
# Setting up a group costs about as much as fully expanding this many rows.
GROUP_COST_ROWS = 20

Layers = list[tuple[np.ndarray, np.ndarray]]


def _unpack_layers(weights: np.ndarray, widths: Sequence[int]) -> Layers:
    """Return views of each layer's weight matrix and biases from a flat array in MLlib's layout."""
    segments = np.split(
        weights,
        np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(widths)])[:-1],
    )
    return [
        (segment[:-n_out].reshape(-1, n_out), segment[-n_out:])
        for segment, n_out in zip(segments, widths[1:])
    ]


class _RowGroups(NamedTuple):
    """Rows grouped by all but the ``varying`` features, with the sort ``order`` that makes each group contiguous.

    ``constants`` holds each group's features with the varying ones set to 1; ``values`` holds the varying ones per row.
    """

    varying: tuple[int, ...]
    constants: np.ndarray
    borders: np.ndarray
    values: np.ndarray
    order: np.ndarray


class _PolynomialExpansion:
    """Compute polynomial terms one row group at a time."""

    def __init__(self, poly_model: PolynomialFeaturesModel):
        self.terms = poly_model.terms()
        self.degree = poly_model.degree
        self.interaction_only = poly_model.interaction_only
        self.unscaled, n_terms = replace(
            poly_model, means=None, scales=None
        ).expander(), len(self.terms)
        self.means = (
            np.zeros(n_terms)
            if poly_model.means is None
            else np.array(poly_model.means)
        )
        self.scales = (
            np.ones((n_terms, 1))
            if poly_model.scales is None
            else np.array(poly_model.scales)[:, None]
        )

    def groups(self, features: np.ndarray) -> _RowGroups:
        """Group rows by the lowest-cardinality features, choosing how many (possibly none) to minimise the cost."""
        (n_rows, n_features), degree, interaction_only = (
            features.shape,
            self.degree,
            self.interaction_only,
        )
        ranked_indices = np.argsort(
            [len(np.unique(values)) for values in features.T], kind="stable"
        ).tolist()
        group_ids = np.zeros(n_rows, int)
        best_cost = n_rows * len(self.means)
        varying = ranked_indices
        best_group_ids = group_ids
        for n_fixed, feature in enumerate(ranked_indices, 1):
            group_keys, group_ids = np.unique_inverse(
                group_ids * n_rows + np.unique_inverse(features[:, feature])[1]
            )
            if (
                setup_cost := len(group_keys) * GROUP_COST_ROWS * len(self.means)
            ) >= best_cost:
                break
            n_varying = n_features - n_fixed
            n_terms = (
                sum(comb(n_varying, n) for n in range(degree + 1))
                if interaction_only
                else comb(n_varying + degree, degree)
            )
            if (cost := setup_cost + n_rows * n_terms) < best_cost:
                best_cost = cost
                varying = ranked_indices[n_fixed:]
                best_group_ids = group_ids
        order = np.argsort(best_group_ids, kind="stable")
        varying = sorted(varying)
        boundaries = np.r_[0, np.cumsum(np.bincount(best_group_ids))]
        constants = features[order[boundaries[:-1]]]
        constants[:, varying] = 1
        return _RowGroups(
            tuple(varying),
            constants,
            boundaries,
            np.asfortranarray(features[:, varying][order]),
            order,
        )

    def parts(self, varying: Sequence[int]) -> np.ndarray:
        """Map each term to the index of its varying part in the expansion of the ``varying`` features alone."""
        reduced_terms = self._reduced(varying).terms()
        is_varying = set(varying).__contains__
        index_by_term = {
            tuple(varying[factor] for factor in term): idx
            for idx, term in enumerate(reduced_terms)
        }
        return np.array(
            [index_by_term[tuple(filter(is_varying, term))] for term in self.terms]
        )

    def _reduced(self, varying: Sequence[int]) -> PolynomialFeaturesModel:
        return PolynomialFeaturesModel(
            len(varying), self.degree, self.interaction_only, include_bias=True
        )

    def passes(
        self, groups: _RowGroups, layers: Layers
    ) -> Iterator[tuple[np.ndarray, Layers, Iterator]]:
        """Yield each group's constant factor per term, layers over its varying terms, and chunks of expanded rows."""
        (matrix, biases), reduced_indices = layers[0], self.parts(groups.varying)
        expand = self._reduced(groups.varying).expander()
        order = np.argsort(reduced_indices, kind="stable")
        scaled_weights = matrix * self.scales
        starts = np.flatnonzero(np.diff(reduced_indices[order], prepend=-1))
        unit_weights = np.ascontiguousarray(scaled_weights[order].T)
        biases = biases - self.means @ scaled_weights
        max_width = max(len(starts), *(len(layer_biases) for _, layer_biases in layers))

        def iter_expanded_chunks(start, end):
            for chunk in iter_row_chunks(end - start, 2 * max_width):
                rows = slice(start + chunk.start, min(end, start + chunk.stop))
                yield rows, expand(groups.values[rows])

        spans = list(pairwise(groups.borders))
        for group_slice in iter_row_chunks(len(spans), len(reduced_indices)):
            for factors, span in zip(
                np.ascontiguousarray(self.unscaled(groups.constants[group_slice])),
                spans[group_slice],
            ):
                folded_weights = np.zeros((reduced_indices.max() + 1, len(biases)))
                folded_weights[reduced_indices[order[starts]]] = np.add.reduceat(
                    unit_weights * factors[order], starts, axis=1
                ).T
                yield factors, [
                    (folded_weights, biases),
                    *layers[1:],
                ], iter_expanded_chunks(*span)


def _forward(terms: np.ndarray, layers: Layers) -> tuple[list[np.ndarray], np.ndarray]:
    """Run a forward pass and return each layer's input and the class log-probabilities."""
    inputs = [terms]
    for matrix, biases in layers[:-1]:
        with np.errstate(over="ignore"):
            inputs.append(1 / (1 + np.exp(-biases - inputs[-1] @ matrix)))
    logits = inputs[-1] @ layers[-1][0] + layers[-1][1]
    return inputs, logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _loss_and_gradient(
    block: tuple,
    expansion: _PolynomialExpansion,
    weights: np.ndarray,
    widths: Sequence[int],
) -> np.ndarray:
    """Return a block's total sample weight, weighted loss sum and weighted gradient sum as one flat array."""
    groups, labels, sample_weights = _RowGroups(*block[0]), *block[1:]
    sums = np.zeros(len(weights) + 2)
    reduced_indices = expansion.parts(groups.varying)
    ((term_grad, first_bias_grad), *later_grads), sums[0] = (
        _unpack_layers(sums[2:], widths),
        sample_weights.sum(),
    )
    for factors, layers, chunks in expansion.passes(
        groups, _unpack_layers(weights, widths)
    ):
        folded_grad = np.zeros(layers[0][0].shape)
        for rows, terms in chunks:
            (inputs, log_probs), one_hot = (
                _forward(terms, layers),
                np.eye(widths[-1])[labels[rows]],
            )
            sums[1] -= (sample_weights[rows] @ (one_hot * log_probs)).sum()
            deltas = (np.exp(log_probs) - one_hot) * sample_weights[rows, None]
            for depth, (weight_grad, bias_grad) in reversed(
                list(enumerate([(folded_grad, first_bias_grad), *later_grads]))
            ):
                weight_grad += inputs[depth].T @ deltas
                bias_grad += deltas.sum(axis=0)
                if depth:
                    deltas = (
                        deltas
                        @ layers[depth][0].T
                        * inputs[depth]
                        * (1 - inputs[depth])
                    )
        term_grad += factors[:, None] * folded_grad.take(reduced_indices, axis=0)
    term_grad -= np.outer(expansion.means, first_bias_grad)
    term_grad *= expansion.scales
    return sums


@dataclass(frozen=True)
class TermExamples:
    """Labelled rows stored in blocks for repeated training passes over their polynomial ``terms``."""

    blocks: PackedBatches
    terms: PolynomialFeaturesModel

    @classmethod
    def of(
        cls,
        df: DataFrame,
        label: str,
        poly_model: PolynomialFeaturesModel,
        rows_per_group: int,
    ) -> "TermExamples":
        """Pack rows for training. As in MLlib, the loss is a mean over row groups; a partition's last may be short."""
        labelled_df = df.select(
            validate_feature_count(poly_model.width),
            column(label).cast("int"),
            F.spark_partition_id().alias("part"),
        )
        counts = dict(labelled_df.groupBy("part").count().collect())
        if not counts:
            raise ValueError("There are no rows to fit on")

        expansion = _PolynomialExpansion(poly_model)
        partition_sizes = np.array(
            [counts.get(partition_id, 0) for partition_id in range(max(counts) + 1)]
        )

        def prepare_block(batch):
            groups = expansion.groups(to_matrix(batch.column(0)))
            labels, partition_ids, row_indices = (
                values.to_numpy()[groups.order] for values in batch.columns[1:]
            )
            group_sizes = np.minimum(
                rows_per_group,
                partition_sizes[partition_ids]
                - row_indices // rows_per_group * rows_per_group,
            )
            return tuple(groups._replace(order=None)), labels, 1 / group_sizes

        n_tasks = ceil(
            sqrt(sum(counts.values()) * len(poly_model.terms()) / MIN_TASK_TERMS)
        )
        indexed_df = labelled_df.withColumn(
            "place", F.monotonically_increasing_id() % 2**33
        ).coalesce(n_tasks)
        return cls(
            PackedBatches.of(indexed_df, prepare_block, BATCHES_PER_BLOCK), poly_model
        )

    def loss_and_gradient(
        self, weights: np.ndarray, widths: Sequence[int]
    ) -> tuple[float, np.ndarray]:
        """Compute the network's mean cross-entropy and its gradient in a single pass."""
        aggregate_block = partial(
            _loss_and_gradient,
            expansion=_PolynomialExpansion(self.terms),
            weights=weights,
            widths=widths,
        )
        sums = self.blocks.reduce(aggregate_block, np.add)
        return sums[1] / sums[0], sums[2:] / sums[0]


@dataclass
class PolynomialNetworkModel(Fitted):
    """A network on polynomial ``terms`` that predicts the probability of class 1, or each class if ``all_classes``."""

    terms: PolynomialFeaturesModel
    widths: list[int]
    weights: list[float]
    all_classes: bool = False

    def _transform(self, df: DataFrame) -> DataFrame:
        expansion = _PolynomialExpansion(self.terms)
        layers = _unpack_layers(np.array(self.weights), self.widths)
        class_selector, return_type = (
            (slice(None), "array<double>") if self.all_classes else (1, "double")
        )
        n_classes = self.widths[-1]

        def predict_proba(features):
            groups = expansion.groups(features)
            log_probs = np.empty((len(features), n_classes))
            for _, folded_layers, chunks in expansion.passes(groups, layers):
                for rows, terms in chunks:
                    log_probs[groups.order[rows]] = _forward(terms, folded_layers)[1]
            return np.exp(log_probs[:, class_selector])

        return df.withColumn(
            SCORE,
            map_matrix(
                validate_feature_count(self.terms.width), predict_proba, return_type
            ),
        )
