"""Toxicity classifier with a counterfactual fairness penalty on identity terms.

Abusive text often mentions an identity group, so a standard classifier learns to flag the identity term itself, even
in neutral text. Here every labelled sentence with an identity term is paired with copies that mention other groups, and
the squared logit difference is added to the loss (counterfactual logit pairing; Garg et al., 2019).

The model is a language-agnostic logistic regression on binary word and word-prefix features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.draws import DEFAULT_SEED
from tabloom.llm.blocks import BLOCK_SCHEMA, Shards, bundles, sum_blocks
from tabloom.llm.corpus import sample_labelled_texts, select_texts
from tabloom.llm.identity_terms import IDENTITY_TERMS, IdentityTermSwapper
from tabloom.llm.sparse_logistic import fit_weights, sigmoid
from tabloom.llm.vectors import (
    distinct,
    read_unaligned_integers,
    lookup,
    mix64,
    tokenize_alphanumeric,
    sum_by_key,
    slice_text_batches,
)
from tabloom.runtime import collect_bounded, ensure_min_partitions

MIN_PREFIX_BYTES, MAX_PREFIX_BYTES = 4, 12
# Critical value of the G-test for independence between a feature and the label, at p = 0.001.
MIN_G_STATISTIC = 10.83
MAX_COUNTERFACTUAL_CHANGES = 1_000_000

_FEATURE_BITS = 40
_PREFILTER_BITS = 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROWS_PER_BLOCK = 1_024


def _extract_hashed_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield feature hashes and their text indices, first for whole words and then for each prefix length."""
    words = tokenize_alphanumeric(texts)
    text_indices = words.owners()
    yield (words.hashes() >> 64 - _FEATURE_BITS).view(np.int64), text_indices
    offsets, remaining = (
        words.starts + MIN_PREFIX_BYTES,
        words.lengths - MIN_PREFIX_BYTES,
    )
    hashes = mix64(
        read_unaligned_integers(words.data, "<u8")[words.starts]
        << 64 - 8 * MIN_PREFIX_BYTES
    )
    for extra_bytes in range(MAX_PREFIX_BYTES - MIN_PREFIX_BYTES + 1):
        eligible = np.flatnonzero(remaining >= extra_bytes)
        hashes, text_indices, offsets, remaining = (
            values[eligible] for values in (hashes, text_indices, offsets, remaining)
        )
        yield (hashes >> 64 - _FEATURE_BITS).view(np.int64), text_indices
        hashes = (hashes ^ words.data[offsets + extra_bytes]) * _MULTIPLIER


def _unpack_feature_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> _FEATURE_BITS, keys & (1 << _FEATURE_BITS) - 1


class _FeatureMatcher:
    """Matches texts against a sorted array of feature hashes."""

    def __init__(self, features: np.ndarray):
        self.features = features
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[features >> _FEATURE_BITS - _PREFILTER_BITS] = True

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, feature index) matches as two parallel arrays."""
        pairs = []
        for hashes, text_indices in _extract_hashed_features(texts):
            candidates = np.flatnonzero(
                self._sieve[hashes >> _FEATURE_BITS - _PREFILTER_BITS]
            )
            feature_indices = lookup(
                self.features, np.arange(len(self.features)), hashes[candidates], -1
            )
            pairs.append(
                (text_indices[candidates] << _FEATURE_BITS | feature_indices)[
                    feature_indices >= 0
                ]
            )
        return _unpack_feature_keys(distinct(np.concatenate(pairs)))

    def lists(self, texts: pa.Array) -> pa.Array:
        """Return the list of matched feature indices for each text."""
        text_indices, feature_indices = self.find(texts)
        return pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
            feature_indices.astype(np.int32),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model with sorted feature hashes and their weights."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the ``score`` (0 to 1) of its full text. Empty texts have no features."""

        def score_batches(batches):
            matcher = _FeatureMatcher(self.features)
            for batch in slice_text_batches(batches):
                text_indices, feature_indices = matcher.find(batch["text"])
                logits = self.intercept + np.bincount(
                    text_indices, self.weights[feature_indices], batch.num_rows
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": sigmoid(logits)}
                )

        return ensure_min_partitions(select_texts(docs)).mapInArrow(
            score_batches, "doc_id bigint, score double"
        )


def _log_likelihood(n_toxic: np.ndarray, n: np.ndarray) -> np.ndarray:
    return sum(
        count * np.log(np.maximum(count, 1) / np.maximum(n, 1))
        for count in (n_toxic, n - n_toxic)
    )


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features with the most significant positive association with toxicity, using the G-test."""
    n_rows, n_toxic, n_bytes = examples.selectExpr(
        "count(1)", "sum(label)", "sum(octet_length(text))"
    ).first()
    shards = Shards.holding(examples.sparkSession, (n_bytes or 0) // 8)

    def extract_occurrences(batch):
        keys = [
            indices << _FEATURE_BITS | hashes
            for hashes, indices in _extract_hashed_features(batch["text"])
        ]
        text_indices, features = _unpack_feature_keys(distinct(np.concatenate(keys)))
        return (
            features,
            batch["label"].to_numpy()[text_indices],
            np.ones(len(features), np.int32),
        )

    def count_features(batches):
        for features, *counts in (
            sum_by_key(*bundle)
            for bundle in bundles(map(extract_occurrences, slice_text_batches(batches)))
        ):
            yield shards.scatter(shards.of(features), features, *counts)

    def run_g_test(_, blocks):
        features, toxic_counts, n = sum_blocks(blocks)
        alt_log_likelihood = _log_likelihood(toxic_counts, n) + _log_likelihood(
            n_toxic - toxic_counts, n_rows - n
        )
        g_statistic = 2 * (alt_log_likelihood - _log_likelihood(n_toxic, n_rows))
        selected = (g_statistic >= MIN_G_STATISTIC) & (
            toxic_counts * n_rows > n * n_toxic
        )
        yield pa.record_batch(
            {"feature": features[selected], "evidence": g_statistic[selected]}
        )

    significant_df = shards.reduce(
        examples.mapInArrow(count_features, BLOCK_SCHEMA),
        run_g_test,
        "feature bigint, evidence double",
    )
    top_rows = (
        significant_df.orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .collect()
    )
    return np.sort(np.array([row.feature for row in top_rows], np.int64))


def _count_counterfactual_changes(
    examples: DataFrame, features: np.ndarray, swapper: IdentityTermSwapper
) -> DataFrame:
    """Count identity term swaps, grouped by the features they add to and remove from a sentence."""

    def featurize_counterfactuals(batches):
        matcher = _FeatureMatcher(features)
        texts = (
            batch["text"].filter(
                pc.match_substring_regex(batch["text"], swapper.pattern)
            )
            for batch in batches
        )
        pairs = chain.from_iterable(
            swapper.counterfactuals(text.as_py()) for text in chain.from_iterable(texts)
        )
        for pair_batch in batched(pairs, _ROWS_PER_BLOCK):
            yield pa.record_batch(
                [matcher.lists(pa.array(side)) for side in zip(*pair_batch)],
                ["before", "after"],
            )

    pairs_df = examples.select("text").mapInArrow(
        featurize_counterfactuals, "before array<int>, after array<int>"
    )
    return pairs_df.groupBy(
        F.array_except("after", "before"), F.array_except("before", "after")
    ).count()


def _to_indicator_matrix(index_lists: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(index_lists), width))
    matrix[
        index_lists.value_parent_indices().to_numpy(), index_lists.flatten().to_numpy()
    ] = 1
    return matrix


def _build_logit_pairing_matrix(changes: DataFrame, width: int) -> np.ndarray:
    """Build the matrix ``M`` such that ``w @ M @ w`` is the mean squared logit change per swap for weights ``w``."""
    matrix = np.zeros((width, width))
    rows = sorted(
        collect_bounded(
            changes, MAX_COUNTERFACTUAL_CHANGES, "distinct effects of identity swaps"
        )
    )
    for block in batched(rows, _ROWS_PER_BLOCK):
        *sides, counts = zip(*block)
        differences = np.subtract(
            *(
                _to_indicator_matrix(pa.array(side, pa.list_(pa.int32())), width)
                for side in sides
            )
        )
        matrix += differences.T * counts @ differences
    return matrix / max(sum(row["count"] for row in rows), 1)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 1.0,
    ridge: float = 0.1,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_rows: int = 100_000,
    max_features: int = 2_048,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``label`` 0 or 1) and the full text of at most ``max_rows`` documents.

    ``pairing`` weights the mean squared logit difference relative to the mean log loss; 0 disables the penalty. Feature
    selection and extraction run on the executors. The weights are fitted on the distinct feature sets, whose size is
    bounded by ``max_rows`` and ``max_features``. Null labels are ignored; with no labels at all, every score is 0.5.
    """
    examples = ensure_min_partitions(
        sample_labelled_texts(select_texts(docs), labels, max_rows, seed).selectExpr(
            "text", "int(label) AS label"
        )
    )
    features = _select_features(examples, max_features)

    def featurize_batches(batches):
        matcher = _FeatureMatcher(features)
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {"features": matcher.lists(batch["text"]), "label": batch["label"]}
            )

    features_df = examples.mapInArrow(
        featurize_batches, "features array<int>, label int"
    )
    with_intercept = F.array_append("features", len(features))
    feature_sets, counts, toxic_counts = (
        features_df.groupBy(with_intercept)
        .agg(F.count("*"), F.sum("label"))
        .toArrow()
        .columns
    )
    penalty = ridge * np.eye(len(features) + 1)
    if pairing and identity_terms:
        changes = _count_counterfactual_changes(
            examples, features, IdentityTermSwapper(identity_terms)
        )
        penalty += (
            2
            * pairing
            * counts.to_numpy().sum()
            * _build_logit_pairing_matrix(changes, len(penalty))
        )
    *weights, intercept = fit_weights(
        feature_sets.combine_chunks(),
        counts.to_numpy(),
        toxic_counts.to_numpy(),
        penalty,
    )
    return ToxicityModel(features, np.array(weights), float(intercept))
