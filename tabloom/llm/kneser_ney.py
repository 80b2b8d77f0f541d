"""A sharded word trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Let ``D`` be the discount for a count and ``N`` the continuation count (distinct words preceding an n-gram)::

    P(w | u v) = (count(u v w) - D) / count(u v .) + backoff(u v) * P(w | v)
    P(w | v)   = (N(v w) - D) / N(v .) + backoff(v) * P(w)
    P(w)       = (N(w) - D) / N(.) + backoff() / max(VOCABULARY_SIZE, training vocabulary size)

The first line equals ``backoff(u v) * P(w | v) * (1 + boost(u v w) / P(w | v))``, and the others factor likewise. A
text's log-probability is therefore a sum of unigram, bigram and trigram weights, where unseen n-grams have zero weight
and each backoff is folded into the weight of its context. Scoring takes a single join of the corpus with the shards.

Words and n-grams are keyed by 64-bit hashes, with no pruning. Each token position is shuffled as one three-word record.
Every task holds a bounded list of common words, which are encoded as two-byte codes and scored by local lookup.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.batches import reduce_batches
from tabloom.llm.blocks import (
    BLOCK_SCHEMA,
    UINT16_OVERFLOW_MARKER,
    Arrays,
    Shards,
    bundles,
    concatenate_blocks,
    serialize_block,
    sum_blocks,
    deserialize_block,
)
from tabloom.llm.corpus import checkpoint_and_cleanup
from tabloom.llm.vectors import (
    expand_ranges,
    lookup,
    mix64,
    find_run_boundaries,
    tokenize_whitespace,
    sum_by_key,
    slice_text_batches,
)
from tabloom.runtime import get_task_slots

# Minimum vocabulary size over which the probability mass reserved for unseen words is spread.
VOCABULARY_SIZE = 1 << 21
BEGIN, END = 0, 1
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

TEXT_BYTES_PER_SHARD = 4 << 20
TOKENS_PER_LANE = 4_000_000
MIN_TOKENS_PER_WAVE = 10_000_000
PAIR_SHARDS_PER_WORD_SHARD = 8
# The choice of common words affects shuffle size only, not the results.
COMMON_WORDS = UINT16_OVERFLOW_MARKER - 2
COMMON_WORDS_SAMPLE_BYTES = 32 << 20

# Log-probabilities are summed as fixed-point integers so the result is independent of summation order.
_UNITS_PER_NAT = 1 << 24
_CODE_SLOTS = 1 << 20
_SUMS_SCHEMA = "doc_id bigint, log_p bigint, n_tokens bigint"
_SHARD_SCHEMA = f"{BLOCK_SCHEMA}, tally array<bigint>"
_WORD_STATS_SCHEMA = (
    "shard bigint, word bigint, total bigint, spared double, n_before bigint"
)


def compute_word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of all words, preserving case and punctuation, and the word count of each text.

    The n-th consecutive repeat of a word gets its own id. Otherwise a common word repeated a thousand times would
    have the lowest perplexity of any text.
    """
    words = tokenize_whitespace(texts)
    hashes = words.hashes()
    repeats = np.setdiff1d(np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, words.bounds)
    hashes[repeats] += mix64(
        expand_ranges(np.diff(find_run_boundaries(repeats - np.arange(len(repeats)))))[
            1
        ]
    )
    return np.maximum(hashes, END + 1).view(np.int64), np.diff(words.bounds)


def _extend_ngram_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hash keys of the n-grams formed by appending one word to each n-gram in ``keys``."""
    return mix64(mix64(keys) + words.view(np.uint64)).view(np.int64)


_BEGIN_BIGRAM_KEY = _extend_ngram_keys(np.array([BEGIN]), np.array([BEGIN]))


def _find_common_words(texts: DataFrame, n_bytes: int) -> np.ndarray:
    """Return ``BEGIN``, ``END`` and the most frequent words in a sample. A word's index in the result is its code."""

    def count_words(batches):
        for (ids,) in bundles(
            compute_word_ids(batch["text"])[:1] for batch in slice_text_batches(batches)
        ):
            yield pa.record_batch(
                list(np.unique(ids, return_counts=True)), ["word", "n"]
            )

    sample = texts.filter(
        F.xxhash64("text") % (n_bytes // COMMON_WORDS_SAMPLE_BYTES + 1) == 0
    )
    counts = (
        sample.mapInArrow(count_words, "word bigint, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    top_words = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    return np.concatenate([[BEGIN, END], top_words["word"].to_numpy()])


def _is_common_word_code(ids: np.ndarray, common_words: np.ndarray) -> np.ndarray:
    return ids.view(np.uint64) < len(common_words)


def _extract_trigrams(
    batches: Iterable[pa.RecordBatch], common_words: np.ndarray
) -> Iterator[Arrays]:
    """Yield the word ids ``u``, ``v`` and ``w`` of each trigram in ``text``, followed by the row's other columns.

    Each text yields one trigram of three ``BEGIN`` markers, one per word and one for ``END``. A common word uses its
    code as its id, unless its hash slot collides with that of a more frequent word.
    """
    slots, first_indices = np.unique(
        common_words & (_CODE_SLOTS - 1), return_index=True
    )
    codes = np.zeros(_CODE_SLOTS, np.uint16)
    codes[slots] = first_indices
    for batch in slice_text_batches(batches):
        ids, counts = compute_word_ids(batch["text"])
        candidates = codes[ids & (_CODE_SLOTS - 1)]
        ids = np.where(common_words.take(candidates) == ids, candidates, ids)
        ends = np.cumsum(counts + 4) - 1
        padded = np.full(ends[-1] + 1, BEGIN)
        padded[
            np.arange(len(ids)) + np.repeat(4 * np.arange(len(counts)) + 3, counts)
        ] = ids
        padded[ends] = END
        is_start = (padded[:-2] != END) & (padded[1:-1] != END)
        other_columns = (
            np.repeat(column.to_numpy(), counts + 2)
            for column in batch.drop_columns("text").columns
        )
        yield padded[:-2][is_start], padded[1:-1][is_start], padded[2:][
            is_start
        ], *other_columns


def _word_shards(bigram_shards: Shards) -> Shards:
    """Return the shards for rare words (those without a code), which are numbered after ``bigram_shards``."""
    return Shards(ceil(bigram_shards.count / PAIR_SHARDS_PER_WORD_SHARD))


def _build_lookup_requests(
    batches: Iterable[pa.RecordBatch], common_words: np.ndarray, shards: Shards
) -> Iterator[Arrays]:
    """Yield ``(shard, u, v, w, doc_id)`` lookup requests: one per trigram and one per rare word.

    A trigram is co-located with its trailing bigram, so a single request looks up both.
    """
    for first, before, words, doc_ids in _extract_trigrams(batches, common_words):
        yield shards.of(
            _extend_ngram_keys(before, words)
        ), first, before, words, doc_ids
        rare = np.flatnonzero(~_is_common_word_code(words, common_words))
        padding = np.full(len(rare), BEGIN)
        yield shards.count + _word_shards(shards).of(
            words[rare]
        ), padding, padding, words[rare], doc_ids[rare]


def _to_fixed_point(weights: np.ndarray) -> np.ndarray:
    return np.rint(weights.astype(np.float32) * _UNITS_PER_NAT).astype(np.int64)


def _sorted_lookup(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Run ``lookup`` with the queries in sorted order, which is several times faster on a large table."""
    order = np.argsort(query_keys)
    result = np.empty(len(query_keys), values.dtype)
    result[order] = lookup(keys, values, query_keys[order])
    return result


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[
        1:5
    ].tolist()


def estimate_discounts(tally: list[int]) -> np.ndarray:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the number of n-grams with counts 1, 2, 3 and 4."""
    if all(tally):
        scale = tally[0] / (tally[0] + 2 * tally[1])
        discounts = [
            count - (count + 1) * scale * tally[count] / tally[count - 1]
            for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return np.array([0, *discounts])
    return np.array([0, *FALLBACK_DISCOUNTS])


def _estimate_discounts_from_shards(shard_df: DataFrame) -> np.ndarray:
    return estimate_discounts(
        list(
            shard_df.selectExpr(*(f"sum(tally[{index}])" for index in range(4))).first()
        )
    )


def _merge_trigram_counts(
    first: np.ndarray, before: np.ndarray, words: np.ndarray, counts: np.ndarray
) -> Arrays:
    """Group by trigram and sum the counts."""
    order = np.argsort(
        keys := _extend_ngram_keys(_extend_ngram_keys(first, before), words)
    )
    starts = find_run_boundaries(keys[order])[:-1]
    return *(
        column[order[starts]] for column in (first, before, words)
    ), np.add.reduceat(counts[order], starts)


def _count_trigrams(
    texts: DataFrame,
    common_words: np.ndarray,
    shards: Shards,
    finalize: Callable,
    schema: str,
) -> DataFrame:
    """Count trigrams, sharded by their first two words, and return the batches ``finalize`` yields for each shard."""

    def emit_partial_counts(batches):
        for first, before, words in bundles(_extract_trigrams(batches, common_words)):
            valid = np.flatnonzero(words != BEGIN)
            partial_counts = _merge_trigram_counts(
                first[valid], before[valid], words[valid], np.ones_like(valid)
            )
            yield shards.scatter(
                shards.of(_extend_ngram_keys(*partial_counts[:2])), *partial_counts
            )

    def merge_counts(_, blocks):
        totals = []
        for bundle in bundles(blocks):
            totals = [_merge_trigram_counts(*concatenate_blocks([*totals, bundle]))]
        return finalize(*totals[0])

    return shards.reduce(
        texts.mapInArrow(emit_partial_counts, BLOCK_SCHEMA), merge_counts, schema
    )


def _compute_trigram_weights(
    texts: DataFrame, common_words: np.ndarray, shards: Shards
) -> DataFrame:
    """Build a block per shard: bigrams ``v w`` with ``N`` and log backoff, plus their trigrams' ``u`` and ``boost``.

    The ``BEGIN BEGIN`` context is not stored as a bigram, so its log backoff goes in the last array of its shard.
    """

    def emit_count_of_counts(*trigram_counts):
        yield pa.record_batch({"tally": [_count_of_counts(trigram_counts[-1])]})

    discounts = _estimate_discounts_from_shards(
        checkpoint_and_cleanup(
            _count_trigrams(
                texts, common_words, shards, emit_count_of_counts, "tally array<bigint>"
            )
        )
    )

    def emit_weights(first, before, words, counts):
        (contexts, inverse), applied_discounts = (
            np.unique_inverse(_extend_ngram_keys(first, before)),
            discounts[np.minimum(counts, 3)],
        )
        discount_mass = np.bincount(inverse, applied_discounts)
        totals = np.bincount(inverse, counts)
        boosts = ((counts - applied_discounts) / discount_mass[inverse]).astype(
            np.float32
        )
        yield shards.scatter(
            shards.of(_extend_ngram_keys(before, words)), first, before, words, boosts
        )
        # Tag context records with BEGIN, which never ends a trigram. Skip singleton contexts, which share one backoff.
        selected = np.flatnonzero((totals > 1) | (contexts == _BEGIN_BIGRAM_KEY))
        markers = np.full(len(selected), BEGIN)
        log_backoffs = np.log(discount_mass[selected] / totals[selected]).astype(
            np.float32
        )
        yield shards.scatter(
            shards.of(contexts[selected]),
            contexts[selected],
            markers,
            markers,
            log_backoffs,
        )

    def build_block(shard, blocks):
        first, before, words, weights = concatenate_blocks(blocks)
        bigram_keys = _extend_ngram_keys(before, words)
        trigram_rows = np.flatnonzero(words != BEGIN)
        contexts, log_backoffs = sum_by_key(
            first[words == BEGIN], weights[words == BEGIN]
        )
        order = trigram_rows[np.argsort(bigram_keys[trigram_rows])]
        bounds = find_run_boundaries(bigram_keys[order])
        bigram_rows = order[bounds[:-1]]
        counts = np.diff(bounds)
        bigram_log_backoffs = lookup(
            contexts,
            log_backoffs,
            bigram_keys[bigram_rows],
            np.float32(np.log(discounts[1])),
        ) * (words[bigram_rows] != END)
        begin_log_backoff = log_backoffs[contexts == _BEGIN_BIGRAM_KEY]
        block = serialize_block(
            before[bigram_rows],
            words[bigram_rows],
            counts,
            bigram_log_backoffs,
            first[order],
            weights[order],
            begin_log_backoff,
        )
        yield pa.record_batch(
            {"shard": [shard], "block": [block], "tally": [_count_of_counts(counts)]}
        )

    return checkpoint_and_cleanup(
        shards.reduce(
            _count_trigrams(texts, common_words, shards, emit_weights, BLOCK_SCHEMA),
            build_block,
            _SHARD_SCHEMA,
        )
    )


def _compute_partial_word_stats(
    ngram_blocks: DataFrame, discounts: np.ndarray
) -> DataFrame:
    """Compute partial sums of ``N(v .)``, the bigram discount mass and ``N(w)`` for each ``shard`` and ``word``."""

    def emit_word_stats(batches):
        for shard, block in (
            row
            for batch in batches
            for row in zip(batch["shard"].to_numpy(), batch["block"])
        ):
            before, after, counts = deserialize_block(block.as_buffer())[:3]
            applied_discounts = discounts[np.minimum(counts, 3)]
            zeros = np.zeros_like(counts)
            sums = sum_by_key(
                *concatenate_blocks(
                    [
                        (before, counts, applied_discounts, zeros),
                        (after, zeros, zeros, zeros + 1),
                    ]
                )
            )
            columns = [np.full(len(sums[0]), shard), *sums]
            yield pa.record_batch(
                columns, ["shard", "word", "total", "spared", "n_before"]
            )

    return ngram_blocks.mapInArrow(emit_word_stats, _WORD_STATS_SCHEMA)


def _build_unigram_table(uses: DataFrame) -> tuple[DataFrame, float]:
    """Return each word's backoff (``rest``), probability (``p``) and ``total``, plus the unseen-word probability."""
    word_stats = checkpoint_and_cleanup(
        uses.groupBy("word").agg(
            *(F.sum(name).alias(name) for name in ("total", "spared", "n_before"))
        )
    )
    total_exprs = ["count(1)", "zeroifnull(sum(n_before))", "count_if(n_before > 2)"]
    count_exprs = (f"count_if(n_before = {count})" for count in range(1, 5))
    n_words, n_bigrams, n_three_plus, *count_of_counts = word_stats.selectExpr(
        *total_exprs, *count_exprs
    ).first()
    discounts = estimate_discounts(count_of_counts)
    unseen_prob = (
        float(discounts @ [0, *count_of_counts[:2], n_three_plus]) / n_bigrams
        if n_bigrams
        else 1
    ) / max(VOCABULARY_SIZE, n_words)
    discounted_count = F.col("n_before") - F.get(
        F.lit(discounts.tolist()), F.expr("int(least(n_before, 3))")
    )
    backoff = F.expr("if(total = 0, 1, spared / total) AS rest")
    return (
        word_stats.select(
            "word",
            backoff,
            (discounted_count / max(n_bigrams, 1) + unseen_prob).alias("p"),
            "total",
        ),
        unseen_prob,
    )


def _build_word_blocks(words: DataFrame, shards: Shards) -> DataFrame:
    """Serialize ``words`` into one block per shard, sorted by ``word``. A leading ``shard`` column overrides routing."""
    has_shard_column = words.columns[0] == "shard"

    def partition_by_shard(batches):
        for columns in bundles(
            tuple(column.to_numpy() for column in batch.columns) for batch in batches
        ):
            yield (
                shards.scatter(*columns)
                if has_shard_column
                else shards.scatter(shards.of(columns[0]), *columns)
            )

    def build_block(shard, blocks):
        yield pa.record_batch(
            {"shard": [shard], "block": [serialize_block(*sum_blocks(blocks))]}
        )

    return checkpoint_and_cleanup(
        shards.reduce(
            words.mapInArrow(partition_by_shard, BLOCK_SCHEMA),
            build_block,
            BLOCK_SCHEMA,
        )
    )


def _compute_ngram_weights(
    word_stats: Arrays, ngram_block: Arrays, discounts: np.ndarray
) -> Arrays:
    """Return a shard's sorted bigram and trigram keys and their weights, given its word statistics."""
    before, after, counts, log_backoffs, first, boosts, begin_log_backoff = ngram_block
    parts = [(_BEGIN_BIGRAM_KEY[: len(begin_log_backoff)], begin_log_backoff)]
    if len(counts):
        words, backoffs, unigram_probs, totals = word_stats
        context_indices = _sorted_lookup(words, np.arange(len(words)), before)
        backoff_probs = backoffs[context_indices] * _sorted_lookup(
            words, unigram_probs, after
        )
        discounted_probs = (counts - discounts[np.minimum(counts, 3)]) / totals[
            context_indices
        ]
        trigram_keys = _extend_ngram_keys(
            _extend_ngram_keys(first, np.repeat(before, counts)),
            np.repeat(after, counts),
        )
        parts.append(
            (
                _extend_ngram_keys(before, after),
                log_backoffs + np.log1p(discounted_probs / backoff_probs),
            )
        )
        parts.append(
            (
                trigram_keys,
                np.log1p(boosts / np.repeat(discounted_probs + backoff_probs, counts)),
            )
        )
    return sum_by_key(*concatenate_blocks(parts))


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted Kneser-Ney trigram model. With no training text, the word distribution is uniform.

    ``paired`` holds each shard's n-grams. ``words`` holds the word statistics for those shards, followed by
    additional shards with the weights of rare words (those without a code).
    """

    paired: DataFrame
    words: DataFrame
    common: np.ndarray
    common_weights: np.ndarray
    discounts: np.ndarray
    unseen_probability: float
    shards: Shards

    @classmethod
    def fit(cls, train_df: DataFrame) -> "KneserNeyModel":
        """Fit the model on all trigrams in the ``text`` column. The shard count scales with the size of the text."""
        spark = train_df.sparkSession
        texts = train_df.selectExpr("ifnull(text, '') AS text")
        n_bytes = texts.selectExpr("zeroifnull(sum(octet_length(text)))").first()[0]
        shards = Shards(
            max(4 * get_task_slots(spark), ceil(n_bytes / TEXT_BYTES_PER_SHARD))
        )
        common_words = _find_common_words(texts, n_bytes)
        ngram_blocks = _compute_trigram_weights(texts, common_words, shards)
        discounts = _estimate_discounts_from_shards(ngram_blocks)
        partial_stats = _compute_partial_word_stats(ngram_blocks, discounts)
        unigrams, unseen_prob = _build_unigram_table(partial_stats)
        # Each word appears at most once per shard, so frequent words do not skew the join.
        shard_unigrams = (
            partial_stats.select("shard", "word")
            .join(unigrams, "word")
            .select("shard", *unigrams.columns)
        )
        word_weights = unigrams.select(
            "word",
            F.log(F.col("rest") * F.col("p") / unseen_prob)
            .cast("float")
            .alias("weight"),
        )
        has_code = F.col("word").between(0, len(common_words) - 1)
        common_weights = np.zeros(len(common_words), np.float32)
        codes, weights = map(
            np.asarray, word_weights.filter(has_code).toArrow().columns
        )
        common_weights[codes] = weights
        rare_blocks = _build_word_blocks(
            word_weights.filter(~has_code), _word_shards(shards)
        )
        word_blocks = _build_word_blocks(shard_unigrams, shards).union(
            rare_blocks.withColumn("shard", F.col("shard") + shards.count)
        )
        return cls(
            ngram_blocks.drop("tally"),
            word_blocks,
            common_words,
            common_weights,
            discounts,
            unseen_prob,
            shards,
        )

    def perplexities(self, texts: DataFrame, max_waves: int = 7) -> DataFrame:
        """Compute ``perplexity`` per ``doc_id`` over its words and end marker. ``texts`` must not contain nulls.

        To handle skew, a shard with more than ``TOKENS_PER_LANE`` lookups is replicated across salted partitions
        (lanes). A large corpus is joined in up to ``max_waves`` passes (waves), each scanning the corpus but shuffling
        only the records for its shards. More waves take longer and use less disk, without changing the result.
        """
        common_words, shards, texts = (
            self.common,
            self.shards,
            texts.select("doc_id", "text"),
        )
        n_shards = shards.count + _word_shards(shards).count

        def count_requests(batch):
            return sum(
                np.bincount(shard_ids, minlength=n_shards)
                for shard_ids, *_ in _build_lookup_requests(
                    [batch], common_words, shards
                )
            )

        request_counts = reduce_batches(texts, count_requests, np.add)
        if request_counts is None:
            return texts.selectExpr("doc_id", "CAST(NULL AS DOUBLE) AS perplexity")
        n_lanes = -(-request_counts // TOKENS_PER_LANE)
        n_waves = min(max_waves, ceil(request_counts.sum() / MIN_TOKENS_PER_WAVE))
        waves = (
            range(first_shard, n_shards, n_waves) for first_shard in range(n_waves)
        )
        partial_sums = reduce(
            DataFrame.union,
            (
                checkpoint_and_cleanup(self._join(texts, wave, n_lanes))
                for wave in waves
            ),
        )
        perplexity = (
            F.expr(f"exp(-sum(log_p) / sum(n_tokens) / {_UNITS_PER_NAT})")
            / self.unseen_probability
        )
        return partial_sums.groupBy("doc_id").agg(perplexity.alias("perplexity"))

    def _lane_tables(self, wave: range, lane_offsets: np.ndarray) -> DataFrame:
        """Replicate the n-gram and word blocks of each shard in ``wave`` to its lanes, using empty blocks if missing."""

        def replicate_blocks(batches):
            for shard, block in (
                row
                for batch in batches
                for row in zip(batch["shard"].to_numpy(), batch["block"])
            ):
                for lane in range(lane_offsets[shard], lane_offsets[shard + 1]):
                    yield pa.record_batch(
                        {"shard": [lane], "block": [block.as_py() or serialize_block()]}
                    )

        def fill_missing_shards(shard_df):
            existing = shard_df.filter(F.col("shard") % wave.step == wave.start)
            expected = shard_df.sparkSession.range(
                wave.start, wave.stop, wave.step, 1
            ).toDF("shard")
            return existing.unionByName(
                expected.join(existing, "shard", "anti"), allowMissingColumns=True
            )

        return (
            fill_missing_shards(self.paired)
            .union(fill_missing_shards(self.words))
            .mapInArrow(replicate_blocks, BLOCK_SCHEMA)
        )

    def _join(self, texts: DataFrame, wave: range, n_lanes: np.ndarray) -> DataFrame:
        """Join ``texts`` with one wave's shards and return partial ``log_p`` and ``n_tokens`` sums per document."""
        common_words = self.common
        common_weights = self.common_weights
        discounts = self.discounts
        shards = self.shards
        in_wave = np.isin(np.arange(len(n_lanes)), wave)
        lane_offsets = np.concatenate([[0], np.cumsum(n_lanes * in_wave)])
        lanes = Shards(max(int(lane_offsets[-1]), 1))

        def build_salted_requests(batches):
            for requests in _build_lookup_requests(batches, common_words, shards):
                selected = np.flatnonzero(in_wave[requests[0]])
                shard_ids, *words, doc_ids = (column[selected] for column in requests)
                yield lane_offsets[shard_ids] + (mix64(doc_ids) >> 1).view(
                    np.int64
                ) % n_lanes[shard_ids], *words, doc_ids

        def emit_requests(batches):
            return (
                lanes.scatter(*requests)
                for requests in bundles(build_salted_requests(batches))
            )

        def score_lane(lane, blocks):
            shorter_block, longer_block = sorted(islice(blocks, 2), key=len)
            is_word_lane = lane >= lane_offsets[shards.count]
            table = (
                _compute_ngram_weights(shorter_block, longer_block, discounts)
                if longer_block and not is_word_lane
                else longer_block
            )
            keys, weights = table or (np.zeros(0, np.int64), np.zeros(0))
            scaled_weights = _to_fixed_point(weights)
            scaled_common_weights = np.append(_to_fixed_point(common_weights), 0)

            def score_requests(first, before, words, doc_ids):
                if is_word_lane:
                    return sum_by_key(
                        doc_ids,
                        _sorted_lookup(keys, scaled_weights, words),
                        np.zeros_like(words),
                    )
                log_p = scaled_common_weights[
                    np.where(_is_common_word_code(words, common_words), words, -1)
                ]
                log_p += _sorted_lookup(
                    keys, scaled_weights, _extend_ngram_keys(before, words)
                )
                log_p += _sorted_lookup(
                    keys,
                    scaled_weights,
                    _extend_ngram_keys(_extend_ngram_keys(first, before), words),
                )
                return sum_by_key(doc_ids, log_p, (words != BEGIN).astype(np.int64))

            for sums in bundles(
                score_requests(*requests) for requests in bundles(blocks)
            ):
                yield lanes.scatter(lanes.of(sums[0]), *sums)

        def sum_by_document(_, blocks):
            yield pa.record_batch(
                list(sum_blocks(blocks)), ["doc_id", "log_p", "n_tokens"]
            )

        request_blocks = texts.mapInArrow(emit_requests, BLOCK_SCHEMA)
        score_blocks = lanes.reduce(
            request_blocks,
            score_lane,
            BLOCK_SCHEMA,
            leading=self._lane_tables(wave, lane_offsets),
        )
        return lanes.reduce(score_blocks, sum_by_document, _SUMS_SCHEMA)
