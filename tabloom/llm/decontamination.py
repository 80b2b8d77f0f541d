"""Benchmark decontamination: find benchmark items in documents, tolerating a few word-level edits.

Items are indexed by the hash keys of their CGK (random-walk) embeddings. Every item-sized window of every document is
looked up in that index, and each candidate is verified by its exact word-level edit distance. Case, punctuation and
whitespace are ignored. A lossless prefilter skips embedding windows that share too few word n-grams with the benchmark
to be within the edit threshold. Short items, and those in scripts without spaces, use exact character matching.

The index is shipped to the tasks in bounded blocks of items, so the corpus is scanned but never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.draws import DEFAULT_SEED
from tabloom.llm.cgk import WindowHasher
from tabloom.llm.corpus import select_texts
from tabloom.llm.vectors import (
    distinct,
    expand_ranges,
    hash_ngrams,
    hash_spans,
    read_unaligned_integers,
    mix64,
    tokenize_alphanumeric,
    slice_text_batches,
)
from tabloom.runtime import ensure_min_partitions

# Items with fewer alphanumeric characters would match any corpus by chance.
MIN_ITEM_CHARS = 10
# Items with fewer words are only matched exactly.
MIN_ITEM_WORDS = 8
# Lines with at least this many words are also matched separately, since a question may leak without its answer.
MIN_LINE_WORDS = 13
MAX_PASSAGE_WORDS = 64
# Each passage is indexed by its longest prefix with one of these lengths.
WINDOW_LENGTHS = np.array([8, 10, 13, 16, 20, 25, 32, 40, 50, 60])
MAX_EDIT_RATE = 0.2
BENCHMARK_BYTES_PER_BLOCK = 4 << 20

_STARTS_PER_CHUNK = 512
_UNSPACED_LETTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
_FULLWIDTH_PUNCTUATION = (
    r"[\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)


def _iter_chunks(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + _STARTS_PER_CHUNK]
        for start in range(0, len(values), _STARTS_PER_CHUNK)
    )


def _max_edits(lengths: np.ndarray, edit_rate: float) -> np.ndarray:
    return (edit_rate * lengths).astype(np.int64)


class _HashFlagFilter:
    """Bloom-style filter mapping hashes to bit flags. Lookups may give false positives but no false negatives."""

    def __init__(self, hashes: np.ndarray, flags: np.ndarray | np.bool = np.True_):
        self._shift = 64 - min(len(hashes).bit_length() + 7, 24)
        self._flags = np.zeros(1 << 64 - self._shift, flags.dtype)
        np.bitwise_or.at(self._flags, hashes >> self._shift, flags)

    def flags(self, hashes: np.ndarray) -> np.ndarray:
        return self._flags[(hashes >> self._shift).view(np.int64)]


def calibrate_hasher(edit_rate: float, recall: float, seed: int) -> WindowHasher:
    """Return a hasher calibrated to reach ``recall`` on the worst-case passage (most edits) of each window length."""
    worst_cases = {}
    for window, next_window in zip(
        WINDOW_LENGTHS.tolist(), [*WINDOW_LENGTHS[1:], MAX_PASSAGE_WORDS + 1]
    ):
        worst_length = max(
            range(window, next_window),
            key=lambda length: (int(edit_rate * length), -length),
        )
        worst_cases[window] = worst_length, int(edit_rate * worst_length)
    return WindowHasher.calibrated(worst_cases, recall, seed)


@dataclass(frozen=True)
class _Passages:
    """Spans of benchmark words to search for."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_ids: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> "_Passages":
        """Build passages from texts with at least ``min_words`` words, splitting long texts evenly."""
        words = tokenize_alphanumeric(items["text"].combine_chunks())
        counts = np.diff(words.bounds)
        n_parts = -(-counts // MAX_PASSAGE_WORDS) * (
            counts >= items["min_words"].to_numpy()
        )
        rows, parts = expand_ranges(n_parts)
        starts, ends = (
            (parts + step) * counts[rows] // n_parts[rows] for step in (0, 1)
        )
        return cls(
            words.hashes(),
            words.bounds[rows] + starts,
            ends - starts,
            items["item_id"].to_numpy()[rows],
        )


class _NgramFilter:
    """Word n-gram count filter. An edit changes at most ``n`` of a passage's n-grams, so a match contains the rest."""

    def __init__(self, passages: _Passages, buckets: np.ndarray, edit_rate: float):
        def min_shared_ngrams(lengths, n):
            return lengths - (n - 1) - n * _max_edits(lengths, edit_rate)

        self._n = max(
            n
            for n in range(1, MIN_ITEM_WORDS + 1)
            if (min_shared_ngrams(passages.lengths, n) > 0).all()
        )
        bucket_lengths = (
            distinct(passages.lengths[buckets == bucket])
            for bucket in range(len(WINDOW_LENGTHS))
        )
        self._demands = [
            list(
                zip(
                    min_shared_ngrams(lengths, self._n),
                    lengths + _max_edits(lengths, edit_rate),
                )
            )
            for lengths in bucket_lengths
        ]
        passage_ids, offsets = expand_ranges(passages.lengths - self._n + 1)
        ngrams = mix64(hash_ngrams(passages.words, self._n))[
            passages.starts[passage_ids] + offsets
        ]
        self._grams = _HashFlagFilter(
            ngrams, (1 << buckets[passage_ids]).astype(np.uint16)
        )

    def possible_starts(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate start positions and a mask of which ones apply to each window length."""
        flags = self._grams.flags(mix64(hash_ngrams(hashes, self._n)))
        flagged = np.flatnonzero(flags)
        candidate_mask = np.zeros((len(WINDOW_LENGTHS), len(hashes)), bool)
        for bucket, thresholds in enumerate(self._demands):
            hits = flagged[flags[flagged] >> bucket & 1 == 1]
            rows = np.searchsorted(bounds, hits, "right") - 1
            for min_hits, max_span in thresholds:
                # A match that covers ``min_hits`` consecutive n-gram hits starts between ``earliest`` and ``latest``.
                ends = hits[min_hits - 1 :] + self._n
                runs = np.flatnonzero(
                    (ends - hits[: len(ends)] <= max_span)
                    & (ends <= bounds[rows[: len(ends)] + 1])
                )
                latest = hits[runs]
                earliest = np.max(
                    [
                        ends[runs] - max_span,
                        bounds[rows[runs]],
                        np.insert(latest + 1, 0, 0)[:-1],
                    ],
                    axis=0,
                )
                run_ids, offsets = expand_ranges(latest - earliest + 1)
                candidate_mask[bucket, earliest[run_ids] + offsets] = True
        starts = np.flatnonzero(candidate_mask.any(axis=0))
        return starts, candidate_mask[:, starts]


class _FuzzyIndex:
    """Approximate-match index over one block of benchmark passages."""

    def __init__(self, passages: _Passages, hasher: WindowHasher, edit_rate: float):
        self._passages = passages
        self._hasher = hasher
        self._edit_rate = edit_rate
        buckets = np.searchsorted(WINDOW_LENGTHS, passages.lengths, "right") - 1
        windows = WINDOW_LENGTHS[buckets]
        self._screen = _NgramFilter(passages, buckets, edit_rate)
        symbols = passages.words.astype(np.uint32)
        keys = [np.zeros(0, np.uint64)]
        passage_ids = [np.zeros(0, np.int32)]
        for window in distinct(windows).tolist():
            for chunk in _iter_chunks(np.flatnonzero(windows == window)):
                chunk_keys = hasher.window_keys(
                    symbols,
                    passages.starts[chunk],
                    passages.starts[chunk] + window,
                    window,
                )
                keys.append(chunk_keys.ravel())
                passage_ids.append(np.tile(chunk.astype(np.int32), len(chunk_keys)))
        order = np.argsort(keys := np.concatenate(keys))
        self._keys = keys[order]
        self._owners = np.concatenate(passage_ids)[order]
        self._known = _HashFlagFilter(keys)

    def search(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield verified matches as arrays of row indices, item ids and edit distances."""
        words = tokenize_alphanumeric(texts)
        hashes = words.hashes()
        starts, candidate_mask = self._screen.possible_starts(hashes, words.bounds)
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        symbols = hashes.astype(np.uint32)
        for chunk in _iter_chunks(np.arange(len(starts))):
            ends = words.bounds[rows[chunk] + 1]
            for pairs in _iter_chunks(
                self._collisions(symbols, starts[chunk], ends, candidate_mask[:, chunk])
            ):
                windows = chunk[pairs >> 32]
                passage_ids = pairs & 2**32 - 1
                doc_bounds = (
                    words.bounds[rows[windows]],
                    words.bounds[rows[windows] + 1],
                )
                edits = self._edit_distances(
                    hashes, starts[windows], *doc_bounds, passage_ids
                )
                is_match = edits <= _max_edits(
                    self._passages.lengths[passage_ids], self._edit_rate
                )
                yield rows[windows[is_match]], self._passages.item_ids[
                    passage_ids[is_match]
                ], edits[is_match].astype(np.int32)

    def _collisions(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        candidate_mask: np.ndarray,
    ) -> np.ndarray:
        """Return distinct pairs that share a key, packed as start index (high 32 bits) and passage id (low 32 bits)."""
        progress = self._hasher.walk(symbols, starts)
        pairs = []
        for window, candidates in zip(
            WINDOW_LENGTHS.tolist(), map(np.flatnonzero, candidate_mask)
        ):
            sampled = self._hasher.sample(progress, window)[:, :, candidates]
            keys = self._hasher.keys(
                symbols, starts[candidates], ends[candidates], sampled, window
            )
            walks, columns = np.nonzero(self._known.flags(keys))
            lo, hi = (
                np.searchsorted(self._keys, keys[walks, columns], side)
                for side in ("left", "right")
            )
            hits, offsets = expand_ranges(hi - lo)
            pairs.append(
                candidates[columns[hits]] << 32 | self._owners[lo[hits] + offsets]
            )
        return distinct(np.concatenate(pairs))

    def _edit_distances(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        doc_starts: np.ndarray,
        doc_ends: np.ndarray,
        passage_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the minimum edit distance between each passage and any document span near its candidate start."""
        lengths = self._passages.lengths[passage_ids]
        margins = _max_edits(lengths, self._edit_rate)
        columns = np.arange((lengths + 3 * margins).max() + 1, dtype=np.int16)
        positions = np.maximum(starts - margins, doc_starts)[:, None] + columns[:-1]
        text = hashes.take(positions, mode="clip")
        out_of_bounds = (
            positions >= np.minimum(starts + lengths + 2 * margins, doc_ends)[:, None]
        )
        costs = np.zeros((len(starts), len(columns)), np.int16)
        distances = np.zeros(len(starts), np.int16)
        for i in range(lengths.max()):
            word = self._passages.words.take(
                self._passages.starts[passage_ids] + i, mode="clip"
            )
            costs[:, 1:] = np.minimum(
                costs[:, :-1] + ((text != word[:, None]) | out_of_bounds),
                costs[:, 1:] + 1,
            )
            costs[:, 0] = i + 1
            costs = np.minimum.accumulate(costs - columns, axis=1) + columns
            distances[lengths == i + 1] = costs[lengths == i + 1].min(axis=1)
        return distances


def _extract_alphanumeric_bytes(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated alphanumeric bytes, the text offsets and a mask of possible word boundaries."""
    words = tokenize_alphanumeric(
        pc.replace_substring_regex(texts, _FULLWIDTH_PUNCTUATION, " ")
    )
    offsets = np.insert(np.cumsum(words.lengths), 0, 0)
    data = words.data[
        np.arange(offsets[-1]) + np.repeat(words.starts - offsets[:-1], words.lengths)
    ]
    # Scripts without spaces use three or four UTF-8 bytes per character.
    wide_starts = np.flatnonzero(data >= 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        np.concatenate(
            [offsets, wide_starts, wide_starts + 3 + (data[wide_starts] >= 0xF0)]
        )
    ] = True
    return data, offsets[words.bounds], is_boundary


def _join_sorted_keys(
    probe_keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join ``probe_keys`` with ``sorted_keys`` and return the matching indices into each."""
    lo, hi = (
        np.searchsorted(sorted_keys, probe_keys, side) for side in ("left", "right")
    )
    hits, offsets = expand_ranges(hi - lo)
    return hits, lo[hits] + offsets


class _ExactIndex:
    """Exact-match index over one block's short or unspaced texts, keyed by 8-byte prefix and alphanumeric hash."""

    def __init__(self, items: pa.Table):
        texts = items["text"].combine_chunks()
        min_words = items["min_words"].to_numpy()
        data, bounds, _ = _extract_alphanumeric_bytes(texts)
        n_chars = np.diff(np.searchsorted(np.flatnonzero(data & 0xC0 != 0x80), bounds))
        is_short = (min_words == MIN_ITEM_WORDS) & (
            np.diff(tokenize_alphanumeric(texts).bounds) < MIN_ITEM_WORDS
        )
        is_unspaced = (
            pc.count_substring_regex(texts, _UNSPACED_LETTER).to_numpy() >= min_words
        )
        eligible = np.flatnonzero(
            (n_chars >= MIN_ITEM_CHARS) & (is_short | is_unspaced)
        )
        starts = bounds[eligible]
        lengths = np.diff(bounds)[eligible]
        order = np.argsort(hashes := hash_spans(data, starts, lengths))
        self._hashes = hashes[order]
        self._item_ids = items["item_id"].to_numpy()[eligible[order]]
        self._heads, lengths = np.unique(
            [
                mix64(read_unaligned_integers(data, "<u8")[starts]),
                lengths.astype(np.uint64),
            ],
            axis=1,
        )
        self._lengths, self._known = lengths.astype(np.int64), _HashFlagFilter(
            self._heads
        )

    def search(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield exact matches as arrays of row indices, item ids and edit distances (always 0)."""
        if not len(self._hashes):
            return
        data, bounds, is_boundary = _extract_alphanumeric_bytes(texts)
        positions = np.flatnonzero(is_boundary[:-1])
        prefix_hashes = mix64(read_unaligned_integers(data, "<u8")[positions])
        for chunk in _iter_chunks(np.flatnonzero(self._known.flags(prefix_hashes))):
            hits, prefix_indices = _join_sorted_keys(prefix_hashes[chunk], self._heads)
            starts = positions[chunk[hits]]
            lengths = self._lengths[prefix_indices]
            rows = np.searchsorted(bounds, starts, "right") - 1
            ends = starts + lengths
            valid = np.flatnonzero(
                (ends <= bounds[rows + 1]) & is_boundary.take(ends, mode="clip")
            )
            hits, item_indices = _join_sorted_keys(
                hash_spans(data, starts[valid], lengths[valid]), self._hashes
            )
            yield rows[valid[hits]], self._item_ids[item_indices], np.zeros(
                len(item_indices), np.int32
            )


def _build_search_texts(benchmark: DataFrame) -> DataFrame:
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").selectExpr(
        "bigint(item_id) AS item_id", "text"
    )
    lines = items.filter(F.col("text").contains("\n")).withColumn(
        "text", F.explode(F.split("text", "\n"))
    )
    full_texts = items.withColumn("min_words", F.lit(MIN_ITEM_WORDS))
    return full_texts.union(lines.withColumn("min_words", F.lit(MIN_LINE_WORDS)))


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.15,
    recall: float = 0.99,
    block_bytes: int = BENCHMARK_BYTES_PER_BLOCK,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per matching ``doc_id`` and benchmark ``item_id``, with the minimum edit distance as ``edits``.

    A document matches an item if one of its spans is within ``edit_rate`` edits per word of the item, of an item line
    with at least ``MIN_LINE_WORDS`` words, or of one part of an item longer than ``MAX_PASSAGE_WORDS``. Exact matches
    are always found; passages at the maximum edit distance are found with probability ``recall``. Items with fewer than
    ``MIN_ITEM_WORDS`` words, and items or lines in a script without spaces, are matched exactly on their alphanumeric
    characters, provided they have at least ``MIN_ITEM_CHARS``. Items with a null id or text are ignored. Duplicate rows
    in either table count once.
    """
    if not 0 <= edit_rate <= MAX_EDIT_RATE:
        raise ValueError(f"The edit rate must lie between 0 and {MAX_EDIT_RATE}")
    texts = ensure_min_partitions(select_texts(docs))
    search_texts = _build_search_texts(benchmark)
    hasher = calibrate_hasher(edit_rate, recall, seed)
    n_blocks = max(
        ceil(
            search_texts.selectExpr("zeroifnull(sum(octet_length(text)))").first()[0]
            / block_bytes
        ),
        1,
    )

    def find_block_matches(block: int) -> DataFrame:
        items = (
            search_texts.filter(f"pmod(hash(item_id, text), {n_blocks}) = {block}")
            .distinct()
            .toArrow()
        )
        fuzzy_index = _FuzzyIndex(_Passages.of(items), hasher, edit_rate)
        exact_index = _ExactIndex(items)

        def search(batches):
            for batch in slice_text_batches(batches, 2 << 20):
                for rows, item_ids, edits in chain(
                    fuzzy_index.search(batch["text"]), exact_index.search(batch["text"])
                ):
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"].take(rows),
                            "item_id": item_ids,
                            "edits": edits,
                        }
                    )

        return texts.mapInArrow(search, "doc_id bigint, item_id bigint, edits int")

    matches = reduce(DataFrame.union, map(find_block_matches, range(n_blocks)))
    return matches.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))
