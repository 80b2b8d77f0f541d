"""Vectorized tokenization and hashing with NumPy, so that tasks process whole batches without a Python loop."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LETTER_OR_DIGIT = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def expand_ranges(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's range index and offset within that range, for consecutive ranges of the given lengths."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) - (np.cumsum(lengths) - lengths)[range_indices],
    )


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. For integers, sorting is several times faster than ``np.unique``'s hash table."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_boundaries(sorted_values)[:-1]]


def lookup(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int = 0
) -> np.ndarray:
    """Return the value for each of ``query_keys``, or ``default`` if it is missing. ``keys`` must be sorted."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys and the per-key sums of each value array."""
    order = np.argsort(keys)
    starts = find_run_boundaries(keys[order])[:-1]
    return keys[order[starts]], *(
        np.add.reduceat(column[order], starts) for column in values
    )


def get_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of about ``max_bytes`` of ``text``, to keep intermediate arrays small."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        bounds = find_run_boundaries((np.cumsum(sizes) - sizes) // max_bytes)
        yield from (
            batch.slice(start, end - start) for start, end in zip(bounds, bounds[1:])
        )


def read_unaligned_integers(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read one ``dtype`` integer at every byte offset, zero-padding past the end of ``data``."""
    return np.ndarray(
        len(data), dtype, np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    chunks = read_unaligned_integers(data, "<u8")
    hashes = mix64(
        (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN
    )
    long_spans = np.flatnonzero(lengths > 8)
    range_indices, chunk_indices = expand_ranges((lengths[long_spans] - 1) >> 3)
    spans = long_spans[range_indices]
    offsets = 8 * chunk_indices + 8
    tails = (
        chunks[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tails + offsets.astype(np.uint64) * _FIRST),
        np.flatnonzero(chunk_indices == 0),
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``n`` hashes."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, n):
        ngram_hashes *= _FIRST
        ngram_hashes += hashes[offset : offset + count]
    return ngram_hashes


class WordSpans(NamedTuple):
    """Tokenized texts, stored as byte spans of ``data``. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def _get_space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return get_text_bytes(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
    )


def _build_word_spans(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> WordSpans:
    edges = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = edges[::2].copy()
    return WordSpans(
        data, starts, edges[1::2] - starts, np.searchsorted(starts, offsets)
    )


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace without normalizing the words."""
    data, offsets = _get_space_terminated_bytes(texts)
    return _build_word_spans(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def tokenize_alphanumeric(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric words. Outside ASCII, only Unicode punctuation blocks are delimiters."""
    data, offsets = _get_space_terminated_bytes(pc.utf8_lower(texts))
    word_mask = np.frombuffer(bytearray(data).translate(_LETTER_OR_DIGIT), bool)
    # In UTF-8, U+0080 to U+00BF start with C2, U+2000 to U+203F with E2 80, and U+3000 to U+303F with E3 80.
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data | 1 == 0xE3)
    word_mask[two_byte_starts[:, None] + np.arange(2)] = False
    word_mask[
        three_byte_starts[data[three_byte_starts + 1] == 0x80, None] + np.arange(3)
    ] = False
    return _build_word_spans(data, offsets, word_mask)
