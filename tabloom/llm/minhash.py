"""Sets of word shingles and their MinHash signatures."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabloom.llm.vectors import (
    expand_ranges,
    hash_ngrams,
    mix64,
    find_run_boundaries,
    tokenize_whitespace,
)

# A signature is stored as 64-bit bands of four 16-bit values each.
VALUES_PER_BAND = 4


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes per text. Text ``i`` has ``shingles[bounds[i]:bounds[i + 1]]``."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> "ShingleSets":
        """Build sets of ``n_words``-word shingles, lowercasing ASCII only. A text with fewer words is one shingle."""
        words = tokenize_whitespace(pc.ascii_lower(texts))
        word_counts = np.diff(words.bounds)
        padding = n_words - 1
        padded_hashes = np.zeros(
            len(words.starts) + padding * len(word_counts), np.uint64
        )
        padded_hashes[np.arange(len(words.starts)) + padding * words.owners()] = (
            words.hashes()
        )
        shingle_counts = np.maximum(word_counts - padding, np.sign(word_counts))
        text_ids, positions = expand_ranges(shingle_counts)
        shingles = mix64(
            hash_ngrams(padded_hashes, n_words)[
                words.bounds[text_ids] + padding * text_ids + positions
            ]
        )
        for text_shingles in np.split(shingles, np.cumsum(shingle_counts)[:-1]):
            text_shingles.sort()
        unique_indices = find_run_boundaries(shingles, text_ids)[:-1]
        return cls(
            shingles[unique_indices],
            np.searchsorted(text_ids[unique_indices], np.arange(len(word_counts) + 1)),
        )

    def lists(self) -> pa.Array:
        """Return the sets as an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds, self.shingles.view(np.int64))

    def digests(self) -> pa.Array:
        """Return a 16-byte digest that identifies each set."""
        prefix_sums = (
            np.cumsum(np.insert(hashes, 0, 0))[self.bounds]
            for hashes in (self.shingles, mix64(self.shingles))
        )
        return pa.array(
            list(map(bytes, np.column_stack([np.diff(sums) for sums in prefix_sums]))),
            pa.binary(),
        )

    def signatures(self, n_bands: int) -> pa.Array:
        """Compute MinHash signatures with ``VALUES_PER_BAND * n_bands`` permutations. An empty set has no bands."""
        non_empty = np.diff(self.bounds) > 0
        starts = self.bounds[:-1][non_empty]
        values = self.shingles.astype(np.uint32)
        multipliers = mix64(np.arange(VALUES_PER_BAND * n_bands)).astype(np.uint32) | 1
        min_hashes = np.column_stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        bands = mix64(min_hashes).astype(np.uint16).view(np.int64)
        return pa.ListArray.from_arrays(
            np.insert(np.cumsum(non_empty), 0, 0) * n_bands, bands.ravel()
        )
