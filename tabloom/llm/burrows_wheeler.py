"""Bounded longest common prefix (LCP) arrays computed from the Burrows-Wheeler transform (BWT).

Suffixes with a common prefix form an interval of the suffix array, and backward search on the BWT extends that prefix
by one byte to the left. Breadth-first extension visits strings in order of length, so the first interval to end
between two adjacent suffixes determines their LCP (Beller, Gog, Ohlebusch and Schnattinger, 2013). When the search
stops at the limit, the unresolved pairs are exactly those that share at least that many bytes.

The text is treated as cyclic, so no end-of-text sentinel is needed.
"""

import numpy as np

from tabloom.llm.vectors import (
    expand_ranges,
    read_unaligned_integers,
    find_run_boundaries,
)


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffix positions by at least their first ``depth`` bytes. Each round packs several ranks into one key."""
    keys = read_unaligned_integers(np.resize(text, len(text) + 8), ">u8")[
        : len(text)
    ].astype(np.uint64)
    prefix_length = 8
    rank_bits = len(text).bit_length()
    while True:
        suffix_array = np.argsort(keys)
        bounds = find_run_boundaries(keys[suffix_array])
        if prefix_length >= depth or len(bounds) > len(text):
            return suffix_array
        ranks = np.empty_like(keys)
        ranks[suffix_array] = np.repeat(
            np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds)
        )
        keys = np.zeros_like(ranks)
        for part in range(64 // rank_bits):
            keys <<= rank_bits
            keys |= np.roll(ranks, -part * prefix_length)
        prefix_length *= 64 // rank_bits


class _RunLengthBWT:
    """A run-length encoded Burrows-Wheeler transform, for efficient search of repetitive text."""

    def __init__(self, bwt: np.ndarray):
        bounds = find_run_boundaries(bwt).astype(np.int32)
        self._starts = bounds[:-1]
        self._ends = bounds[1:]
        lengths = np.diff(bounds)
        self._run_at = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        order = np.argsort(bwt[self._starts], kind="stable")
        self._shifts = np.empty_like(lengths)
        self._shifts[order] = np.cumsum(lengths[order]) - self._ends[order]
        same_byte = np.flatnonzero(np.diff(bwt[self._starts[order]]) == 0)
        self._previous = np.full_like(lengths, -1)
        self._next = np.full_like(lengths, len(lengths))
        self._previous[order[same_byte + 1]], self._next[order[same_byte]] = (
            order[same_byte],
            order[same_byte + 1],
        )

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array intervals for all one-byte left extensions of the given disjoint intervals."""
        first_run = self._run_at[starts]
        last_run = self._run_at[ends - 1]
        interval_ids, offsets = expand_ranges(last_run - first_run + 1)
        runs = first_run[interval_ids] + offsets
        first_occurrences = np.flatnonzero(self._previous[runs] < runs - offsets)
        last_occurrences = np.flatnonzero(self._next[runs] > last_run[interval_ids])
        start_runs = runs[first_occurrences]
        end_runs = runs[last_occurrences]
        starts = (
            np.maximum(
                starts[interval_ids[first_occurrences]], self._starts[start_runs]
            )
            + self._shifts[start_runs]
        )
        ends = (
            np.minimum(ends[interval_ids[last_occurrences]], self._ends[end_runs])
            + self._shifts[end_runs]
        )
        # The new intervals are also disjoint, so sorting starts and ends separately pairs them correctly.
        return np.sort(starts), np.sort(ends)


def compute_bounded_lcp(
    text: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Compute each sorted suffix's LCP with its predecessor, capped at ``limit`` bytes. The first entry is 0."""
    bwt = _RunLengthBWT(text[suffix_array - 1])
    lcp = np.full(len(text) + 1, limit, np.min_scalar_type(limit))
    lcp[[0, -1]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([len(text)], np.int32)
    for length in range(limit):
        starts, ends = bwt.extend(starts, ends)
        unvisited = np.flatnonzero(lcp[ends] == limit)
        if not len(unvisited):
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:-1]
