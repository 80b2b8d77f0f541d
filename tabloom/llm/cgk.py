"""Locality-sensitive hashing of word windows for edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each step emits the
current symbol, and a random bit that depends only on the step and that symbol decides whether to advance. Walks over
two similar sequences diverge at an edit and soon resynchronize, so a small edit distance becomes a small Hamming
distance. A few sampled steps of each walk form a hash key, and multiple walks are used to improve recall.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

SAMPLES_PER_KEY = 4
# A walk advances once every two steps on average.
STEPS_PER_SYMBOL = 2
MAX_WALKS = 1_024
CALIBRATION_TRIALS = 1_000

_WALKS_PER_TRY = 16
_KEY_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WindowHasher:
    """Hashes windows with CGK random walks. Each window length has its own number of walks and sampled steps."""

    coins: np.ndarray
    sampled_steps: Mapping[int, np.ndarray]

    @classmethod
    def calibrated(
        cls, window_specs: Mapping[int, tuple[int, int]], recall: float, seed: int
    ) -> "WindowHasher":
        """Build a hasher with enough walks for each window length to reach ``recall`` on randomly edited sequences.

        ``window_specs`` maps each window length to the (length, edit count) of sequences starting with that window.
        """
        rng = np.random.default_rng(seed)
        shape = (STEPS_PER_SYMBOL * max(window_specs), MAX_WALKS)
        multipliers = rng.integers(2**32, size=shape, dtype=np.uint32) | 1
        steps = {
            length: _calibrate_walks(
                multipliers, length, *window_specs[length], recall, rng
            )
            for length in window_specs
        }
        return cls(multipliers[:, : max(map(len, steps.values()))], steps)

    def walk(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Run each walk from each start position and return the offsets, with shape (steps, walks, starts)."""
        positions = np.tile(starts, (self.coins.shape[1], 1))
        offsets = np.zeros((len(self.coins), *positions.shape), np.uint8)
        for step, multipliers in enumerate(self.coins[:-1]):
            should_advance = (
                symbols.take(positions, mode="clip") * multipliers[:, None] >= 2**31
            )
            positions += should_advance
            np.add(offsets[step], should_advance, out=offsets[step + 1])
        return offsets

    def keys(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        sampled_offsets: np.ndarray,
        length: int,
    ) -> np.ndarray:
        """Compute hash keys, with shape (walks, starts), for windows of ``length`` symbols truncated at ``ends``."""
        keys = np.tile(
            np.arange(len(sampled_offsets), dtype=np.uint64)[:, None]
            + length * MAX_WALKS,
            len(starts),
        )
        window_lengths = np.minimum(ends - starts, length)
        for offsets in sampled_offsets.swapaxes(0, 1):
            keys += symbols.take(starts + offsets, mode="clip") * (
                offsets < window_lengths
            )
            keys *= _KEY_MULTIPLIER
        return keys

    def sample(self, offsets: np.ndarray, length: int) -> np.ndarray:
        """Select this window length's sampled steps from the ``walk`` output, with shape (walks, samples, starts)."""
        steps = self.sampled_steps[length]
        return offsets[steps, np.arange(len(steps))[:, None]]

    def window_keys(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
    ) -> np.ndarray:
        """Compute hash keys for windows of a single length."""
        return self.keys(
            symbols,
            starts,
            ends,
            self.sample(self.walk(symbols, starts), length),
            length,
        )


def _apply_random_edits(
    sequences: np.ndarray, length: int, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random deletions, substitutions and insertions within the first ``length`` symbols of each row."""
    rows = np.arange(len(sequences))[:, None]
    columns = np.arange(sequences.shape[1])
    for _ in range(n_edits):
        position = rng.integers(length, size=rows.shape)
        shift = rng.integers(-1, 2, size=rows.shape)
        shifted = sequences[
            rows, np.clip(columns + shift * (columns >= position), 0, columns[-1])
        ]
        sequences = np.where(
            (columns == position) & (shift < 1),
            rng.integers(2**32, size=rows.shape),
            shifted,
        )
    return sequences


def _calibrate_walks(
    multipliers: np.ndarray,
    window_length: int,
    seq_length: int,
    n_edits: int,
    recall: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the sampled steps for the fewest walks that reach ``recall``. Samples are stratified along each walk."""
    n_steps = STEPS_PER_SYMBOL * window_length
    stratified_samples = np.arange(SAMPLES_PER_KEY) + rng.random(
        (MAX_WALKS, SAMPLES_PER_KEY)
    )
    steps = (stratified_samples * n_steps / SAMPLES_PER_KEY).astype(int)
    originals = rng.integers(2**32, size=(CALIBRATION_TRIALS, seq_length + n_edits))
    variants = [
        variant.astype(np.uint32).ravel()
        for variant in (
            originals,
            _apply_random_edits(originals, seq_length, n_edits, rng),
        )
    ]
    unmatched_starts = np.arange(CALIBRATION_TRIALS) * originals.shape[1]
    for n_walks in range(_WALKS_PER_TRY, MAX_WALKS + 1, _WALKS_PER_TRY):
        new_walks = slice(n_walks - _WALKS_PER_TRY, n_walks)
        hasher = WindowHasher(
            multipliers[:n_steps, new_walks], {window_length: steps[new_walks]}
        )
        original_keys, edited_keys = (
            hasher.window_keys(
                variant,
                unmatched_starts,
                unmatched_starts + window_length,
                window_length,
            )
            for variant in variants
        )
        unmatched_starts = unmatched_starts[(original_keys != edited_keys).all(axis=0)]
        # Reserve half of the allowed false negatives as a margin for sampling error.
        if len(unmatched_starts) <= (1 - recall) / 2 * CALIBRATION_TRIALS:
            return steps[:n_walks]
    raise ValueError(
        f"{MAX_WALKS} walks do not reach a recall of {recall} at {n_edits} edits in {seq_length} words"
    )
