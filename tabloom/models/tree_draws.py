"""Random sampling for boosted trees. Matches MLlib so that a seed or stored trial reproduces the same model."""

from collections.abc import Iterator, Mapping
from itertools import islice

import numpy as np

# Up to this fraction, use gap sampling instead of drawing one random number per row.
MAX_GAP_SAMPLING_FRACTION = 0.4


def generate_seeds(seed: int, count: int) -> np.ndarray:
    """Return the first ``count`` 64-bit values from Java's linear congruential generator."""
    powers = np.cumprod(np.r_[np.uint64(1), np.full(2 * count, 0x5DEECE66D, np.uint64)])
    states = powers[1:] * np.uint64((seed ^ 0x5DEECE66D) % 2**48) + 11 * np.cumsum(
        powers[:-1]
    )
    words = (states >> 16).astype(np.int32).astype(np.int64)
    return (words[::2] << 32) + words[1::2]


def _murmur_hash(words: np.ndarray, state: np.ndarray) -> np.ndarray:
    for word in words.T * 0xCC9E2D51:
        state = state ^ (word << 15 | word >> 17) * 0x1B873593
        state = (state << 13 | state >> 19) * 5 + 0xE6546B64
    state = state ^ 8
    state = (state ^ state >> 16) * 0x85EBCA6B
    state = (state ^ state >> 13) * 0xC2B2AE35
    return state ^ state >> 16


def _xorshift(seeds: np.ndarray) -> Iterator[np.ndarray]:
    words = seeds.astype(">i8").view("<u4").reshape(-1, 2)
    low = _murmur_hash(words, np.uint32(0x3C074A61))
    state = _murmur_hash(words, low).astype(np.uint64) << 32 | low
    while True:
        state = state ^ state << 21
        state = state ^ state >> 35
        state = state ^ state << 4
        yield state


def _generate_uniforms(seeds: np.ndarray) -> Iterator[np.ndarray]:
    states = _xorshift(seeds)
    return (
        ((high % 2**26 << 27) + low % 2**27) / 2**53
        for high, low in zip(states, states)
    )


def sample_feature_subsets(
    seeds: np.ndarray, n_features: int, subset_size: int
) -> np.ndarray:
    """Draw a reservoir sample of ``subset_size`` feature indices for each seed."""
    reservoirs = np.tile(np.arange(subset_size), (len(seeds), 1))
    for feature, draws in enumerate(
        islice(_generate_uniforms(seeds), n_features - subset_size), subset_size
    ):
        slots = (draws * (feature + 1)).astype(int)
        reservoirs[slots < subset_size, slots[slots < subset_size]] = feature
    return reservoirs


def sample_row_ids(
    partition_sizes: Mapping[int, int], fraction: float, seed: int
) -> np.ndarray:
    """Sample a fraction of the rows in each partition and return their ``monotonically_increasing_id`` values."""
    partition_ids, sizes = np.array(list(partition_sizes.items())).T
    base_seed = int(next(_xorshift(np.array([seed]))).astype(np.int32)[0])
    uniforms = _generate_uniforms(
        generate_seeds(base_seed, partition_ids.max() + 1)[partition_ids]
    )
    last_offset = -1
    row_ids = []
    while np.any(last_offset < sizes):
        draws = np.array(list(islice(uniforms, 64)))
        use_gap_sampling = fraction <= MAX_GAP_SAMPLING_FRACTION
        gaps = use_gap_sampling * np.log(np.maximum(draws, 5e-11)) / np.log1p(-fraction)
        offsets = last_offset + np.cumsum(gaps.astype(int) + 1, axis=0)
        row_ids.append(
            ((partition_ids << 33) + offsets)[
                (offsets < sizes) & (use_gap_sampling | (draws <= fraction))
            ]
        )
        last_offset = offsets[-1]
    return np.concatenate(row_ids)
