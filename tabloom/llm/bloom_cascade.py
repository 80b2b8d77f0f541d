"""Bloom filter cascade for exact membership tests over a known universe of keys, as a native column expression.

The first level encodes the member keys. The second encodes the first level's false positives in the universe, the
third encodes the member keys that are false positives of the second, and so on until a level has none (Larisch et
al., "CRLite", 2017). A key is a member if the first level to reject it is even-numbered, counting from 1.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.runtime import materialize

# Gives a false positive rate of about 0.1%, so a universe of a trillion keys needs roughly eight levels.
BITS_PER_KEY = 16
NUM_HASHES = 6


def _bit_positions(key: Column, depth: int, n_words: int) -> list[Column]:
    return [
        F.pmod(F.xxhash64(F.lit(depth * NUM_HASHES + probe), key), F.lit(64 * n_words))
        for probe in range(NUM_HASHES)
    ]


@dataclass(frozen=True)
class _Level:
    """A single Bloom filter stored as 64-bit words. Each depth uses different hash functions."""

    depth: int
    words: tuple[int, ...]

    @classmethod
    def encode(cls, keys_df: DataFrame, n_bits: int, depth: int) -> "_Level":
        words = [0] * (n_bits // 64 + 1)
        bits_df = keys_df.select(
            F.explode(F.array(*_bit_positions(F.col("key"), depth, len(words)))).alias(
                "bit"
            )
        )
        words_df = bits_df.groupBy(F.expr("bit DIV 64")).agg(
            F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))")
        )
        for index, word in words_df.collect():
            words[index] = word
        return cls(depth, tuple(words))

    def admits(self, key: Column) -> Column:
        # Send the words to the JVM as a single string, which is constant-folded into an array.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )
        return F.forall(
            F.array(*_bit_positions(key, self.depth, len(self.words))),
            lambda bit: F.getbit(
                F.get(words, F.shiftright(bit, 6).cast("int")), (bit % 64).cast("int")
            )
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact within the universe it was built for. Other keys may be misclassified."""

    levels: tuple[_Level, ...]

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        bits_per_key: int = BITS_PER_KEY,
    ) -> "BloomCascade":
        """Build a cascade from two DataFrames with a ``key`` column. Duplicate keys are allowed.

        The cascade uses about ``bits_per_key`` bits per member key, so the caller must limit the number of members.
        The universe can be any size: it is scanned once, and only the keys that pass the first level are shuffled.
        """
        levels = []
        include_df = materialize(members_df.select("key").distinct())
        exclude_df = universe_df.select("key")
        while n_keys := include_df.count():
            levels.append(_Level.encode(include_df, n_keys * bits_per_key, len(levels)))
            matched_df = exclude_df.filter(levels[-1].admits(F.col("key")))
            false_positives_df = (
                matched_df.distinct().join(include_df, "key", "anti")
                if len(levels) == 1
                else matched_df
            )
            include_df, exclude_df = materialize(false_positives_df), include_df
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership: ``key`` must pass a level without later levels marking it as a false positive."""
        return reduce(
            lambda acc, level: level.admits(key) & ~acc,
            reversed(self.levels),
            F.lit(False),
        )
