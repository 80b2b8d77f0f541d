"""Deterministic pseudo-random numbers derived by hashing a row's key.

Each value depends only on the key, the seed and a namespace that identifies its purpose. Unlike ``rand()``, it is
therefore stable across partitioning, row order and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.sql import literal, quote

DEFAULT_SEED = 42


def keyed_hash(key_columns: Sequence[str], seed: int, namespace: str) -> str:
    """Return SQL for a pseudo-random 64-bit integer. Distinct values of a single ``bigint`` key never collide."""
    return f"xxhash64({literal(f'{namespace} {seed}')}, {', '.join(map(quote, key_columns))})"


def keyed_uniform(key_columns: Sequence[str], seed: int, namespace: str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return F.expr(
        f"shiftrightunsigned({keyed_hash(key_columns, seed, namespace)}, 11) / {literal(2.0**53)}"
    )


def keyed_index(
    key_columns: Sequence[str], seed: int, namespace: str, size: int | Column
) -> Column:
    """Return a uniformly distributed integer from 0 to ``size - 1``."""
    return F.pmod(F.expr(keyed_hash(key_columns, seed, namespace)), F.lit(size))
