"""Allocate exact block quotas to shards with the distribution of a full shuffle, without moving any blocks.

Each node of a binary tree over the shards holds a count per source. It assigns a multivariate hypergeometric sample to
its left child and the remainder to its right child, so totals stay exact and the leaves are distributed like contiguous
slices of a random permutation. All samples derive from hashes of the seed and the node, so reruns and retries are
deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.draws import DEFAULT_SEED
from tabloom.runtime import materialize, get_shuffle_partitions

LEVELS_PER_STAGE = 8

# By Hoeffding's bound, a sample deviates from its mean by more than this many sqrt(n) with probability below 1e-21.
_SAMPLING_RADIUS = 5


def _hypergeometric_sample_sql(
    population: str, successes: str, draws: str, key: str
) -> str:
    """Build SQL for a hypergeometric sample: the number of successes when drawing without replacement.

    Uses the Gumbel-max trick: a single pass over the possible values computes their log-probabilities by recurrence,
    adds Gumbel noise and selects the value with the highest score.
    """
    mean = f"CAST({draws} / greatest({population}, 1) * {successes} AS BIGINT)"
    radius = f"(1 + ceil({_SAMPLING_RADIUS} * sqrt(least({successes}, {draws}))))"
    low = f"greatest(0, {draws} + {successes} - {population}, {mean} - {radius})"
    high = f"least({successes}, {draws}, {mean} + {radius})"
    noise = f"-ln(-ln((shiftrightunsigned(xxhash64({key}, k), 12) + 0.5D) / {2**52}))"
    pmf_ratio = f"({successes} - k) / (k + 1) * ({draws} - k) / ({population} - {successes} - {draws} + k + 1)"
    return f"""aggregate(
        sequence({low}, {high}),
        struct(0D AS log_p, struct(double('-inf') AS score, 0L AS value) AS best),
        (seen, k) -> struct(
            seen.log_p + ln({pmf_ratio}) AS log_p,
            greatest(seen.best, struct(seen.log_p + {noise} AS score, k AS value)) AS best),
        seen -> seen.best.value)"""


def _sample_left_counts(seed: int) -> Column:
    """Sample the left child's block count for each source, conditioning each sample on the previous ones."""
    sample_sql = _hypergeometric_sample_sql(
        "urn.population",
        "quota.n",
        "urn.drawn",
        f"{seed}, shard, width, quota.source_no",
    )
    return F.expr(f"""aggregate(
            quotas,
            struct(total AS population, left_total AS drawn, CAST(array() AS ARRAY<BIGINT>) AS counts),
            (urn, quota) -> transform(array({sample_sql}), taken -> struct(
                urn.population - quota.n AS population, urn.drawn - taken AS drawn,
                array_append(urn.counts, taken) AS counts))[0],
            urn -> urn.counts)""")


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node, which covers ``width`` shards starting at ``shard``, in two. Leaves pass through unsplit."""
    with_totals = nodes.selectExpr(
        "*", "width DIV 2 AS half", "aggregate(quotas.n, 0L, (a, b) -> a + b) AS total"
    )
    with_left_totals = with_totals.selectExpr(
        "*", "total DIV width * half + least(total % width, half) AS left_total"
    )
    left = "zip_with(quotas, counts, (q, n) -> struct(q.source_no AS source_no, q.first AS first, n AS n))"
    right = "zip_with(quotas, counts, (q, n) -> struct(q.source_no AS source_no, q.first + n AS first, q.n - n AS n))"
    children_sql = f"""inline(filter(array(
        struct(shard, half AS width, {left} AS quotas),
        struct(shard + half AS shard, width - half AS width, {right} AS quotas)), child -> child.width > 0))"""
    children = with_left_totals.withColumn(
        "counts", _sample_left_counts(seed)
    ).selectExpr(children_sql)
    return children.withColumn("quotas", F.expr("filter(quotas, quota -> quota.n > 0)"))


def split_quotas(
    quotas: DataFrame, n_shards: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Distribute each source's ``n_blocks`` across the shards so that shard totals differ by at most one block.

    ``quotas`` has one row per ``source_no``. Each output row (``shard``, ``source_no``, ``first``, ``n``) assigns a
    source's draws ``first`` to ``first + n - 1`` to a shard. A source's ranges are disjoint and cover its quota.
    """
    root_quotas = "sort_array(collect_list(struct(source_no, 0L AS first, CAST(n_blocks AS BIGINT) AS n)))"
    nodes = quotas.selectExpr(
        "0L AS shard", f"{n_shards}L AS width", f"{root_quotas} AS quotas"
    )
    for level in range((n_shards - 1).bit_length()):
        if level and level % LEVELS_PER_STAGE == 0:
            nodes = materialize(
                nodes.repartition(get_shuffle_partitions(quotas.sparkSession), "shard")
            )
        nodes = _split_nodes(nodes, seed)
    return materialize(nodes).selectExpr("shard", "inline(quotas)").filter("n > 0")
