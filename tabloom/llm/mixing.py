"""Mix sources according to target weights into shuffled shards of roughly equal size.

Each source's documents are concatenated in random order and repeated until its target size is reached. The resulting
stream is split into blocks of words. A splitting tree assigns every shard an exact quota of each source's blocks.
Shards sample disjoint ranges of a block permutation and shuffle their rows locally. Text is joined in last, so it is
moved only once.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.draws import DEFAULT_SEED, keyed_hash
from tabloom.functions.sql import literal
from tabloom.llm.corpus import SPACE, WORD, select_texts
from tabloom.llm.splitting_tree import split_quotas
from tabloom.operators.ranking import running_sum, with_running_aggregates
from tabloom.runtime import materialize

MAX_SOURCES = 100_000
MIN_SHARDS = 64

# A prime larger than any quota, so multiplying by it permutes the blocks of any source.
_STRIDE = 2**61 - 1


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized table of ``doc_id``, ``source`` and ``size`` in words, with duplicate rows removed."""
    word_count = F.regexp_count("text", F.lit(WORD)).cast("bigint")
    return materialize(
        select_texts(docs, "source")
        .select("doc_id", "source", word_count.alias("size"))
        .distinct()
    )


def compute_source_sizes(doc_sizes: DataFrame) -> DataFrame:
    """Return ``source``, ``source_size`` and ``source_no``, a zero-based index in code point order with nulls last.

    The table is broadcast and ranked in a single task, so more than ``MAX_SOURCES`` sources raise a ``ValueError``.
    """
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    if sources.count() > MAX_SOURCES:
        raise ValueError(
            f"Found more than {MAX_SOURCES} sources; group them before mixing"
        )
    return sources.selectExpr(
        "*", "row_number() OVER (ORDER BY source NULLS LAST) - 1 AS source_no"
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column by cycling through ``weights`` in ``source_no`` order."""
    weights_sql = ", ".join(literal(float(weight)) for weight in weights)
    return sources.selectExpr(
        "*", f"array({weights_sql})[source_no % {len(weights)}] AS weight"
    )


def compute_source_targets(
    sources: DataFrame, fraction: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Add a ``target`` column that allocates ``fraction`` of the total word count in proportion to ``weight``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources
    by weight. Sources with a null or non-positive weight get a target of zero.
    """
    capped = sources.selectExpr(
        "source",
        "source_no",
        "source_size",
        "weight",
        f"if(weight > 0, {max_epochs} * source_size, 0) AS cap",
    ).withColumn("weight", F.expr("greatest(weight, 0D)"))
    # Water-filling: sources reach their caps in this order, and the uncapped ones share the remaining budget.
    # The correct allocation rate is the maximum of the candidate rates.
    cap_window = Window.orderBy(F.try_divide("cap", "weight"), "source_no")
    global_window = Window.partitionBy()
    capped_words = F.zeroifnull(
        F.sum("cap").over(cap_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum("weight").over(
        cap_window.rowsBetween(0, Window.unboundedFollowing)
    )
    rates = capped.withColumn(
        "rate",
        F.try_divide(
            F.sum("source_size").over(global_window) * fraction - capped_words,
            remaining_weight,
        ),
    )
    target = F.least(
        "cap", F.zeroifnull(F.max("rate").over(global_window)) * F.col("weight")
    )
    return materialize(rates.withColumn("target", target).drop("cap", "rate"))


def join_source_targets(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the ``targets`` columns to each document with a null-safe join on ``source``."""
    sources = F.broadcast(targets.withColumnRenamed("source", "named"))
    return doc_sizes.join(sources, F.expr("source <=> named")).drop("named")


def _build_source_streams(
    doc_sizes: DataFrame, targets: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return one row per sampled document and epoch, with its starting block in the source's stream."""
    docs = join_source_targets(doc_sizes.filter("size > 0"), targets).selectExpr(
        "doc_id",
        "size",
        "source_no",
        "source_size",
        "CAST(round(target) AS BIGINT) AS goal",
        f"{keyed_hash(['doc_id'], seed, 'stream order')} AS place",
    )
    doc_offsets = with_running_aggregates(
        docs, ["source_no"], ["place"], {"offset": running_sum("size")}
    ).filter("offset < goal")
    samples = doc_offsets.selectExpr(
        "*", "explode(sequence(0, (goal - 1 - offset) DIV source_size)) AS epoch"
    )
    return samples.selectExpr(
        "source_no",
        f"(epoch * source_size + offset) DIV {block_words} AS block",
        "doc_id",
        "epoch",
        "size",
        "least(size, goal - epoch * source_size - offset) AS n_words",
    )


def plan_mix(
    doc_sizes: DataFrame,
    targets: DataFrame,
    block_words: int = 2_048,
    shard_words: int = 16_000_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``shard``, ``doc_id``, ``epoch``, ``size`` and the ``n_words`` to use per sampled document and epoch.

    Only the last document of each source is truncated, at the target rounded to a whole word. Documents without words
    are excluded. The shard count is chosen to give about ``shard_words`` words each, and is at least ``MIN_SHARDS``.
    """
    quotas = targets.selectExpr(
        "source_no", f"ceil(round(target) / {block_words}) AS n_blocks"
    )
    n_shards = max(
        MIN_SHARDS,
        ceil(targets.selectExpr("zeroifnull(sum(target))").first()[0] / shard_words),
    )
    shard_quotas = split_quotas(quotas, n_shards, seed).join(
        F.broadcast(quotas), "source_no"
    )
    shift = keyed_hash(["source_no"], seed, "block order")
    blocks = shard_quotas.selectExpr(
        "*", "explode(sequence(first, first + n - 1)) AS draw"
    ).selectExpr(
        "shard",
        "source_no",
        f"CAST(pmod(CAST(draw AS DECIMAL(18)) * {_STRIDE}BD + {shift}, n_blocks) AS BIGINT) AS block",
    )
    samples = _build_source_streams(doc_sizes, targets, block_words, seed).join(
        blocks.hint("merge"), ["source_no", "block"]
    )
    return samples.select("shard", "doc_id", "epoch", "size", "n_words")


def apply_mix_plan(
    docs: DataFrame, plan: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the ordered mix: ``shard``, ``position``, ``doc_id``, ``epoch``, ``source``, ``n_words`` and ``text``."""
    words = F.regexp_extract_all("text", F.lit(f"{SPACE}*+{WORD}"), 0)
    truncated_text = F.array_join(F.slice(words, 1, F.col("n_words").cast("int")), "")
    samples = plan.join(select_texts(docs, "source"), "doc_id").withColumns(
        {
            "text": F.when(F.expr("n_words < size"), truncated_text).otherwise(
                F.col("text")
            ),
            "place": F.expr(keyed_hash(["doc_id", "epoch"], seed, "shard order")),
        }
    )
    shard_window = Window.partitionBy("shard").orderBy("place", "doc_id", "epoch")
    sample_key = F.struct("doc_id", "epoch")
    ordered = samples.withColumns(
        {
            "position": F.dense_rank().over(shard_window) - 1,
            "repeated": F.lag(sample_key).over(shard_window).eqNullSafe(sample_key),
        }
    )
    return ordered.filter("NOT repeated").select(
        "shard", "position", "doc_id", "epoch", "source", "n_words", "text"
    )
