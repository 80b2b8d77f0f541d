"""Skew-aware exact deduplication that avoids shuffling the most frequent texts.

A Misra-Gries summary finds candidate heavy-hitter digests. These few are counted exactly, and the canonical ids of the
confirmed heavy hitters are broadcast, so their duplicates are resolved map-side. All other digests are shuffled,
and none of them can account for more than ``heavy_share`` of the rows.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single space. The
smallest ``doc_id`` in each duplicate group is kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.llm.corpus import SPACE, select_texts
from tabloom.runtime import materialize

HEAVY_HITTER_FRACTION = 0.001

# Skips single spaces, which need no replacement and make up nearly all whitespace.
_IRREGULAR_SPACE = rf"{SPACE}{{2,}}|[\x09-\x0D]"


def _text_digest() -> Column:
    return F.sha2(
        F.regexp_replace(F.expr("ifnull(text, '')"), _IRREGULAR_SPACE, " "), 256
    ).alias("digest")


def find_heavy_hitters(
    digests: DataFrame, heavy_share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for duplicate digests exceeding ``heavy_share`` of the rows.

    ``freqItems`` is Spark's mergeable Misra-Gries summary. It has ``1 / heavy_share`` counters, which bounds the size
    of both the candidate set and the result.
    """
    candidates = digests.freqItems(["digest"], heavy_share).select(
        F.explode("digest_freqItems").alias("digest")
    )
    candidate_counts = (
        digests.join(F.broadcast(candidates), "digest", "semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return materialize(
        candidate_counts.filter(
            F.col("group_size") > max(1, heavy_share * digests.count())
        )
    )


def find_exact_duplicates(
    docs: DataFrame, heavy_share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``digest`` (hex SHA-256 of the normalised text) for each row.

    Null and empty texts form one group. Duplicate input rows are returned and counted once per occurrence.
    """
    digests = materialize(select_texts(docs).select("doc_id", _text_digest()))
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, heavy_share))
    digest_window = Window.partitionBy("digest")
    non_skewed = digests.join(heavy_hitters, "digest", "anti").withColumns(
        {
            "keep_id": F.min("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return (
        digests.join(heavy_hitters, "digest")
        .unionByName(non_skewed)
        .select("doc_id", "keep_id", "group_size", "digest")
    )


def drop_exact_duplicates(
    docs: DataFrame, heavy_share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return one row of ``docs`` per distinct text, with all columns. Identical rows are also deduplicated."""
    rows = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", _text_digest(), F.struct("*").alias("row")
    )
    heavy_hitters = find_heavy_hitters(materialize(rows.drop("row")), heavy_share)
    prefiltered = rows.join(F.broadcast(heavy_hitters), "digest", "left").filter(
        "keep_id IS NULL OR doc_id = keep_id"
    )
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("doc_id"))
    return (
        prefiltered.withColumn("place", row_number).filter("place = 1").select("row.*")
    )
