"""Corpus table schemas and DataFrame helpers shared by the operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.draws import keyed_hash
from tabloom.runtime import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "files": "doc_id bigint, path string, text string",
}

# Patterns for ASCII whitespace and whitespace-delimited words.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Maximum number of bitmaps to broadcast. Each bitmap covers 64 IDs.
MAX_BROADCAST_BITMAPS = 2_000_000


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def select_texts(docs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping rows with a null ID and treating null text as empty."""
    return docs_df.filter("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "ifnull(text, '') AS text", *extra_cols
    )


def sample_labelled_texts(
    docs_df: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by a hash of ``doc_id`` and add their ``label``.

    The limit allows the labels to be broadcast, which avoids shuffling the corpus. Null labels are ignored, and the
    maximum is used if a document has several labels. All columns of ``docs_df`` are preserved.
    """
    doc_labels_df = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample_df = doc_labels_df.orderBy(
        F.expr(keyed_hash(["doc_id"], seed, "labelled sample"))
    ).limit(max_rows)
    return docs_df.join(F.broadcast(materialize(sample_df)), "doc_id")


def filter_by_doc_ids(docs_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``doc_id`` is in ``ids``.

    The IDs are packed into bitmaps, which are broadcast if their count is within the limit, to avoid shuffling text.
    """
    bitmap_index = F.expr("shiftright(bigint(doc_id), 6)")
    bit_mask = F.expr("shiftleft(1L, int(bigint(doc_id) & 63))")
    bitmaps_df = materialize(
        ids.groupBy(bitmap_index.alias("_span")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    if bitmaps_df.count() <= MAX_BROADCAST_BITMAPS:
        bitmaps_df = F.broadcast(bitmaps_df)
    return docs_df.join(
        bitmaps_df,
        (bitmap_index == F.col("_span")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "semi",
    )


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and immediately delete its upstream shuffle files so they do not accumulate in long jobs."""
    checkpointed_df = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df
