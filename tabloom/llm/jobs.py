"""Predefined jobs that run each operator with its production settings on a directory of corpus tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.sql import literal
from tabloom.llm import mixing
from tabloom.llm.corpus import filter_by_doc_ids, read_corpus_table, select_texts
from tabloom.llm.decontamination import find_benchmark_matches
from tabloom.llm.exact_dedup import find_exact_duplicates
from tabloom.llm.license_templates import load_standard_templates
from tabloom.llm.licenses import MIN_SIMILARITY, scan_licenses
from tabloom.llm.line_dedup import find_duplicate_lines, remove_lines
from tabloom.llm.near_dedup import find_near_duplicates
from tabloom.llm.quality import KEEP_QUANTILE, score_quality
from tabloom.llm.substring_dedup import MIN_LENGTH, remove_repeated_spans
from tabloom.llm.toxicity import fit_toxicity
from tabloom.llm.url_filter import classify_urls

# (verdict, host, path)
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)


def document_exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents by whitespace-normalised text and flag the one to keep in each group."""
    groups = find_exact_duplicates(read_corpus_table(spark, input_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "digest AS text_sha256",
    )


def document_toxicity(
    spark: SparkSession, input_dir: str, pairing_weight: float = 1.0
) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels for model evaluation."""
    held_out = F.expr("crc32(binary(string(doc_id))) % 5 = 0")
    docs, labels = (
        read_corpus_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(
        docs,
        labels.filter(~held_out).selectExpr("doc_id", "toxic AS label"),
        pairing_weight,
    )
    predicted = F.expr("int(score >= 0.5) AS predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def select_trusted_documents(docs: DataFrame, input_dir: str) -> DataFrame:
    """Return the documents marked as high quality in the ``labels`` table."""
    positive_labels = read_corpus_table(docs.sparkSession, input_dir, "labels").filter(
        "quality = 1"
    )
    return filter_by_doc_ids(select_texts(docs), positive_labels)


def document_quality(
    spark: SparkSession, input_dir: str, quantile: float = KEEP_QUANTILE
) -> DataFrame:
    """Score each document's perplexity under a model trained on the trusted documents, and flag those to keep."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return score_quality(docs, select_trusted_documents(docs, input_dir), quantile)


def document_contamination(
    spark: SparkSession, input_dir: str, edit_rate: float = 0.15, recall: float = 0.99
) -> DataFrame:
    """Return a contamination flag and the matching benchmark item ids for every document."""
    docs, benchmark = (
        read_corpus_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    matches = find_benchmark_matches(docs, benchmark, edit_rate, recall).groupBy(
        "doc_id"
    )
    summary = matches.agg(
        F.sort_array(F.collect_list("item_id")).alias("items"),
        F.min("edits").alias("fewest_edits"),
    )
    return (
        select_texts(docs)
        .join(summary, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "ifnull(items, array()) AS item_ids",
            "fewest_edits",
        )
    )


def page_url_verdicts(
    spark: SparkSession, input_dir: str, rules: Sequence[Sequence[str]] = URL_RULES
) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. Pages with no matching rule are allowed."""
    values = ", ".join(f"({', '.join(map(literal, rule))})" for rule in rules)
    rules_df = spark.sql(f"VALUES {values} AS rules(verdict, host, path)")
    return classify_urls(read_corpus_table(spark, input_dir, "pages"), rules_df)


def compute_weighted_targets(
    sizes: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    fraction: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Compute each source's target size, assigning ``weights`` round-robin in source name order."""
    return mixing.compute_source_targets(
        mixing.with_cyclic_weights(mixing.compute_source_sizes(sizes), weights),
        fraction,
        max_epochs,
    )


def document_source_mix(
    spark: SparkSession,
    input_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    fraction: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Mix the sources by weight and report each document's sampled word count and assigned shards."""
    sizes = mixing.compute_document_sizes(
        read_corpus_table(spark, input_dir, "documents")
    )
    targets = compute_weighted_targets(sizes, weights, fraction, max_epochs)
    plan_by_doc = mixing.plan_mix(sizes, targets).groupBy("doc_id")
    summary = plan_by_doc.agg(
        F.sum("n_words").alias("taken"),
        F.sort_array(F.collect_list("shard")).alias("shards"),
    )
    return (
        mixing.join_source_targets(sizes, targets)
        .join(summary, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "zeroifnull(taken) AS taken",
            "ifnull(shards, array()) AS shards",
        )
    )


def document_repeated_passages(
    spark: SparkSession, input_dir: str, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_length`` bytes and return per-document removal statistics."""
    return remove_repeated_spans(
        read_corpus_table(spark, input_dir, "documents"), min_length
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def file_licenses(
    spark: SparkSession, input_dir: str, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Detect the licence of each row in ``files`` from its notice, falling back to the nearest ancestor directory's."""
    return scan_licenses(
        read_corpus_table(spark, input_dir, "files"),
        load_standard_templates(spark),
        min_similarity,
    )


def document_near_duplicates(
    spark: SparkSession, input_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Group near-duplicate documents by five-word shingle similarity and flag each group's smallest id as kept."""
    groups = find_near_duplicates(
        read_corpus_table(spark, input_dir, "documents"), threshold
    )
    return groups.selectExpr("*", "doc_id = component_id AS kept")


def document_repeated_lines(
    spark: SparkSession, input_dir: str, max_edits: int = 1
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines and return each document's remaining text."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return remove_lines(docs, find_duplicate_lines(docs, max_edits)).selectExpr(
        "row.doc_id", "size(removed) AS n_removed", "removed AS removed_lines", "text"
    )
