"""Build a training mix from raw documents: quality filtering, line and near deduplication, decontamination, mixing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns. Rows with a null ``doc_id`` are dropped, and duplicate rows enter the mix only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm import mixing
from tabloom.llm.corpus import WORD, filter_by_doc_ids, read_corpus_table
from tabloom.llm.decontamination import find_benchmark_matches
from tabloom.llm.jobs import select_trusted_documents, compute_weighted_targets
from tabloom.llm.line_dedup import find_duplicate_lines, remove_lines
from tabloom.llm.near_dedup import find_near_duplicates
from tabloom.llm.quality import score_quality
from tabloom.runtime import resolve_output_folder
from tabloom.sources.saved import save_table


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity exceeds that of trusted text in the same language."""
    quality_df = score_quality(docs, select_trusted_documents(docs, sf_dir))
    return filter_by_doc_ids(docs, quality_df.filter("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words as a result."""
    is_empty_after_dedup = F.expr("size(removed) > 0") & ~F.col("text").rlike(WORD)
    deduped_df = remove_lines(docs, find_duplicate_lines(docs)).filter(
        ~is_empty_after_dedup
    )
    updated_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("bigint"))
    )
    return deduped_df.select(updated_row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate cluster."""
    canonical_ids_df = (
        find_near_duplicates(docs).filter("doc_id = component_id").select("doc_id")
    )
    return docs.join(canonical_ids_df, "doc_id", "semi").dropDuplicates(["doc_id"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    matches_df = find_benchmark_matches(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return docs.filter("doc_id IS NOT NULL").join(
        matches_df.select("doc_id"), "doc_id", "anti"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and shuffle the documents into shards."""
    sizes_df = mixing.compute_document_sizes(docs)
    return mixing.apply_mix_plan(
        docs, mixing.plan_mix(sizes_df, compute_weighted_targets(sizes_df))
    )


STAGES = [
    ("quality_classifier", keep_fluent),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Each result is saved as Parquet and read by the next stage."""
    output_path = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{output_path}/{name}")
    return docs
