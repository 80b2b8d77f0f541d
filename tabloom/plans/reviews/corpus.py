"""Cleaning, vocabulary, encoding and export jobs for film reviews. Null text is treated as empty unless noted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.draws import DEFAULT_SEED, keyed_hash
from tabloom.functions.scalars import pad_or_truncate, padding_mask
from tabloom.operators.joins import Lookup
from tabloom.operators.splits import with_batches
from tabloom.runtime import (
    create_local_dataframe,
    resolve_output_folder,
    ensure_min_partitions,
)
from tabloom.sources.csv_files import read_written_csv, write_csv
from tabloom.sources.saved import (
    load_or_compute,
    read_corpus,
    save_table,
    write_corpus,
    write_shards,
)
from tabloom.sources.tables import read_table
from tabloom.text.entities import count_mentions
from tabloom.text.wordpiece import PAD, WordPieceEstimator, PieceVocabulary
from tabloom.text.words import (
    FIRST_WORD_ID,
    encode_words,
    scaled_encoding,
    with_word_counts,
    word_vocabulary,
)

KEY = "review_id"
LABELLED_FILTER = "label IS NOT NULL"
WORDS_PER_REVIEW = 512


def read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reviews, ensuring enough partitions for text processing."""
    return ensure_min_partitions(read_table(spark, folder, "movie_reviews"))


def _load_wordpiece_vocabulary(spark: SparkSession, input_dir: str) -> PieceVocabulary:
    return PieceVocabulary.from_table(read_table(spark, input_dir, "word_pieces"))


def review_clean_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean and tokenize each review, and compare its word count with that of the longest review."""
    return with_word_counts(read_reviews(spark, input_dir), "text").drop(
        "text", "label"
    )


def review_word_vocabulary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign word ids in order of first appearance in the labelled reviews, and save the ``vocabulary``."""
    vocabulary_df = word_vocabulary(
        read_reviews(spark, input_dir).filter(LABELLED_FILTER), KEY, "text"
    )
    return save_table(
        vocabulary_df,
        f"{resolve_output_folder(spark, output_dir, 'review_word_vocabulary')}/vocabulary",
    )


def review_word_encodings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode reviews as fixed-length arrays of word ids scaled to [0, 1), and save the ``encodings`` with labels."""
    reviews_df = read_reviews(spark, input_dir)
    word_lookup = Lookup.of(
        word_vocabulary(reviews_df.filter(LABELLED_FILTER), KEY, "text"), "word"
    )
    encoding_expr = scaled_encoding(
        "token_ids", word_lookup.n_rows + FIRST_WORD_ID, WORDS_PER_REVIEW
    ).alias("encoding")
    encoded_df = encode_words(
        reviews_df, KEY, "text", word_lookup, WORDS_PER_REVIEW
    ).select(KEY, encoding_expr, "n_unknown", "label")
    return save_table(
        encoded_df,
        f"{resolve_output_folder(spark, output_dir, 'review_word_encodings')}/encodings",
    ).drop("label")


def review_wordpiece_training(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    size: int = 10_000,
    force: bool = False,
) -> DataFrame:
    """Train a WordPiece ``vocabulary`` on the labelled reviews, reusing a saved one unless ``force`` is set."""
    folder = f"{resolve_output_folder(spark, output_dir, 'review_wordpiece_training')}/vocabulary"
    vocabulary = WordPieceEstimator(size=size).load_or_fit(
        read_reviews(spark, input_dir).filter(LABELLED_FILTER), folder, force
    )
    return create_local_dataframe(
        spark, enumerate(vocabulary.pieces()), "piece_id int, piece string"
    )


def review_wordpiece_encodings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Encode reviews as padded WordPiece ids and attention masks. Reuse fully written ``encodings`` unless forced."""

    def encode():
        vocabulary = _load_wordpiece_vocabulary(spark, input_dir)
        return vocabulary.transform(read_reviews(spark, input_dir)).select(
            KEY,
            pad_or_truncate("token_ids", vocabulary.length, vocabulary.ids[PAD]).alias(
                "piece_ids"
            ),
            padding_mask("token_ids", vocabulary.length).alias("attention_mask"),
        )

    folder = resolve_output_folder(spark, output_dir, "review_wordpiece_encodings")
    return load_or_compute(spark, f"{folder}/encodings", encode, force)


def review_vocabulary_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the saved WordPiece vocabulary's coverage separately for labelled and unlabelled reviews."""
    vocabulary = _load_wordpiece_vocabulary(spark, input_dir)
    reviews_df = read_reviews(spark, input_dir).withColumn(
        "labelled", F.expr(LABELLED_FILTER)
    )
    return vocabulary.coverage(vocabulary.transform(reviews_df), ["labelled"])


def review_entity_mentions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count mentions of the people, places, works and other entities in ``entity_terms`` across all reviews."""
    terms_df = read_table(spark, input_dir, "entity_terms")
    return count_mentions(
        read_reviews(spark, input_dir), KEY, "text", terms_df
    ).withColumnRenamed("n_texts", "n_reviews")


def review_csv_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ``reviews`` as CSV files with headers, then read them back and return the result."""
    reviews_df = read_table(spark, input_dir, "movie_reviews")
    folder = (
        f"{resolve_output_folder(spark, output_dir, 'review_csv_round_trip')}/reviews"
    )
    write_csv(reviews_df, folder)
    return read_written_csv(spark, folder, reviews_df.schema)


def review_corpus_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the labelled reviews as a plain-text ``corpus``, and count the occurrences of each line."""
    folder = (
        f"{resolve_output_folder(spark, output_dir, 'review_corpus_export')}/corpus"
    )
    write_corpus(
        read_table(spark, input_dir, "movie_reviews").filter(LABELLED_FILTER),
        "text",
        folder,
    )
    return (
        read_corpus(spark, folder).groupBy("line").agg(F.count("*").alias("n_copies"))
    )


def review_training_batches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_size: int = 32,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Batch labelled reviews in random order and unlabelled ones in id order, and write ``shards`` of whole batches."""
    reviews_df = read_table(spark, input_dir, "movie_reviews").selectExpr(
        "*", f"if({LABELLED_FILTER}, 'train', 'score') subset"
    )
    sort_key = F.expr(
        f"if({LABELLED_FILTER}, {keyed_hash([KEY], seed, 'batches')}, {KEY})"
    )
    batched_df = with_batches(reviews_df, [sort_key], batch_size, ["subset"])
    write_shards(
        batched_df,
        f"{resolve_output_folder(spark, output_dir, 'review_training_batches')}/shards",
        ["subset"],
    )
    return batched_df.select(KEY, "subset", "batch_no", "slot")
