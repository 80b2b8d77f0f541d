"""Sentiment classifiers for movie reviews. Rerunning with the same output folder resumes training."""

import hashlib

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.arrays import SCORE
from tabloom.functions.draws import DEFAULT_SEED
from tabloom.functions.metrics import accuracy, log_loss
from tabloom.functions.scalars import (
    label_with_confidence,
    pad_or_truncate,
    threshold_score,
)
from tabloom.models.external import (
    NetworkLoader,
    network_score,
    onnx_network,
    pooled_embedding_network,
)
from tabloom.models.monitor import TrainingSchedule, TrainingRun
from tabloom.models.tokens import TOKEN_IDS, TokenWeights, fit_token_classifier
from tabloom.operators.joins import union_sources
from tabloom.operators.splits import random_subsets
from tabloom.plans.budgets import full_run
from tabloom.plans.reviews.corpus import (
    KEY,
    LABELLED_FILTER,
    WORDS_PER_REVIEW,
    read_reviews,
)
from tabloom.runtime import (
    collect_bounded,
    map_concurrently,
    materialize,
    resolve_output_folder,
)
from tabloom.sources.csv_files import write_csv_tables, write_report
from tabloom.sources.files import record_or_validate_settings, read_bytes
from tabloom.sources.saved import load_or_compute, save_table
from tabloom.sources.tables import read_table
from tabloom.stages import load_stage, save_stage
from tabloom.text.wordpiece import PAD, WordPieceEstimator, PieceVocabulary
from tabloom.text.words import WordVocabulary, word_vocabulary

EPOCHS = 12
# Minimum probability for a review to be exported as category 1.
CATEGORY_THRESHOLD = 0.08
# Output layer weights matching the embeddings in the word_pieces table.
SAVED_HEAD_WEIGHTS = (5, -5, 5, -5, 5, -5, 5, -5)


def _prediction_columns() -> list[Column]:
    prediction = label_with_confidence(SCORE, "Positive", "Negative")
    return [
        F.col(SCORE).alias("probability"),
        threshold_score(SCORE, CATEGORY_THRESHOLD).alias("category"),
        prediction["label"].alias("sentiment"),
        prediction["confidence"].alias("confidence"),
    ]


def _select_categories(scored_df: DataFrame) -> DataFrame:
    return scored_df.selectExpr(KEY, "category AS Category")


def review_saved_network_scoring(
    spark: SparkSession, input_dir: str, model: str | NetworkLoader | None = None
) -> DataFrame:
    """Score every review with a network pretrained on the saved WordPiece vocabulary.

    ``model`` is an ONNX file path or a loader. It defaults to the embedding layer saved with the vocabulary.
    """
    pieces_df = read_table(spark, input_dir, "word_pieces")
    loader = onnx_network(read_bytes(spark, model)) if isinstance(model, str) else model
    vocabulary = PieceVocabulary.from_table(pieces_df)
    padded_ids = pad_or_truncate(TOKEN_IDS, vocabulary.length, vocabulary.ids[PAD])
    score = network_score(
        padded_ids,
        vocabulary.length,
        loader or pooled_embedding_network(pieces_df, SAVED_HEAD_WEIGHTS),
    )
    return (
        vocabulary.transform(read_reviews(spark, input_dir))
        .withColumn(SCORE, score)
        .select(KEY, *_prediction_columns())
    )


def review_onnx_scoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every review with the ONNX network in the ``text_network`` table, and export the ``categories``."""
    (network,) = collect_bounded(
        read_table(spark, input_dir, "text_network"), 1, "network"
    )
    scored_df = materialize(
        review_saved_network_scoring(
            spark, input_dir, onnx_network(bytes(network.onnx_model))
        )
    )
    write_csv_tables(
        resolve_output_folder(spark, output_dir, "review_onnx_scoring"),
        categories=_select_categories(scored_df),
    )
    return scored_df


def _fit_word_vocabulary(train: DataFrame, folder: str) -> WordVocabulary:
    words_df = load_or_compute(
        train.sparkSession,
        f"{folder}/vocabulary",
        lambda: word_vocabulary(train, KEY, "text"),
    )
    return WordVocabulary(words_df, KEY, "text", WORDS_PER_REVIEW)


def _train(
    vocabulary: Transformer,
    encoded_df: DataFrame,
    validation_subset: str,
    folder: str,
    epochs: int,
    run_name: str = "training",
) -> TokenWeights:
    """Resume training from the best saved epoch, saving each improved model with its vocabulary to ``model``."""
    spark = encoded_df.sparkSession

    def save_model(model):
        save_stage(spark, PipelineModel([vocabulary, model]), f"{folder}/model")

    run = TrainingRun(spark, f"{folder}/{run_name}", from_best=True)
    return fit_token_classifier(
        encoded_df,
        KEY,
        "label",
        F.col("subset") == validation_subset,
        run,
        TrainingSchedule(epochs),
        save_model,
    )


@full_run(epochs=50)
def review_word_sentiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    epochs: int = EPOCHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a word ``vocabulary`` and a classifier on a split of the labelled reviews, and write a ``test_report``."""
    folder = resolve_output_folder(spark, output_dir, "review_word_sentiment")
    record_or_validate_settings(
        spark, f"{folder}/settings.json", job="review_word_sentiment", seed=seed
    )
    labelled_df = read_table(spark, input_dir, "movie_reviews").filter(LABELLED_FILTER)
    subset = random_subsets(
        labelled_df, [KEY], {"test": 0.2, "validation": 0.3}, seed=seed
    )
    reviews_df = (
        read_reviews(spark, input_dir)
        .filter(LABELLED_FILTER)
        .withColumn("subset", subset)
    )
    vocabulary = _fit_word_vocabulary(reviews_df.filter("subset = 'train'"), folder)
    encoded_df = save_table(vocabulary.transform(reviews_df), f"{folder}/encodings")
    scored_df = _train(
        vocabulary, encoded_df.filter("subset != 'test'"), "validation", folder, epochs
    ).transform(encoded_df)
    metrics = [
        log_loss("label", SCORE).alias("log_loss"),
        accuracy("label", SCORE).alias("accuracy"),
    ]
    write_report(
        scored_df.filter("subset = 'test'").agg(*metrics), f"{folder}/test_report"
    )
    return scored_df.select(KEY, "subset", F.col(SCORE).alias("probability"))


@full_run(epochs=50)
def review_wordpiece_sentiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    epochs: int = EPOCHS,
    retrain_vocabulary: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a WordPiece vocabulary and a classifier, then export ``scored`` and ``categories`` for unlabelled reviews."""
    folder = resolve_output_folder(spark, output_dir, "review_wordpiece_sentiment")
    record_or_validate_settings(
        spark, f"{folder}/settings.json", job="review_wordpiece_sentiment", seed=seed
    )
    labelled_df = read_table(spark, input_dir, "movie_reviews").filter(LABELLED_FILTER)
    subset = F.when(
        F.expr(LABELLED_FILTER),
        random_subsets(labelled_df, [KEY], {"eval": 0.2}, "label", seed),
    ).otherwise("score")
    reviews_df = read_reviews(spark, input_dir).withColumn("subset", subset)
    train_df = reviews_df.filter("subset = 'train'")
    vocabulary = WordPieceEstimator().load_or_fit(
        train_df, f"{folder}/vocabulary", retrain_vocabulary
    )
    text_to_export = F.expr("if(subset = 'score', text, NULL)")
    encoded_df = materialize(
        vocabulary.transform(reviews_df).withColumn("text", text_to_export)
    )
    # Saved weights are only valid for the vocabulary they were trained with.
    fingerprint = hashlib.sha256("\n".join(vocabulary.pieces()).encode()).hexdigest()[
        :12
    ]
    model = _train(
        vocabulary,
        encoded_df.filter(LABELLED_FILTER),
        "eval",
        folder,
        epochs,
        f"training/{fingerprint}",
    )
    scored_df = materialize(
        model.transform(encoded_df).select(
            KEY, "subset", "text", *_prediction_columns()
        )
    )
    unlabelled_df = scored_df.filter("subset = 'score'")
    write_csv_tables(
        folder,
        scored=unlabelled_df.select(KEY, "text", "probability"),
        categories=_select_categories(unlabelled_df),
    )
    return scored_df.drop("text")


def review_score_saved(
    spark: SparkSession, input_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the review texts with the ``model`` saved by any sentiment job, and export their ``categories``."""
    texts_df = read_reviews(spark, input_dir).select(KEY, "text")
    scored_df = materialize(
        load_stage(spark, model_dir)
        .transform(texts_df)
        .select(KEY, *_prediction_columns())
    )
    write_csv_tables(
        resolve_output_folder(spark, output_dir, "review_score_saved"),
        categories=_select_categories(scored_df),
    )
    return scored_df


@full_run(epochs=50)
def review_saved_sentiment_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    epochs: int = EPOCHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and save a ``word`` and a ``wordpiece`` model, then reload them and score every review."""
    folder = resolve_output_folder(spark, output_dir, "review_saved_sentiment_scoring")
    record_or_validate_settings(
        spark,
        f"{folder}/settings.json",
        job="review_saved_sentiment_scoring",
        seed=seed,
    )
    all_reviews_df = read_table(spark, input_dir, "movie_reviews")
    subset = random_subsets(
        all_reviews_df.filter(LABELLED_FILTER),
        [KEY],
        {"holdout": 0.2, "validation": 0.15},
        "label",
        seed,
    )
    train_val_df = (
        read_reviews(spark, input_dir)
        .filter(LABELLED_FILTER)
        .withColumn("subset", subset)
        .filter("subset != 'holdout'")
    )
    vocabulary_fitters = {
        "word": _fit_word_vocabulary,
        "wordpiece": WordPieceEstimator().load_or_fit,
    }

    def train_then_score(name):
        vocabulary = vocabulary_fitters[name](
            train_val_df.filter("subset = 'train'"), f"{folder}/{name}"
        )
        _train(
            vocabulary,
            vocabulary.transform(train_val_df),
            "validation",
            f"{folder}/{name}",
            epochs,
        )
        return review_score_saved(
            spark, input_dir, f"{folder}/{name}/model", f"{folder}/{name}"
        )

    scored_df = union_sources(
        dict(
            zip(
                vocabulary_fitters,
                map_concurrently(spark, train_then_score, vocabulary_fitters),
            )
        ),
        "model",
    )
    holdout_flags_df = all_reviews_df.select(
        KEY, (F.expr(LABELLED_FILTER) & (subset == "holdout")).alias("held_out")
    )
    return scored_df.join(holdout_flags_df, KEY).select(
        "model", KEY, "held_out", "probability", "sentiment", "confidence"
    )
