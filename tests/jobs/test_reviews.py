from collections import Counter
from itertools import pairwise
from math import ceil

import numpy as np
import onnxruntime
import pandas as pd
import pytest

from tabloom.plans.reviews import corpus, sentiment
from tabloom.text.entities import ENTITY_LABELS
from tests import brute_force
from tests.helpers import (
    assert_stratified,
    assert_close,
    load,
    read_csv_folder,
    to_pandas,
)


@pytest.fixture(scope="module")
def reviews(odd_tables):
    return load(odd_tables, "movie_reviews")


@pytest.fixture(scope="module")
def saved_pieces(odd_tables):
    return load(odd_tables, "word_pieces").set_index("piece")


@pytest.fixture(scope="module")
def split_reviews(reviews, saved_pieces):
    vocabulary = set(saved_pieces.index)
    return [brute_force.tokenize_wordpiece(text, vocabulary) for text in reviews.text]


def pad_pieces(pieces):
    return pieces + ["[PAD]"] * (128 - len(pieces))


def assert_predictions_consistent(result):
    assert (result.category == (result.probability >= 0.08)).all()
    assert (
        result.sentiment == np.where(result.probability > 0.5, "Positive", "Negative")
    ).all()
    assert_close(
        result.confidence, np.maximum(result.probability, 1 - result.probability)
    )


def test_wordpiece_encodings_are_cached(
    spark, odd_tables, saved_pieces, split_reviews, tmp_path
):
    corpus.review_wordpiece_encodings(spark, odd_tables, tmp_path)
    result = to_pandas(
        corpus.review_wordpiece_encodings(spark, tmp_path / "no_input", tmp_path),
        "review_id",
    )
    piece_ids = saved_pieces.piece_id.to_dict()
    assert np.stack(result.piece_ids).tolist() == [
        [piece_ids[piece] for piece in pad_pieces(row)] for row in split_reviews
    ]
    assert_close(
        np.stack(result.attention_mask),
        [np.arange(128) < len(row) for row in split_reviews],
    )


def test_vocabulary_coverage_with_and_without_padding(
    spark, odd_tables, reviews, split_reviews
):
    result = corpus.review_vocabulary_coverage(spark, odd_tables).collect()
    assert len(result) == 2
    for labelled, *metrics in result:
        rows = [
            pieces
            for pieces, has_label in zip(split_reviews, reviews.label.notna())
            if has_label == labelled
        ]
        n_slots = 128 * len(rows)
        n_tokens = sum(map(len, rows))
        n_unknown = sum(row.count("[UNK]") for row in rows)
        assert_close(
            metrics,
            [
                n_slots,
                n_tokens,
                n_unknown,
                100 * (1 - n_unknown / n_slots),
                100 * (1 - n_unknown / n_tokens),
            ],
        )


def test_saved_network_scores_every_review(
    spark, odd_tables, saved_pieces, split_reviews
):
    result = to_pandas(
        sentiment.review_saved_network_scoring(spark, odd_tables), "review_id"
    )
    embeddings = saved_pieces.embedding.to_dict()
    pooled = np.array(
        [[embeddings[piece] for piece in pad_pieces(row)] for row in split_reviews],
        float,
    ).mean(axis=1)
    assert_close(
        result.probability, 1 / (1 + np.exp(-np.maximum(pooled, 0) @ ([5, -5] * 4)))
    )
    assert_predictions_consistent(result)


def test_onnx_scoring_matches_local_inference(
    spark, odd_tables, saved_pieces, split_reviews, tmp_path
):
    result = to_pandas(
        sentiment.review_onnx_scoring(spark, odd_tables, tmp_path), "review_id"
    )
    piece_ids = saved_pieces.piece_id.to_dict()
    onnx_model = load(odd_tables, "text_network").onnx_model.item()
    inputs = {
        "piece_ids": np.array(
            [[piece_ids[piece] for piece in pad_pieces(row)] for row in split_reviews]
        )
    }
    assert_close(
        result.probability,
        onnxruntime.InferenceSession(onnx_model).run(None, inputs)[0].ravel(),
        1e-5,
    )
    assert_predictions_consistent(result)
    exported = read_csv_folder(tmp_path / "categories").sort_values("review_id")
    assert exported.Category.tolist() == result.category.tolist()


def test_wordpiece_training_merges_frequent_pairs_and_reduces_token_count(
    spark, tables, tmp_path
):
    pieces = to_pandas(
        corpus.review_wordpiece_training(spark, tables, tmp_path), "piece_id"
    ).piece.tolist()
    texts = load(tables, "movie_reviews").dropna(subset="label").text
    word_counts = Counter(
        word for text in texts for word in brute_force.normalised_words(text)
    )
    piece_ids = dict(zip(pieces, range(10_000)))
    assert pieces[:5] == ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]"] and len(
        piece_ids
    ) == len(pieces)
    alphabet = {c for word in word_counts for c in word} | {
        f"##{c}" for word in word_counts for c in word[1:]
    }
    assert alphabet <= piece_ids.keys()
    substring_counts = Counter()
    for word, n in word_counts.items():
        for start in range(len(word)):
            for stop in range(start + 2, len(word) + 1):
                substring_counts["##" * (start > 0) + word[start:stop]] += n
    for piece in piece_ids.keys() - alphabet - set(pieces[:5]):
        candidate_pairs = [(piece[:i], f"##{piece[i:]}") for i in range(1, len(piece))]
        assert any(
            max(piece_ids.get(part, len(piece_ids)) for part in pair) < piece_ids[piece]
            for pair in candidate_pairs
        )
        assert substring_counts[piece] >= 2
    splits = {word: brute_force.word_pieces(word, piece_ids) for word in word_counts}
    assert (
        sum(len(splits[word]) * n for word, n in word_counts.items())
        <= 1.6 * word_counts.total()
    )
    pair_counts = Counter(
        pair for word in word_counts.elements() for pair in pairwise(splits[word])
    )
    assert len(pieces) == 10_000 or max(pair_counts.values(), default=0) < 2
    assert (tmp_path / "vocabulary" / "vocab.txt").read_text(encoding="utf-8").split(
        "\n"
    )[:-1] == pieces


def test_entity_mentions(spark, odd_tables, reviews):
    labels = (
        load(odd_tables, "entity_terms")
        .drop_duplicates("term")
        .set_index("term")
        .entity_label.to_dict()
    )
    mentions = [
        brute_force.find_mentions(text, labels) for text in reviews.text.dropna()
    ]
    term_freq = Counter(t for terms in mentions for t in terms)
    doc_freq = Counter(t for terms in mentions for t in set(terms))
    expected = [
        (labels[term], term, n, doc_freq[term])
        for term, n in term_freq.items()
        if labels[term] in ENTITY_LABELS
    ]
    assert sorted(
        map(tuple, corpus.review_entity_mentions(spark, odd_tables).collect())
    ) == sorted(expected)


def test_batches_are_full_shuffled_and_not_split_across_shards(
    spark, odd_tables, reviews, tmp_path
):
    result = to_pandas(
        corpus.review_training_batches(spark, odd_tables, tmp_path), "review_id"
    )
    assert (
        result.subset == "train"
    ).tolist() == reviews.label.notna().tolist() and result.slot.max() == 31
    train_order, score_order = (
        (result.batch_no * 32 + result.slot)[result.subset == name].tolist()
        for name in ("train", "score")
    )
    assert score_order == list(range(len(score_order))) and sorted(train_order) == list(
        range(len(train_order))
    )
    assert abs(np.corrcoef(train_order, range(len(train_order)))[0, 1]) < 0.2
    shards = [
        pd.read_parquet(path)
        for path in (tmp_path / "shards" / "subset=train").glob("*.parquet")
    ]
    assert sum(shard.batch_no.nunique() for shard in shards) == ceil(
        len(train_order) / 32
    )
    assert {"text", "label"} <= set(shards[0])


@pytest.mark.trains(job=sentiment.review_word_sentiment)
def test_word_classifier_meets_min_auc_on_test_set(spark, tables, trained):
    result, output = trained
    labels = load(tables, "movie_reviews").label.dropna().to_numpy()
    sizes = result.subset.value_counts()
    assert (sizes.test, sizes.validation) == (
        ceil(len(labels) / 5),
        ceil(3 * (len(labels) - sizes.test) / 10),
    )
    is_test = result.subset == "test"
    assert brute_force.auc(labels[is_test], result.probability[is_test]) >= 0.85
    accuracy = ((result.probability > 0.5) == labels)[is_test].mean()
    assert read_csv_folder(output / "test_report").accuracy.item() == pytest.approx(
        accuracy
    )
    reloaded = to_pandas(
        sentiment.review_score_saved(spark, tables, f"{output}/model")
    ).set_index("review_id")
    assert (
        reloaded.probability[result.review_id].tolist() == result.probability.tolist()
    )
    with pytest.raises(ValueError, match="new name or folder"):
        sentiment.review_word_sentiment(spark, tables, output, seed=1)


@pytest.mark.trains(job=sentiment.review_wordpiece_sentiment, epochs=2)
def test_wordpiece_classifier_resumes_and_exports_categories(spark, tables, trained):
    _, output = trained
    result = to_pandas(
        sentiment.review_wordpiece_sentiment(spark, tables, output, epochs=5),
        "review_id",
    )
    reviews = load(tables, "movie_reviews")
    is_eval = result.subset == "eval"
    assert (result.subset == "score").tolist() == reviews.label.isna().tolist()
    assert_stratified(is_eval, reviews.label, 0.2)
    assert_predictions_consistent(result)
    min_auc = 0.85 if reviews.label.count() >= 5_000 else 0.72
    assert (
        brute_force.auc(reviews.label[is_eval], result.probability[is_eval]) >= min_auc
    )
    assert (result.probability.groupby(reviews.text).nunique() == 1).all()
    log = pd.read_csv(next((output / "training").glob("*/log.csv")))
    assert (
        log.resumed.tolist() == [False, False, True, True, True]
        and "validation_auc" in log
    )
    exported = read_csv_folder(output / "categories").sort_values("review_id")
    assert (
        exported.Category.tolist() == result.category[result.subset == "score"].tolist()
    )


@pytest.mark.trains(job=sentiment.review_saved_sentiment_scoring)
def test_both_saved_models_score_every_review(tables, trained):
    (result, output), reviews = trained, load(tables, "movie_reviews")
    for model in ("word", "wordpiece"):
        scores = result[result.model == model].reset_index()
        assert (
            scores.review_id.tolist() == reviews.review_id.tolist()
            and not scores.held_out[reviews.label.isna()].any()
        )
        assert_stratified(scores.held_out, reviews.label, 0.2)
        min_auc = 0.85 if reviews.label.count() >= 5_000 else 0.7
        assert (
            brute_force.auc(
                reviews.label[scores.held_out], scores.probability[scores.held_out]
            )
            >= min_auc
        )
        assert (
            scores.probability.groupby(reviews.text.str.lower()).nunique() == 1
        ).all()
        exported = read_csv_folder(output / model / "categories").sort_values(
            "review_id"
        )
        assert exported.Category.tolist() == (scores.probability >= 0.08).tolist()
