import random

import numpy as np
import pyarrow as pa
import pytest

from tabloom.llm import kneser_ney
from tabloom.llm.corpus import select_texts
from tabloom.llm.jobs import document_quality
from tabloom.llm.kneser_ney import VOCABULARY_SIZE, KneserNeyModel, compute_word_ids
from tabloom.llm.quality import score_quality, compute_language_thresholds
from tabloom.runtime import create_local_dataframe
from tests.helpers import assert_close, to_pandas
from tests.llm import brute_force
from tests.llm.corpora import edge_case_rows, random_text, sample_rows, table, words

DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def ids(text):
    return compute_word_ids(pa.array([text]))[0].tolist()


def make_fluent_text(seed, n_words):
    """Generate text from a small vocabulary with Zipf-distributed word frequencies."""
    return " ".join(
        random.Random(seed).choices(
            words(0, 400), [rank**-1.3 for rank in range(1, 401)], k=n_words
        )
    )


@pytest.mark.parametrize("n_trusted", [1, 80])
def test_sharded_perplexity_matches_brute_force(
    spark, like_a_cluster, monkeypatch, n_trusted
):
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_LANE", 500)
    monkeypatch.setattr(kneser_ney, "MIN_TOKENS_PER_WAVE", 1_000)
    trusted = [(i, make_fluent_text(i, 150)) for i in range(n_trusted)]
    rows = [(i, make_fluent_text(i, 150)) for i in range(70, 100)] + [
        (100, random_text(1, 50)),
        (101, "a b " * 5_000),
        *edge_case_rows(102),
    ]
    result = KneserNeyModel.fit(table(spark, trusted)).perplexities(
        select_texts(table(spark, rows)), max_waves=2
    )
    perplexity = brute_force.fit_kneser_ney([ids(text) for _, text in trusted])
    expected = [perplexity(ids(text)) for _, text in brute_force.clean_rows(rows)]
    assert_close(to_pandas(result, "doc_id").perplexity, expected, 1e-5)


def test_unseen_words_do_not_collide_with_training_words(spark):
    seen, unseen = (
        " ".join(f"{prefix}{n}" for n in range(30_000)) for prefix in ("seen", "new")
    )
    assert len(set(ids(f"{seen} {unseen}"))) == 60_000
    result = KneserNeyModel.fit(table(spark, [(0, seen)])).perplexities(
        table(spark, enumerate([seen, unseen]))
    )
    perplexity = brute_force.fit_kneser_ney([seen.split()])
    assert_close(
        to_pandas(result, "doc_id").perplexity,
        [perplexity(text.split()) for text in (seen, unseen)],
        1e-5,
    )


@pytest.mark.parametrize("n_common", [0, 20])
def test_emits_one_lookup_per_position_plus_one_per_rare_word(
    spark, monkeypatch, n_common
):
    monkeypatch.setattr(kneser_ney, "COMMON_WORDS", n_common)
    texts = [make_fluent_text(i, 300) for i in range(4)]
    model = KneserNeyModel.fit(table(spark, enumerate(texts[:2])))
    batch = pa.record_batch({"doc_id": range(4), "text": texts})
    n_records = sum(
        len(records[0])
        for records in kneser_ney._build_lookup_requests(
            [batch], model.common, model.shards
        )
    )
    assert n_records == 4 * 302 + sum(
        word_id not in model.common for text in texts for word_id in ids(text)
    )
    perplexity = brute_force.fit_kneser_ney([ids(text) for text in texts[:2]])
    result = to_pandas(model.perplexities(table(spark, enumerate(texts))), "doc_id")
    assert_close(result.perplexity, [perplexity(ids(text)) for text in texts], 1e-5)


def test_repeated_words_get_distinct_ids_that_reset_per_text():
    word_ids, counts = compute_word_ids(pa.array(["so so so", "", "so so"]))
    assert (
        len(set(word_ids[:3])) == 3
        and list(word_ids[3:]) == list(word_ids[:2])
        and list(counts) == [3, 0, 2]
    )


def test_thresholds_use_per_language_quantiles(spark):
    rows = [("en", float(value)) for value in range(1, 100)] + [
        (None, 1_000.0 + value) for value in range(1, 10)
    ]
    samples = create_local_dataframe(
        spark, [*rows, ("rare", 5.0)], "lang string, perplexity double"
    )
    assert compute_language_thresholds(samples, 0.8) == (
        {"en": 80, None: 1_008, "rare": 87},
        87,
    )


def test_job_keeps_high_quality_and_rejects_low_quality_documents(spark, tables):
    is_kept = to_pandas(document_quality(spark, tables)).set_index("doc_id").kept
    labels = sample_rows(tables, "labels", "doc_id", "quality")
    keep_rates = [
        np.mean([is_kept[doc_id] for doc_id, quality in labels if quality == label])
        for label in (0, 1)
    ]
    assert keep_rates[0] < 0.15 and keep_rates[1] > 0.98


def test_empty_trusted_corpus_gives_uniform_model_and_keeps_all_documents(spark):
    docs = table(
        spark,
        [(*row, None) for row in [*edge_case_rows(0), (4, "twice"), (4, "twice")]],
        DOCS_SCHEMA,
    )
    result = to_pandas(score_quality(docs, docs.limit(0)), "doc_id")
    assert (
        list(result.doc_id) == [0, 1, 2, 3, 4, 4]
        and result.kept.all()
        and result.threshold.isna().all()
    )
    assert_close(result.perplexity, [VOCABULARY_SIZE] * 6, 1e-5)


def test_handles_empty_input(spark):
    assert score_quality(
        table(spark, [], DOCS_SCHEMA), table(spark, [], DOCS_SCHEMA)
    ).isEmpty()
