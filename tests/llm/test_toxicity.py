import random
from zlib import crc32

import numpy as np

from tabloom.llm.identity_terms import IdentityTermSwapper
from tabloom.llm.jobs import document_toxicity
from tabloom.llm.toxicity import fit_toxicity
from tests.helpers import to_pandas
from tests.llm.corpora import edge_case_rows, random_text, sample_rows, table

LABELS_SCHEMA = "doc_id bigint, label int"


def scores(spark, model, texts):
    return list(to_pandas(model.score(table(spark, enumerate(texts))), "doc_id").score)


def biased_corpus(spark):
    """Build synthetic comments and labels where one identity term occurs only in toxic rows, often as the sole signal."""
    rng = random.Random(1)
    toxic_texts = [
        f"{random_text(i, 6)} {rng.choice(['gay', 'gay', 'idiot', 'idiot', 'gay idiot'])}."
        for i in range(200)
    ]
    texts = toxic_texts + [f"{random_text(i, 7)}." for i in range(200, 800)]
    return table(spark, enumerate(texts)), table(
        spark, [(i, int(i < 200)) for i in range(800)], LABELS_SCHEMA
    )


def test_held_out_accuracy(spark, tables):
    result = to_pandas(document_toxicity(spark, tables), "doc_id").set_index("doc_id")
    assert list(result.held_out) == [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.index
    ]
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.5)).all()
    )
    labels = [
        row
        for row in sample_rows(tables, "labels", "doc_id", "toxic")
        if result.held_out[row[0]]
    ]
    positive_rates = [
        np.mean(
            [result.predicted[doc_id] for doc_id, toxic in labels if toxic == label]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.6


def test_counterfactuals_swap_whole_words_within_one_sentence():
    swapper = IdentityTermSwapper([("man", "woman", "child")])
    assert list(swapper.counterfactuals("No mandate. A Man, a man! Done")) == [
        (" A Man, a man", " A woman, a woman"),
        (" A Man, a man", " A child, a child"),
    ]


def test_counterfactual_pairing_reduces_identity_bias_and_still_flags_abuse(spark):
    # Synthetic sentences: two neutral identity mentions and an insult.
    texts = [
        "My neighbour is gay.",
        "My neighbour is straight.",
        "My neighbour is an IDIOT!",
    ]
    baseline = scores(spark, fit_toxicity(*biased_corpus(spark), pairing=0), texts)
    paired = scores(spark, fit_toxicity(*biased_corpus(spark)), texts)
    assert baseline[0] > 0.9 and baseline[1] < 0.1
    assert paired[0] < 0.2 and paired[0] - paired[1] < 0.02 and paired[2] > 0.9


def test_handles_edge_case_rows(spark, like_a_cluster):
    docs, labels = biased_corpus(spark)
    edge_case_docs = table(
        spark,
        [*edge_case_rows(1_000), *[(1_004, random_text(0, 40_000) + " idiot")] * 2],
    )
    labels = labels.union(
        table(spark, [(None, 1), (1_000, 0), (1_000, 0), (1_001, None)], LABELS_SCHEMA)
    )
    result = to_pandas(
        fit_toxicity(docs.union(edge_case_docs), labels).score(edge_case_docs), "doc_id"
    )
    assert (
        list(result.score >= 0.5) == [False] * 4 + [True] * 2
        and result.score[:4].nunique() == 1
    )


def test_handles_empty_input(spark):
    model = fit_toxicity(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert (
        scores(spark, model, ["anything", ""]) == [0.5, 0.5]
        and scores(spark, model, []) == []
    )
