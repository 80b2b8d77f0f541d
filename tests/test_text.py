import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from tabloom.models.external import network_score, onnx_network
from tabloom.operators.joins import Lookup
from tabloom.runtime import create_local_dataframe
from tabloom.text.entities import count_mentions
from tabloom.text.wordpiece import (
    SPECIAL_PIECES,
    WordPieceEstimator,
    PieceVocabulary,
    _encode_batches,
    count_words,
)
from tabloom.text.words import encode_words, word_vocabulary
from tests import brute_force


def make_texts_df(spark, texts):
    return create_local_dataframe(spark, enumerate(texts), "id bigint, text string")


def token_ids(encoded_df):
    return [row.token_ids for row in sorted(encoded_df.collect())]


@pytest.mark.parametrize("n_common", [0, 1, 3])
def test_words_are_indexed_by_first_occurrence_and_encoded(
    spark, like_a_cluster, monkeypatch, n_common
):
    monkeypatch.setattr("tabloom.text.words.COMMON_WORDS", n_common)
    corpus_df = make_texts_df(spark, ["c a a b", "b"])
    assert sorted(word_vocabulary(corpus_df, "id", "text", max_words=2).collect()) == [
        ("a", 2, 2),
        ("b", 3, 2),
    ]
    vocabulary = Lookup.of(word_vocabulary(corpus_df, "id", "text"), "word")
    texts_df = make_texts_df(spark, ["B, new a", None, "a b c new"])
    assert token_ids(encode_words(texts_df, "id", "text", vocabulary, 3)) == [
        [4, 1, 3],
        [],
        [3, 4, 2],
    ]
    assert token_ids(
        encode_words(texts_df, "id", "text", vocabulary, 3, blank_if_unknown=True)
    ) == [[], [], [3, 4, 2]]


def test_wordpiece_uses_greedy_longest_match(spark):
    piece_ids = dict(zip([*SPECIAL_PIECES, "a", "ab", "##b", "##c", "!"], range(10)))
    texts_df = make_texts_df(spark, ["Ábc! abx", None, "a a a a a"])
    assert token_ids(PieceVocabulary(piece_ids, length=6).transform(texts_df)) == [
        [2, 6, 8, 9, 1, 3],
        [2, 3],
        [2, *[5] * 5],
    ]
    assert token_ids(
        PieceVocabulary(piece_ids, length=2, add_markers=False).transform(texts_df)
    ) == [[6, 8], [], [5, 5]]


def test_encoding_large_batch_allocates_less_than_half_of_input_size():
    piece_ids, texts = dict(zip([*SPECIAL_PIECES, "a", "##b"], range(7))), pa.array(
        ["ab a " * 500, ""] * 8_000
    )
    baseline_bytes, n_rows = pa.total_allocated_bytes(), 0
    for encoded in _encode_batches([texts], piece_ids, 4):
        assert pa.total_allocated_bytes() - baseline_bytes < texts.nbytes / 2
        assert encoded.to_pylist() == [
            [] if i % 2 else [5, 6, 5, 5] for i in range(n_rows, n_rows + len(encoded))
        ]
        n_rows += len(encoded)
    assert n_rows == len(texts)


def test_tokenizer_strips_control_characters_and_keeps_private_use_characters(spark):
    texts_df = make_texts_df(spark, ["a\ue000", "\u200ba\x00\ufffd"])
    vocabulary = PieceVocabulary(
        dict(zip([*SPECIAL_PIECES, "a"], range(6))), add_markers=False
    )
    assert token_ids(vocabulary.transform(texts_df)) == [[1], [5]]
    assert sorted(count_words(texts_df, "text").collect()) == [("a", 1), ("a\ue000", 1)]


def test_wordpiece_stops_merging_when_no_pair_repeats_and_reuses_saved_vocabulary(
    spark, tmp_path
):
    estimator = WordPieceEstimator(alphabet=4)
    model_dir = str(tmp_path)
    pieces = estimator.load_or_fit(
        make_texts_df(spark, ["abc abc ca # # z"]), model_dir
    ).pieces()
    assert pieces[5:] == ["#", "a", "b", "c", "##a", "##b", "##c", "##bc", "ab", "abc"]
    assert (
        estimator.load_or_fit(make_texts_df(spark, ["x"]), model_dir).pieces() == pieces
    )
    assert estimator.load_or_fit(
        make_texts_df(spark, ["x"]), model_dir, force=True
    ).pieces()[5:] == ["x"]


@pytest.mark.parametrize("max_pattern_bytes", [0, 10_000], ids=["join", "pattern"])
def test_join_and_regex_mention_counts_match_brute_force(spark, max_pattern_bytes):
    terms = ["a", "a b", "b a", "a b a b", "a+", "+", "(a)", "é", "b\nb"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaabb    +()\n1é\U0001d400", k=60)) for _ in range(150)
    ]
    matches = [brute_force.find_mentions(text, set(terms)) for text in texts]
    term_freq = Counter(t for row in matches for t in row)
    doc_freq = Counter(t for row in matches for t in set(row))
    term_rows = [
        (i, term, "MONEY" if term == "a+" else "ORG") for i, term in enumerate(terms)
    ] + [(99, "a+", "ORG")]
    terms_df = create_local_dataframe(
        spark, term_rows, "term_id bigint, term string, entity_label string"
    )
    result = count_mentions(
        make_texts_df(spark, texts),
        "id",
        "text",
        terms_df,
        max_pattern_bytes=max_pattern_bytes,
    )
    assert sorted(result.collect()) == sorted(
        ("ORG", t, n, doc_freq[t]) for t, n in term_freq.items() if t != "a+"
    )


def encode_protobuf_message(*fields):
    """Encode (field number, value) pairs as protobuf. Supports only small integers, strings and nested messages."""
    encoded = b""
    for field_num, value in fields:
        value = value.encode() if isinstance(value, str) else value
        encoded += bytes(
            [field_num << 3, value]
            if isinstance(value, int)
            else [field_num << 3 | 2, len(value), *value]
        )
    return encoded


def test_onnx_network_scores_token_ids(spark):
    def encode_tensor_info(name, element_type):
        return encode_protobuf_message(
            (1, name),
            (
                2,
                encode_protobuf_message(
                    (1, encode_protobuf_message((1, element_type)))
                ),
            ),
        )

    # Build a minimal ONNX model that casts a single token ID to float and applies a sigmoid.
    cast_node = encode_protobuf_message(
        (1, "x"),
        (2, "f"),
        (4, "Cast"),
        (5, encode_protobuf_message((1, "to"), (3, 1)) + b"\xa0\x01\x02"),
    )
    sigmoid_node = encode_protobuf_message((1, "f"), (2, "y"), (4, "Sigmoid"))
    graph = encode_protobuf_message(
        (1, cast_node),
        (1, sigmoid_node),
        (2, "g"),
        (11, encode_tensor_info("x", 7)),
        (12, encode_tensor_info("y", 1)),
    )
    network = onnx_network(
        encode_protobuf_message(
            (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
        )
    )
    df = create_local_dataframe(spark, [([0],), ([2],)], "ids array<bigint>")
    scores = df.select(network_score("ids", 1, network)).collect()
    assert [row[0] for row in scores] == pytest.approx([0.5, 1 / (1 + math.exp(-2))])
