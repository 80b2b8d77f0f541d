import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabloom.llm.burrows_wheeler import compute_bounded_lcp, build_suffix_array
from tabloom.llm.jobs import document_repeated_passages
from tabloom.llm.substring_dedup import remove_repeated_spans
from tests.llm import brute_force
from tests.llm.corpora import edge_case_rows, random_text, sample_rows, table


def removed(spark, rows, *dedup_args):
    result = remove_repeated_spans(table(spark, rows), *dedup_args).collect()
    return sorted(
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept)) for row in result
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=20),
    st.integers(1, 5),
    st.text("ab", max_size=20),
    st.integers(1, 30),
)
def test_bounded_lcp_matches_common_prefix_lengths(pattern, repeats, tail, limit):
    text = (pattern * repeats + tail).encode()
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), limit)
    suffixes = [(text * 31)[start : start + limit] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:]))]
    assert (
        list(compute_bounded_lcp(np.frombuffer(text, np.uint8), suffix_array, limit))
        == expected
    )


def test_job_matches_brute_force(spark, tables):
    expected = []
    for doc_id, spans, kept_bytes in brute_force.remove_duplicate_substrings(
        sample_rows(tables, "documents", "doc_id", "text"), 400
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                n_removed + len(kept_bytes),
                n_removed,
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(document_repeated_passages(spark, tables).collect()) == expected


@pytest.mark.parametrize(
    ("min_length", "bucket_bytes"), [(40, 1 << 19), (40, 800), (12, 2_000)]
)
def test_handles_frequent_passages_overlaps_and_edge_case_rows(
    spark, like_a_cluster, min_length, bucket_bytes
):
    rng = random.Random(3)
    passage = random_text("hot", 20)
    texts = [
        random_text(i, 9)
        + passage[rng.randrange(60) : rng.randrange(80, 140)]
        + random_text(-i, 5)
        for i in range(1, 90)
    ]
    texts += [
        "".join(rng.choices("ab", k=300)),
        "abc" * 50,
        "z" * min_length,
        "y" * (min_length + 1),
    ]
    texts += [
        "é" + passage[:60],
        "ĩ" + passage[:60],
        random_text("long", 3_000),
        random_text("long", 3_000)[5_000:9_000],
    ]
    rows = [
        *enumerate(texts),
        *[(200, random_text("twice", 30))] * 2,
        *edge_case_rows(201),
    ]
    assert removed(
        spark, rows, min_length, bucket_bytes
    ) == brute_force.remove_duplicate_substrings(rows, min_length)


def test_handles_empty_input(spark):
    assert removed(spark, []) == []
