from hashlib import sha256

from tabloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
)
from tabloom.llm.jobs import document_exact_duplicates
from tests.helpers import assert_same_rows
from tests.llm.corpora import edge_case_rows, run_sql, table

HOT_KEY_ROWS = [
    (doc_id, "the hot" + " \n\t"[doc_id % 3] + "text") for doc_id in range(100, 160)
]
REGULAR_ROWS = [
    (1, "a\x0b\x0c\r b"),
    (2, "a b"),
    (3, " a b"),
    (4, "A b"),
    (5, "a\xa0b"),
    (6, "twice"),
    (6, "twice"),
]
ROWS = HOT_KEY_ROWS + REGULAR_ROWS + edge_case_rows(10)


def test_job_matches_reference_sql(spark, tables):
    assert_same_rows(
        document_exact_duplicates(spark, tables),
        run_sql("document_exact_duplicates", tables),
        ["doc_id"],
    )


def test_heavy_hitters_exclude_infrequent_digests(spark):
    rows = [
        (doc_id, "hot" if doc_id % 3 == 2 else str(doc_id // 2))
        for doc_id in range(300)
    ]
    digests_df = table(spark, rows, "doc_id bigint, digest string").select(
        "doc_id", "digest"
    )
    assert find_heavy_hitters(digests_df, 0.1).collect() == [("hot", 2, 100)]


def test_hot_and_regular_keys_are_deduplicated_consistently(spark, like_a_cluster):
    result = sorted(
        find_exact_duplicates(table(spark, ROWS), heavy_share=0.2).collect()
    )
    expected = [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 1),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 2),
        (6, 6, 2),
    ]
    expected += [
        (10, 10, 2),
        (11, 10, 2),
        (12, 12, 1),
        (13, 13, 1),
        *((doc_id, 100, 60) for doc_id, _ in HOT_KEY_ROWS),
    ]
    assert [row[:3] for row in result] == expected
    assert result[0].digest == sha256(b"a b").hexdigest()


def test_drop_duplicates_keeps_one_row_per_text_with_all_columns(spark):
    docs_df = table(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df, heavy_share=0.2)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (i, dict(ROWS)[i]) for i in (1, 3, 4, 5, 6, 10, 12, 13, 100)
    ]


def test_empty_table(spark):
    assert (
        find_exact_duplicates(table(spark, [])).isEmpty()
        and drop_exact_duplicates(table(spark, [])).isEmpty()
    )
