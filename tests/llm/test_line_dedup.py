import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabloom.llm.jobs import document_repeated_lines
from tabloom.llm.line_dedup import (
    hash_deletion_variants,
    find_duplicate_lines,
    remove_lines,
)
from tests.llm import brute_force
from tests.llm.corpora import edge_case_rows, random_text, sample_rows, table


def apply_random_edits(line, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.choice(
            [0, len(line), rng.randrange(len(line)), rng.randrange(len(line))]
        )
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "語", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aé語", min_size=1, max_size=6), min_size=2, max_size=2),
    st.integers(1, 3),
)
def test_lines_share_one_key_per_common_deletion_variant(lines, max_edits):
    deletions = range(max_edits + 1)
    variants = [
        {
            variant
            for n in deletions
            for variant in combinations(line, max(len(line) - n, 0))
        }
        for line in lines
    ]
    key_row_pairs = [
        pair
        for batch in hash_deletion_variants(pa.array(lines), max_edits)
        for pair in zip(*batch)
    ]
    keys = [{key for key, row in key_row_pairs if row == index} for index in (0, 1)]
    assert [*map(len, keys), len(keys[0] & keys[1])] == [
        *map(len, variants),
        len(variants[0] & variants[1]),
    ]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edited_lines_match_brute_force(spark, like_a_cluster, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        random_text(length, 12)[:length] for length in (8, 19, 20, 21, 24, 30, 31, 40)
    ]
    rows = [
        (
            i,
            "\n".join(
                apply_random_edits(rng.choice(base_lines), rng.randrange(4), rng)
                for _ in range(6)
            ),
        )
        for i in range(70)
    ]
    removed = dict(find_duplicate_lines(table(spark, rows), max_edits).collect())
    assert removed == brute_force.duplicate_lines(rows, max_edits, 20)


def test_detects_duplicate_of_non_first_line_in_bucket(spark):
    lines = ["x" + random_text(0, 5), random_text(0, 5) + "y", random_text(0, 5) + "z"]
    assert find_duplicate_lines(table(spark, enumerate(lines))).collect() == [(2, [0])]


def test_remove_lines_handles_edge_case_rows(spark):
    long_line = random_text(0, 20_000)
    rows = [
        *[(1, f"a\n\n{long_line}\na\n")] * 2,
        (2, f"a\n \n{long_line[:70_000]}!{long_line[70_000:]}\nb"),
        (3, "b"),
    ]
    docs_df = table(spark, rows + edge_case_rows(4))
    result = (
        remove_lines(docs_df, find_duplicate_lines(docs_df))
        .select("row.doc_id", "removed", "text")
        .collect()
    )
    expected = [
        *[(1, [3], f"a\n\n{long_line}\n")] * 2,
        (2, [0, 2], " \nb"),
        (3, [0], ""),
    ]
    assert sorted(result) == expected + [
        (doc_id, [], text) for doc_id, text in edge_case_rows(4)[:-1]
    ]


def test_job_outputs_unique_lines_and_removes_only_duplicates(spark, tables):
    def get_non_blank_lines(texts):
        return [
            line for text in texts for line in (text or "").split("\n") if line.strip()
        ]

    input_lines = set(
        get_non_blank_lines(
            text for (text,) in sample_rows(tables, "documents", "text")
        )
    )
    output_lines = get_non_blank_lines(
        row.text for row in document_repeated_lines(spark, tables).collect()
    )
    assert (
        len(output_lines) == len(set(output_lines)) and set(output_lines) <= input_lines
    )
    for removed in input_lines - set(output_lines):
        candidates = [
            line
            for line in input_lines
            if abs(len(line) - len(removed)) <= 1
            and (removed[:9] in line or removed[-9:] in line)
        ]
        assert any(
            brute_force.edit_distance(removed, line) == 1
            for line in candidates
            if line != removed
        )


def test_empty_table(spark):
    assert remove_lines(
        table(spark, []), find_duplicate_lines(table(spark, []))
    ).isEmpty()
