import random

import pytest

from tabloom.llm.components import connected_components
from tabloom.llm.jobs import document_near_duplicates
from tabloom.llm.lsh_forest import find_prefix_neighbours
from tabloom.llm.near_dedup import find_near_duplicates
from tabloom.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import edge_case_rows, random_text, sample_rows, table, words


def make_near_duplicate(base_words, n_changes, seed):
    edited_words = list(base_words)
    for pos, word in zip(
        random.Random(seed).sample(range(len(base_words)), n_changes),
        words(seed, n_changes),
    ):
        edited_words[pos] = word
    return " ".join(edited_words)


def test_job_matches_brute_force(spark, tables):
    expected = brute_force.near_duplicates(
        sample_rows(tables, "documents", "doc_id", "text")
    )
    assert sorted(document_near_duplicates(spark, tables).collect()) == [
        (*row, row[0] == row[2]) for row in expected
    ]


def test_large_clusters_transitive_matches_and_edge_case_rows(spark, like_a_cluster):
    base_words = words("base", 150)
    chain_words = words("chain", 400)
    texts = [
        make_near_duplicate(base_words, 3 + seed % 3, seed) for seed in range(300)
    ] + [" ".join(base_words)]
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 300, 10)]
    texts += [
        f"{random_text('passage', 60)} {random_text(seed, 40)}" for seed in range(100)
    ]
    texts += [
        "Two  words",
        "two\nWORDS",
        "two words more",
        "É",
        "é",
        random_text("long", 30_000),
        random_text("long", 29_000),
    ]
    rows = [
        *enumerate(texts),
        *[(900, random_text("twice", 9))] * 2,
        *edge_case_rows(901),
    ]
    result = find_near_duplicates(table(spark, rows), tile_shingles=4_000).collect()
    assert sorted(result) == brute_force.near_duplicates(rows)


def test_sparse_region_is_one_leaf_and_dense_region_uses_longer_prefix(spark):
    sparse_rows = [(doc_id, 1, doc_id << 48, 0) for doc_id in range(3)]
    dense_rows = [(10 + index, 2, index // 3 << 48 | index, 0) for index in range(6)]
    entries_df = create_local_dataframe(
        spark,
        sparse_rows + dense_rows,
        "doc_id long, region long, second long, third long",
    )
    leaf_pairs = [
        (first_id + a, first_id + b)
        for first_id in (0, 10, 13)
        for a, b in ((0, 1), (0, 2), (1, 2))
    ]
    assert sorted(find_prefix_neighbours(entries_df, 9).collect()) == sorted(
        [*leaf_pairs, (12, 13)]
    )


@pytest.mark.parametrize("links_per_task", [10_000, 40])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(200)] + [
        (999, node) for node in range(300, 500)
    ]
    edges += [(rng.randrange(500, 600), rng.randrange(600, 700)) for _ in range(90)]
    result = connected_components(
        create_local_dataframe(spark, edges * 2, "a long, b long"), links_per_task
    ).collect()
    assert sorted(result) == sorted(
        brute_force.components({node for edge in edges for node in edge}, edges).items()
    )


def test_empty_table(spark):
    assert find_near_duplicates(table(spark, [])).isEmpty()
