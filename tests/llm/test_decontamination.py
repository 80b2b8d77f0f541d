import random
import re
from itertools import product

from tabloom.llm.decontamination import find_benchmark_matches
from tabloom.llm.jobs import document_contamination
from tests.llm.brute_force import edit_distance
from tests.llm.corpora import edge_case_rows, random_text, sample_rows, table, words

ITEMS_SCHEMA = "item_id bigint, text string"


def collect_matches(spark, rows, items, **kwargs):
    return sorted(
        map(
            tuple,
            find_benchmark_matches(
                table(spark, rows), table(spark, items, ITEMS_SCHEMA), **kwargs
            ).collect(),
        )
    )


def apply_random_edits(tokens, n_edits, rng):
    tokens = list(tokens)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(tokens)), rng.choice(
            [(1, 0), (1, 1), (0, 1)]
        )
        tokens[pos : pos + n_deleted] = words(rng.random(), n_inserted)
    return tokens


def test_high_recall_at_max_edit_distance_without_false_positives(spark):
    rng = random.Random(5)
    items = [words(f"item {length}", length) for length in range(8, 65)]
    texts, distances = [], []
    for (item_id, item), extra_edits in product(enumerate(items), [0] * 8 + [1, 3]):
        doc_id = len(texts)
        texts.append(
            words(doc_id, 9)
            + apply_random_edits(item, int(0.15 * len(item)) + extra_edits, rng)
            + words(-doc_id, 9)
        )
        distances.append(
            (doc_id, item_id, edit_distance(item, texts[-1], anywhere=True))
        )
    expected = {
        match for match in distances if match[2] <= int(0.15 * len(items[match[1]]))
    }
    actual = set(
        collect_matches(
            spark, enumerate(map(" ".join, texts)), enumerate(map(" ".join, items))
        )
    )
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 400


def test_job_flags_documents_containing_benchmark_items(spark, tables):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', (text or '').lower()))} "

    items = [
        (item_id, normalize(text))
        for item_id, text in sorted(sample_rows(tables, "benchmark", "item_id", "text"))
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in sample_rows(tables, "documents", "doc_id", "text")
    }
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in texts.items()
    }
    result = document_contamination(spark, tables).collect()
    assert {row.doc_id: row.item_ids for row in result} == expected and any(
        expected.values()
    )
    assert all(row.contaminated == bool(row.item_ids) for row in result)


def test_edge_case_rows_and_items_across_multiple_blocks(spark, like_a_cluster):
    item = random_text("a", 20)
    question = random_text("b", 15)
    long_item = words("c", 300)
    items = [
        (1, item),
        (1, item),
        (2, f"{question}\n{random_text('d', 30)}"),
        (3, " ".join(long_item)),
    ]
    items += [(4, "too short"), (5, None), (6, ""), (None, item)]
    rows = [
        *[(1, item)] * 2,
        (2, f"{random_text(0, 60_000)} “{item.upper().replace(' ', ',\xa0')}”"),
        (3, question),
        (4, " ".join(long_item[50:200])),
        (5, " ".join(item.split()[:10])),
        (6, " ".join(item.split()[10:]) + " too short"),
        *edge_case_rows(7),
    ]
    assert collect_matches(spark, rows, items, block_bytes=1_500) == [
        (1, 1, 0),
        (2, 1, 0),
        (3, 2, 0),
        (4, 3, 0),
    ]


def test_short_items_match_exactly_after_normalization(spark):
    # The questions are synthetic test data.
    english = "Who painted the blue harbour?"
    chinese = "小镇的钟楼有多少级台阶，是谁修建的？"
    japanese = "青い港の灯台を建てたのは誰ですか"
    items = [
        (1, english),
        (2, chinese),
        (3, f"{japanese}\n漁師"),
        (4, "the blue"),
        (5, english.upper()),
    ]
    rows = [
        (1, "Quiz: WHO painted the blue-harbour, and when?"),
        (2, f"请问{chinese.replace('，', ', ').rstrip('？')}呢"),
        (3, f"では{japanese}と聞いた"),
        (4, "Who painted the blue harbours? Who painted the"),
        (5, f"blue harbour {chinese[:12]}"),
        *edge_case_rows(6),
    ]
    assert collect_matches(spark, rows, items) == [
        (1, 1, 0),
        (1, 5, 0),
        (2, 2, 0),
        (3, 3, 0),
    ]


def test_document_containing_entire_benchmark_matches_all_items(spark):
    items = [
        (item_id, random_text(item_id, 10 + item_id % 50)) for item_id in range(300)
    ]
    assert collect_matches(
        spark, [(1, "\n".join(text for _, text in items))], items
    ) == [(1, n, 0) for n in range(300)]


def test_empty_tables(spark):
    assert (
        collect_matches(spark, [], [(1, random_text(0, 20))]) == []
        and collect_matches(spark, [(1, random_text(0, 20)), (2, "")], []) == []
    )
