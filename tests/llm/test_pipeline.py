import random

import pandas as pd

import corpus_pipeline
from tabloom.llm.corpus import SCHEMAS
from tests.llm.corpora import edge_case_rows, random_text, table, words

VOCABULARY = words("vocabulary", 60)


def make_fluent_text(seed, n_words=120):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def write_tables(spark, directory, **tables):
    for name, rows in tables.items():
        table(spark, rows, SCHEMAS[name]).write.parquet(f"{directory}/{name}.parquet")


def test_each_stage_removes_expected_documents(spark, tmp_path):
    benchmark_text = make_fluent_text("item", 30)
    footer = make_fluent_text("footer", 8)
    clean = {
        doc_id: make_fluent_text(doc_id, 4 if doc_id > 60 else 120)
        for doc_id in range(100)
    }
    injected = {
        100: random_text("junk", 100),
        101: f"{make_fluent_text(101)}\n{footer}",
        102: f"{make_fluent_text(102)}\n{footer}",
        103: clean[3],
        104: f"{clean[4]} {make_fluent_text(104, 5)}",
        105: f"{make_fluent_text(105)} {benchmark_text}",
    }
    rows = [*clean.items(), *injected.items(), (7, clean[7]), *edge_case_rows(200)]
    documents = [
        (doc_id, text, "en", None if doc_id == 9 else "web", None)
        for doc_id, text in rows
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(10, 100)]
    write_tables(
        spark,
        tmp_path,
        documents=documents,
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    mix = (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        .toArrow()
        .to_pandas()
    )
    stage_outputs = [
        pd.read_parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        list(output.columns) == ["doc_id", "text", "lang", "source", "n_chars"]
        for output in stage_outputs
    )
    removed_ids = [set(range(106)) - set(output.doc_id) for output in stage_outputs]
    assert removed_ids == [{100}, {100, 103}, {100, 103, 104}, {100, 103, 104, 105}]
    filtered = stage_outputs[-1].set_index("doc_id", verify_integrity=True)
    assert (filtered.text[101], filtered.text[102], filtered.n_chars[102]) == (
        injected[101],
        make_fluent_text(102),
        len(make_fluent_text(102)),
    )
    assert set(mix.doc_id) <= set(filtered.index) and (mix.doc_id == 9).sum() == 3
    assert mix.n_words.sum() == sum(len((text or "").split()) for text in filtered.text)


def test_stages_handle_empty_input_and_preserve_extra_columns(spark, tmp_path):
    write_tables(spark, tmp_path, labels=[], benchmark=[])
    docs = table(spark, [], SCHEMAS["documents"])
    results = [stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES]
    assert all(result.isEmpty() for result in results)
    assert all(result.columns == docs.columns for result in results[:-1])
