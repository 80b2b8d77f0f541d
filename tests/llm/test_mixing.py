import numpy as np
import pytest

from tabloom.llm import mixing
from tabloom.llm.jobs import document_source_mix, compute_weighted_targets
from tabloom.llm.splitting_tree import split_quotas
from tabloom.runtime import create_local_dataframe
from tests.helpers import assert_close, to_pandas
from tests.llm.corpora import edge_case_rows, random_text, sample_rows, table

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def mixed(docs_df):
    sizes_df = mixing.compute_document_sizes(docs_df)
    plan = mixing.plan_mix(sizes_df, compute_weighted_targets(sizes_df), block_words=16)
    return to_pandas(mixing.apply_mix_plan(docs_df, plan), "shard", "position")


def test_job_meets_target_word_count_per_source(spark, tables):
    result = to_pandas(document_source_mix(spark, tables), "doc_id")
    _, texts, result["source"] = zip(
        *sorted(sample_rows(tables, "documents", "doc_id", "text", "source"))
    )
    assert list(result["size"]) == [
        len((text or "").encode().split()) for text in texts
    ]
    assert (result.taken <= 3 * result["size"]).all()
    sources = result.groupby("source", dropna=False).agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    assert (abs(sources.taken - sources.target) <= 0.5).all()
    assert_close(sources.target.sum(), sources["size"].sum())
    rates = (sources.target / np.resize([5, 2, 1], len(sources)))[
        sources.target < 3 * sources["size"]
    ]
    assert_close(rates, [rates.iloc[0]] * len(rates))


@pytest.mark.parametrize(
    ("share", "expected"), [(1, [30, 300, 670, 0, 0]), (9, [30, 300, 2_400, 0, 0])]
)
def test_excess_quota_of_capped_sources_is_redistributed(spark, share, expected):
    rows = [
        ("a", 0, 10, 5.0),
        ("b", 1, 100, 2.0),
        ("c", 2, 800, 1.0),
        ("d", 3, 0, 5.0),
        (None, 4, 90, None),
    ]
    sources_df = create_local_dataframe(
        spark, rows, "source string, source_no int, source_size bigint, weight double"
    )
    assert_close(
        to_pandas(mixing.compute_source_targets(sources_df, share), "source_no").target,
        expected,
    )


def test_split_quotas_is_exact_with_hypergeometric_variance(spark):
    quotas = [60_000, 30_007, 9_000, 1, 0]
    n_shards = 600
    quotas_df = create_local_dataframe(
        spark, enumerate(quotas), "source_no int, n_blocks bigint"
    )
    leaves = to_pandas(split_quotas(quotas_df, n_shards), "source_no", "first")
    assert (
        set(leaves.groupby("shard").n.sum()) == {165, 166}
        and leaves.shard.nunique() == n_shards
    )
    for source_no, source_leaves in leaves.groupby("source_no"):
        assert [*source_leaves["first"], quotas[source_no]] == [
            0,
            *source_leaves.n.cumsum(),
        ]
        share = quotas[source_no] / sum(quotas)
        assert (
            len(source_leaves) == 1
            or 0.8 < source_leaves.n.var() / (165 * share * (1 - share)) < 1.2
        )


def test_mixing_handles_edge_case_rows(spark, like_a_cluster):
    rows = [
        (i, random_text(i, 5 + i), ["small", "hot", "hot", None, "hot"][i % 5])
        for i in range(60)
    ]
    rows += [rows[7], *((*row, "odd") for row in edge_case_rows(100))]
    result = mixed(table(spark, rows, DOCS_SCHEMA))
    assert result.equals(mixed(table(spark, rows[::-1], DOCS_SCHEMA).coalesce(1)))
    assert not result.duplicated(["doc_id", "epoch"]).any() and result.epoch.max() == 2
    assert all(
        list(shard.position) == list(range(len(shard)))
        for _, shard in result.groupby("shard")
    )
    texts = {doc_id: text for doc_id, text, _ in rows}
    for record in result.itertuples():
        assert (
            texts[record.doc_id].startswith(record.text)
            and len(record.text.split()) == record.n_words
        )
    # 2,071 words are allocated by source weights 5, 2, 1 and 5, but "odd" has only one word, capped at three epochs.
    assert list(result.groupby("source", dropna=False).n_words.sum()) == [
        940,
        3,
        188,
        940,
    ]


def test_empty_table(spark):
    assert mixed(table(spark, [], DOCS_SCHEMA)).empty
