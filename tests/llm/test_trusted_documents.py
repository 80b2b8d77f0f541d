import pytest

from tabloom.llm import corpus
from tabloom.llm.jobs import select_trusted_documents
from tabloom.runtime import create_local_dataframe


def test_selects_each_high_quality_document_once(spark, tmp_path):
    docs = spark.range(1_200_000).selectExpr("id AS doc_id", "'text' AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 12 > 0) AS quality", "0 AS toxic")
    labels.union(labels.filter("doc_id < 100")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert select_trusted_documents(docs, str(tmp_path)).count() == 1_100_000


@pytest.mark.parametrize("max_bitmaps", [0, 100])
def test_filter_avoids_shuffle_when_ids_can_be_broadcast(
    spark, like_a_cluster, monkeypatch, capsys, max_bitmaps
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BITMAPS", max_bitmaps)
    matching_ids = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    docs = create_local_dataframe(
        spark, zip([*matching_ids, 63, None, -64, 1, 127]), "doc_id bigint"
    )
    filtered = corpus.filter_by_doc_ids(
        docs,
        create_local_dataframe(
            spark, zip([*matching_ids, 0, None, 5]), "doc_id bigint"
        ),
    )
    filtered.explain()
    assert ("hashpartitioning" in capsys.readouterr().out) == (max_bitmaps == 0)
    assert sorted(row.doc_id for row in filtered.collect()) == sorted(
        [*matching_ids, 63]
    )
