import itertools

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tabloom.plans.insurance.policies import policy_csv_ingest
from tabloom.runtime import create_local_dataframe
from tabloom.sources import keyed_table
from tabloom.sources.csv_files import read_csv, read_written_csv, write_csv
from tabloom.sources.csv_uploads import parse_uploads
from tabloom.sources.saved import load_or_compute, read_corpus, write_corpus
from tabloom.sources.tables import read_table


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic data: every string of length 1-3 over the characters that CSV parsers treat specially.
    characters = ['"', "\\", ",", "\n", "\r", " ", "\x00", "#", "\ufeff", "a"]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(characters, repeat=length)
    ]
    df = create_local_dataframe(
        spark,
        [(i, text, text) for i, text in enumerate([*texts, "NA"])],
        "id int, a string, b string",
    )
    for _ in range(2):
        write_csv(df, f"{tmp_path}/table")
    assert (
        sorted(read_written_csv(spark, f"{tmp_path}/table", df.schema).collect())
        == df.collect()
    )


def test_csv_columns_are_matched_by_name_and_cast_to_schema(spark, tmp_path):
    content = b',Label,Review ID,Text\r\n0,NA,7,"say ""hi"",\nbye"\r\n1,1,8,None\r\n'
    (tmp_path / "movie_reviews.csv").write_bytes(content)
    assert read_table(spark, tmp_path, "movie_reviews").collect() == [
        (7, 'say "hi",\nbye', None),
        (8, None, 1),
    ]
    with pytest.raises(ValueError, match="stars"):
        read_csv(spark, f"{tmp_path}/movie_reviews.csv", "stars int")


def test_read_csv_rejects_inconsistent_header_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,age\n1,30\n")
    (tmp_path / "b.csv").write_text("age,id\n41,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), "id bigint, age double").collect()


def test_corpus_round_trip_preserves_leading_bom(spark, tmp_path):
    texts = ["\ufeffsame", "\ufeffsame", "same"]
    write_corpus(
        create_local_dataframe(spark, zip(texts), "text string").coalesce(1),
        "text",
        f"{tmp_path}/corpus",
    )
    assert sorted(
        row.line for row in read_corpus(spark, f"{tmp_path}/corpus").collect()
    ) == sorted(texts)


def test_csv_uploads_are_ingested_from_directory(spark, tmp_path):
    (tmp_path / "policy_files").mkdir()
    (tmp_path / "policy_files" / "a.csv").write_text(
        "\ufeffid,Age\n1,30\n2,old\n", encoding="utf-8"
    )
    (tmp_path / "policy_files" / "b.csv").write_text("AGE,id\n41,3")
    records = (
        policy_csv_ingest(spark, tmp_path)
        .select("status", "record_no", "id", "age")
        .collect()
    )
    assert sorted(records) == [
        ("bad_number", 2, None, None),
        ("ok", 1, 1, 30),
        ("ok", 1, 3, 41),
    ]


def test_large_quoted_field_is_parsed_without_truncation(spark):
    note = 'line, with "quotes"\r\n' * 50_000
    content = 'note\n"' + note.replace('"', '""') + '"\n'
    files_df = create_local_dataframe(
        spark, [(1, content)], "file_id bigint, content string"
    )
    assert [
        row.note == note for row in parse_uploads(files_df, "note string").collect()
    ] == [True]


def test_load_or_compute_reuses_only_complete_output(spark, tmp_path):
    def load_and_count(n_rows, **options):
        return load_or_compute(
            spark, f"{tmp_path}/table", lambda: spark.range(n_rows), **options
        ).count()

    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "part-0.parquet").write_text("left behind by a made-up crash")
    assert [load_and_count(1), load_and_count(2), load_and_count(3, force=True)] == [
        1,
        1,
        3,
    ]


def test_write_csv_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_upsert_keeps_latest_version_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "LOADS_PER_SNAPSHOT", 2)
    schema = StructType.fromDDL("id int, version int, note string")
    table = keyed_table.KeyedTable(spark, str(tmp_path), schema, ["id"], ["version"])
    assert table.read().collect() == []
    table.upsert(
        create_local_dataframe(spark, [(1, 2, "newer"), (2, None, "first")], schema)
    )
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(9).selectExpr(
                "int(id)", "9 version", "if(id < 8, '', raise_error('lost')) note"
            )
        )
    assert sorted(table.read().collect()) == [(1, 2, "newer"), (2, None, "first")]
    for batch in ([(1, 1, "older")], [(3, 0, "added")], [(2, None, "second")]):
        table.upsert(create_local_dataframe(spark, batch, schema))
    assert sorted(table.read().collect()) == [
        (1, 2, "newer"),
        (2, None, "second"),
        (3, 0, "added"),
    ]
    assert len({path.rsplit("/", 2)[1] for path in table.read().inputFiles()}) == 2
