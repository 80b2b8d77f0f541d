import pytest
from pyspark.sql import functions as F

from tabloom.llm.bloom_cascade import BloomCascade
from tabloom.llm.jobs import URL_RULES, page_url_verdicts
from tabloom.llm.url_filter import classify_urls
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpora import run_sql, table

PAGES = "page_id bigint, url string"
RULES = "verdict string, host string, path string"

# Synthetic URLs, each with its expected host, path, matching rule and verdict.
CASES = [
    (
        "https://WWW.Example.NET/en/a?x=/de/",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net?q=/", "example.net", "", None, "allow"),
    (
        "x://a.b.example.com/de/#://org/fr/",
        "a.b.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    (
        "http://É.org/fr/" + "x" * 50_000,
        "É.org",
        "/fr/" + "x" * 50_000,
        "org/fr/",
        "allow",
    ),
    ("http://both.test", "both.test", "", "both.test", "block"),
    ("example.net/", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_job_matches_reference_sql_without_join_or_shuffle(spark, tables):
    verdicts = page_url_verdicts(spark, tables)
    assert not any(
        node in physical_plan(verdicts) for node in ("Join", "Exchange", "Python")
    )
    assert_same_rows(verdicts, run_sql("page_url_verdicts", tables), ["page_id"])


def test_bloom_cascade_is_exact_with_few_bits_per_key(spark):
    universe = spark.range(20_000).selectExpr("id", "string(id) AS key")
    cascade = BloomCascade.build(
        spark.range(0, 30_000, 50).selectExpr("string(id) AS key"),
        universe,
        bits_per_key=6,
    )
    assert len(cascade.levels) > 2
    assert universe.filter(
        cascade.contains(F.col("key")) != F.expr("id % 50 = 0")
    ).isEmpty()


@pytest.mark.parametrize("rules_per_pass", [100, 3])
def test_handles_edge_case_urls_and_rules(spark, rules_per_pass):
    rules = [
        *URL_RULES,
        URL_RULES[0],
        ("allow", "Both.test", None),
        ("block", "both.test", ""),
        ("block", None, "/"),
    ]
    pages = table(spark, [(None, url) for url, *_ in CASES] * 2, PAGES)
    result = classify_urls(
        pages, table(spark, rules, RULES), rules_per_pass=rules_per_pass
    ).collect()
    assert sorted(map(tuple, result), key=str) == sorted(
        [(None, *case[1:]) for case in CASES] * 2, key=str
    )


def test_handles_empty_input_and_rejects_invalid_verdict(spark):
    pages = table(spark, [(1, "http://a.net/")], PAGES)
    assert classify_urls(pages, table(spark, [], RULES), "block").collect() == [
        (1, "a.net", "/", None, "block")
    ]
    assert classify_urls(
        table(spark, [], PAGES), table(spark, URL_RULES, RULES)
    ).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages, table(spark, [("maybe", "net", "/")], RULES))
