"""Dictionary-based entity matching.

Terms are matched literally, using leftmost-longest matching. A match must not be directly preceded or followed by a
letter or digit. Scanning resumes after each match, so mentions never overlap.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.sql import column, literal
from tabloom.operators.joins import Lookup

# The entity labels that are counted by default.
ENTITY_LABELS = (
    "DATE",
    "EVENT",
    "FAC",
    "GPE",
    "LANGUAGE",
    "LAW",
    "LOC",
    "NORP",
    "ORG",
    "PERSON",
    "PRODUCT",
    "WORK_OF_ART",
)
MAX_PATTERN_BYTES = 1 << 20

_WORD_CHARACTER = r"[\p{L}\p{N}]"
# Java lookbehind only works on code points if the pattern contains a supplementary character, so include one literally.
_AFTER_BOUNDARY = "(?<![\\p{L}\\p{N}\N{MATHEMATICAL BOLD CAPITAL A}])"
_TOKEN = rf"(?s)({_WORD_CHARACTER}++|.)"


def _escape(text: str) -> str:
    return "".join(
        c if c.isascii() and c.isalnum() else f"\\x{{{ord(c):x}}}" for c in text
    )


def _alternatives(terms: Iterable[str], depth: int = 3) -> str:
    """Build a longest-first regex alternation, factoring common prefixes into a trie to limit backtracking."""
    if depth == 0:
        return "|".join(
            map(_escape, sorted(terms, key=lambda term: (-len(term), term)))
        )
    suffixes_by_prefix = defaultdict(list)
    for term in terms:
        suffixes_by_prefix[term[:1]].append(term[1:])
    return "|".join(
        f"{_escape(prefix)}(?:{_alternatives(suffixes, depth - 1)})" if prefix else ""
        for prefix, suffixes in sorted(suffixes_by_prefix.items(), reverse=True)
    )


def _match_by_pattern(texts: DataFrame, terms: Lookup) -> DataFrame:
    """Match terms in a single scan with no shuffle. The dictionary must be small enough to embed in a regex."""
    alternatives = (
        _alternatives(row.term for row in terms.table.select("term").collect())
        or "(?!)"
    )
    pattern = f"{_AFTER_BOUNDARY}({alternatives})(?!{_WORD_CHARACTER})"
    return texts.select(F.regexp_extract_all("text", F.lit(pattern)).alias("terms"))


def _match_by_join(texts: DataFrame, terms: Lookup) -> DataFrame:
    """Match a dictionary of any size by joining it to each text's candidate spans, then resolving overlaps."""
    ngram_sizes = terms.table.selectExpr(
        f"collect_set(regexp_count(term, {literal(_TOKEN)}))"
    ).first()[0]
    is_word = f"ifnull(get(tokens, {{}}) RLIKE {literal(_WORD_CHARACTER)}, false)"
    is_valid = f"start + n <= size(tokens) AND NOT {is_word.format('start - 1')} AND NOT {is_word.format('start + n')}"
    span = "struct(start AS start, start + n AS stop, array_join(slice(tokens, start + 1, n), '') AS term)"
    valid_sizes = f"filter(CAST(array({', '.join(map(str, ngram_sizes))}) AS ARRAY<INT>), n -> {is_valid})"
    candidate_spans = texts.selectExpr(
        "key", f"regexp_extract_all(text, {literal(_TOKEN)}) AS tokens"
    ).selectExpr(
        "key",
        f"inline(flatten(transform(tokens, (token, start) -> transform({valid_sizes}, n -> {span}))))",
    )
    matched_spans = terms.attach(candidate_spans, ["key"]).filter("term_id IS NOT NULL")
    non_overlapping_terms = """aggregate(
        sort_array(collect_list(struct(start, -stop AS longest_first, stop, term))),
        struct(0 AS stop, CAST(array() AS ARRAY<STRING>) AS terms),
        (kept, span) -> if(
            span.start < kept.stop, kept, struct(span.stop AS stop, array_append(kept.terms, span.term) AS terms)
        )
    ).terms"""
    return (
        matched_spans.groupBy("key")
        .agg(F.expr(non_overlapping_terms).alias("terms"))
        .select("terms")
    )


def count_mentions(
    df: DataFrame,
    key: str,
    text: str,
    terms: DataFrame,
    labels: Sequence[str] = ENTITY_LABELS,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Return ``n_mentions`` and ``n_texts`` for each matched term whose ``entity_label`` is in ``labels``.

    ``terms`` has columns ``term_id``, ``term`` and ``entity_label``; duplicate terms use the label with the lowest id.
    Terms with other labels are not counted, but their matches still suppress any terms nested inside them.
    """
    deduplicated_terms = (
        terms.filter("term != ''")
        .groupBy("term")
        .agg(F.expr("min(struct(term_id, entity_label)) AS entry"))
        .select("term", "entry.*")
    )
    term_lookup = Lookup.of(deduplicated_terms, "term")
    texts = df.select(column(key).alias("key"), column(text).alias("text")).filter(
        "text IS NOT NULL"
    )
    matches = (
        _match_by_pattern
        if term_lookup.n_bytes <= max_pattern_bytes
        else _match_by_join
    )(texts, term_lookup)
    mentions = "transform(terms, (term, i) -> struct(term AS term, NOT term <=> get(terms, i - 1) AS first_in_text))"
    counts = (
        matches.selectExpr("sort_array(terms) AS terms")
        .selectExpr(f"inline({mentions})")
        .groupBy("term")
        .agg(
            F.expr("count(1) AS n_mentions"),
            F.expr("count_if(first_in_text) AS n_texts"),
        )
    )
    selected_terms = term_lookup.table.filter(F.col("entity_label").isin(*labels))
    return counts.join(selected_terms, "term").select(
        "entity_label", "term", "n_mentions", "n_texts"
    )
