"""Detect the licence of every file in a directory tree.

Licence files and passages from other files are matched to templates by cosine similarity of sparse TF-IDF vectors over
unigrams and bigrams. A file that declares no licence inherits from the nearest ancestor directory with a licence file.
A lossless prefilter runs before the shuffle, dropping passages with too few template terms to reach the threshold.
"""

from collections import defaultdict
from collections.abc import Callable
from math import e

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.runtime import materialize

MAX_TEMPLATE_BYTES = 8 << 20
MIN_SIMILARITY = 0.5
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"
)
# Copyright notices are stripped because the holder is irrelevant to the licence terms.
_COPYRIGHT_NOTICE = r"(copyright|©)\s*(\(c\)|©)?\s*\d{4}[^.\n]*"
_PARAGRAPH_BREAK = r"\n[ \t\r\f]*\n"
_TOKEN = r"\d+(\.\d+){0,3}|[\p{L}\d]+"
_COMMENT_BLOCK = "|".join(
    [
        r"(?s:/\*.*?(?:\*/|\z))",
        r"(?s:<!--.*?(?:-->|\z))",
        r"(?s:(\"{3}|'{3}).*?(?:\1|\z))",
        r"(?m:^[ \t]*+(?:[#;%!*>]|//|--|rem\b|dnl\b)[^\n]*+\n?)++",
    ]
)
# Per-occurrence upper bound on the squared sublinear term frequency: (1 + ln n)^2 <= 4 n / e.
_SQUARE_PER_OCCURRENCE = 4 / e

Prefilter = Callable[[Column], Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def _extract_terms(text: Column) -> Column:
    """Extract all word unigrams and bigrams."""

    def append_bigrams(words):
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.filter(bigrams, lambda bigram: bigram.isNotNull()))

    return _let(F.regexp_extract_all(text, F.lit(_TOKEN), 0), append_bigrams)


def _screen(index: DataFrame, oov_idf: Column, min_similarity: float) -> Prefilter:
    """Build a prefilter that never rejects a text with cosine similarity of at least ``min_similarity`` to a template.

    The squared cosine is bounded by the fraction of the text's squared norm that comes from template terms. The filter
    uses an upper bound for their weights and a lower bound for those of out-of-vocabulary (OOV) terms.
    """
    terms_by_idf = defaultdict(list)
    for term, idf in index.select("term", "idf").collect():
        terms_by_idf[idf].append(term)
    vocabulary = [term for terms in terms_by_idf.values() for term in terms]

    def squared_idf(term):
        return F.coalesce(
            *(
                F.when(term.isin(terms_by_idf[idf]), idf**2)
                for idf in sorted(terms_by_idf)
            ),
            F.lit(0.0),
        )

    def may_match(terms, known_terms):
        known_upper_bound = _SQUARE_PER_OCCURRENCE * F.aggregate(
            known_terms, F.lit(0.0), lambda acc, term: acc + squared_idf(term)
        )
        oov_lower_bound = oov_idf**2 * (
            F.size(F.array_distinct(terms)) - F.size(F.array_distinct(known_terms))
        )
        return (
            known_upper_bound * (1 - min_similarity**2)
            >= oov_lower_bound * min_similarity**2
        )

    def is_candidate(terms):
        return _let(
            F.filter(terms, lambda term: term.isin(vocabulary)),
            lambda known_terms: may_match(terms, known_terms),
        )

    return lambda text: _let(_extract_terms(text), is_candidate)


def _extract_notices(files: DataFrame, may_match: Prefilter) -> DataFrame:
    """Extract each file's candidate ``passages``: the full text, paragraphs and, except in licence files, comment blocks
    and lines. Candidate lines are also concatenated, per consecutive run and overall, to catch undelimited notices.
    """

    def build_line_passages(masked_text):
        runs = F.split(F.btrim(masked_text, F.lit("\n")), "\n{2,}")
        return F.concat(
            F.array(F.array_join(runs, "\n")), runs, F.split(masked_text, "\n+")
        )

    text = F.col("text")
    is_license_file = F.col("governs")
    normalized = files.select(
        "doc_id",
        "path",
        F.regexp_extract("path", "(?s)^(.*/)?", 0).alias("folder"),
        F.coalesce(F.col("path").rlike(_LICENSE_FILE), F.lit(False)).alias("governs"),
        F.regexp_replace(
            F.expr("lower(ifnull(text, ''))"), _COPYRIGHT_NOTICE, ""
        ).alias("text"),
    )
    source_text = F.when(is_license_file, "").otherwise(text)
    comments = F.regexp_extract_all(source_text, F.lit(_COMMENT_BLOCK), 0)
    blocks = F.array_distinct(
        F.concat(F.array(text), F.split(text, _PARAGRAPH_BREAK), comments)
    )
    lines = F.filter(F.split(source_text, "\n"), lambda line: line.rlike(_TOKEN))
    masked_text = F.array_join(
        F.transform(lines, lambda line: F.when(may_match(line), line).otherwise("")),
        "\n",
    )
    passages = F.array_remove(
        F.array_distinct(
            F.concat(
                F.filter(blocks, may_match), _let(masked_text, build_line_passages)
            )
        ),
        "",
    )
    return normalized.select(
        "doc_id", "path", "folder", "governs", passages.alias("passages")
    )


def _term_frequencies(notices: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram in each ``notice``."""
    terms = notices.select(
        *keys, F.explode(_extract_terms(F.col("notice"))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + F.ln(F.count("*"))).alias("tf"))


def _build_template_index(templates: DataFrame) -> tuple[DataFrame, Column]:
    """Return an inverted index (``term``, ``idf``, L2-normalized ``postings``) and the IDF of out-of-vocabulary terms."""
    unique_templates = (
        templates.filter("license IS NOT NULL AND text IS NOT NULL")
        .select("license", "text")
        .distinct()
    )
    n_templates, n_bytes = unique_templates.selectExpr(
        "count(1)", "zeroifnull(sum(octet_length(text)))"
    ).first()
    if n_bytes > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"The templates are broadcast and may hold {MAX_TEMPLATE_BYTES} bytes, not {n_bytes}"
        )
    notices = unique_templates.select(
        "license",
        F.xxhash64("text").alias("wording"),
        F.regexp_replace(F.lower("text"), _COPYRIGHT_NOTICE, "").alias("notice"),
    )

    def compute_idf(doc_freq):
        return 1 + F.ln((1 + n_templates) / (1 + doc_freq))

    terms = _term_frequencies(notices, "license", "wording")
    weighted_terms = terms.withColumn(
        "idf", compute_idf(F.count("*").over(Window.partitionBy("term")))
    ).selectExpr(
        "*",
        "tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY license, wording)) AS unit",
    )
    postings = F.collect_list(F.struct("license", "wording", "unit")).alias("postings")
    return materialize(
        weighted_terms.groupBy("term", "idf").agg(postings)
    ), compute_idf(F.lit(0))


def _find_best_matches(
    notices: DataFrame, index: DataFrame, oov_idf: Column, min_similarity: float
) -> DataFrame:
    """Return the best ``license`` and its ``similarity`` for each ``digest`` with a passage that meets the threshold.

    If a licence file's full text has no match, its first matching paragraph (such as a title) is used. Other files rank
    matches by cosine similarity times the dot product with the template, so a full header outranks its fragments.
    """
    passages = notices.select(
        "digest", "governs", F.posexplode("passages").alias("place", "notice")
    )
    terms = _term_frequencies(passages, "digest", "governs", "place").join(
        F.broadcast(index), "term", "left"
    )
    weight = F.col("tf") * F.coalesce("idf", oov_idf)
    norm = F.sqrt(F.sum(weight**2).over(Window.partitionBy("digest", "place")))
    similarities = (
        terms.withColumns({"weight": weight, "norm": norm})
        .select("digest", "governs", "place", "weight", "norm", F.inline("postings"))
        .groupBy("digest", "governs", "place", "license", "wording")
        .agg(
            F.expr("round(sum(weight / norm * unit), 9) AS similarity"),
            F.expr("sum(weight * unit) AS shared"),
        )
    )
    rank = "if(governs, place, -round(similarity * shared, 6))"
    best_match = F.expr(
        f"min_by((license, similarity), ({rank}, -similarity, license)) AS best"
    )
    return (
        similarities.filter(F.col("similarity") >= min_similarity)
        .groupBy("digest")
        .agg(best_match)
        .select("digest", "best.*")
    )


def _inherited(files: DataFrame) -> DataFrame:
    """Resolve the ``inherited`` licence of each ``folder`` from the nearest licence file in it or an ancestor."""
    license_files_by_folder = files.filter("governs").groupBy(
        F.col("folder").alias("ancestor")
    )
    folder_licenses = license_files_by_folder.agg(
        F.expr("min_by(own, (-zeroifnull(own.similarity), own)) AS finding")
    )
    ancestors = "transform(split(folder, '/'), (name, n) -> if(n = 0, '', substring_index(folder, '/', n) || '/'))"
    folder_ancestors = (
        files.select("folder")
        .distinct()
        .selectExpr("folder", f"explode({ancestors}) AS ancestor")
    )
    nearest_license = F.expr("max_by(finding, length(ancestor)) AS inherited")
    return (
        folder_ancestors.join(materialize(folder_licenses), "ancestor")
        .groupBy("folder")
        .agg(nearest_license)
    )


def scan_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Match each row of ``files`` (``doc_id``, ``path``, ``text``) against ``templates`` (``license``, ``text``).

    The result has ``doc_id``, ``path``, ``license``, ``similarity``, ``declared_in`` (the path that declares the
    licence) and ``origin``: ``license_file``, ``header``, ``inherited`` or ``none`` (the match columns are then null).

    A licence file that matches no template is reported as ``NOASSERTION`` and overrides ancestor licences. If a
    directory has several licence files, the highest similarity wins, with ties broken by licence name. Files with a
    null path inherit nothing. Duplicate rows and null ids are preserved. IDF is computed from the templates alone, so
    a file's direct match does not depend on the rest of the corpus.
    """
    index, oov_idf = _build_template_index(templates)
    candidates = _extract_notices(files, _screen(index, oov_idf, min_similarity))
    notices = materialize(candidates).withColumn(
        "digest", F.md5(F.to_json(F.struct("governs", "passages")))
    )
    unique_notices = (
        notices.filter("size(passages) > 0")
        .select("digest", "governs", "passages")
        .distinct()
    )
    matches = materialize(
        _find_best_matches(unique_notices, index, oov_idf, min_similarity)
    )
    # Most files have no notice and would share a join key, so they bypass the join to avoid skew.
    notices_with_matches = notices.filter("size(passages) > 0").join(
        matches, "digest", "left"
    )
    match_expr = f"struct(ifnull(license, '{UNRECOGNISED}') AS license, similarity, path AS declared_in)"
    file_licenses = materialize(
        notices_with_matches.unionByName(
            notices.filter("size(passages) = 0"), allowMissingColumns=True
        ).selectExpr(
            "doc_id",
            "path",
            "folder",
            "governs",
            f"if(governs OR license IS NOT NULL, {match_expr}, NULL) AS own",
        )
    )
    origin_expr = """CASE WHEN governs THEN 'license_file' WHEN own IS NOT NULL THEN 'header'
        WHEN inherited IS NOT NULL THEN 'inherited' ELSE 'none' END"""
    resolved = file_licenses.join(
        materialize(_inherited(file_licenses)), "folder", "left"
    ).selectExpr(
        "doc_id",
        "path",
        "ifnull(own, inherited) AS finding",
        f"{origin_expr} AS origin",
    )
    return resolved.select("doc_id", "path", "finding.*", "origin")
