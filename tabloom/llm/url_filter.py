"""Allow and block rules for URLs, applied without joining the pages to the rules.

Each URL is expanded into its candidate rules: every combination of host suffix, path prefix and verdict. These
candidates form the key universe of a Bloom filter cascade, which gives an exact membership test against the rule
list. The pages are never shuffled, so heavily skewed hosts add no extra cost.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.llm.bloom_cascade import BloomCascade
from tabloom.runtime import materialize

RULES_PER_PASS = 2_000_000
VERDICTS = ("allow", "block")

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _key(verdict: Column, rule: Column) -> Column:
    return F.concat_ws(" ", verdict, rule)


def _build_candidate_rules(max_labels: int, path_lengths: list[int]) -> Column:
    """Build the candidate rules for a row's ``host`` and ``path``, as structs that compare by precedence."""
    n_labels = f"least(size(split(host, '[.]')), {max_labels})"
    host_suffixes = (
        f"transform(sequence(1, {n_labels}), n -> substring_index(host, '.', -n))"
    )
    prefix_lengths = (
        f"filter(array({', '.join(map(str, path_lengths))}), n -> n <= length(path))"
    )
    rules = ", ".join(
        f"struct(length(h) + n AS length, length(h) AS host_length, '{verdict}' AS verdict, h || left(path, n) AS rule)"
        for verdict in VERDICTS
    )
    return F.expr(
        f"flatten(transform({host_suffixes}, h -> flatten(transform({prefix_lengths}, n -> array({rules})))))"
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    normalized_df = rules.filter("host != ''").select(
        _ascii_lower(F.col("host")).alias("host"),
        F.expr("ifnull(path, '') AS path"),
        "verdict",
    )
    is_valid = F.col("verdict").isin(*VERDICTS) & F.expr(
        "left(path, 1) IN ('', '/') AND NOT contains(host, '/')"
    )
    if invalid_rule := normalized_df.filter(~is_valid.eqNullSafe(True)).first():
        raise ValueError(
            f"A rule needs a bare host, a path from '/' and a verdict of {VERDICTS}, unlike {invalid_rule}"
        )
    return normalized_df


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` per row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a prefix
    of the URL's path. A null path matches every path, and a rule without a host matches nothing. The longest rule takes
    precedence, with ties broken by the longer host, then by ``block``. If no rule matches, ``rule`` is null and the
    verdict is ``default``. A URL that is null or lacks ``://`` has an empty host and path. Duplicate rows and null ids
    are preserved.

    The cascade is sent to every task, so lists of more than ``rules_per_pass`` rules are applied in several passes.
    """
    rules = _normalize_rules(rules)
    n_rules, max_labels, path_lengths = rules.selectExpr(
        "count(1)",
        "max(size(split(host, '[.]')))",
        "sort_array(collect_set(length(path)))",
    ).first()
    url = F.expr("ifnull(url, '')")
    classified_df = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        F.lit(None)
        .cast("struct<length: int, host_length: int, verdict: string, rule: string>")
        .alias("best"),
    )
    n_passes = ceil(n_rules / rules_per_pass)
    rule_keys = rules.select(
        _key(F.col("verdict"), F.concat("host", "path")).alias("key")
    )
    for index in range(n_passes):
        pass_keys = rule_keys.filter(f"pmod(hash(key), {n_passes}) = {index}")
        classified_df = _apply_rules(
            materialize(classified_df) if index else classified_df,
            pass_keys,
            _build_candidate_rules(max_labels, path_lengths),
        )
    verdict = F.coalesce("best.verdict", F.lit(default))
    return classified_df.select(
        "page_id", "host", "path", "best.rule", verdict.alias("verdict")
    )


def _apply_rules(
    classified_df: DataFrame, rule_keys: DataFrame, candidates: Column
) -> DataFrame:
    """Update each row's ``best`` rule if a matching rule in ``rule_keys`` has higher precedence."""
    universe = classified_df.select(F.inline(candidates)).select(
        _key(F.col("verdict"), F.col("rule")).alias("key")
    )
    cascade = BloomCascade.build(rule_keys, universe)
    matching_rules = F.filter(
        candidates, lambda rule: cascade.contains(_key(rule["verdict"], rule["rule"]))
    )
    return classified_df.withColumn(
        "best", F.greatest("best", F.array_max(matching_rules))
    )
