"""Brute-force reference implementations of the operators, on lists of (doc_id, text)."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

from tabloom.llm.kneser_ney import BEGIN, END, VOCABULARY_SIZE


def clean_rows(rows):
    """Drop rows with a null id, replace null texts with empty strings, and sort."""
    return sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)


def edit_distance(pattern, text, anywhere=False):
    """Return the Levenshtein distance from ``pattern`` to ``text``, or to its closest substring if ``anywhere``."""
    costs = [0 if anywhere else column for column in range(len(text) + 1)]
    for pattern_symbol in pattern:
        prev_costs, costs = costs, [costs[0] + 1]
        for column, text_symbol in enumerate(text):
            costs.append(
                min(
                    prev_costs[column] + (pattern_symbol != text_symbol),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs) if anywhere else costs[-1]


def remove_duplicate_substrings(rows, length):
    """Remove repeated substrings of at least ``length`` bytes; return (doc_id, spans, remaining bytes) per row."""
    texts = [(doc_id, text.encode()) for doc_id, text in clean_rows(rows)]
    hash_counts = Counter(
        hash(text[start : start + length])
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if hash_counts[hash(text[start : start + length])] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return {node: min(group) for node, group in groups.items()}


def near_duplicates(rows):
    """Cluster documents by Jaccard similarity and return (doc_id, shingle count, component) per row."""
    shingles, inverted_index = {}, defaultdict(set)
    for doc_id, text in clean_rows(rows):
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].add(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(frozenset, inverted_index.values()))
        for pair in combinations(sorted(doc_ids), 2)
    }
    component_ids = components(
        shingles,
        [
            (a, b)
            for a, b in pairs
            if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
        ],
    )
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id])
        for doc_id, _ in clean_rows(rows)
    ]


def duplicate_lines(rows, max_edits, min_chars):
    """Return, per doc_id, the indices of lines that are exact or near duplicates of an earlier line."""

    def is_duplicate(line, other):
        comparable = (
            min(len(line), len(other)) >= min_chars
            and abs(len(line) - len(other)) <= max_edits
        )
        return line == other or comparable and edit_distance(line, other) <= max_edits

    seen, removed = set(), defaultdict(list)
    for doc_id, text in sorted(set(clean_rows(rows))):
        for line_no, line in enumerate(text.split("\n")):
            if line.encode().strip():
                if any(is_duplicate(line, other) for other in seen):
                    removed[doc_id].append(line_no)
                seen.add(line)
    return removed


def _build_smoothed_model(counts, lower_order_model):
    """Return the n-gram probability function for one order of interpolated modified Kneser-Ney."""
    n = Counter(counts.values())
    discounts = [0, 0.5, 1, 1.5]
    if n[1] and n[2] and n[3] and n[4]:
        estimates = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        discounts = [0, *estimates] if min(estimates) > 0 else discounts
    context_totals = Counter()
    backoff_mass = Counter()
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count
        backoff_mass[ngram[:-1]] += discounts[min(count, 3)]

    def probability(ngram):
        if not context_totals[ngram[:-1]]:
            return lower_order_model(ngram[1:])
        discounted_count = counts[ngram] - discounts[min(counts[ngram], 3)]
        return (
            discounted_count + backoff_mass[ngram[:-1]] * lower_order_model(ngram[1:])
        ) / context_totals[ngram[:-1]]

    return probability


def fit_kneser_ney(sequences):
    """Fit a trigram model on ``sequences`` and return a function that computes the perplexity of a list of word ids."""

    def trigrams(ids):
        padded = [BEGIN, BEGIN, *ids, END]
        return list(zip(padded, padded[1:], padded[2:]))

    trigram_counts = Counter(ngram for ids in sequences for ngram in trigrams(ids))
    bigram_counts = Counter(ngram[1:] for ngram in trigram_counts)
    unigram_counts = Counter(ngram[1:] for ngram in bigram_counts)
    probability = _build_smoothed_model(
        trigram_counts,
        _build_smoothed_model(
            bigram_counts,
            _build_smoothed_model(unigram_counts, lambda _: 1 / VOCABULARY_SIZE),
        ),
    )
    return lambda ids: math.exp(
        -sum(math.log(probability(ngram)) for ngram in trigrams(ids)) / (len(ids) + 1)
    )
