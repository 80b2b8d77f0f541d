"""Exact and fuzzy line-level deduplication.

Two lines within ``k`` edits of each other become equal after deleting at most ``k`` characters from each. Every
deletion variant is hashed into a join key, and lines that share a key are verified by edit distance.

Two lossless prefilters run first. Exact duplicates are reduced to their first occurrence. Then lines that share no
segment with another line are skipped, since ``k`` edits leave at least one of ``k + 1`` segments unchanged.
"""

from collections.abc import Iterator
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm.blocks import (
    BLOCK_SCHEMA,
    RECORDS_PER_BUNDLE,
    Shards,
    bundles,
    concatenate_blocks,
)
from tabloom.llm.corpus import WORD, checkpoint_and_cleanup, select_texts
from tabloom.llm.vectors import (
    expand_ranges,
    hash_spans,
    find_run_boundaries,
    get_text_bytes,
    slice_text_batches,
)
from tabloom.runtime import ensure_min_partitions

MIN_FUZZY_CHARS = 20

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_LINE_KEY_COLUMNS = ["doc_id", "line_no"]


def hash_deletion_variants(
    lines: pa.Array, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and row indices of all line variants with up to ``max_edits`` deletions, in bounded chunks.

    A polynomial hash allows each variant to be hashed from prefix sums without materializing it.
    """
    data, offsets = get_text_bytes(lines)
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    char_hashes = hash_spans(data, char_starts, np.diff(char_starts, append=len(data)))
    bounds = np.searchsorted(char_starts, offsets)
    powers, inverse_powers = (
        np.cumprod(np.full(len(char_hashes) + 1, base, np.uint64))
        for base in (_HASH_BASE, _HASH_BASE_INVERSE)
    )
    prefix_sums = np.cumsum(np.insert(char_hashes * powers[:-1], 0, 0))

    def expand_variants(rows, prefix_hashes, cursors, n_deleted):
        """Recursively yield the variants that extend the prefixes already hashed up to ``cursors``."""
        scales = inverse_powers[bounds[rows] + n_deleted]
        ends = bounds[rows + 1]
        yield prefix_hashes + (prefix_sums[ends] - prefix_sums[cursors]) * scales, rows
        if n_deleted == max_edits:
            return
        chunk_bounds = find_run_boundaries(
            np.cumsum(ends - cursors) // RECORDS_PER_BUNDLE
        )
        for start, stop in zip(chunk_bounds, chunk_bounds[1:]):
            states, n_skipped = expand_ranges((ends - cursors)[start:stop])
            delete_at = cursors[start + states] + n_skipped
            # Deleting any character in a run of identical characters gives the same variant.
            distinct = np.flatnonzero(
                (n_skipped == 0)
                | (char_hashes[delete_at] != char_hashes[delete_at - 1])
            )
            states = start + states[distinct]
            delete_at = delete_at[distinct]
            next_hashes = (
                prefix_hashes[states]
                + (prefix_sums[delete_at] - prefix_sums[cursors[states]])
                * scales[states]
            )
            yield from expand_variants(
                rows[states], next_hashes, delete_at + 1, n_deleted + 1
            )

    return expand_variants(
        np.arange(len(lines)), np.zeros(len(lines), np.uint64), bounds[:-1], 0
    )


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Check edit distance <= ``max_edits`` in linear time. Spark's ``levenshtein`` takes minutes on a long line."""
    min_length = min(len(left), len(right))
    length_diff = abs(len(left) - len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    if len(mismatches) + length_diff <= max_edits:
        return True
    if length_diff > max_edits or not max_edits:
        return False
    left, right = left[mismatches[0] :], right[mismatches[0] :]
    return any(
        is_within_edit_distance(left[a:], right[b:], max_edits - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(F.col("line").rlike(WORD))


def _segment_keys_sql(max_edits: int, min_chars: int) -> str:
    """Build SQL that hashes segments of a ``line`` of length ``n_chars``. Lines within ``max_edits`` share a hash.

    The shorter line of a pair determines the segment width. Widths are rounded down so that a few cover all matches.
    """
    width_step = max(min_chars // (max_edits + 1), 1)
    widths = [
        f"int((n_chars - {length_diff}) DIV {(max_edits + 1) * width_step} * {width_step})"
        for length_diff in range(max_edits + 1)
    ]
    keys = []
    for prev_width, width in zip(["-1", *widths], widths):
        inner_segments = [
            (
                index,
                f"substring(line, greatest({index} * {width} + {shift + 1}, 1), {width})",
            )
            for index in range(1, max_edits)
            for shift in range(-max_edits, max_edits + 1)
        ]
        segments = [
            (0, f"left(line, {width})"),
            *inner_segments,
            (max_edits, f"right(line, {width})"),
        ]
        keys += [
            f"if({width} IN (0, {prev_width}), NULL, xxhash64({index}, {segment}))"
            for index, segment in segments
        ]
    return f"if(n_chars >= {min_chars}, array({', '.join(keys)}), NULL)"


def _find_duplicates_and_candidates(
    lines: DataFrame, max_edits: int, min_chars: int
) -> tuple[DataFrame, DataFrame]:
    """Return the line keys of exact duplicates, and of first occurrences that share a segment with a different line."""
    hash_exprs = [
        "xxhash64(line) AS high",
        "xxhash64(1, line) AS low",
        f"{_segment_keys_sql(max_edits, min_chars)} AS keys",
    ]
    hashed = checkpoint_and_cleanup(
        lines.withColumn("n_chars", F.length("line")).selectExpr(
            *_LINE_KEY_COLUMNS, *hash_exprs
        )
    )
    line_counts = hashed.groupBy("high", "low").agg(
        F.min(F.struct(*_LINE_KEY_COLUMNS)).alias("first"), F.count("*").alias("n")
    )
    repeated_lines = hashed.join(
        checkpoint_and_cleanup(line_counts.filter("n > 1")), ["high", "low"]
    )
    exact_duplicates = checkpoint_and_cleanup(
        repeated_lines.filter(F.struct(*_LINE_KEY_COLUMNS) != F.col("first")).select(
            *_LINE_KEY_COLUMNS
        )
    )
    segments = hashed.select(
        *_LINE_KEY_COLUMNS, "high", F.explode("keys").alias("key")
    ).filter("key IS NOT NULL")
    shared_keys = (
        segments.groupBy("key")
        .agg((F.min("high") != F.max("high")).alias("shared"))
        .filter("shared")
    )
    return exact_duplicates, segments.join(
        checkpoint_and_cleanup(shared_keys), "key", "semi"
    ).select(*_LINE_KEY_COLUMNS).subtract(exact_duplicates)


def _group_by_variant(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the lines that share a variant ``key``, with each group's earliest as ``other_doc``, ``other_line``.

    The lines are distinct, so group size is bounded by the number of ways to insert ``max_edits`` characters.
    """
    size_estimate = candidates.selectExpr(
        f"zeroifnull(sum(pow(length(line) + 1, {max_edits})))"
    ).first()[0]
    shards = Shards.holding(
        candidates.sparkSession, size_estimate / factorial(max_edits)
    )

    def emit_variants(batches):
        variants = (
            (keys, *(batch[name].to_numpy()[rows] for name in _LINE_KEY_COLUMNS))
            for batch in slice_text_batches(batches)
            for keys, rows in hash_deletion_variants(batch["text"], max_edits)
        )
        return (
            shards.scatter(shards.of(keys), keys, *line_keys)
            for keys, *line_keys in bundles(variants)
        )

    def find_collisions(_, blocks):
        keys, doc_ids, line_nos = concatenate_blocks(blocks)
        order = np.argsort(keys)
        group_sizes = np.diff(find_run_boundaries(keys[order]))
        matched = order[np.repeat(group_sizes > 1, group_sizes)]
        matched = matched[
            np.lexsort((line_nos[matched], doc_ids[matched], keys[matched]))
        ]
        earliest = np.repeat(
            matched[find_run_boundaries(keys[matched])[:-1]],
            group_sizes[group_sizes > 1],
        )
        columns = [
            keys[matched].view(np.int64),
            doc_ids[matched],
            line_nos[matched],
            doc_ids[earliest],
            line_nos[earliest],
        ]
        yield pa.record_batch(
            columns, ["key", *_LINE_KEY_COLUMNS, "other_doc", "other_line"]
        )

    blocks = candidates.withColumnRenamed("line", "text").mapInArrow(
        emit_variants, BLOCK_SCHEMA
    )
    return checkpoint_and_cleanup(
        shards.reduce(
            blocks,
            find_collisions,
            "key long, doc_id long, line_no int, other_doc long, other_line int",
        )
    )


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``doc_id`` and ``line_no`` of lines within ``max_edits`` of an earlier line.

    Almost all near-duplicates match the earliest line in one of their variant groups. Only the few remaining lines
    are compared with the other earlier lines in their groups.
    """

    def filter_by_edit_distance(batches):
        for batch in slice_text_batches(batches):
            texts = (batch[side].to_pylist() for side in ("text", "other"))
            code_points = (
                [np.frombuffer(line.encode("utf-32-le"), np.uint32) for line in side]
                for side in texts
            )
            yield batch.select(_LINE_KEY_COLUMNS).filter(
                [
                    is_within_edit_distance(*pair, max_edits)
                    for pair in zip(*code_points)
                ]
            )

    def verify_pairs(pairs):
        ordered_pairs = pairs.filter(
            "other_doc < doc_id OR other_doc = doc_id AND other_line < line_no"
        ).drop("key")
        other_lines = candidates.toDF("other_doc", "other_line", "other")
        text_pairs = (
            ordered_pairs.distinct()
            .join(candidates, _LINE_KEY_COLUMNS)
            .join(other_lines, ["other_doc", "other_line"])
        )
        return text_pairs.withColumnRenamed("line", "text").mapInArrow(
            filter_by_edit_distance, "doc_id long, line_no int"
        )

    groups = _group_by_variant(candidates, max_edits)
    matched = checkpoint_and_cleanup(verify_pairs(groups))
    later_lines = groups.filter("other_doc != doc_id OR other_line != line_no").select(
        "key", *_LINE_KEY_COLUMNS
    )
    unmatched = later_lines.join(matched, _LINE_KEY_COLUMNS, "anti")
    return matched.union(
        verify_pairs(
            unmatched.join(later_lines.toDF("key", "other_doc", "other_line"), "key")
        )
    )


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_chars: int = MIN_FUZZY_CHARS
) -> DataFrame:
    """Return the sorted, zero-based numbers of duplicate lines as ``removed``, for each ``doc_id`` that has any.

    Lines are split on line feeds and ordered by ``doc_id`` and line number. A line duplicates an earlier one (even one
    that is itself removed) if they are equal, or if both have at least ``min_fuzzy_chars`` characters and their
    Levenshtein distance is at most ``max_edits``. Blank lines are ignored, and a repeated input row is not matched
    against itself. A line of ``n`` characters has about ``n ** max_edits`` variants, so ``max_edits`` above 1 is only
    practical for corpora with short lines.
    """
    if not 0 < max_edits < min_fuzzy_chars:
        raise ValueError("max_edits must be at least 1 and less than min_fuzzy_chars")
    lines = _explode_lines(ensure_min_partitions(select_texts(docs)))
    exact_duplicates, candidate_keys = _find_duplicates_and_candidates(
        lines, max_edits, min_fuzzy_chars
    )
    near_duplicates = _find_near_duplicate_lines(
        checkpoint_and_cleanup(lines.join(candidate_keys, _LINE_KEY_COLUMNS, "semi")),
        max_edits,
    )
    return (
        exact_duplicates.union(near_duplicates)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
    )


def remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove duplicate lines and return each original ``row``, its ``removed`` line numbers and the remaining ``text``.

    Texts with no duplicate lines, including null texts, are returned unchanged.
    """
    rows = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("row")
    )
    joined = rows.join(duplicates, "doc_id", "left")
    remaining_lines_expr = """transform(array(split(row.text, chr(10))), lines -> flatten(zip_with(
        array(-1) || removed, removed || array(size(lines)),
        (last, next) -> slice(lines, last + 2, next - last - 1))))"""
    text_expr = f"if(removed IS NULL, row.text, array_join({remaining_lines_expr}[0], chr(10))) AS text"
    return joined.selectExpr("row", "ifnull(removed, array()) AS removed", text_expr)
