"""Exact substring deduplication, using suffix arrays that each fit in a single task.

A *window* is a substring of ``min_length`` bytes. Its *anchor* is its minimizer: the shorter substring within it that
has the smallest hash. Identical windows have identical anchors, so text whose anchors are unique has no duplicates and
is skipped. The rest is partitioned into buckets by anchor, each with its own suffix array. An anchor's bucket is
derived from one of the regions where it occurs, which co-locates the anchors of a long duplicated passage and keeps
its text in one segment.

A bucket that is too large for one task is salted into sub-buckets (the ``lane`` column). Each finds its local
duplicates and emits a 128-bit fingerprint per distinct window, which is used to find duplicates across sub-buckets.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloom.llm.blocks import Shards, concatenate_blocks
from tabloom.llm.burrows_wheeler import compute_bounded_lcp, build_suffix_array
from tabloom.llm.corpus import checkpoint_and_cleanup, select_texts
from tabloom.llm.vectors import (
    expand_ranges,
    hash_spans,
    mix64,
    find_run_boundaries,
    get_text_bytes,
    slice_text_batches,
)
from tabloom.runtime import ensure_min_partitions

MIN_LENGTH = 400
BUCKET_BYTES = 1 << 19

# This byte never occurs in UTF-8, so a window within a text cannot match one that crosses a text boundary.
_SEPARATOR = b"\xff"
_SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"


def _reduce_sliding_windows(values: np.ndarray, length: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by combining pairs of shorter, possibly overlapping windows."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _quick_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left >> 15
    hashes ^= left
    hashes += right
    hashes *= 0x9E3779B1
    return hashes


def _find_anchor_runs(regions: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Return the spans ``start:end`` whose windows share an ``anchor``, with the anchor's occurrence count in each."""
    data, offsets = get_text_bytes(regions["text"])
    anchor_length = -(-min_length // 3)
    sort_keys = (
        _reduce_sliding_windows(
            data.astype(np.uint32), anchor_length, _quick_hash
        ).astype(np.uint64)
        << 32
    )
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
    minimizers = _reduce_sliding_windows(
        sort_keys, min_length - anchor_length + 1, np.minimum
    )
    window_start_limits = offsets[1:] - min_length + 1
    splits = np.union1d(
        find_run_boundaries(minimizers), [offsets[:-1], window_start_limits]
    )
    rows = np.searchsorted(offsets, splits[:-1], "right") - 1
    valid_runs = np.flatnonzero(splits[:-1] < window_start_limits[rows])
    rows = rows[valid_runs]
    positions = (minimizers[splits[valid_runs]] & 2**32 - 1).astype(np.int64)
    anchors = hash_spans(data, positions, np.full(len(positions), anchor_length)).view(
        np.int64
    )
    shifts = regions["start"].to_numpy()[rows] - offsets[rows]
    starts = splits[valid_runs] + shifts
    ends = splits[valid_runs + 1] + shifts + min_length - 1
    bounds = find_run_boundaries(anchors, rows)
    first, last = bounds[:-1], bounds[1:] - 1
    columns = [
        anchors[first],
        regions["doc_id"].take(rows[first]),
        starts[first],
        ends[last],
        np.diff(bounds),
    ]
    return pa.record_batch(columns, ["anchor", "doc_id", "start", "end", "n_places"])


def _split_into_regions(
    texts: DataFrame, min_length: int, region_bytes: int
) -> DataFrame:
    """Split each ``text`` into regions of ``region_bytes`` windows, so task size is independent of document length."""
    eligible_texts = texts.filter(F.octet_length("text") >= min_length).selectExpr(
        "doc_id", "binary(text) AS text"
    )
    starts = eligible_texts.selectExpr(
        "*",
        f"explode(sequence(0, length(text) - {min_length}, {region_bytes})) AS start",
    )
    return starts.withColumn(
        "text", F.expr(f"substring(text, start + 1, {region_bytes + min_length - 1})")
    )


def _merge_spans(
    spans: DataFrame, group_keys: list[str], min_overlap: int
) -> DataFrame:
    """Merge the spans in each group that overlap by at least ``min_overlap`` bytes. Zero also merges adjacent spans."""
    span_window = Window.partitionBy(*group_keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = spans.withColumn(
        "apart", previous_max_end - F.col("start") < min_overlap
    )
    islands = with_gap_flags.withColumn(
        "island", F.count_if("apart").over(span_window)
    ).groupBy(*group_keys, "island")
    return islands.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "island"
    )


def _find_candidate_segments(
    texts: DataFrame, min_length: int, region_bytes: int
) -> DataFrame:
    """Return segments ``start:end`` that may contain duplicates, with their ``bucket``. No two share a window."""

    def find_anchors(batches):
        return (
            _find_anchor_runs(batch, min_length)
            for batch in slice_text_batches(batches, region_bytes)
        )

    regions = ensure_min_partitions(
        _split_into_regions(texts, min_length, region_bytes)
    )
    runs = checkpoint_and_cleanup(
        regions.mapInArrow(
            find_anchors, f"anchor bigint, {_SPAN_SCHEMA}, n_places bigint"
        )
    )
    runs = runs.withColumn("region", F.expr(f"start DIV {region_bytes}"))
    bucket = F.min(F.xxhash64("doc_id", "region")).alias("bucket")
    anchor_counts = runs.groupBy("anchor").agg(F.sum("n_places").alias("n"), bucket)
    candidates = runs.join(
        checkpoint_and_cleanup(anchor_counts.filter("n > 1").drop("n")), "anchor"
    )
    return checkpoint_and_cleanup(
        _merge_spans(candidates, ["doc_id", "region", "bucket"], min_length - 1).drop(
            "region"
        )
    )


def _batch_bucket_rows(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[list[dict]]:
    """Group sorted segment rows into batches of whole sub-buckets, large enough to justify building a suffix array."""
    buffer, n_bytes = [], 0
    rows = (row for batch in slice_text_batches(batches) for row in batch.to_pylist())
    for _, sub_bucket in groupby(rows, itemgetter("bucket", "lane")):
        for row in sub_bucket:
            buffer.append(row)
            n_bytes += len(row["text"])
        if n_bytes >= min_bytes:
            yield buffer
            buffer, n_bytes = [], 0
    if buffer:
        yield buffer


def _windows_to_spans(
    text_ids: np.ndarray, starts: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge windows sorted by text ID and start into spans, returning their text IDs, starts and ends."""
    bounds = find_run_boundaries(
        text_ids, np.cumsum(np.diff(starts, prepend=0) > min_length)
    )
    return (
        text_ids[bounds[:-1]],
        starts[bounds[:-1]],
        starts[bounds[1:] - 1] + min_length,
    )


class _DuplicateWindowIndex:
    """An index that groups identical windows. Segments are deduplicated before the suffix array is built."""

    def __init__(self, segments: pa.Table, min_length: int):
        encoded = segments["text"].combine_chunks().dictionary_encode()
        self._pieces = segments
        self._min_length = min_length
        self._kinds = encoded.indices.to_numpy()
        self._text = np.frombuffer(
            _SEPARATOR.join([*encoded.dictionary.to_pylist(), b""]), np.uint8
        )
        lengths = np.diff(get_text_bytes(encoded.dictionary)[1])
        self._kind_at, self._place_at = expand_ranges(lengths + 1)
        self._whole = self._place_at + min_length <= lengths[self._kind_at]
        suffix_array = build_suffix_array(self._text, min_length)
        self._class_at = np.empty_like(suffix_array)
        self._class_at[suffix_array] = np.cumsum(
            compute_bounded_lcp(self._text, suffix_array, min_length) < min_length
        )

    def spans(self) -> dict[str, np.ndarray]:
        """Return the document spans covered by windows that occur more than once in these segments."""
        is_duplicate = (np.bincount(self._class_at) > 1)[self._class_at] | (
            np.bincount(self._kinds) > 1
        )[self._kind_at]
        duplicates = np.flatnonzero(is_duplicate & self._whole)
        text_ids, starts, ends = _windows_to_spans(
            self._kind_at[duplicates], self._place_at[duplicates], self._min_length
        )
        first_span = np.searchsorted(text_ids, self._kinds)
        rows, positions = expand_ranges(
            np.searchsorted(text_ids, self._kinds, "right") - first_span
        )
        doc_ids, offsets = (
            self._pieces[name].to_numpy()[rows] for name in ("doc_id", "start")
        )
        span_indices = first_span[rows] + positions
        return {
            "doc_id": doc_ids,
            "start": offsets + starts[span_indices],
            "end": offsets + ends[span_indices],
        }

    def fingerprints(self) -> tuple[np.ndarray, ...]:
        """Return two hashes, the document ID and start for one occurrence of each distinct window in salted buckets."""
        salted_rows = np.flatnonzero(self._pieces["divided"].to_numpy())
        row_by_text_id = np.full(self._kinds.max() + 1, -1)
        row_by_text_id[self._kinds[salted_rows]] = salted_rows
        windows = np.flatnonzero(self._whole & (row_by_text_id >= 0)[self._kind_at])
        windows = np.sort(
            windows[np.unique(self._class_at[windows], return_index=True)[1]]
        )
        hashes = (
            _reduce_sliding_windows(
                self._text + np.uint64(seed),
                self._min_length,
                lambda left, right: mix64(mix64(left) + right),
            )
            for seed in (1 << 8, 1 << 40)
        )
        rows = row_by_text_id[self._kind_at[windows]]
        doc_ids, offsets = (
            self._pieces[name].to_numpy()[rows] for name in ("doc_id", "start")
        )
        return (
            *(half[windows] for half in hashes),
            doc_ids,
            offsets + self._place_at[windows],
        )


def _extract_segment_texts(
    texts: DataFrame, segments: DataFrame, skewed_buckets: DataFrame
) -> DataFrame:
    """Extract the ``text`` of each segment, partitioned and sorted by ``bucket`` and ``lane``."""
    salt_sql = "pmod(xxhash64(doc_id, start), ifnull(n_lanes, 1)) AS lane"
    segment_list = F.expr(
        f"collect_list(struct(start, end, bucket, {salt_sql}, n_lanes IS NOT NULL AS divided)) AS pieces"
    )
    segments_by_doc = (
        segments.join(skewed_buckets, "bucket", "left")
        .groupBy("doc_id")
        .agg(segment_list)
    )
    exploded = texts.join(segments_by_doc, "doc_id").selectExpr(
        "doc_id", "binary(text) AS text", "inline(pieces)"
    )
    segment_texts = exploded.withColumn(
        "text", F.expr("substring(text, int(start) + 1, int(end - start))")
    ).drop("end")
    return segment_texts.repartition("bucket", "lane").sortWithinPartitions(
        "bucket", "lane"
    )


def find_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the maximal UTF-8 byte spans ``start:end`` covered by windows that occur more than once in the corpus.

    Occurrences may be in the same document and may overlap, but windows never cross document boundaries. Every
    occurrence is reported, including the first. Duplicate input rows count as repeats, and their spans are listed
    once. Each suffix array covers about ``bucket_bytes`` of text and needs roughly a hundred times as much memory.
    """
    texts = select_texts(docs)
    segments = _find_candidate_segments(texts, min_length, bucket_bytes // 8)
    bucket_sizes = segments.groupBy("bucket").agg(
        F.expr(f"ceil(sum(end - start) / {bucket_bytes}) AS n_lanes")
    )
    skewed_buckets = checkpoint_and_cleanup(bucket_sizes.filter("n_lanes > 1"))
    shards = Shards.holding(
        docs.sparkSession,
        skewed_buckets.selectExpr("zeroifnull(sum(n_lanes))").first()[0] * bucket_bytes,
    )

    def search_buckets(batches):
        for rows in _batch_bucket_rows(batches, bucket_bytes // 2):
            window_index = _DuplicateWindowIndex(pa.Table.from_pylist(rows), min_length)
            spans = pa.record_batch(window_index.spans()).to_struct_array()
            fingerprints = (
                window_index.fingerprints()
                if any(row["divided"] for row in rows)
                else (np.zeros(0, np.uint64),)
            )
            blocks = shards.scatter(
                shards.of(fingerprints[0]), *fingerprints
            ).to_struct_array()
            columns = [
                pa.ListArray.from_arrays([0, len(values)], values)
                for values in (spans, blocks)
            ]
            yield pa.record_batch(columns, ["spans", "blocks"])

    def match_fingerprints(_, blocks):
        high, low, doc_ids, starts = concatenate_blocks(blocks)
        sorted_high = np.sort(high)
        candidates = np.flatnonzero(
            np.isin(high, sorted_high[1:][sorted_high[1:] == sorted_high[:-1]])
        )
        candidates = candidates[np.lexsort((low[candidates], high[candidates]))]
        counts = np.diff(find_run_boundaries(high[candidates], low[candidates]))
        duplicates = candidates[np.repeat(counts > 1, counts)]
        duplicates = duplicates[np.lexsort((starts[duplicates], doc_ids[duplicates]))]
        yield pa.record_batch(
            list(
                _windows_to_spans(doc_ids[duplicates], starts[duplicates], min_length)
            ),
            ["doc_id", "start", "end"],
        )

    schema = f"spans array<struct<{_SPAN_SCHEMA}>>, blocks array<struct<shard bigint, block binary>>"
    bucket_results = checkpoint_and_cleanup(
        _extract_segment_texts(texts, segments, skewed_buckets).mapInArrow(
            search_buckets, schema
        )
    )
    fingerprint_spans = shards.reduce(
        bucket_results.selectExpr("inline(blocks)"), match_fingerprints, _SPAN_SCHEMA
    )
    return _merge_spans(
        bucket_results.selectExpr("inline(spans)").union(fingerprint_spans),
        ["doc_id"],
        0,
    )


def remove_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each row's text.

    Returns ``doc_id``, ``n_bytes``, the sorted ``spans`` and the remaining bytes as ``kept``. A span may end inside a
    multi-byte character, so ``kept`` is binary. Null texts and texts shorter than ``min_length`` have no spans.
    """
    grouped_spans = find_repeated_spans(docs, min_length, bucket_bytes).groupBy(
        "doc_id"
    )
    spans_by_doc = grouped_spans.agg(
        F.expr("sort_array(collect_list(struct(start, end))) AS spans")
    )
    docs_with_spans = select_texts(docs).join(spans_by_doc, "doc_id", "left")
    remaining_parts_sql = """transform(array(binary(text)), bytes -> zip_with(array(0L) || spans.end, spans.start || array(n_bytes),
        (first, beyond) -> string(substring(bytes, int(first) + 1, int(beyond - first)))))[0]"""
    return docs_with_spans.selectExpr(
        "doc_id",
        "text",
        "bigint(octet_length(text)) AS n_bytes",
        "ifnull(spans, array()) AS spans",
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "spans",
        f"binary(array_join({remaining_parts_sql}, '')) AS kept",
    )
