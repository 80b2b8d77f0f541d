"""Cluster near-duplicate documents using an LSH forest, verifying candidates against their full shingle sets.

Documents with identical sets collapse into one node. Each node is first compared with its nearest neighbours in the
forest, which connects almost every cluster with a few edges per member. Any bucket (``region``) that still contains
multiple components is then resolved exactly: members outside its largest component are compared with all other
members, in tiles of bounded size. The result is equivalent to verifying every pair that shares a bucket, without
enumerating those pairs.
"""

from fractions import Fraction
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.llm.components import connected_components
from tabloom.llm.corpus import checkpoint_and_cleanup, select_texts
from tabloom.llm.lsh_forest import find_prefix_neighbours, find_shared_buckets
from tabloom.llm.minhash import VALUES_PER_BAND, ShingleSets
from tabloom.llm.vectors import distinct, slice_text_batches
from tabloom.runtime import ensure_min_partitions

INITIAL_NEIGHBOURS = 3
SHINGLES_PER_TILE = 500_000


def compute_tree_count(threshold: float, miss_rate: float) -> int:
    """Return the number of trees needed to miss a pair at the threshold with probability at most ``miss_rate``."""
    return (
        1
        if threshold == 1
        else ceil(log(miss_rate) / log(1 - threshold**VALUES_PER_BAND))
    )


def _build_nodes(
    texts: DataFrame, n_words: int, n_trees: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``node`` (the minimum ``doc_id`` with the same shingle set) and each node's ``signature``."""

    def compute_signatures(batches):
        for batch in slice_text_batches(batches):
            shingle_sets = ShingleSets.of(batch["text"], n_words)
            columns = [
                batch["doc_id"],
                np.diff(shingle_sets.bounds),
                shingle_sets.digests(),
                shingle_sets.signatures(n_trees),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest", "signature"]
            )

    schema = "doc_id long, n_shingles long, digest binary, signature array<long>"
    signatures = checkpoint_and_cleanup(
        ensure_min_partitions(texts).mapInArrow(compute_signatures, schema)
    )
    non_empty_docs = signatures.filter("n_shingles > 0")
    nodes = checkpoint_and_cleanup(
        non_empty_docs.groupBy("digest").agg(
            F.min("doc_id").alias("node"), F.first("signature").alias("signature")
        )
    )
    members = non_empty_docs.join(nodes.drop("signature"), "digest").select(
        "doc_id", "n_shingles", "node"
    )
    empty_docs = signatures.filter("n_shingles = 0").selectExpr(
        "doc_id", "n_shingles", "doc_id AS node"
    )
    return members.union(empty_docs), nodes.selectExpr("node AS doc_id", "signature")


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, n_words: int
) -> DataFrame:
    def compute_shingles(batches):
        for batch in slice_text_batches(batches):
            shingle_sets = ShingleSets.of(batch["text"], n_words)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": shingle_sets.lists()}
            )

    candidate_texts = texts.join(
        candidates.select("doc_id").distinct(), "doc_id", "semi"
    ).dropDuplicates(["doc_id"])
    return checkpoint_and_cleanup(
        candidate_texts.mapInArrow(
            compute_shingles, "doc_id long, shingles array<long>"
        )
    )


def _count_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and the number of its shingles that also occur in another set (``common``)."""
    by_shingle = shingle_sets.select(
        "doc_id", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id")
    ).filter("n = 1")
    sizes = shingle_sets.selectExpr("doc_id", "size(shingles) AS size", "0L AS n")
    counts = sizes.union(unique_shingles.selectExpr("doc_id", "0", "n"))
    return counts.groupBy("doc_id").agg(
        F.sum("size").alias("size"), F.expr("sum(size - n) AS common")
    )


def _meets_jaccard_threshold(intersection_size, size_a, size_b, threshold: Fraction):
    """Check whether the Jaccard similarity meets the threshold using integer arithmetic. Accepts columns or arrays."""
    return (
        intersection_size * threshold.denominator
        >= (size_a + size_b - intersection_size) * threshold.numerator
    )


def _can_reach_threshold(min_other_size: Column, threshold: Fraction) -> Column:
    """Check whether a document has enough ``common`` shingles to possibly match a set of at least ``min_other_size``.

    This prunes otherwise distinct documents that inflate buckets because they share a passage or template.
    """
    return _meets_jaccard_threshold(
        F.col("common"), F.col("size"), F.greatest("common", min_other_size), threshold
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    joined = pairs.join(shingle_sets.toDF("a", "set_a"), "a").join(
        shingle_sets.toDF("b", "set_b"), "b"
    )
    intersection_sql = "bigint(size(array_intersect(set_a, set_b))) AS shared"
    overlaps = checkpoint_and_cleanup(
        joined.selectExpr(
            "a", "b", intersection_sql, "size(set_a) AS m", "size(set_b) AS n"
        )
    )
    return overlaps.filter(
        _meets_jaccard_threshold(F.col("shared"), F.col("m"), F.col("n"), threshold)
    ).select("a", "b")


def _find_unresolved_buckets(
    entries: DataFrame, labels: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the members of multi-component buckets that could match another member, with their ``component``."""
    labelled = entries.join(labels.toDF("doc_id", "label"), "doc_id", "left")
    members = checkpoint_and_cleanup(
        labelled.selectExpr(
            "region", "doc_id", "size", "common", "ifnull(label, doc_id) AS component"
        )
    )
    bucket_stats = members.groupBy("region").agg(
        F.min("size").alias("smallest"),
        F.expr("min(component) < max(component) AS mixed"),
    )
    return checkpoint_and_cleanup(
        members.join(
            checkpoint_and_cleanup(bucket_stats.filter("mixed")), "region"
        ).filter(_can_reach_threshold(F.col("smallest"), threshold))
    )


def _build_tiles(
    members: DataFrame, shingle_sets: DataFrame, tile_shingles: int
) -> DataFrame:
    """Assign shingle sets to tiles. Members outside their bucket's largest component also get ``probe`` rows."""
    component_stats = members.groupBy("region", "component").agg(
        F.sum("size").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("membership")
    )
    bucket_stats = component_stats.groupBy("region").agg(
        F.expr("max_by(component, size) AS largest"),
        F.expr(f"ceil((sum(size) - max(size)) / {tile_shingles}) AS n_rows"),
        F.expr(f"ceil(sum(size) / {tile_shingles}) AS n_columns"),
        F.expr("bit_xor(membership) AS membership"),
    )
    # Deduplicate buckets by membership, since the same documents often share a bucket in many trees.
    unresolved = members.join(
        checkpoint_and_cleanup(
            bucket_stats.filter("n_rows > 0").dropDuplicates(["membership"])
        ),
        "region",
    )
    id_columns = ["region", "doc_id", "component"]
    doc_hash = "xxhash64(doc_id)"
    probes = unresolved.filter("component != largest").selectExpr(
        *id_columns,
        "true AS probe",
        f"pmod({doc_hash}, n_rows) AS row",
        "explode(sequence(0, n_columns - 1)) AS column",
    )
    targets = unresolved.selectExpr(
        *id_columns,
        "false AS probe",
        "explode(sequence(0, n_rows - 1)) AS row",
        f"pmod({doc_hash}, n_columns) AS column",
    )
    return probes.union(targets).join(shingle_sets, "doc_id")


def _find_remaining_edges(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of components connected by a matching probe and target within a tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        probes = tile.filter(tile["probe"])
        targets = tile.filter(~tile["probe"].to_numpy())
        shingle_lists = pa.concat_arrays(
            [*targets["shingles"].chunks, *probes["shingles"].chunks]
        )
        codes = (
            shingle_lists.flatten()
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.intp)
        )
        offsets = shingle_lists.offsets.to_numpy()
        sizes = np.diff(offsets)
        components = targets["component"].to_numpy()
        n_targets = targets.num_rows
        edges = set()
        in_probe = np.zeros(len(codes), bool)
        for index, probe_component in enumerate(
            probes["component"].to_pylist(), n_targets
        ):
            in_probe[codes[offsets[index] : offsets[index + 1]]] = True
            intersection_sizes = np.add.reduceat(
                in_probe[codes[: offsets[n_targets]]],
                offsets[:n_targets],
                dtype=np.int64,
            )
            in_probe[codes[offsets[index] : offsets[index + 1]]] = False
            matches = components[
                _meets_jaccard_threshold(
                    intersection_sizes, sizes[index], sizes[:n_targets], threshold
                )
                & (components != probe_component)
            ]
            edges.update(
                (probe_component, target_component)
                for target_component in distinct(matches).tolist()
            )
        return pa.table(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    return tiles.groupBy("region", "row", "column").applyInArrow(
        find_tile_edges, "a long, b long"
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    n_words: int = 5,
    miss_rate: float = 1e-5,
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum ``doc_id`` in its component).

    Two documents are connected when the Jaccard similarity of their ``n_words``-word shingle sets is at least
    ``threshold``. There are no false positives. A pair exactly at the threshold is missed with probability
    ``miss_rate``, and more similar pairs far less often. A document without words has an empty set and no edges.
    Duplicate input rows are preserved.
    """
    texts = select_texts(docs)
    exact_threshold = Fraction(str(threshold))
    members, signatures = _build_nodes(
        texts, n_words, compute_tree_count(threshold, miss_rate)
    )
    entries = find_shared_buckets(signatures)
    shingle_sets = _build_shingle_sets(texts, entries, n_words)
    entries = checkpoint_and_cleanup(
        entries.join(
            _count_shared_shingles(shingle_sets).filter(
                _can_reach_threshold(F.lit(0), exact_threshold)
            ),
            "doc_id",
        )
    )
    labels = connected_components(
        _verify_candidate_pairs(
            find_prefix_neighbours(entries, INITIAL_NEIGHBOURS),
            shingle_sets,
            exact_threshold,
        )
    )
    edges = _find_remaining_edges(
        _build_tiles(
            _find_unresolved_buckets(entries, labels, exact_threshold),
            shingle_sets,
            tile_shingles,
        ),
        exact_threshold,
    )
    labels = connected_components(edges.union(labels))
    labelled = members.join(labels, "node", "left")
    return labelled.selectExpr(
        "doc_id", "n_shingles", "ifnull(component, node) AS component_id"
    )
