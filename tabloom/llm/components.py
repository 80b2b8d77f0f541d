"""Connected components by iterative graph contraction (Lacki, Mirrokni and Wlodarczyk, 2018).

In each round, every node merges into the neighbour with the smallest hash, which shrinks any graph by a constant
factor on average. High-degree nodes only require a partial aggregation and a join whose skewed partitions Spark
splits. Once the contracted graph is small enough, its components are computed in a single task.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm.corpus import checkpoint_and_cleanup

EDGES_PER_TASK = 500_000


def _find_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node ID reachable from each node."""
    roots = np.arange(n_nodes)
    while len(unmerged := np.flatnonzero(roots[src] != roots[dst])):
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _compute_local_components(batches):
    edge_arrays = [np.column_stack(batch.columns) for batch in batches]
    if edge_arrays:
        nodes, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[_find_roots(*edges.reshape(-1, 2).T, len(nodes))],
            }
        )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return checkpoint_and_cleanup(
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the smallest node ID in its ``component``.

    ``edges_df`` has endpoint columns ``a`` and ``b``. Nodes that only have self-loops are omitted.
    """
    edges_df = _normalize_edges(edges_df)
    contractions = []
    for salt in count():
        if edges_df.count() <= edges_per_task:
            break
        neighbours = edges_df.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        ).groupBy("node")
        contractions.append(
            checkpoint_and_cleanup(
                neighbours.agg(
                    F.expr(f"min_by(other, xxhash64({salt}, other)) AS merged")
                )
            )
        )
        for endpoint in ("a", "b"):
            edges_df = (
                edges_df.join(contractions[-1].toDF(endpoint, "merged"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        edges_df = _normalize_edges(edges_df)
    labels_df = checkpoint_and_cleanup(
        edges_df.repartition(1).mapInArrow(
            _compute_local_components, "node bigint, component bigint"
        )
    )
    if not contractions:
        return labels_df
    for contraction_df in reversed(contractions):
        joined_df = contraction_df.join(
            labels_df.withColumnRenamed("node", "merged"), "merged", "left"
        )
        labels_df = checkpoint_and_cleanup(
            joined_df.selectExpr("node", "ifnull(component, merged) AS component")
        )
    min_nodes_df = checkpoint_and_cleanup(
        labels_df.groupBy("component").agg(F.min("node").alias("least"))
    )
    return checkpoint_and_cleanup(
        labels_df.join(min_nodes_df, "component").selectExpr(
            "node", "least AS component"
        )
    )
