"""K-d tree partitioning and per-cell search for the nearest-neighbour join.

All distances in this module are squared.
"""

from collections import deque
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np

from tabloom.functions.arrays import iter_row_chunks

LEAF_POINTS = 384
MATCHES_AT_ONCE = 1 << 19
# Widen bounds by this tolerance so rounding errors can only add candidates, which are then ranked by exact distance.
_ROUNDING_TOLERANCE = 1e-11


class KDTree(NamedTuple):
    """A k-d tree stored as parallel arrays. Leaves (cells) have ``axis`` -1; the right child is at ``left + 1``."""

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray
    n_points: np.ndarray


def _find_balanced_split(points: np.ndarray, min_size: int) -> tuple[int, float] | None:
    """Find a near-median split with at least ``min_size`` points per side, trying the highest-variance axis first."""
    for axis in np.argsort(-points.var(axis=0), kind="stable"):
        values = np.sort(points[:, axis])
        candidates = np.flatnonzero(values[1:] > values[:-1]) + 1
        candidates = candidates[
            (candidates >= min_size) & (candidates <= len(values) - min_size)
        ]
        if candidates.size:
            idx = candidates[np.abs(candidates - len(values) / 2).argmin()]
            return axis, max(
                values[idx - 1] / 2 + values[idx] / 2,
                np.nextafter(values[idx - 1], np.inf),
            )
    return None


def build_tree(points: np.ndarray, cell_size: int) -> KDTree:
    """Build a k-d tree, splitting until each cell has at most ``cell_size`` points or no balanced split."""
    unbounded = np.full(points.shape[1], np.inf)
    queue = deque([(points, -unbounded, unbounded)])
    nodes = []
    while queue:
        node_points, low, high = queue.popleft()
        split = (
            _find_balanced_split(node_points, max(1, cell_size // 4))
            if len(node_points) > cell_size
            else None
        )
        if split is None:
            nodes.append((-1, 0.0, -1, 0.0, 0.0, len(node_points)))
            continue
        axis, threshold = split
        nodes.append(
            (
                axis,
                threshold,
                len(nodes) + len(queue) + 1,
                low[axis],
                high[axis],
                len(node_points),
            )
        )
        is_left = node_points[:, axis] < threshold
        axis_mask = np.arange(len(low)) == axis
        queue.append((node_points[is_left], low, np.where(axis_mask, threshold, high)))
        queue.append((node_points[~is_left], np.where(axis_mask, threshold, low), high))
    return KDTree(*map(np.array, zip(*nodes)))


def assign_cells(tree: KDTree, points: np.ndarray) -> np.ndarray:
    """Return the id of the cell containing each point."""
    node = np.zeros(len(points), dtype=np.int64)
    while (active := np.flatnonzero(tree.axis[node] >= 0)).size:
        parent = node[active]
        node[active] = tree.left[parent] + (
            points[active, tree.axis[parent]] >= tree.cut[parent]
        )
    return node


def find_cells_within_radius(
    tree: KDTree, points: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point index, cell id) arrays for the cells that intersect each point's radius, ordered by point."""
    point = np.arange(len(points))
    node = np.zeros(len(points), dtype=np.int64)
    dist = np.zeros(len(points))
    matches = []
    while point.size:
        is_internal = tree.axis[node] >= 0
        matches.append((point[~is_internal], node[~is_internal]))
        point = point[is_internal]
        node = node[is_internal]
        dist = dist[is_internal]
        value = points[point, tree.axis[node]]
        axis_offset = np.maximum(
            np.maximum(tree.low[node] - value, value - tree.high[node]), 0.0
        )
        far_dist = dist + ((value - tree.cut[node]) ** 2 - axis_offset**2)
        visit_far = far_dist <= radius[point] * (1 + _ROUNDING_TOLERANCE)
        is_right = value >= tree.cut[node]
        point = np.concatenate([point, point[visit_far]])
        dist = np.concatenate([dist, far_dist[visit_far]])
        node = np.concatenate(
            [tree.left[node] + is_right, (tree.left[node] + ~is_right)[visit_far]]
        )
    point, cell = map(np.concatenate, zip(*matches))
    order = np.argsort(point, kind="stable")
    return point[order], cell[order]


def _group_by_cell(items: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    cell_ids, starts = np.unique(cells[order], return_index=True)
    return dict(zip(cell_ids.tolist(), np.split(items[order], starts[1:])))


def _distances_to_cells(
    tree: KDTree, queries: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return the distance from each ``points[i]`` to the cell containing ``queries[i]``."""
    clipped = points.copy()
    node = np.zeros(len(points), dtype=np.int64)
    while (active := np.flatnonzero(tree.axis[node] >= 0)).size:
        axis = tree.axis[node[active]]
        threshold = tree.cut[node[active]]
        is_right = queries[active, axis] >= threshold
        value = clipped[active, axis]
        clipped[active, axis] = np.where(
            is_right, np.maximum(value, threshold), np.minimum(value, threshold)
        )
        node[active] = tree.left[node[active]] + is_right
    return np.square(points - clipped).sum(axis=1)


def estimate_overlap_margins(
    tree: KDTree,
    sample: np.ndarray,
    queries: np.ndarray,
    neighbours: np.ndarray,
    recall: float,
) -> np.ndarray:
    """Estimate per-cell margins that replicate a ``recall`` fraction of ``neighbours`` into their query's cell.

    Margins scale with the spread of each cell's sample, so dense cells overlap no more than sparse ones.
    """
    spreads = np.zeros(len(tree.axis))
    for cell, points in _group_by_cell(sample, assign_cells(tree, sample)).items():
        spreads[cell] = np.median(
            np.square(points - np.median(points, axis=0)).sum(axis=1)
        )
    spreads = np.maximum(spreads, spreads[spreads > 0].min(initial=1.0))
    relative_margins = (
        _distances_to_cells(tree, queries, neighbours)
        / spreads[assign_cells(tree, neighbours)]
    )
    return spreads * np.quantile(relative_margins, recall, method="higher")


def _find_candidate_pairs(
    queries: np.ndarray, radius: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Use a matrix product to find index pairs that include each query's ``k`` nearest points within its radius."""
    centroid = points.mean(axis=0)
    queries = queries - centroid
    points = points - centroid
    query_norms = np.square(queries).sum(axis=1)
    point_norms = np.square(points).sum(axis=1)
    partial_dist = queries @ (-2 * points.T)
    partial_dist += point_norms
    tolerance = _ROUNDING_TOLERANCE * (query_norms + point_norms.max())
    is_candidate = partial_dist <= (radius - query_norms + tolerance)[:, None]
    over_limit = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > k)
    if over_limit.size:
        kth_dist = np.partition(partial_dist[over_limit], k - 1, axis=1)[:, k - 1]
        is_candidate[over_limit] &= (
            partial_dist[over_limit] <= (kth_dist + tolerance[over_limit])[:, None]
        )
    return np.divmod(np.flatnonzero(is_candidate), len(points))


def _keep_nearest(matches: list[tuple], k: int) -> tuple[tuple, np.ndarray]:
    """Return each query's top ``k`` (query, point, distance) matches, by distance then point index, and their ranks."""
    query, point, distance = map(np.concatenate, zip(*matches))
    # Three single-key sorts are much faster than one lexicographic sort on three keys.
    sort_key = (
        np.unique_inverse(distance).inverse_indices * (point.max(initial=0) + 1) + point
    )
    order = np.argsort(sort_key)
    sorted_query, position = np.divmod(
        np.sort(query[order] * len(order) + np.arange(len(order))), max(len(order), 1)
    )
    order = order[position]
    counts = np.bincount(sorted_query)
    rank = np.arange(len(order)) - (counts.cumsum() - counts)[sorted_query]
    top_k = order[rank < k]
    return (query[top_k], point[top_k], distance[top_k]), rank[rank < k]


def nearest(
    queries: np.ndarray,
    radius: np.ndarray,
    points: np.ndarray,
    k: int,
    reach: float = 1.0,
) -> tuple[tuple, np.ndarray]:
    """Find each query's ``k`` nearest points within its radius, breaking ties by lowest point index.

    Returns (query, point, distance) arrays ordered by query and rank, and the radii tightened to the ``k``-th distance.
    A ``reach`` below 1 prunes leaves beyond that fraction of a query's distance bound.
    """
    tree, radius = build_tree(points, max(LEAF_POINTS, 4 * k)), radius.copy()
    point_ids_by_leaf = _group_by_cell(
        np.arange(len(points)), assign_cells(tree, points)
    )
    query_leaves = assign_cells(tree, queries)

    def scan_leaves(query_ids: np.ndarray, leaves: np.ndarray) -> Iterator[tuple]:
        yield np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for leaf, active_ids in _group_by_cell(query_ids, leaves).items():
            if leaf not in point_ids_by_leaf:
                continue
            block = points[point_ids_by_leaf[leaf]]
            bbox_offset = queries[active_ids] - np.clip(
                queries[active_ids], block.min(axis=0), block.max(axis=0)
            )
            active_ids = active_ids[
                np.square(bbox_offset).sum(axis=1)
                <= radius[active_ids] * (1 + _ROUNDING_TOLERANCE)
            ]
            for chunk in iter_row_chunks(
                len(active_ids), max(len(block), k * points.shape[1])
            ):
                chunk_ids = active_ids[chunk]
                i, j = _find_candidate_pairs(
                    queries[chunk_ids], radius[chunk_ids], block, k
                )
                yield chunk_ids[i], point_ids_by_leaf[leaf][j], np.square(
                    queries[chunk_ids[i]] - block[j]
                ).sum(axis=1)

    def prune_matches(matches: list[tuple]) -> tuple:
        (query, point, distance), rank = _keep_nearest(matches, k)
        is_kth = rank == k - 1
        radius[query[is_kth]] = np.minimum(radius[query[is_kth]], distance[is_kth])
        return query, point, distance

    def merge_matches(buffer: list[tuple], candidates: Iterator[tuple]) -> tuple:
        """Buffer matches and periodically prune to the top ``k``, tightening the radii for the remaining leaves."""
        n_pending = 0
        for matches in candidates:
            buffer.append(matches)
            if (n_pending := n_pending + len(matches[0])) > MATCHES_AT_ONCE:
                buffer, n_pending = [prune_matches(buffer)], 0
        return prune_matches(buffer)

    # Preallocate one output row per query to avoid a final sort and extra copies.
    shape = (len(queries), min(k, len(points)))
    counts = np.zeros(len(queries), np.int64)
    nearest_points = np.empty(shape, np.int32)
    distances = np.empty(shape)
    for batch_ids in np.array_split(
        np.argsort(query_leaves), ceil(len(queries) * max(k, 32) / MATCHES_AT_ONCE)
    ):
        local_matches = merge_matches(
            [], scan_leaves(batch_ids, query_leaves[batch_ids])
        )
        batch_pos, leaf = find_cells_within_radius(
            tree, queries[batch_ids], radius[batch_ids] * reach**2
        )
        unvisited = leaf != query_leaves[batch_ids[batch_pos]]
        query, point, distance = merge_matches(
            [local_matches],
            scan_leaves(batch_ids[batch_pos[unvisited]], leaf[unvisited]),
        )
        output_idx = query, np.arange(len(query)) - np.searchsorted(query, query)
        nearest_points[output_idx], distances[output_idx] = point, distance
        counts += np.bincount(query, minlength=len(queries))
    filled = np.arange(shape[1]) < counts[:, None]
    return (
        np.arange(len(queries), dtype=np.int32).repeat(counts),
        nearest_points[filled],
        distances[filled],
    ), radius
