"""Tests for the k-nearest-neighbour join, outlier detection and oversampling."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tabloom.operators import cells, neighbours, oversampling
from tabloom.operators.neighbours import NeighbourIndex, knn_join, explode_neighbours
from tabloom.operators.outliers import QuartileFilter, with_outlier_factor
from tabloom.runtime import create_local_dataframe
from tests import brute_force
from tests.helpers import assert_close, physical_plan, to_pandas


def make_points_df(spark, points, labels=None):
    rows = zip(
        range(len(points)),
        np.asarray(points, float).tolist(),
        [0] * len(points) if labels is None else labels,
    )
    return create_local_dataframe(
        spark, rows, "id bigint, features array<double>, label int"
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 6),
    st.integers(1, 40),
    st.sampled_from([2, 9, 10**6]),
    st.booleans(),
)
def test_search_within_cell_is_exact(seed, n_features, k, n_levels, far_from_origin):
    points = (
        np.random.default_rng(seed).integers(0, n_levels, (1_200, n_features)) / 4
        + 1e12 * far_from_origin
    )
    (query_idx, point_idx, squared_distances), _ = cells.nearest(
        points[:100], np.full(100, np.inf), points, k
    )
    expected = np.square(points[:100, None] - points).sum(axis=2)
    assert (
        point_idx.tolist()
        == np.argsort(expected, axis=1, kind="stable")[:, :k].ravel().tolist()
    )
    assert squared_distances.tolist() == expected[query_idx, point_idx].tolist()


def test_knn_join_is_exact_with_ties_outliers_and_duplicates(spark, like_a_cluster):
    rng = np.random.default_rng(0)
    points = rng.integers(0, 6, (900, 4)).astype(float)
    points[rng.random(900) < 1 / 3] = points[0]
    points[5:8] *= 1e9
    df = make_points_df(spark, points)
    edges = explode_neighbours(NeighbourIndex.build(df, 7, task_rows=40).search(df))
    result, (true_ids, true_distances) = to_pandas(
        edges, "id", "neighbour_rank"
    ), brute_force.neighbours(points, 7)
    assert result.neighbour_id.tolist() == true_ids.ravel().tolist()
    assert_close(result.distance, true_distances.ravel())
    assert "Cartesian" not in physical_plan(
        edges
    ) and "NestedLoop" not in physical_plan(edges)


def test_unsplittable_cell_is_hash_partitioned_into_blocks(spark):
    points = np.diag(1.0 + np.arange(60) % 7)
    df = make_points_df(spark, points)
    index = NeighbourIndex.build(df, 25, task_rows=16)
    assert index.blocks.count.tolist() == [4]
    neighbour_ids = to_pandas(
        explode_neighbours(index.search(df)), "id", "neighbour_rank"
    ).neighbour_id
    assert (
        neighbour_ids.tolist() == brute_force.neighbours(points, 25)[0].ravel().tolist()
    )


def test_reduced_search_radius_has_bounded_error(spark):
    points = np.random.default_rng(2).normal(size=(1_500, 6))
    df = make_points_df(spark, points)
    matches = NeighbourIndex.build(df, 5, task_rows=100).search(df, reach=0.5)
    result = to_pandas(explode_neighbours(matches), "id", "neighbour_rank")
    true_distances = brute_force.neighbours(points, 5)[1]
    assert (result.distance <= 2 * true_distances.ravel()).all()
    assert (
        result.distance <= np.repeat(true_distances[:, -1], 5) + 1e-12
    ).mean() >= 0.9


def knn_recall(edges, points, k):
    result = to_pandas(edges, "id", "neighbour_rank")
    true_distances = brute_force.neighbours(points, k)[1]
    assert (result.id != result.neighbour_id).all() and not result.duplicated(
        ["id", "neighbour_id"]
    ).any()
    assert_close(
        result.distance,
        np.linalg.norm(points[result.id] - points[result.neighbour_id], axis=1),
    )
    return (result.distance <= np.repeat(true_distances[:, -1], k) * (1 + 1e-9)).mean()


def test_overlapping_cells_meet_target_recall_in_one_pass(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(neighbours, "MIN_CELL_ROWS", 100)
    monkeypatch.delattr(NeighbourIndex, "search")
    points = np.random.default_rng(4).normal(size=(2_400, 6))
    points[:800], points[800:1_600], points[-3:] = (
        points[0],
        points[800:1_600] / 1_000 + 20,
        points[-3:] * 1e9,
    )
    index = NeighbourIndex.build(df := make_points_df(spark, points), 5)
    low, high = (
        knn_recall(
            explode_neighbours(index.search_approximately(df, recall=r)), points, 5
        )
        for r in (0.5, 0.95)
    )
    assert low < 0.95 <= high < 1


def test_falls_back_to_probing_when_overlapping_cells_exceed_task_size(
    spark, monkeypatch
):
    monkeypatch.delattr(NeighbourIndex, "_lend")
    points = np.random.default_rng(5).normal(size=(800, 10))
    index = NeighbourIndex.build(df := make_points_df(spark, points), 5, task_rows=100)
    assert (
        knn_recall(explode_neighbours(index.search_approximately(df)), points, 5)
        >= 0.95
    )


@pytest.mark.parametrize("recall", [1.0, 0.9])
def test_knn_join_handles_fewer_than_k_rows_and_rejects_missing_values(spark, recall):
    result = knn_join(make_points_df(spark, [[0], [3]]), 5, recall=recall)
    assert sorted(result.collect()) == [(0, 1, 1, 3.0), (1, 1, 0, 3.0)]
    assert knn_join(make_points_df(spark, []), 5, recall=recall).isEmpty()
    with pytest.raises(PySparkException, match="Fill the gaps"):
        knn_join(make_points_df(spark, [[0], [np.nan]]), 1, recall=recall).collect()


def test_outlier_factor_matches_known_values_and_is_null_for_single_row(spark):
    result = to_pandas(
        with_outlier_factor(make_points_df(spark, [[0], [1], [3], [10]]), 2), "id"
    )
    assert_close(result.outlier_factor, [0.916667, 1.2, 0.916667, 2.933333], 1e-6)
    assert result.is_outlier.tolist() == [False, False, False, True]
    assert with_outlier_factor(make_points_df(spark, [[1]]), 2).first()[-2:] == (
        None,
        False,
    )


def test_iqr_bounds_depend_on_anchor_and_sequential_filtering(spark):
    univariate_df = create_local_dataframe(
        spark, zip([1, 2, 3, 4, 5, 6, 7, 10, 100, None]), "x int"
    )
    assert (
        QuartileFilter(["x"]).fit(univariate_df).transform(univariate_df).count() == 8
    )
    assert (
        QuartileFilter(["x"], upper_anchor="q1")
        .fit(univariate_df)
        .transform(univariate_df)
        .count()
        == 7
    )
    bivariate_df = create_local_dataframe(
        spark, [(1, 1), (2, 2), (3, 3), (4, 10), (100, 10)], "x int, y int"
    )
    assert (
        QuartileFilter(["x", "y"]).fit(bivariate_df).transform(bivariate_df).count()
        == 3
    )
    assert (
        QuartileFilter(["x", "y"], sequential=False)
        .fit(bivariate_df)
        .transform(bivariate_df)
        .count()
        == 4
    )


def test_smote_samples_do_not_depend_on_row_order(spark):
    df = make_points_df(
        spark,
        np.random.default_rng(3).normal(size=(60, 2)),
        [int(i % 6 > 0) for i in range(60)],
    )
    samples = sorted(oversampling.smote(df, "label", ratio=0.5).collect())
    assert [(row.sample_no, row.label) for row in samples] == [
        (sample_no, 0) for sample_no in range(1, 16)
    ]
    assert samples == sorted(
        oversampling.smote(df.repartition(3, "features"), "label", ratio=0.5).collect()
    )


def test_adasyn_can_allocate_all_samples_to_one_parent(spark, monkeypatch):
    monkeypatch.setattr(oversampling, "SAMPLES_PER_RUN", 8)
    df = make_points_df(
        spark, [[-100], [-101], [0.1], *([x] for x in range(40))], [1] * 3 + [0] * 40
    )
    samples = to_pandas(oversampling.adasyn(df, "label", k=1), "sample_no")
    assert set(samples.parent_id) == {2} and samples.sample_no.tolist() == list(
        range(1, 38)
    )


@pytest.mark.parametrize(
    "method", [oversampling.smote, oversampling.borderline_smote, oversampling.adasyn]
)
def test_single_minority_row_produces_no_samples(spark, method):
    assert (
        method(
            make_points_df(spark, [[0], [1], [2], [3]], [0, 0, 0, 1]), "label"
        ).collect()
        == []
    )


def test_large_k_search_peak_memory_stays_close_to_result_size(monkeypatch):
    monkeypatch.setattr(cells, "MATCHES_AT_ONCE", 1 << 16)
    points = np.random.default_rng(0).normal(size=(6_000, 4))
    k = 250
    tracemalloc.start()
    (query_idx, point_idx, _), _ = cells.nearest(
        points, np.full(len(points), np.inf), points, k
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 40 * k * len(points)
    assert (
        point_idx[query_idx == 7].tolist()
        == np.argsort(np.square(points - points[7]).sum(axis=1))[:k].tolist()
    )
