"""Tests for quantiles, row positions, running aggregates and dataset splits."""

from math import ceil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabloom.functions.sql import number
from tabloom.operators import order_statistics, ranking, splits
from tabloom.runtime import create_local_dataframe
from tests.helpers import assert_stratified, assert_close, physical_plan, to_pandas


def test_exact_quantiles_match_pandas_on_edge_cases(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(order_statistics, "MAX_FINE_BUCKETS", 16)
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "signed": rng.normal(size=2_000),
            "huge_range": rng.choice([-1, 1], 2_000)
            * 10 ** rng.uniform(-300, 300, 2_000),
            "narrow": 1e9 + rng.uniform(0, 1e-3, 2_000),
            "hot_value": np.where(
                rng.random(2_000) < 0.6, 7.0, rng.uniform(6.9, 7.1, 2_000)
            ),
            "gaps": np.where(rng.random(2_000) < 0.999, np.nan, 1.0 + np.arange(2_000)),
            "empty": np.nan,
        }
    )
    df = create_local_dataframe(
        spark, pdf.to_numpy(), ", ".join(f"{name} double" for name in pdf)
    )
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    quantiles = order_statistics.exact_quantiles(
        df, {name: number(name) for name in pdf}, probabilities
    )
    np.testing.assert_allclose(
        pd.DataFrame(quantiles, dtype=float), pdf.quantile(probabilities), rtol=1e-15
    )


def test_quartiles_are_linearly_interpolated(spark):
    df = create_local_dataframe(spark, zip([1.0, 2.0, 3.0, 10.0]), "x double")
    assert order_statistics.exact_quantiles(df, {"x": "x"}, [0.25, 0.75]) == {
        "x": [1.75, 4.75]
    }


@pytest.fixture
def grouped(spark):
    """Return a skewed DataFrame with a hot key on half the rows, a null key and many small groups."""
    group_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 = 0 THEN NULL ELSE string(id % 23) END"
    return spark.range(600).selectExpr(
        "id", f"{group_expr} AS g", "pmod(hash(id), 100) AS v"
    )


def test_running_aggregates_accumulate_across_blocks(grouped, like_a_cluster):
    preceding_aggs = {
        "n": ranking.running_count(),
        "total": ranking.running_sum("v"),
        "low": ranking.running_min("v"),
    }
    result = to_pandas(
        ranking.with_running_aggregates(
            grouped,
            ["g"],
            [F.desc("id")],
            preceding_aggs,
            {"top": ranking.running_max("v")},
        ),
        "id",
    )
    values_by_group = result[::-1].groupby("g", dropna=False).v
    assert len(result) == 600
    assert_close(result.n, values_by_group.cumcount().sort_index())
    assert_close(result.total + result.v, values_by_group.cumsum().sort_index())
    assert_close(
        result.low, values_by_group.transform(lambda v: v.cummin().shift()).sort_index()
    )
    assert_close(result.top, values_by_group.transform("max").sort_index())


def test_with_position_numbers_rows_without_window(grouped, like_a_cluster):
    numbered_df = ranking.with_position(grouped, ["v", "id"], ["g"])
    result = to_pandas(numbered_df, "v", "id")
    assert (
        result.position.tolist()
        == result.groupby("g", dropna=False).cumcount().tolist()
    )
    assert "Window" not in physical_plan(numbered_df)


def test_slices_and_top_rows_follow_sort_order(spark):
    df = create_local_dataframe(
        spark, enumerate([3.0, None, -5.0, float("nan"), 1.0]), "id int, x double"
    )
    sort_order = [ranking.numeric_sort_order("x", descending=True, absolute=True), "id"]
    assert [row.id for row in ranking.top_rows(df, sort_order, 4).collect()] == [
        2,
        0,
        4,
        1,
    ]
    assert to_pandas(
        ranking.slice_rows(df, sort_order, 1, -2), "position"
    ).id.tolist() == [0, 4]
    assert [
        row.id for row in ranking.top_fraction(df, [], sort_order, 0.1).collect()
    ] == [2]


@pytest.fixture
def keyed(spark):
    """Return a DataFrame with imbalanced classes and bigint keys that collide when cast to double."""
    label_expr = "CASE WHEN id = 0 THEN 'lone' WHEN id % 9 = 0 THEN NULL WHEN id % 4 = 0 THEN 'some' ELSE 'most' END"
    return spark.range(1_003).selectExpr(
        f"{label_expr} AS label", f"{2**62} + id AS id"
    )


def test_splits_are_exact_and_independent_of_partitioning(keyed):
    def assign_subsets(df, seed):
        subset_col = splits.random_subsets(
            df, ["id"], {"test": 0.3, "validation": 0.1}, "label", seed
        )
        return df.withColumn("subset", subset_col)

    assert "Exchange" not in physical_plan(assign_subsets(keyed, 1))
    result = to_pandas(assign_subsets(keyed, 1), "id")
    assert result.subset.value_counts().to_dict() == {
        "test": 301,
        "validation": ceil(70.2),
        "train": 631,
    }
    assert_stratified(result.subset == "test", result.label.fillna("none"), 0.3)
    assert result.equals(
        to_pandas(assign_subsets(keyed.repartition(5, "label"), 1), "id")
    )
    assert not result.equals(to_pandas(assign_subsets(keyed, 2), "id"))


def test_ordered_splits_use_exact_key_boundaries(keyed):
    split_cols = {
        "head": splits.leading_rows(keyed, "id", 0.2),
        "tail": splits.trailing_rows(keyed, "id", 0.2),
        "fold": splits.consecutive_folds(keyed, "id", 4),
    }
    result = to_pandas(keyed.withColumns(split_cols), "id")
    assert result["head"].tolist() == [True] * 200 + [False] * 803
    assert result["tail"].tolist() == [False] * 802 + [True] * 201
    assert result.fold.tolist() == [0] * 251 + [1] * 251 + [2] * 251 + [3] * 250


def test_splits_handle_small_and_empty_inputs(spark):
    small_df = spark.range(3)
    empty_df = spark.range(0)
    assert sorted(
        row[0]
        for row in small_df.select(
            splits.shuffled_folds(small_df, ["id"], 10)
        ).collect()
    ) == [0, 1, 2]
    assert small_df.where(splits.random_holdout(small_df, ["id"], 0)).isEmpty()
    assert small_df.where(splits.random_holdout(small_df, ["id"], 1)).count() == 3
    assert empty_df.where(splits.random_holdout(empty_df, ["id"], 0.5)).isEmpty()
