"""Tests for joins, schemas, profiling and correlations."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabloom.operators import correlation, profile, schema
from tabloom.operators.joins import Lookup, join_columns, union_sources
from tabloom.runtime import create_local_dataframe
from tests.helpers import assert_close, physical_plan, to_pandas


@pytest.fixture
def skewed(spark):
    return spark.range(3_000).selectExpr(
        "id", "CASE WHEN id % 10 < 6 THEN 7 WHEN id % 10 < 9 THEN id END AS k"
    )


@pytest.fixture
def doubles(spark):
    return Lookup.of(
        spark.range(2_000).selectExpr("int(id) AS k", "2 * id AS twice"), "k"
    )


def assert_doubled(joined_df):
    result = to_pandas(joined_df, "id")
    assert result.id.tolist() == list(range(3_000))
    assert_close(result.twice, (2 * result.k).where(result.k < 2_000))


def test_small_lookup_uses_broadcast_join(skewed, doubles):
    joined_df = doubles.attach(skewed, ["id"])
    assert "BroadcastHashJoin" in physical_plan(joined_df)
    assert_doubled(joined_df)


def test_large_lookup_distributes_skewed_keys_across_partitions(
    skewed, doubles, like_a_cluster
):
    joined_df = doubles.attach(skewed, ["id"])
    assert "Broadcast" not in physical_plan(joined_df)
    assert_doubled(joined_df)
    result = to_pandas(joined_df.withColumn("task", F.spark_partition_id()))
    assert result.task[result.k == 7].nunique() > 1


def test_required_lookup_raises_on_unmatched_keys(skewed, doubles):
    assert doubles.attach(skewed.where("k = 7"), ["id"], required=True).count() == 1_801
    with pytest.raises(PySparkException, match="No lookup entry"):
        doubles.attach(skewed, ["id"], required=True).collect()


def test_join_columns_left_joins_on_unique_key(spark):
    left_df = create_local_dataframe(
        spark, [(1, None, "a"), (2, 5, "b")], "id int, x int, y string"
    )
    right_df = create_local_dataframe(spark, [(1, 9, True)], "id int, x int, z boolean")
    assert sorted(join_columns(left_df, right_df, ["id"]).collect()) == [
        (1, 9, "a", True),
        (2, None, "b", None),
    ]
    with pytest.raises(ValueError, match="repeats"):
        join_columns(left_df, right_df.union(right_df), ["id"])


def test_union_sources_matches_columns_by_name(spark):
    left_df = create_local_dataframe(spark, [(1, 2)] * 2, "a int, b int")
    right_df = create_local_dataframe(spark, [(3, 4)], "c int, a int")
    assert union_sources({"l": left_df, "r": right_df}).collect() == [
        ("l", 1, 2, None)
    ] * 2 + [("r", 4, None, 3)]


def test_schema_normalization_roles_downcasting_and_validation(spark):
    df = create_local_dataframe(
        spark,
        [(2**40, 1.5, True, "x")],
        "ID bigint, `Annual Income` double, ok boolean, Kind string",
    )
    normalized_df = schema.normalize_names(df)
    expected_roles = {
        "id": "key",
        "annual_income": "numeric",
        "ok": "target",
        "kind": "categorical",
    }
    assert schema.column_roles(normalized_df.schema, "id", "ok") == expected_roles
    assert [
        dtype for _, dtype in schema.downcast_types(normalized_df, keep=["id"]).dtypes
    ] == ["bigint", "float", "int", "string"]
    with pytest.raises(PySparkException, match="CAST_OVERFLOW"):
        schema.downcast_types(normalized_df).collect()
    with pytest.raises(ValueError, match="collide"):
        schema.normalize_names(df.withColumn("annual_income", F.lit(0)))
    with pytest.raises(ValueError, match=r"missing \['kind'\], extra \['sort'\]"):
        schema.require_same_columns(
            normalized_df,
            normalized_df.drop("ok").withColumnRenamed("kind", "sort"),
            ignore=["ok"],
        )


def test_make_unique_names_resolves_case_insensitive_collisions():
    assert schema.make_unique_names(["a=X", "a=x", "a=x~2", "B"], taken=["b"]) == [
        "a=X",
        "a=x~2",
        "a=x~2~2",
        "B~2",
    ]


@pytest.fixture
def degenerate(spark):
    rows = [
        (0.1, None, 1.0, 1.0),
        (0.1, float("nan"), 2.0, 1.0),
        (0.1, None, None, 5.0),
    ]
    return create_local_dataframe(
        spark, rows, "constant double, empty double, `with.gap` double, stepped double"
    )


def test_profiles_handle_constant_and_all_missing_columns(degenerate):
    stats = {
        row[0]: row[1:]
        for row in profile.describe(degenerate, degenerate.columns).collect()
    }
    assert stats["empty"] == (0, 3, 0, *[None] * 8) and stats["with.gap"][6:9] == (
        1.25,
        1.5,
        1.75,
    )
    assert profile.boxplot_stats(degenerate, ["empty"]).collect() == [
        ("empty", 0, *[None] * 5, 0, 0)
    ]
    bins = sorted(profile.histograms(degenerate, ["constant", "empty"], 2).collect())
    assert [(row.bin_low, row.n_rows) for row in bins] == [
        (-0.4, 0),
        (pytest.approx(0.1), 3),
    ]
    assert profile.low_cardinality_columns(degenerate, degenerate.columns, limit=1) == [
        "constant",
        "empty",
    ]


def test_profiles_handle_empty_dataframe(degenerate):
    empty_df = degenerate.limit(0)
    assert {row[3:] for row in profile.column_profile(empty_df).collect()} == {
        (0, 0, 0, 0, True)
    }
    assert {row[1:] for row in profile.null_profile(empty_df).collect()} == {
        (0, 0, False)
    }
    assert profile.approx_quartiles(empty_df, ["constant"]).collect() == [
        ("constant", 0, *[None] * 5)
    ]


def test_correlation_is_undefined_for_zero_variance_on_pairwise_complete_rows(
    degenerate,
):
    result = to_pandas(
        correlation.correlation_matrix(degenerate, degenerate.columns)
    ).dropna()
    assert result[["column_a", "column_b"]].to_numpy().tolist() == [
        ["with.gap"] * 2,
        ["stepped"] * 2,
    ]
    assert set(
        correlation.target_correlations(
            degenerate, degenerate.columns[:3], "stepped"
        ).values()
    ) == {None}


def test_features_are_ranked_and_selected_by_absolute_score():
    scores = {"d": None, "c": 0.1, "b": -0.5, "a": 0.5 - 1e-12}
    assert correlation.rank_by_magnitude(scores) == ["a", "b", "c", "d"]
    assert correlation.select_by_threshold(scores, 0.1) == ["c", "b", "a"]
    assert correlation.select_by_threshold(scores, 0.1, inclusive=False) == ["b", "a"]
    assert correlation.select_top(scores, -1) == ["a", "b"]


def test_drop_collinear_and_variance_inflation_factors(spark, like_a_cluster):
    a, b, noise = np.random.default_rng(1).normal(size=(3, 400))
    matrix = np.column_stack([a + 1e6, b, a + 0.3 * noise, 2 * b])
    df = create_local_dataframe(
        spark, matrix, "a double, b double, near_a double, twice_b double"
    )
    assert correlation.drop_collinear(df, df.columns).columns == ["near_a", "twice_b"]
    expected = np.diag(np.linalg.inv(np.corrcoef(matrix[:, :3].T)))
    vifs = to_pandas(
        correlation.variance_inflation_factors(df, df.columns, intercept=True)
    ).vif
    assert_close(vifs, [expected[0], np.nan, expected[2], np.nan], 1e-6)
