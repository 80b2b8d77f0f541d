"""Tests for profiling and feature encoding on small tables with hand-computed expected values."""

import math

import pytest
from pyspark.sql import functions as F

from tabloom.operators import profile
from tabloom.plans.cars.listings import car_prepare_features
from tabloom.runtime import create_local_dataframe
from tabloom.sources.tables import SCHEMAS


def test_value_counts_and_category_drift(spark):
    rows = [
        ("b", "train"),
        ("b", "score"),
        ("a", "train"),
        ("c", "score"),
        (None, "score"),
    ]
    df = create_local_dataframe(spark, rows, "x string, side string")
    expected_counts = [
        ("x", 1, "b", 2, 0.5),
        ("x", 2, "a", 1, 0.25),
        ("x", 3, "c", 1, 0.25),
        ("x", 4, None, 1, None),
    ]
    assert sorted(profile.value_counts(df, ["x"]).collect()) == expected_counts
    expected_drift = [("x", "a", "train", 1), ("x", "c", "score", 1)]
    assert sorted(profile.category_drift(df, ["x"], "side").collect()) == expected_drift


def test_boxplot_stats_and_outlier_filter_impact(spark):
    df = create_local_dataframe(
        spark, zip([1.0, 2.0, 3.0, 4.0, 90.0, None]), "x double"
    )
    assert profile.boxplot_stats(df, ["x"]).collect() == [("x", 5, 2, 3, 4, 1, 4, 0, 1)]
    deltas = {
        row.statistic: row.difference
        for row in profile.describe_filter_impact(df, ["x"], F.expr("x < 9")).collect()
    }
    expected = {
        "count": 1,
        "mean": 17.5,
        "std": 1532.5**0.5 - (5 / 3) ** 0.5,
        "min": 0,
        "max": 86,
    }
    assert deltas == pytest.approx(expected)


def test_listings_are_encoded_by_cardinality(spark, tmp_path):
    def make_listing(listing_id, model, fuel_type, price):
        return listing_id, "Brand", model, 2020, 5, fuel_type, *[None] * 6, price

    rows = [
        make_listing(i, f"m{min(i, 10)}", "Diesel" if i else "not supported", 1.0)
        for i in range(20)
    ]
    rows.append(make_listing(99, "m10", None, None))
    create_local_dataframe(spark, rows, SCHEMAS["car_listings"]).write.parquet(
        f"{tmp_path}/car_listings.parquet"
    )
    features = dict(
        car_prepare_features(spark, tmp_path)
        .filter("id = 99")
        .select("feature", "value")
        .collect()
    )
    assert (
        features["model"],
        features["fuel_type=other"],
        features["engine=none reported"],
    ) == (0.5, 1, 1)
    assert (
        features["model_value_counts"] == pytest.approx(math.log(1 + 10))
        and "fuel_type=diesel" not in features
    )
