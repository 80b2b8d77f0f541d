import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabloom.functions import scalars
from tabloom.functions.draws import keyed_uniform
from tabloom.functions.sql import literal
from tabloom.functions.text import clean_words
from tabloom.runtime import create_local_dataframe

NAN = math.nan


def evaluate(spark, data_type, values, expression):
    return [
        row[0]
        for row in create_local_dataframe(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_literals_round_trip_through_sql_parser(spark):
    values = ["plain", "", "it's", "back\\slash", "${java.version}", "é\n"]
    values += [True, -(2**63), 1e-320, -0.1, math.inf, None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


@pytest.mark.parametrize(
    "make, expected",
    [
        (scalars.has_value, [True, True, True, False, False]),
        (scalars.zero_to_null, [-1.0, None, 0.5, None, None]),
        (lambda x: scalars.clip_values(x, lower=0), [0.0, 0.0, 0.5, None, None]),
        (lambda x: scalars.clip_values(x, upper=0.25), [-1.0, 0.0, 0.25, None, None]),
        (lambda x: scalars.threshold_score(x, 0.5), [0, 0, 1, None, None]),
        (
            lambda x: scalars.threshold_score(x, 0.5, inclusive=False),
            [0, 0, 0, None, None],
        ),
        (
            lambda x: scalars.safe_divide(F.lit(1), scalars.nan_to_null(x)),
            [-1.0, None, 2.0, None, None],
        ),
    ],
)
def test_numeric_transforms_preserve_missing_values(spark, make, expected):
    assert evaluate(spark, "double", [-1.0, 0.0, 0.5, NAN, None], make("x")) == expected


def test_probability_of_one_half_gets_negative_label(spark):
    predictions = evaluate(
        spark,
        "double",
        [0.5, 0.75, 0.25],
        scalars.label_with_confidence("x", "yes", "no"),
    )
    assert predictions == [("no", 0.5), ("yes", 0.75), ("no", 0.75)]


def test_categories_are_normalized_and_mapped(spark):
    values = ["Y", "N/A", "u", None]
    normalized = scalars.normalize_category(
        "x", lower=True, placeholders=["n/a"], missing="none"
    )
    assert evaluate(spark, "string", values, normalized) == ["y", "other", "u", "none"]
    assert evaluate(spark, "string", values, scalars.map_values("x", {"Y": 1})) == [
        1,
        None,
        None,
        None,
    ]
    assert evaluate(spark, "string", values, scalars.map_values("x", {"Y": 1}, 0)) == [
        1,
        0,
        0,
        0,
    ]


def test_arrays_are_padded_or_truncated_with_matching_mask(spark):
    arrays = [[], [7], [7, 8, 9]]
    assert evaluate(
        spark, "array<int>", arrays, scalars.pad_or_truncate("x", 2, 5)
    ) == [[5, 5], [7, 5], [7, 8]]
    assert evaluate(spark, "array<int>", arrays, scalars.padding_mask("x", 2)) == [
        [0, 0],
        [1, 0],
        [1, 1],
    ]


def test_map_column_falls_back_only_on_listed_exceptions(spark):
    values = ["1", "one", None, "1"]
    assert evaluate(
        spark, "string", values, scalars.map_column("x", int, "int", (ValueError,), -1)
    ) == [1, -1, None, 1]
    with pytest.raises(PySparkException, match="invalid literal"):
        evaluate(spark, "string", values, scalars.map_column("x", int, "int"))


def test_clean_words_splits_only_on_spaces(spark):
    texts = ["It's 10/10 A\nB", "café\u00a0au lait", None]
    assert evaluate(spark, "string", texts, clean_words("x")) == [
        ["its", "a\nb"],
        ["caf\u00a0au", "lait"],
        [],
    ]


def test_keyed_samples_are_uniform_and_independent(spark):
    samples = spark.range(20_000).withColumns(
        {name: keyed_uniform(["id"], 1, name) for name in "ab"}
    )
    low, mean, high, corr = samples.selectExpr(
        "min(a)", "avg(a)", "max(a)", "corr(a, b)"
    ).first()
    assert (
        0 <= low < 0.001
        and 0.999 < high < 1
        and abs(mean - 0.5) < 0.01
        and abs(corr) < 0.03
    )
