"""Tests for the gradient-boosted classifier."""

import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloom.models import histogram_trees, logistic_boosting
from tabloom.models.logistic_boosting import LabelledRows
from tests.helpers import to_pandas


def make_training_df(spark, n_rows, n_partitions):
    features = "array(0, hash(id) / 2e9, hash(id, 1) / 2e9, id % 2, id % 7, greatest(0, hash(id, 2) % 90)) AS features"
    label = "int(hash(id) / 2e9 + id % 7 / 7 > 1 + hash(id, 3) / 2e9) AS y"
    return spark.range(0, n_rows, 1, n_partitions).selectExpr("id", features, label)


def scores(model, df):
    return to_pandas(model.transform(df).drop("features"), "id").score


def test_binned_rows_use_about_one_byte_per_feature(spark):
    rows = LabelledRows.of(make_training_df(spark, 20_000, 2), "y")
    blocks = rows.binned(
        rows.cuts(128, 4.0, seed=1), np.dtype("uint8"), 0.75, seeds=range(8)
    ).collect()
    assert sum(len(labels) for _, labels, *_ in blocks) == 20_000
    assert len(pickle.dumps(blocks)) < 20_000 * (rows.width + 3)


def record_passes(monkeypatch):
    passes = []
    original_reduce = histogram_trees.RDD.reduce
    monkeypatch.setattr(
        histogram_trees.RDD,
        "reduce",
        lambda *args: passes.append(result := original_reduce(*args)) or result,
    )
    return passes


def test_subsampling_across_blocks_is_independent_of_other_fits(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(logistic_boosting, "BLOCK_ROWS", 100)

    def collect_sample_masks(*subsets):
        rows = LabelledRows.of(make_training_df(spark, 900, 2), "y", subsets)
        blocks = rows.binned(
            rows.cuts(8, 1.0, seed=1), np.dtype("uint8"), 0.5, seeds=range(11)
        ).collect()
        return np.hstack(
            [
                sample_mask
                for _, _, sample_mask, _, fit_index in blocks
                if fit_index == 0
            ]
        ).tolist()

    assert collect_sample_masks(
        F.expr("id % 3 > 0"), F.lit(True)
    ) == collect_sample_masks(F.expr("id % 3 > 0"))
