"""Tests for the storage, shuffle and memory costs of bag-of-tokens features."""

import tracemalloc
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabloom.models.bags import Bags
from tabloom.models.monitor import TrainingSchedule, TrainingRun
from tabloom.models.tokens import fit_token_classifier


@pytest.mark.parametrize(
    "joined", [False, True], ids=["small weights", "joined weights"]
)
def test_bags_are_not_checkpointed_or_shuffled_again_each_epoch(
    spark, tmp_path, request, joined
):
    if joined:
        request.getfixturevalue("like_a_cluster")
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    snapshots = []
    local_dirs = list(
        spark._jsc.env().blockManager().diskBlockManager().localDirsString()
    )

    def snapshot_files(_):
        shuffle_files = (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        )
        snapshots.append({*checkpoint_dir.glob("rdd-*/part-*"), *shuffle_files})

    tokens_expr = "concat(transform(sequence(1, 500), n -> pmod(hash(id, n), 500L)), array_repeat(500 + id % 2, 999))"
    df = spark.range(0, 2_000, 1, 2).selectExpr(
        "id", "id % 2 AS y", f"{tokens_expr} AS token_ids"
    )
    fit_token_classifier(
        df,
        "id",
        "y",
        F.expr("id < 200"),
        TrainingRun(spark, str(tmp_path)),
        TrainingSchedule(2),
        snapshot_files,
    )
    assert (
        sum(
            file.stat().st_size for file in snapshots[1] - snapshots[0] if file.exists()
        )
        < 2_000 * 250
    )


def test_counting_and_weighting_full_block_uses_less_memory_than_its_token_ids():
    token_ids = pa.ListArray.from_arrays(
        np.arange(0, 1_000_001, 100), np.arange(1_000_000) % 5_000
    )
    weights = pa.table({"token": np.arange(5_000), "weight": np.ones(5_000)})
    keys = pa.chunked_array([range(10_000)])
    tracemalloc.start()
    try:
        sums = Bags.of(token_ids).times(weights, keys)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.allclose(sums, 10) and peak_bytes < token_ids.nbytes
