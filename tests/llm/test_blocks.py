import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabloom.llm import blocks
from tabloom.llm.blocks import (
    BLOCK_SCHEMA,
    Shards,
    serialize_block,
    sum_blocks,
    deserialize_block,
)
from tabloom.llm.vectors import tokenize_whitespace


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \t\n\x00é", max_size=40), min_size=1, max_size=5))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = tokenize_whitespace(pa.array(["cut off", *texts])[1:])
    expected = [text.encode().split() for text in texts]
    pairs = set(
        zip((word for text in expected for word in text), words.hashes(), strict=True)
    )
    assert list(np.diff(words.bounds)) == list(map(len, expected))
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes()))


def test_serialization_round_trips_arrays():
    arrays = (
        np.arange(-5, 5),
        np.zeros(0, np.float32),
        np.array([2**64 - 1, 0], np.uint64)[::-1],
    )
    for original, restored in zip(
        arrays, deserialize_block(serialize_block(*arrays)), strict=True
    ):
        assert (
            restored.dtype == original.dtype and restored.tolist() == original.tolist()
        )


def test_serialization_round_trips_mixed_small_and_large_integers():
    values = np.array([*range(20), 65_534, 65_535, 65_536, -1, -(2**63), 2**63 - 1])
    (restored,) = deserialize_block(serialize_block(values[::-1]))
    assert restored.dtype == values.dtype and restored.tolist() == values[::-1].tolist()


@pytest.mark.parametrize("fan_out", [1_024, 4])
def test_single_and_multi_stage_shuffles_route_records_to_correct_shard(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    shards = Shards(50)

    def scatter_batches(batches):
        for values in (batch["id"].to_numpy() for batch in batches):
            scattered = shards.scatter(values % 50, values % 50, values)
            assert scattered.num_rows <= fan_out
            yield scattered

    def sum_shard(shard, shard_blocks):
        yield pa.record_batch(
            [[shard], *sum_blocks(shard_blocks)], ["shard", "key", "total"]
        )

    blocks_df = spark.range(0, 1_000, 1, 3).mapInArrow(scatter_batches, BLOCK_SCHEMA)
    totals = shards.reduce(
        blocks_df, sum_shard, "shard long, key long, total long"
    ).collect()
    assert sorted(totals) == [
        (shard, shard, sum(range(shard, 1_000, 50))) for shard in range(50)
    ]
