import operator
from types import SimpleNamespace

import pytest

from tabloom.batches import PackedBatches, reduce_batches
from tabloom.runtime import (
    collect_bounded,
    run_concurrently,
    get_shared_folder,
    ensure_min_partitions,
    get_task_slots,
)


@pytest.mark.parametrize("partitions", [3, 70])
def test_reduce_batches_merges_results_across_partitions(spark, partitions):
    def sum_batch(batch):
        return int(batch.column(0).to_numpy().sum())

    assert reduce_batches(
        spark.range(0, 50, 1, partitions), sum_batch, operator.add
    ) == sum(range(50))


def test_reduce_batches_returns_none_for_empty_input(spark):
    assert reduce_batches(spark.range(5).filter("id < 0"), len, operator.add) is None


def test_packed_batches_support_repeated_reads_and_updates(spark, like_a_cluster):
    packed = PackedBatches.of(
        spark.range(0, 300, 1, 2), lambda batch: batch.column(0).to_numpy()
    )
    doubled = packed.updated(lambda ids: 2 * ids)
    assert (
        doubled.reduce(sum, operator.add)
        == 2 * packed.reduce(sum, operator.add)
        == 2 * sum(range(300))
    )
    assert (
        doubled.to_frame(lambda ids: {"id": ids}, "id bigint").collect()
        == spark.range(0, 600, 2).collect()
    )


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="more than 2 ids"):
        collect_bounded(spark.range(3), 2, "ids")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_ensure_min_partitions_repartitions_only_when_needed(spark):
    df = spark.range(0, 100, 1, get_task_slots(spark))
    assert ensure_min_partitions(df) is df
    assert ensure_min_partitions(
        df.coalesce(1)
    ).rdd.getNumPartitions() == get_task_slots(spark)


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
