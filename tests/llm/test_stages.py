from itertools import batched

import numpy as np
import pytest
from pyspark import TaskContext

from areal.llm.stages import tree_reduce_arrays


@pytest.mark.parametrize("partitions", [1, 9])
def test_partitions_are_aggregated_only_on_executors(spark, partitions):
    def build_id_mask(batches):
        assert TaskContext.get() is not None
        mask = np.zeros(12, np.uint8)
        for batch in batches:
            mask[batch["id"].to_numpy()] = 1
        return mask

    mask = tree_reduce_arrays(
        spark.range(10, numPartitions=partitions), build_id_mask, np.bitwise_or.reduce
    )
    assert mask.dtype == np.uint8
    assert mask.tolist() == [1] * 10 + [0] * 2


def test_zero_partitions_returns_aggregate_of_empty_input(spark):
    mask = tree_reduce_arrays(
        spark.range(0), lambda _: np.zeros(3, np.uint8), np.bitwise_or.reduce
    )
    assert mask.dtype == np.uint8
    assert mask.tolist() == [0] * 3


@pytest.mark.parametrize("partitions", [1, 70])
def test_large_array_is_reduced_in_chunks_with_bounded_task_result_size(
    spark, partitions
):
    size = (1 << 19) + 5

    def scale_by_row_count(batches):
        return np.arange(size, dtype=np.complex128) * sum(
            len(batch) for batch in batches
        )

    # The imaginary part records the partition ID of the last task to reduce each element.
    def sum_and_tag_partition(partials):
        total = partials.sum(axis=0)
        context = TaskContext.get()
        return total.real + context.partitionId() * 1j if context else total

    total = tree_reduce_arrays(
        spark.range(100, numPartitions=partitions),
        scale_by_row_count,
        sum_and_tag_partition,
    )
    np.testing.assert_array_equal(total.real, np.arange(size) * 100)
    assert np.bincount(total.imag.astype(int)).max() * total.itemsize < 512 << 10


def test_partial_aggregates_merge_in_partition_order_with_fan_in_of_four(spark):
    def weighted_sum(partials):
        return np.arange(1, len(partials) + 1) @ partials

    expected = [np.array([partition_id, 1]) for partition_id in range(70)]
    while len(expected) > 1:
        expected = [weighted_sum(np.stack(group)) for group in batched(expected, 4)]
    df = spark.range(70, numPartitions=70)
    total = tree_reduce_arrays(
        df, lambda batches: np.append(list(batches)[0]["id"], 1), weighted_sum
    )
    assert total.tolist() == expected[0].tolist()
