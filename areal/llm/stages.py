"""Shared helpers for corpus operators: materialization, array aggregation and anti joins."""

import math
import pickle
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from areal.operators.lookup import NARROW_ROW_BYTES, with_join_hint
from areal.sources.files import OwnedDirectory
from areal.sources.scratch import materialize_and_count, get_checkpoint_dir

_FAN_IN = 4
# Well below Spark's 1 MB limit for sending a task result directly with its status update.
_SLICE_BYTES = 256 << 10
# Slices are small enough for one shuffle to cover three levels of the reduction tree.
_PARTS_PER_PARENT = _FAN_IN**3
_TASKS_PER_PARENT = 32
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _PickleByValue:
    """Wrapper that pickles the wrapped object by value, including its class definition."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size without requiring this package on the executors."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already configures a batch size.

    Each batch is held off-heap by the JVM and again by the Python worker, which only needs one
    chunk of it at a time.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when an action ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `frame` in the shared directory and return the result and its row count."""
    with _eager_shuffle_cleanup(frame.sparkSession):
        return materialize_and_count(frame)


@contextmanager
def stored_meanwhile(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize `frame` in a temporary directory that is deleted when the context exits."""
    spark = frame.sparkSession
    temp_dir = OwnedDirectory(
        spark, f"{get_checkpoint_dir(spark)}/areal-{uuid.uuid4().hex}"
    )
    try:
        with _eager_shuffle_cleanup(spark):
            frame.write.parquet(f"{temp_dir.path}/rows")
        yield spark.read.schema(frame.schema).parquet(f"{temp_dir.path}/rows")
    finally:
        temp_dir.remove()


def without(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop rows of `docs` whose `doc_id` is in `rejected_df`, using a null-safe anti join."""
    ids_df, row_count = stored(rejected_df.select("doc_id"))
    hinted_df = with_join_hint(ids_df, row_count * NARROW_ROW_BYTES)
    return docs.join(hinted_df, docs["doc_id"].eqNullSafe(hinted_df["doc_id"]), "anti")


def tree_reduce_arrays(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    combine: Callable[[np.ndarray], np.ndarray] = np.add.reduce,
) -> np.ndarray:
    """Tree-reduce the arrays returned by `aggregate_partition`, which must share a fixed shape.

    Arrays are split into small slices along their first axis, so `combine` must treat each entry of
    that axis independently. Corresponding slices are stacked and reduced a few at a time in a
    deterministic order. The result is collected from many tasks because a multi-MB result from one
    task is fetched into native memory that the driver JVM does not release, so its memory usage
    would grow with every call.

    `aggregate_partition` runs on the driver only if there are no partitions. This avoids loading
    and caching any broadcast it reads in the driver process.
    """
    schema = "part long, piece long, cells binary"

    def serialize_slice(
        partition_id: int, slice_id: int, values: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "part": [partition_id],
                "piece": [slice_id],
                "cells": [pickle.dumps(values)],
            }
        )

    def deserialize_sorted(table: pa.Table, sort_key: str) -> Iterator[np.ndarray]:
        return (
            pickle.loads(table["cells"][index].as_buffer())
            for index in np.argsort(table[sort_key])
        )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        values = aggregate_partition(batches)
        num_slices = max(min(values.nbytes // _SLICE_BYTES, len(values)), 1)
        for slice_id, slice_values in enumerate(np.array_split(values, num_slices)):
            yield serialize_slice(partition_id, slice_id, slice_values)

    def reduce_group(group: pa.Table) -> pa.Table:
        partials = list(deserialize_sorted(group, "part"))
        while len(partials) > _FAN_IN:
            partials = [
                combine(np.stack(batch)) for batch in batched(partials, _FAN_IN)
            ]
        parent_id = group["parent"][0].as_py()
        slice_id = group["piece"][0].as_py()
        return pa.table(
            serialize_slice(parent_id, slice_id, combine(np.stack(partials)))
        )

    level_df = df.mapInArrow(map_partition, schema)
    num_nodes = df.rdd.getNumPartitions()
    while True:
        num_nodes = max(math.ceil(num_nodes / _PARTS_PER_PARENT), 1)
        parent_id = expr(f"part div {_PARTS_PER_PARENT}")
        task_id = (
            parent_id * _TASKS_PER_PARENT + col("piece") % _TASKS_PER_PARENT
        ).cast("int")
        keyed_df = level_df.withColumns({"parent": parent_id, "task": task_id})
        groups = keyed_df.repartitionById(
            num_nodes * _TASKS_PER_PARENT, "task"
        ).groupBy("task", "piece")
        level_df = groups.applyInArrow(reduce_group, schema)
        if num_nodes == 1:
            break
    with _eager_shuffle_cleanup(df.sparkSession):
        # The setting is read when a DataFrame is created, so create the collected one here.
        root_slices = level_df.select("piece", "cells").toArrow()
    if not root_slices.num_rows:
        return combine(np.stack([aggregate_partition(iter(()))]))
    return np.concatenate(list(deserialize_sorted(root_slices, "piece")))
