"""Checkpoints and intermediate results on shared storage, where they survive executor loss."""

import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from areal.sources.files import OwnedDirectory

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = _get_temp_dir(spark, f"file://{tempfile.gettempdir()}")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique temporary output path that is removed when the application exits."""
    return f"{_get_temp_dir(spark, get_checkpoint_dir(spark))}/{name}"


def _get_temp_dir(spark: SparkSession, parent: str) -> str:
    temp_dir = OwnedDirectory(spark, f"{parent}/areal-{uuid.uuid4().hex}")
    temp_dir.remove_at_exit()
    return temp_dir.path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to shared storage, truncating its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `frame` and collect the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in measures.items())
    return checkpoint(frame.observe(observation, *metric_exprs)), observation.get


def materialize_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `frame` as Parquet on shared storage; return the table and its row count.

    A checkpoint inherits its plan's size estimate, and iterative joins multiply these estimates
    until they are so large that query planning stalls. A table's estimate is just its file size.
    """
    spark = frame.sparkSession
    observation = Observation()
    path = scratch_path(spark, "rows")
    frame.observe(observation, count("*").alias("rows")).write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path), observation.get["rows"]
