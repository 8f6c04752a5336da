"""Shared helpers for model training and evaluation."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, when

from areal.plans.serving.features import TARGET
from areal.sources.scratch import checkpoint

_ROWS_PER_PARTITION = 5_000
_MIN_PARTITIONS = 8


def repartition_deterministically(
    df: DataFrame, key_columns: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort `df` so that its layout depends only on its keys.

    Seeded sampling depends on partitioning and row order within partitions, so a fixed layout
    makes training reproducible across runs and cluster sizes.
    """
    num_partitions = max(_MIN_PARTITIONS, math.ceil(row_count / _ROWS_PER_PARTITION))
    return checkpoint(
        df.repartition(num_partitions, *key_columns).sortWithinPartitions(*key_columns)
    )


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Return the MAE and RMSE of `predicted_value` for the train and test splits."""
    metrics = []
    for split in ("train", "test"):
        error = when(col("split") == split, col("predicted_value") - col(TARGET))
        metrics.append(avg(F.abs(error)).alias(f"{split}_mae"))
        metrics.append(sqrt(avg(error * error)).alias(f"{split}_rmse"))
    return predictions.agg(*metrics).first().asDict()
