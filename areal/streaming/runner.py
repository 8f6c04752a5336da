"""Helpers for running `availableNow` streams, with checkpoints stored next to the output tables.

Arbitrarily late data must be processed, so no watermark can bound operator state. State is kept
in the stored tables instead: each micro-batch is merged idempotently into the partitions it
affects, so replaying a batch after a restart has no effect.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from areal.sources.storage import table_exists, read_table


def drain(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], object]
) -> None:
    """Run `process_batch` on each available batch not yet checkpointed in `folder`, then stop."""
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    writer.start(checkpointLocation=f"{folder}/checkpoint").awaitTermination()


def create_empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the schema of `stream_df`."""
    return stream_df.sparkSession.createDataFrame([], stream_df.schema)


def read_result_or_empty(
    stream_df: DataFrame, path: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read the table at `path`, or apply `transform` to an empty batch if no table exists yet."""
    spark = stream_df.sparkSession
    return (
        read_table(spark, path)
        if table_exists(spark, path)
        else transform(create_empty_batch(stream_df))
    )
