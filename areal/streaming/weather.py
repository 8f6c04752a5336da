"""Streaming job that upserts new and revised observations into the daily weather table."""

from pyspark.sql import DataFrame, SparkSession

from areal.jobs import Outcome, run_concurrently
from areal.plans.weather.ingest import (
    MONTH_COLUMNS,
    get_latest_observations,
    observations,
    report_faulty_pages,
)
from areal.sources.scratch import checkpoint, scratch_path
from areal.sources.storage import SHARD_COLUMN, merge_partitions, with_shard
from areal.sources.tables import load_stream, spread
from areal.streaming.runner import drain, read_result_or_empty


def follow_weather(
    pages: DataFrame, folder: str, shards: int | None = None
) -> DataFrame:
    """Upsert streamed pages into `<folder>/days`, partitioned by month and shard, and return it.

    Each row retains its precedence columns, so a late-arriving older record cannot overwrite a
    newer one. Each batch's invalid pages are reported under `<folder>/faulty_pages`.
    """
    path = f"{folder}/days"

    def upsert(batch_df: DataFrame) -> Outcome:
        incoming_df = checkpoint(get_latest_observations(observations(batch_df)))
        return merge_partitions(
            with_shard(incoming_df, path, "station_id", shards),
            path,
            [*MONTH_COLUMNS, SHARD_COLUMN],
            lambda existing_df, incoming_df: get_latest_observations(
                existing_df.unionByName(incoming_df)
            ),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = spread(batch_df)
        outcome, error_metrics = run_concurrently(
            batch_df.sparkSession,
            lambda: upsert(batch_df),
            lambda: report_faulty_pages(
                batch_df, f"{folder}/faulty_pages/batch={batch_id}"
            ),
        )
        outcome.report("weather upsert", batch=batch_id, **error_metrics)

    drain(pages, folder, process_batch)
    return read_result_or_empty(pages, path, observations).drop(SHARD_COLUMN)


def stream_weather_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the pages as a stream and return the daily weather with each row's source page."""
    pages = load_stream(spark, data_dir, "weather_pages")
    daily_df = follow_weather(pages, folder or scratch_path(spark, "stream"))
    return daily_df.drop("fetched_at", "position")
