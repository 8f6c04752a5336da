"""Streaming jobs for incident ingestion, monthly crime aggregates and weekly counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, floor, isnotnull, unix_date

from areal.functions.columns import evaluate_once
from areal.functions.dates import reported_date, week_start
from areal.plans.geography.neighborhoods import with_official_name
from areal.plans.incidents.features import sum_monthly_counts, crime_months
from areal.plans.incidents.ingest import incident_rows, ingest_incidents
from areal.plans.incidents.rules import MONTH_COLUMNS, is_counted
from areal.sources import storage
from areal.sources.scratch import checkpoint, scratch_path
from areal.sources.tables import load, load_stream, spread
from areal.streaming.runner import drain, read_result_or_empty

_WEEK_PARTITION_COLUMNS = ["week_number", storage.SHARD_COLUMN]

# Column pruning does not cross foreachBatch, so select the required columns on the stream.
_BASE_INPUT_COLUMNS = ["incident_id", "neighborhood", "is_crime", "is_unfounded"]
MONTHLY_INPUT_COLUMNS = [*_BASE_INPUT_COLUMNS, "ucr_category", *MONTH_COLUMNS]
_WEEKLY_INPUT_COLUMNS = [*_BASE_INPUT_COLUMNS, "agency", "occurred_date"]


def run_incident_files_stream(
    files: DataFrame, code_lists: DataFrame, folder: str
) -> DataFrame:
    """Ingest a stream of landed files into `<folder>/incidents` and return that table.

    The latest file overwrites the data for its agency and month, regardless of processing order.
    Each batch's file load statuses are written under `<folder>/files`.
    """
    path = f"{folder}/incidents"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_incidents(
            spread(batch_df), code_lists, path, f"{folder}/files/batch={batch_id}"
        )

    drain(files, folder, process_batch)
    incidents_df = read_result_or_empty(
        files, path, partial(incident_rows, code_lists=code_lists)
    )
    return incidents_df.drop(storage.SHARD_COLUMN)


def merge_crime_months(counts: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Add a batch's `crime_months` to the stored counts exactly once and return the table."""
    outcome = storage.merge_partitions(
        checkpoint(counts),
        path,
        MONTH_COLUMNS,
        lambda existing_df, incoming_df: sum_monthly_counts(
            existing_df.unionByName(incoming_df)
        ),
        change_id=f"batch-{batch_id}",
    )
    return outcome.report("crime months", batch=batch_id).table


def run_crime_months_stream(
    incidents: DataFrame, code_lists: DataFrame, neighborhoods: DataFrame, folder: str
) -> DataFrame:
    """Incrementally update `<folder>/crime_months` from an incident stream and return it."""
    path = f"{folder}/crime_months"
    aggregate_monthly = partial(
        crime_months, code_lists=code_lists, neighborhoods=neighborhoods
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_crime_months(aggregate_monthly(batch_df), batch_id, path)

    drain(incidents.select(*MONTHLY_INPUT_COLUMNS), folder, process_batch)
    return read_result_or_empty(incidents, path, aggregate_monthly)


def get_distinct_weekly_incidents(
    incidents: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Return distinct countable incidents per official neighborhood and week of occurrence."""
    dated_df = (
        incidents.filter(is_counted() & isnotnull("incident_id"))
        .select(
            "neighborhood",
            "agency",
            "incident_id",
            evaluate_once(week_start=week_start(reported_date("occurred_date"))),
        )
        .filter(isnotnull("week_start"))
    )
    return with_official_name(dated_df, neighborhoods).distinct()


def weekly_counts(
    weekly_incidents_df: DataFrame, *extra_group_columns: str
) -> DataFrame:
    """Count the rows of `get_distinct_weekly_incidents` per neighborhood and week."""
    grouped = weekly_incidents_df.groupBy(
        "neighborhood", "week_start", *extra_group_columns
    )
    return grouped.agg(count("*").alias("incident_count"))


def run_weekly_counts_stream(
    incidents: DataFrame,
    neighborhoods: DataFrame,
    folder: str,
    shards: int | None = None,
) -> DataFrame:
    """Incrementally update `<folder>/weekly_counts` from an incident stream and return it.

    `<folder>/sightings` holds the deduplication state. Only unseen incidents are appended and the
    counts are recomputed from it, so duplicates and restarts never double-count. Both tables are
    partitioned by week and neighborhood shard, and a batch reads only the partitions it affects.
    """
    state_path = f"{folder}/sightings"
    counts_path = f"{folder}/weekly_counts"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        week_number = floor(unix_date("week_start") / 7)
        distinct_df = get_distinct_weekly_incidents(batch_df, neighborhoods).withColumn(
            "week_number", week_number
        )
        incoming_df = checkpoint(
            storage.with_shard(distinct_df, state_path, "neighborhood", shards)
        )
        affected_df = storage.append_missing(
            incoming_df, state_path, _WEEK_PARTITION_COLUMNS
        )
        counts_df = weekly_counts(affected_df, *_WEEK_PARTITION_COLUMNS)
        outcome = storage.write_partitions(
            counts_df, counts_path, _WEEK_PARTITION_COLUMNS
        )
        outcome.report("weekly counts", batch=batch_id)

    drain(incidents.select(*_WEEKLY_INPUT_COLUMNS), folder, process_batch)
    counts_df = read_result_or_empty(
        incidents,
        counts_path,
        lambda batch_df: weekly_counts(
            get_distinct_weekly_incidents(batch_df, neighborhoods)
        ),
    )
    return counts_df.drop(*_WEEK_PARTITION_COLUMNS)


def stream_incident_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the monthly files as a stream and return the incident table."""
    files = load_stream(spark, data_dir, "incident_files")
    code_lists = load(spark, data_dir, "code_lists")
    incidents_df = run_incident_files_stream(
        files, code_lists, folder or scratch_path(spark, "stream")
    )
    return incidents_df.drop("landed_at", "ingested_at")


def stream_crime_month_features(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate streamed incidents by neighborhood and month, including all late data."""
    return run_crime_months_stream(
        load_stream(spark, data_dir, "incidents"),
        load(spark, data_dir, "code_lists"),
        load(spark, data_dir, "neighborhoods"),
        folder or scratch_path(spark, "stream"),
    )


def stream_weekly_incident_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count distinct incidents per neighborhood and week, handling duplicate and late records."""
    return run_weekly_counts_stream(
        load_stream(spark, data_dir, "incidents"),
        load(spark, data_dir, "neighborhoods"),
        folder or scratch_path(spark, "stream"),
    )
