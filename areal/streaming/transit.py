"""Streaming job that updates each transit agency's feed checkpoint as archive members arrive."""

from pyspark.sql import DataFrame, SparkSession

from areal.plans.transit.ingest import (
    agency_checkpoints,
    summarize_deliveries,
    inspect_members,
    with_outcome,
)
from areal.sources import storage
from areal.sources.scratch import checkpoint, scratch_path
from areal.sources.tables import load_stream
from areal.streaming.runner import drain, read_result_or_empty


def _build_agency_checkpoints(members: DataFrame) -> DataFrame:
    return agency_checkpoints(with_outcome(summarize_deliveries(members)))


def follow_deliveries(files: DataFrame, folder: str, shards: int = 16) -> DataFrame:
    """Incrementally update the feed checkpoints in `<folder>/agencies` and return them.

    Each file body is read once; only its digest and validation status are stored in
    `<folder>/members`. A late member or delivery can change the outcome of subsequent ones, so
    every agency in a batch is recomputed from that table. Both tables are sharded by agency, and
    a batch reads only the shards it affects.
    """
    members_path = f"{folder}/members"
    agencies_path = f"{folder}/agencies"
    partition_columns = [storage.SHARD_COLUMN]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        inspected_df = inspect_members(batch_df).distinct()
        incoming_df = checkpoint(
            storage.with_shard(inspected_df, members_path, "agency", shards)
        )
        members_df = storage.append_missing(
            incoming_df, members_path, partition_columns
        )
        recomputed_df = _build_agency_checkpoints(
            members_df.join(incoming_df.select("agency").distinct(), "agency", "semi")
        )
        outcome = storage.merge_partitions(
            checkpoint(
                storage.with_shard(recomputed_df, agencies_path, "agency", shards)
            ),
            agencies_path,
            partition_columns,
            lambda existing_df, updates_df: updates_df.unionByName(
                existing_df.join(updates_df, "agency", "anti")
            ),
        )
        outcome.report("transit checkpoints", batch=batch_id)

    drain(files, folder, process_batch)
    checkpoints_df = read_result_or_empty(
        files,
        agencies_path,
        lambda batch_df: _build_agency_checkpoints(inspect_members(batch_df)),
    )
    return checkpoints_df.drop(storage.SHARD_COLUMN)


def stream_transit_checkpoint(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the feed files and return each agency's delivery summary and checkpoint."""
    files = load_stream(spark, data_dir, "transit_files")
    return follow_deliveries(files, folder or scratch_path(spark, "stream")).drop(
        "fingerprint"
    )
