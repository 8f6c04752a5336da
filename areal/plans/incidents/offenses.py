"""The current state of every offense, in which supplements replace earlier versions."""

import math
from dataclasses import replace
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    expr,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_zip_with,
    struct,
)

from areal.functions.dates import to_month_index
from areal.jobs import Outcome, run_concurrently
from areal.operators.latest import get_latest_per_key
from areal.plans.incidents.rules import MONTH_COLUMNS, in_file_months
from areal.sources import storage
from areal.sources.scratch import checkpoint, scratch_path
from areal.sources.tables import load

OFFENSE_KEY = ["agency", "incident_id", "crime_code"]
_DETAIL_COLUMNS = [
    "occurred_date",
    "neighborhood",
    "ucr_category",
    "is_crime",
    "is_unfounded",
]
_PRECEDENCE = [*MONTH_COLUMNS, "ingested_at", "is_supplement", *_DETAIL_COLUMNS]

# An offense stays in the month partition it was first written to, so a load rewrites only the
# affected months and an update never has to empty a partition. The shard is derived from the
# offense key, so lookups can prune all other shards.
_PARTITION_COLUMNS = [storage.SHARD_COLUMN, "first_month"]
NUM_SHARDS = 4


def _deduplicate_offenses(incidents: DataFrame) -> DataFrame:
    """Return the latest version of each offense with a non-null ID, including `rows_by_load`."""
    versions = incidents.filter(isnotnull("incident_id")).select(
        *OFFENSE_KEY,
        *_DETAIL_COLUMNS,
        *MONTH_COLUMNS,
        "ingested_at",
        col("is_supplemented").eqNullSafe("Yes").alias("is_supplement"),
        "load",
        lit(1).alias("count"),
    )
    latest_per_load = get_latest_per_key(
        versions, [*OFFENSE_KEY, "load"], _PRECEDENCE, count=count("*")
    )
    with_load_counts = latest_per_load.withColumn(
        "rows_by_load", create_map("load", "count")
    )
    return _merge_versions(with_load_counts.drop("load", "count"))


def _merge_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest version of each offense and merge its per-load row counts.

    A load that appears in multiple versions is counted once, so the merge is idempotent.
    """
    rows_by_load = aggregate(
        collect_list("rows_by_load"),
        create_map().cast("map<string, bigint>"),
        lambda acc, counts: map_zip_with(acc, counts, lambda _, a, b: greatest(a, b)),
    )
    return get_latest_per_key(
        versions, OFFENSE_KEY, _PRECEDENCE, rows_by_load=rows_by_load
    )


def _with_first_month(offenses: DataFrame, path: str) -> DataFrame:
    spark = offenses.sparkSession
    file_month_index = to_month_index(*MONTH_COLUMNS)
    if not storage.table_exists(spark, path):
        return offenses.withColumn("first_month", file_month_index)
    offenses = checkpoint(offenses)
    affected_shards = storage.read_partitions(
        path, offenses.select(storage.SHARD_COLUMN)
    )
    existing = affected_shards.select(*OFFENSE_KEY, "first_month")
    join_condition = [offenses[name].eqNullSafe(existing[name]) for name in OFFENSE_KEY]
    offenses_with_month = offenses.join(existing, join_condition, "left").select(
        offenses["*"], coalesce("first_month", file_month_index).alias("first_month")
    )
    return checkpoint(offenses_with_month)


def upsert_load(
    incidents: DataFrame,
    load_id: str | Column,
    path: str,
    quarantine_path: str,
    num_shards: int = NUM_SHARDS,
) -> Outcome:
    """Upsert the load's offenses into the table at `path`.

    Rows with a null incident ID are written to `quarantine_path`. Reapplying a `load_id` is
    idempotent and adds only rows that are new to that load. Pass `load_id` as a column to apply
    multiple loads in one call.
    """
    spark = incidents.sparkSession
    load_df = incidents.withColumn("load", lit(load_id))

    def upsert() -> Outcome:
        storage.recover_pending_merges(spark, path, _PARTITION_COLUMNS)
        offenses = storage.with_shard(
            _deduplicate_offenses(load_df), path, struct(*OFFENSE_KEY), num_shards
        )
        return storage.merge_partitions(
            _with_first_month(offenses, path),
            path,
            _PARTITION_COLUMNS,
            lambda existing, incoming: _merge_versions(existing.unionByName(incoming)),
        )

    def quarantine_null_ids() -> Outcome:
        return storage.write_partitions(
            load_df.filter(isnull("incident_id")), quarantine_path, ["load"]
        )

    outcome, quarantine_outcome = run_concurrently(spark, upsert, quarantine_null_ids)
    version_count = expr(
        "aggregate(map_values(rows_by_load), 0L, (total, rows) -> total + rows)"
    )
    current = outcome.table.select(
        *OFFENSE_KEY,
        *_DETAIL_COLUMNS,
        *MONTH_COLUMNS,
        version_count.alias("version_count"),
    )
    return replace(outcome, table=current).report(
        "offense upsert", rows_without_id=quarantine_outcome.figures["rows"]
    )


def backfill(
    incidents: DataFrame, path: str, quarantine_path: str, loads: int = 3
) -> Outcome:
    """Upsert historical incidents in at most `loads` batches of consecutive file months.

    Each month has its own load ID, so the backfill is safe to rerun after new data arrives.
    """
    months = sorted(incidents.select(*MONTH_COLUMNS).distinct().collect()) or [(0, 0)]
    for batch_months in batched(months, math.ceil(len(months) / loads)):
        batch_df = incidents.filter(in_file_months(batch_months[0], batch_months[-1]))
        outcome = upsert_load(
            batch_df, format_string("%d_%02d", *MONTH_COLUMNS), path, quarantine_path
        )
    return outcome


def incident_supplement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incidents in batches and return the current version of every offense."""
    incidents = load(spark, data_dir, "incidents")
    scratch_dir = scratch_path(spark, "offenses")
    return backfill(
        incidents, f"{scratch_dir}/current", f"{scratch_dir}/without_id"
    ).table
