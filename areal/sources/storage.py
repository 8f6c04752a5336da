"""Parquet table storage: verified overwrites, restartable merges and versioned snapshots."""

import json
import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from areal.functions.columns import ColumnOrName
from areal.jobs import QualityCheckError, Outcome
from areal.sources import files

# Preserves column order and makes an empty table readable. Written last during an overwrite.
_SCHEMA_FILE = "_schema.json"

SHARD_COLUMN = "shard"
_CORES_PER_SHARD = 16


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains a saved schema or any data."""
    return files.exists(spark, f"{path}/{_SCHEMA_FILE}") or any(
        not name.startswith(("_", ".")) for name in files.list_dir(spark, path)
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with its saved schema, or infer the schema if none was saved."""
    schema = _read_saved_schema(spark, path)
    return _read(spark, path, schema) if schema else spark.read.parquet(path)


def read_partitions(path: str, partitions_df: DataFrame) -> DataFrame:
    """Read only the partitions listed in `partitions_df`, a DataFrame of partition values."""
    return read_table(partitions_df.sparkSession, path).filter(
        _partition_filter(partitions_df.distinct().collect())
    )


def with_shard(
    rows: DataFrame, path: str, key: ColumnOrName, shards: int | None = None
) -> DataFrame:
    """Add `SHARD_COLUMN`, a final partition level hashed from `key`, to keep rewrites small.

    A new table uses `shards` shards, by default proportional to the cluster's core count, and
    stores that number in its schema metadata.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    metadata = {"shards": shards or math.ceil(cores / _CORES_PER_SHARD)}
    if schema := _read_saved_schema(spark, path):
        metadata = schema[SHARD_COLUMN].metadata or metadata
    shard = pmod(F.hash(key), lit(metadata["shards"]))
    return rows.select("*", shard.alias(SHARD_COLUMN, metadata=metadata))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **conditions: Column
) -> Outcome:
    """Overwrite the table at `path`, then read it back to verify the write.

    The metrics are `rows`, `partitions` if partitioned, and the number of rows matching each
    of `conditions`. They are observed during the write, so the input is computed only once.
    """
    return _write(rows, path, partition_by, "static", conditions)


def write_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> Outcome:
    """Like `write_table`, but overwrite only the partitions present in `rows`."""
    return _write(rows, path, partition_by, "dynamic", {})


def skip_write(rows: DataFrame, path: str, failure: str) -> Outcome:
    """Return the outcome of a run with nothing to write, leaving `path` unchanged."""
    spark = rows.sparkSession
    table = read_table(spark, path) if table_exists(spark, path) else rows.limit(0)
    return Outcome(table, {"rows": 0}, failure)


def merge_partitions(
    changes: DataFrame,
    path: str,
    partition_by: Sequence[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    change_id: str | None = None,
    touched: DataFrame | None = None,
) -> Outcome:
    """Overwrite the partitions affected by `changes` with `merge_fn(existing rows, changes)`.

    Replacing partitions is not atomic, so the merged rows are staged first, and a later call
    completes an interrupted run. For a non-idempotent merge, such as adding counts, pass a
    `change_id`; a call with an already applied ID is a no-op. The first changes to a table are
    written without merging. Concurrent writers are not supported.

    `changes` is read more than once, unless `touched` lists the same partitions more cheaply.
    """
    spark = changes.sparkSession
    recover_pending_merges(spark, path, partition_by)
    if change_id and _is_applied(spark, path, change_id):
        return Outcome(read_table(spark, path), {"rows": 0, "partitions": 0})

    if table_exists(spark, path):
        affected_partitions = (changes if touched is None else touched).select(
            *partition_by
        )
        merged_df = merge_fn(read_partitions(path, affected_partitions), changes)
    elif change_id:
        merged_df = changes
    else:
        # Save the schema first, so a crash cannot leave data without its shard count.
        _save_schema_if_absent(changes, path)
        return write_partitions(changes, path, partition_by)

    stage = uuid.uuid4().hex
    staging_dir = files.OwnedDirectory(spark, f"{path}/_staged/{stage}")
    merged_df.write.parquet(f"{staging_dir.path}/rows")
    manifest = {"change_id": change_id or stage, "schema": merged_df.schema.jsonValue()}
    files.write_note(spark, f"{staging_dir.path}/ready.json", json.dumps(manifest))
    outcome = _publish_staged(spark, path, partition_by, stage)
    staging_dir.remove()
    return outcome


def recover_pending_merges(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> None:
    """Complete any staged but interrupted merge. Call this before relying on the table's rows."""
    for stage in files.list_dir(spark, f"{path}/_staged"):
        _publish_staged(spark, path, partition_by, stage)


def _is_applied(spark: SparkSession, path: str, change_id: str) -> bool:
    """Return whether `merge_partitions` has already applied `change_id`."""
    return files.exists(spark, f"{path}/_applied/{change_id}")


def append_missing(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Append the `rows` (assumed distinct) not yet in the table; return the affected partitions.

    The append is idempotent and never rewrites existing files. Every call adds directories, so
    only the affected partitions are listed. Partition values must be integers.
    """
    spark, missing_df = rows.sparkSession, rows
    affected_partitions = rows.select(*partition_by).distinct().collect()
    if table_exists(spark, path):
        existing_df = _read_partitions(spark, path, rows.schema, affected_partitions)
        join_condition = [
            rows[name].eqNullSafe(existing_df[name]) for name in rows.columns
        ]
        missing_df = rows.join(existing_df, join_condition, "anti")
    # Write to a unique subpartition; a plain append would also commit files left by a crashed one.
    append_df = missing_df.hint("rebalance", *partition_by).withColumn(
        "append", lit(str(uuid.uuid4()))
    )
    writer = append_df.write.partitionBy(*partition_by, "append")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")
    _save_schema_if_absent(rows, path)
    return _read_partitions(spark, path, rows.schema, affected_partitions)


def publish_version(rows: DataFrame, path: str, version: int) -> Outcome:
    """Write a full snapshot as a new version, without affecting readers of the previous one."""
    return write_table(rows, f"{path}/{_version_dir_name(version)}")


def read_latest_version(
    spark: SparkSession, path: str, before: int | None = None
) -> DataFrame | None:
    """Read the latest fully written version, optionally limited to those older than `before`."""
    for name in reversed(files.list_dir(spark, path)):
        is_eligible = before is None or name < _version_dir_name(before)
        if is_eligible and _read_saved_schema(spark, f"{path}/{name}"):
            return read_table(spark, f"{path}/{name}")
    return None


def _version_dir_name(version: int) -> str:
    return f"edition-{version:012d}"


def _publish_staged(
    spark: SparkSession, path: str, partition_by: Sequence[str], stage: str
) -> Outcome | None:
    """Copy staged data into the table, unless it is incomplete or already applied."""
    staging_dir = f"{path}/_staged/{stage}"
    manifest = json.loads(
        files.read_small_file(spark, f"{staging_dir}/ready.json") or "null"
    )
    if manifest is None or _is_applied(spark, path, manifest["change_id"]):
        return None
    staged_df = _read(
        spark, f"{staging_dir}/rows", StructType.fromJson(manifest["schema"])
    )
    outcome = write_partitions(staged_df, path, partition_by)
    files.write_note(spark, f"{path}/_applied/{manifest['change_id']}")
    return outcome


def _read_saved_schema(spark: SparkSession, path: str) -> StructType | None:
    schema_json = files.read_small_file(spark, f"{path}/{_SCHEMA_FILE}")
    return StructType.fromJson(json.loads(schema_json)) if schema_json else None


def _save_schema_if_absent(rows: DataFrame, path: str) -> None:
    if not _read_saved_schema(rows.sparkSession, path):
        files.write_note(
            rows.sparkSession, f"{path}/{_SCHEMA_FILE}", rows.schema.json()
        )


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _read_partitions(
    spark: SparkSession, path: str, schema: StructType, partitions: Sequence[Row]
) -> DataFrame:
    """Read integer-valued partitions by path. A filter would make Spark list every partition."""
    partition_dirs = (
        path
        + "".join(f"/{name}={value:d}" for name, value in partition.asDict().items())
        for partition in partitions
    )
    if not (
        existing_dirs := [
            directory for directory in partition_dirs if files.exists(spark, directory)
        ]
    ):
        return spark.createDataFrame([], schema).limit(0)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*existing_dirs).select(*schema.names)


def _partition_filter(partitions: Sequence[Row]) -> Column:
    """Build a predicate that prunes the scan to the given partitions."""
    if not partitions:
        return lit(False)
    partition_key = concat_ws(
        "/", *(col(name).cast("string") for name in partitions[0].asDict())
    )
    return partition_key.isin(["/".join(map(str, values)) for values in partitions])


def _write(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    overwrite_mode: str,
    conditions: dict[str, Column],
) -> Outcome:
    spark = rows.sparkSession
    metric_exprs = [count("*").alias("rows")]
    metric_exprs += [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    if partition_by:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        rows = rows.hint("rebalance", *partition_by)
        metric_exprs.append(
            sort_array(collect_set(struct(*partition_by))).alias("partitions")
        )

    observation = Observation()
    writer = rows.observe(observation, *metric_exprs).write.partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", overwrite_mode).parquet(
        path, mode="overwrite"
    )
    write_metrics = observation.get
    _save_schema_if_absent(rows, path)

    table = written_df = _read(spark, path, rows.schema)
    if overwrite_mode == "dynamic":
        written_df = table.filter(_partition_filter(write_metrics["partitions"]))
    read_metrics = written_df.agg(*metric_exprs).first().asDict()
    if read_metrics != write_metrics:
        raise QualityCheckError(
            f"wrote {write_metrics} to {path} but read back {read_metrics}"
        )
    if partition_by:
        write_metrics["partitions"] = len(write_metrics["partitions"])
    return Outcome(table, write_metrics)
