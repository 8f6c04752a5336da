"""Incrementally ingest weekly GTFS feeds, skipping unchanged deliveries.

An agency's checkpoint is its latest delivery for which all three tables were written. A delivery
with the same content as the checkpoint is also valid, so the checkpoint's fingerprint always
matches that of the latest valid delivery. All deliveries can therefore be classified in one pass,
rather than sequentially, by comparing each valid delivery with the previous valid one.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    conv,
    count_if,
    current_timestamp,
    expr,
    forall,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    substring,
    when,
    zeroifnull,
)

from areal.functions import csv_text
from areal.functions.columns import named_struct
from areal.functions.dates import utc_date
from areal.jobs import QualityCheckError, Outcome, log, run_concurrently
from areal.operators.latest import get_latest_per_key
from areal.operators.lookup import NARROW_ROW_BYTES, join_lookup, with_join_hint
from areal.operators.ordering import with_previous
from areal.operators.records import has_oversized_files
from areal.plans.transit.feeds import (
    DELIVERY_KEY,
    TABLES,
    FeedTable,
    parse_feed_records,
    filter_table_members,
    validate_files,
)
from areal.sources import storage
from areal.sources.scratch import checkpoint_with_metrics, scratch_path
from areal.sources.tables import load

_SNAPSHOT_KEY = ["agency", "fetch_date"]


def inspect_members(files: DataFrame) -> DataFrame:
    """Return each file's `digest` and, if valid, its `records` count, dropping the body."""
    content_hash = coalesce(md5("body"), lit("none"))
    record_count = csv_text.count_data_records(csv_text.decode_utf8("body"))
    return validate_files(files).select(
        *DELIVERY_KEY,
        "member_name",
        md5(concat_ws(":", content_hash, "member_name")).alias("digest"),
        when(col("acceptable"), record_count).alias("records"),
    )


def summarize_deliveries(members: DataFrame) -> DataFrame:
    """Compute each delivery's `fingerprint` over all members and its record count per table.

    The count is null if the table's file is missing or invalid.
    """
    # XOR is order-independent, so digests can be combined without collecting or sorting them.
    halves = (
        conv(substring("digest", start, 15), 16, 10).cast("long") for start in (1, 16)
    )
    fingerprint = format_string("%015x%015x", *map(bit_xor, halves))
    record_counts = (
        F.max(when(col("member_name") == table.member, col("records"))).alias(
            table.name
        )
        for table in TABLES
    )
    return members.groupBy(*DELIVERY_KEY).agg(
        fingerprint.alias("fingerprint"), *record_counts
    )


def with_outcome(deliveries: DataFrame, is_forced: Column | None = None) -> DataFrame:
    """Add each delivery's `outcome`: `complete`, `unchanged` or `failed`.

    Deliveries where `is_forced` is true are loaded even if they match the checkpoint.
    """
    is_valid = forall(array(*(table.name for table in TABLES)), isnotnull)
    history = with_previous(
        deliveries.withColumn("faultless", is_valid),
        by=["agency", "faultless"],
        order=["fetched_at"],
        columns=["fingerprint"],
    )
    is_unchanged = col("previous.fingerprint") == col("fingerprint")
    outcome = (
        when(~col("faultless"), "failed")
        .when(
            is_unchanged if is_forced is None else is_unchanged & ~is_forced,
            "unchanged",
        )
        .otherwise("complete")
    )
    return history.select(*deliveries.columns, outcome.alias("outcome"))


def compute_table_statuses(
    deliveries: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Explode each classified delivery into one row per table, with `status` and `row_count`."""
    tables = array(
        *(named_struct(table_name=lit(t.name), records=t.name) for t in TABLES)
    )
    skipped = col("outcome") == "unchanged"
    status = (
        when(skipped, "unchanged")
        .when(isnull("records"), "rejected")
        .otherwise("written")
    )
    return deliveries.select("*", inline(tables)).select(
        *DELIVERY_KEY,
        *passthrough_columns,
        "table_name",
        status.alias("status"),
        zeroifnull(when(~skipped, col("records"))).alias("row_count"),
    )


def agency_checkpoints(deliveries: DataFrame) -> DataFrame:
    """Return each agency's outcome counts, checkpoint, and whether its latest delivery failed."""
    outcome = col("outcome")
    completed_at = when(outcome == "complete", col("fetched_at"))
    return deliveries.groupBy("agency").agg(
        F.count("*").alias("delivery_count"),
        *(
            count_if(outcome == name).alias(f"{name}_count")
            for name in ("complete", "unchanged", "failed")
        ),
        F.max(completed_at).alias("checkpoint_at"),
        max_by(outcome == "failed", "fetched_at").alias("needs_retry"),
        max_by("fingerprint", completed_at).alias("fingerprint"),
    )


def ingest_feeds(files: DataFrame, output_dir: str, force: bool = False) -> Outcome:
    """Load the deliveries in `files` into the snapshot tables under `output_dir`.

    `stops`, `routes` and `trips` keep one snapshot per agency and fetch date. `deliveries` logs
    each delivery with its fingerprint and is written last, so the next run can recover from an
    interrupted one. Logged deliveries are not reloaded; `force` loads all of `files`, changed or
    not. Returns the result of `compute_table_statuses` for all logged deliveries.

    A late-arriving delivery can reveal that a subsequent, skipped delivery was actually a change.
    The skipped delivery is then backfilled from a stored snapshot with identical content. The
    `to_reload` metric counts those with no such snapshot left, which must be resubmitted.
    """
    spark = files.sparkSession
    log_path = f"{output_dir}/deliveries"
    classified, to_reload = _classify_deliveries(
        summarize_deliveries(inspect_members(files)), log_path, force
    )
    row_count_exprs = {
        name: zeroifnull(F.sum(when(col("table_name") == name, col("row_count"))))
        for name in (table.name for table in TABLES)
    }
    snapshots, metrics = checkpoint_with_metrics(
        _get_latest_snapshots(classified, "due", "twin_at").filter("due"),
        **row_count_exprs,
        files=F.count("*"),
        copies=F.count("twin_at"),
        spread=has_oversized_files(spark, "row_count"),
    )
    size_bytes = metrics.pop("files") * NARROW_ROW_BYTES
    needs_backfill = metrics.pop("copies")
    repartition = metrics.pop("spread")

    def write_snapshots(table: FeedTable) -> None:
        pending = snapshots.filter(col("table_name") == table.name)
        path = f"{output_dir}/{table.name}"
        members = filter_table_members(files, table).join(
            with_join_hint(pending, size_bytes), DELIVERY_KEY, "semi"
        )
        records = parse_feed_records(members, table, repartition).drop(
            "member_name", "position"
        )
        records = records.withColumnRenamed("file_id", "source_file_id")
        if needs_backfill:
            records = records.unionByName(
                _copy_duplicate_snapshots(pending, path, size_bytes).select(
                    *records.columns
                )
            )
        _replace_snapshots(records, pending, metrics[table.name], path)

    run_concurrently(spark, *(partial(write_snapshots, table) for table in TABLES))

    delivery_log = storage.merge_partitions(
        classified.filter("due")
        .drop("due", "twin_at")
        .withColumn("fetch_date", utc_date("fetched_at")),
        log_path,
        ["fetch_date"],
        lambda existing, incoming: incoming.unionByName(
            existing.join(incoming, DELIVERY_KEY, "anti")
        ),
    )
    if to_reload:
        log.warning(
            "%s skipped deliveries have become changes; give their files again",
            to_reload,
        )
    row_counts = {f"{name}_rows": count for name, count in metrics.items()}
    outcome = Outcome(compute_table_statuses(delivery_log.table))
    return outcome.report(
        "transit ingest", rows=sum(metrics.values()), to_reload=to_reload, **row_counts
    )


def _classify_deliveries(
    incoming: DataFrame, log_path: str, force: bool
) -> tuple[DataFrame, int]:
    """Classify incoming and logged deliveries, and count logged ones that must be resubmitted.

    Each row gets an `outcome`, a `due` flag marking it for loading, and `twin_at`: the fetch time
    of the identical snapshot to backfill from, if any.
    """
    spark = incoming.sparkSession
    storage.recover_pending_merges(spark, log_path, ["fetch_date"])
    is_forced = col("due") if force else None
    if not storage.table_exists(spark, log_path):
        classified = with_outcome(incoming.withColumn("due", lit(True)), is_forced)
        return classified.withColumn("twin_at", lit(None).cast("timestamp")), 0

    delivery_log = storage.read_table(spark, log_path).withColumnRenamed(
        "outcome", "recorded"
    )
    if not force:
        # Skipped deliveries can be reprocessed: a late-arriving predecessor may reveal a change.
        loaded = delivery_log.filter(col("recorded") != "unchanged")
        incoming = incoming.join(loaded, [*DELIVERY_KEY, "fingerprint"], "anti")
    history = incoming.withColumn("due", lit(True)).unionByName(
        delivery_log.withColumn("due", lit(False)).drop("fetch_date"),
        allowMissingColumns=True,
    )
    return _reevaluate_skipped_deliveries(
        with_outcome(get_latest_per_key(history, DELIVERY_KEY, ["due"]), is_forced)
    )


def _reevaluate_skipped_deliveries(deliveries: DataFrame) -> tuple[DataFrame, int]:
    """Mark skipped deliveries that are now changes for backfill from an identical snapshot.

    Other `recorded` outcomes are preserved. Also returns the number of deliveries that cannot be
    backfilled because no identical snapshot remains.
    """
    deliveries = deliveries.withColumns(
        {
            "revived": expr("recorded <=> 'unchanged' AND outcome = 'complete'"),
            "outcome": coalesce("recorded", "outcome"),
        }
    )
    stored = _get_latest_snapshots(deliveries, "due", "fingerprint").filter("NOT due")
    complete = (
        stored.groupBy(*DELIVERY_KEY, "fingerprint")
        .count()
        .filter(col("count") == len(TABLES))
    )
    backfill_sources = complete.groupBy(
        "agency", "fingerprint", lit(True).alias("revived")
    ).agg(F.max("fetched_at").alias("twin_at"))
    has_source = isnotnull("twin_at")
    resolved, metrics = checkpoint_with_metrics(
        join_lookup(deliveries, backfill_sources, ["agency", "fingerprint", "revived"]),
        to_reload=count_if(col("revived") & ~has_source),
    )
    outcome = when(has_source, "complete").otherwise(col("outcome"))
    resolved = resolved.withColumns(
        {"due": col("due") | has_source, "outcome": outcome}
    )
    return resolved.drop("recorded", "revived"), metrics["to_reload"]


def _get_latest_snapshots(
    deliveries: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return the latest member with status `written` per table, agency and fetch date."""
    written = compute_table_statuses(deliveries, *passthrough_columns).filter(
        col("status") == "written"
    )
    with_fetch_date = written.withColumn("fetch_date", utc_date("fetched_at"))
    return get_latest_per_key(
        with_fetch_date, [*_SNAPSHOT_KEY, "table_name"], ["fetched_at"]
    )


def _copy_duplicate_snapshots(
    pending: DataFrame, path: str, size_bytes: int
) -> DataFrame:
    """Read the stored records that backfill `pending` snapshots, with the pending `fetched_at`."""
    storage.recover_pending_merges(pending.sparkSession, path, ["fetch_date"])
    backfills = pending.filter(isnotnull("twin_at")).select(*DELIVERY_KEY, "twin_at")
    stored = storage.read_partitions(
        path, backfills.select(utc_date("twin_at").alias("fetch_date"))
    )
    source_records = stored.withColumnRenamed("fetched_at", "twin_at")
    return source_records.join(
        with_join_hint(backfills, size_bytes), ["agency", "twin_at"]
    )


def _replace_snapshots(
    records: DataFrame, pending: DataFrame, expected_rows: int, path: str
) -> None:
    """Overwrite the `pending` snapshots with `records` and verify the written row count."""
    with_metadata = records.withColumns(
        {"ingested_at": current_timestamp(), "fetch_date": utc_date("fetched_at")}
    )
    table_existed = storage.table_exists(pending.sparkSession, path)
    actual_rows = storage.merge_partitions(
        with_metadata,
        path,
        ["fetch_date"],
        lambda existing, incoming: incoming.unionByName(
            existing.join(pending, _SNAPSHOT_KEY, "anti")
        ),
        touched=pending,
    ).figures["rows"]
    if table_existed:
        partitions = storage.read_partitions(path, pending.select("fetch_date"))
        actual_rows = partitions.join(pending, DELIVERY_KEY, "semi").count()
    if actual_rows != expected_rows:
        raise QualityCheckError(f"{path} got {actual_rows} of {expected_rows} records")


def transit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the transit feeds and return the load status of each table in each delivery."""
    files = load(spark, data_dir, "transit_files")
    return ingest_feeds(files, scratch_path(spark, "transit")).table
