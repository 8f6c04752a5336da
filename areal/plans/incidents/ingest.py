"""Ingest the monthly police files, handling schema drift in their headers.

Files are validated before they are parsed, so deduplication only groups and compares small
metadata rows, and a superseded file is never split into fields.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    explode,
    expr,
    inline,
    isnull,
    lit,
    map_from_entries,
    md5,
    nullifzero,
    regexp_extract,
    struct,
    transform,
    try_element_at,
    when,
)

from areal.functions import csv_text
from areal.functions.columns import evaluate_once
from areal.functions.text import header_key, number
from areal.jobs import Outcome, run_concurrently
from areal.operators.lookup import (
    NARROW_ROW_BYTES,
    filter_by_verdict,
    with_join_hint,
    with_scalar_columns,
)
from areal.operators.ordering import with_previous
from areal.operators.records import explode_records, has_oversized_files
from areal.plans.incidents.rules import (
    COLUMNS,
    COORDINATE_COLUMNS,
    MONTH_COLUMNS,
    get_code_list,
)
from areal.sources import storage
from areal.sources.scratch import checkpoint, checkpoint_with_metrics, scratch_path
from areal.sources.tables import load, load_repartitioned

AGENCY_MONTH_KEY = ["agency", *MONTH_COLUMNS]
_PARTITION_COLUMNS = [*MONTH_COLUMNS, storage.SHARD_COLUMN]

# Files are named like January2024.csv.
_MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]
_FILE_NAME_PATTERN = rf"\A({'|'.join(_MONTH_NAMES)})(\d{{4}})\.csv\z"

# Strings that represent null in the source files.
_NULL_VALUES = ("", "NA", "N/A", "NULL", "nan")


def _parse_file_month() -> list[Column]:
    month, year = (
        regexp_extract("file_name", _FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    return [
        year.try_cast("int").alias("file_year"),
        nullifzero(array_position(lit(_MONTH_NAMES), month))
        .cast("int")
        .alias("file_month"),
    ]


def _decode_files(files: DataFrame) -> DataFrame:
    return files.withColumn("text", csv_text.decode_utf8("body")).withColumn(
        "header", csv_text.header("text")
    )


def inspect_files(files: DataFrame) -> DataFrame:
    """Validate files and return metadata only, including month, `record_count`, MD5 and `fault`."""
    validation_error = (
        when(~col("file_name").rlike(_FILE_NAME_PATTERN), "bad_name")
        .when(~csv_text.is_well_formed("text", "header"), "malformed")
        .when(col("records") == 0, "empty")
    )
    return (
        _decode_files(files)
        .withColumn("records", csv_text.count_data_records("text"))
        .withColumn("fault", validation_error)
        .select(
            "file_id",
            "agency",
            "file_name",
            "landed_at",
            *_parse_file_month(),
            md5("body").alias("content_md5"),
            evaluate_once(
                fault="fault", record_count=when(isnull("fault"), col("records"))
            ),
        )
    )


def get_latest_files(
    file_metadata: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return the `file_id` of the latest valid file per agency and month, including `existing`."""
    columns = [*AGENCY_MONTH_KEY, "landed_at", "file_id"]
    versions = file_metadata.filter(isnull("fault")).select(*columns)
    if existing is not None:
        versions = versions.unionByName(existing.select(*columns))
    latest = F.max(struct("landed_at", "file_id")).alias("newest")
    return versions.groupBy(*AGENCY_MONTH_KEY).agg(latest).select("newest.file_id")


def with_status(
    file_metadata: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Replace `fault` with `status`: the validation error if any, else `loaded` or `superseded`."""
    latest_files = get_latest_files(file_metadata, existing).withColumn(
        "status", lit("loaded")
    )
    status = coalesce("fault", "status", lit("superseded"))
    return (
        file_metadata.join(latest_files, "file_id", "left")
        .withColumn("status", status)
        .drop("fault")
    )


def with_target_columns(files: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Add each file's decoded `text`, its `header` and the mapped column names in `targets`."""
    alias_entries = collect_set(struct("code", "mapped_to"))
    aliases = get_code_list(code_lists, "header").agg(
        map_from_entries(alias_entries).alias("aliases")
    )

    def resolve_target_column(raw_header: Column) -> Column:
        key = header_key(raw_header)
        return coalesce(try_element_at("aliases", key), key)

    targets = evaluate_once(targets=transform("header", resolve_target_column))
    return with_scalar_columns(_decode_files(files), aliases).select("*", targets)


def _coalesce_fields(indices_sql: str) -> Column:
    """Return the first non-missing value in `fields` at the indices given by `indices_sql`."""
    # The first index nearly always determines the result, and direct access is much faster than a
    # higher-order function.
    first_value = f"get(fields, get({indices_sql}, 0))"
    null_markers = ", ".join(f"'{marker}'" for marker in _NULL_VALUES)
    populated_indices = (
        f"filter({indices_sql}, place -> get(fields, place) NOT IN ({null_markers}))"
    )
    return expr(
        f"""
        CASE WHEN {first_value} NOT IN ({null_markers}) THEN {first_value}
             WHEN size({indices_sql}) > 1 THEN get(fields, get({populated_indices}, 0)) END"""
    )


def incident_rows(
    files: DataFrame, code_lists: DataFrame, spread: bool = False
) -> DataFrame:
    """Parse valid files into the canonical schema, with one row per data record.

    If several source columns map to the same target, the first non-missing value is used. With
    `spread`, records are repartitioned before parsing to reduce skew from large files.
    """

    def find_field_indices(name: Column) -> Column:
        return array_compact(
            transform("targets", lambda target, i: when(target == name, i))
        )

    def parse_column(index: int, name: str) -> Column:
        value = _coalesce_fields(f"places[{index}]")
        return (number(value) if name in COORDINATE_COLUMNS else value).alias(name)

    lineage_cols = ["agency", "file_id", "landed_at"]
    field_indices = transform(lit(list(COLUMNS)), find_field_indices).alias("places")
    decoded_files = with_target_columns(files, code_lists).select(
        *lineage_cols, *_parse_file_month(), field_indices, "text"
    )
    return explode_records(
        decoded_files, spread_by=["file_id"] if spread else []
    ).select(
        *(parse_column(index, name) for index, name in enumerate(COLUMNS)),
        *lineage_cols,
        current_timestamp().alias("ingested_at"),
        *MONTH_COLUMNS,
    )


def bootstrap_history(
    incidents: DataFrame, path: str, num_shards: int | None = None
) -> Outcome:
    """Initialize the incident table from historical rows that have no source file lineage."""
    history = incidents.select(
        *COLUMNS,
        "agency",
        lit(None).cast("long").alias("file_id"),
        lit(None).cast("timestamp").alias("landed_at"),
        "ingested_at",
        *MONTH_COLUMNS,
    )
    sharded = storage.with_shard(history, path, "agency", num_shards)
    return storage.write_table(sharded, path, _PARTITION_COLUMNS).report(
        "incident history"
    )


def ingest_incidents(
    files: DataFrame,
    code_lists: DataFrame,
    path: str,
    report_path: str,
    num_shards: int | None = None,
) -> Outcome:
    """Merge landed files into the incident table at `path`, partitioned by year, month and shard.

    A file replaces the existing rows for its agency and month unless they came from a later file.
    Other months are not rewritten, and reruns are idempotent except for `ingested_at`. Each file's
    status is written to `report_path`. `num_shards` sets the shards per month for a new table.
    """
    spark = files.sparkSession
    file_metadata, metrics = checkpoint_with_metrics(
        storage.with_shard(inspect_files(files), path, "agency", num_shards),
        files=count("*"),
        unusable_files=count("fault"),
        spread=has_oversized_files(spark, "record_count"),
    )
    storage.recover_pending_merges(spark, path, _PARTITION_COLUMNS)
    if storage.table_exists(spark, path):
        existing = storage.read_partitions(
            path, file_metadata.filter(isnull("fault")).select(*_PARTITION_COLUMNS)
        )
        statuses = checkpoint(with_status(file_metadata, existing))
    else:
        statuses = with_status(file_metadata)
    is_loaded = col("status") == "loaded"
    loaded_files = statuses.filter(is_loaded)
    hinted_files = with_join_hint(loaded_files, metrics["files"] * NARROW_ROW_BYTES)
    spread = metrics.pop("spread")

    def replace_months(existing_rows: DataFrame, incoming_rows: DataFrame) -> DataFrame:
        return incoming_rows.unionByName(
            existing_rows.join(hinted_files, AGENCY_MONTH_KEY, "anti")
        )

    def write_incidents() -> Outcome:
        files_to_parse = filter_by_verdict(
            files, statuses, "file_id", is_loaded, metrics["files"]
        )
        incidents = incident_rows(files_to_parse, code_lists, spread)
        if metrics["files"] == metrics["unusable_files"]:
            return storage.skip_write(incidents, path, "no file was usable")
        sharded = storage.with_shard(incidents, path, "agency", num_shards)
        return storage.merge_partitions(
            sharded, path, _PARTITION_COLUMNS, replace_months, touched=loaded_files
        )

    outcome, _ = run_concurrently(
        spark, write_incidents, lambda: storage.write_table(statuses, report_path)
    )
    table = outcome.table.drop("landed_at", storage.SHARD_COLUMN)
    return replace(outcome, table=table).report("incident ingest", **metrics)


def build_load_report(files: DataFrame) -> DataFrame:
    """Report each file's status and whether its content differs from the previous version."""
    history = with_previous(
        checkpoint(inspect_files(files)),
        by=["agency", "file_name"],
        order=["landed_at", "file_id"],
        columns=["content_md5"],
    )
    has_changed = ~col("previous").eqNullSafe(struct("content_md5"))
    return with_status(history).select(
        "file_id",
        "agency",
        "file_name",
        "status",
        "record_count",
        "content_md5",
        has_changed.alias("changed"),
    )


def audit_headers(files: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Report each raw header in the loaded files, its target column and how often it is merged."""
    loaded_files = files.join(get_latest_files(inspect_files(files)), "file_id", "semi")
    header_mappings = with_target_columns(loaded_files, code_lists).select(
        "file_id",
        inline(arrays_zip("header", "targets")).alias("raw_header", "target_column"),
    )
    headers_by_target = header_mappings.groupBy("file_id", "target_column").agg(
        collect_set("raw_header").alias("wordings"), (count("*") > 1).alias("merged")
    )
    return (
        headers_by_target.withColumn("raw_header", explode("wordings"))
        .groupBy(
            "raw_header",
            "target_column",
            col("target_column").isin(*COLUMNS).alias("kept"),
        )
        .agg(
            count("*").alias("file_count"),
            count_if("merged").alias("merged_file_count"),
        )
    )


def _ingest(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    files = load_repartitioned(spark, data_dir, "incident_files")
    code_lists = load(spark, data_dir, "code_lists")
    return ingest_incidents(
        files, code_lists, f"{output_dir}/incidents", f"{output_dir}/files"
    ).table


def incident_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed monthly police files of all header versions into one canonical table."""
    return _ingest(spark, data_dir, scratch_path(spark, "police"))


def incident_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed files into the incident history and count rows and IDs per agency and month."""
    scratch_dir = scratch_path(spark, "police")
    bootstrap_history(load(spark, data_dir, "incidents"), f"{scratch_dir}/incidents")
    origin = when(isnull("file_id"), "kept").otherwise("file").alias("origin")
    return (
        _ingest(spark, data_dir, scratch_dir)
        .groupBy(*AGENCY_MONTH_KEY, origin)
        .agg(
            count("*").alias("row_count"),
            count_distinct("incident_id").alias("distinct_ids"),
        )
    )


def incident_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's load status and whether it changed since its last delivery."""
    return build_load_report(load_repartitioned(spark, data_dir, "incident_files"))


def incident_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how raw headers map to canonical columns, and which are dropped or merged."""
    files = load_repartitioned(spark, data_dir, "incident_files")
    return audit_headers(files, load(spark, data_dir, "code_lists"))
