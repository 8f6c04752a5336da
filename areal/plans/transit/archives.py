"""Extract downloaded GTFS archives into member files for feed ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, md5, xxhash64

from areal.jobs import QualityCheckError, Outcome, run_concurrently
from areal.plans.transit.feeds import DELIVERY_KEY
from areal.sources.archives import extract_text_members
from areal.sources.scratch import checkpoint_with_metrics, scratch_path
from areal.sources.storage import write_table
from areal.sources.tables import load_repartitioned


def unpack_feeds(archives: DataFrame, members_path: str, report_path: str) -> Outcome:
    """Write readable members as a `transit_files` table and extraction errors to `report_path`.

    Returns the status of every member, plus one row for each empty or unreadable archive.
    """
    hashed = archives.select(
        "archive_id", *DELIVERY_KEY, md5("body").alias("archive_md5"), "body"
    )
    is_ok = col("status") == "ok"
    members, counts = checkpoint_with_metrics(
        extract_text_members(hashed), ok=count_if(is_ok)
    )
    file_id = xxhash64("archive_id", "member_name").alias("file_id")
    files = members.filter(is_ok).select(file_id, *DELIVERY_KEY, "member_name", "body")
    written, report = run_concurrently(
        archives.sparkSession,
        lambda: write_table(files, members_path),
        lambda: write_table(members.filter(~is_ok).drop("body"), report_path),
    )
    if written.figures["rows"] != counts["ok"]:
        raise QualityCheckError(
            f"{members_path} got {written.figures['rows']} of {counts['ok']} members"
        )
    metrics = {"members": counts["ok"], "faults": report.figures["rows"]}
    return Outcome(members).report("feed archives", **metrics)


def transit_archive_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract zipped GTFS feeds and return each member with its extraction status."""
    archives = load_repartitioned(spark, data_dir, "transit_archives")
    output_dir = scratch_path(spark, "feeds")
    return unpack_feeds(archives, f"{output_dir}/members", f"{output_dir}/faults").table
