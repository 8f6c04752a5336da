"""Ingest job outputs and metrics across multiple runs. All input files are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from areal.jobs import InputError
from areal.plans.geography.census import ingest_census
from areal.plans.incidents.ingest import ingest_incidents, bootstrap_history
from areal.plans.incidents.offenses import upsert_load
from areal.plans.incidents.reports import build_period_report
from areal.plans.parcels.ingest import ingest_parcels
from areal.plans.transit import ingest as transit
from areal.plans.weather.ingest import ingest_weather
from areal.sources import storage
from tests.support import plain_jobs as plain
from tests.support.awkward import make_timestamp
from tests.support.compare import assert_same_rows, select_columns
from tests.support.stops import Stopped, inject_failure


def test_reload_recovers_from_failure_without_rewriting_other_months(
    source, awkward_data, tmp_path
):
    path = f"{tmp_path}/incidents"
    bootstrap_history(source("incidents"), path)
    unaffected_paths = set(Path(path, "file_year=2023").rglob("*"))

    def reload():
        return ingest_incidents(
            source("incident_files"), source("code_lists"), path, f"{tmp_path}/r"
        )

    with inject_failure(storage, "write_partitions"), pytest.raises(Stopped):
        reload()
    result = reload()
    columns = [*plain.COLUMNS, "agency", "file_year", "file_month"]
    expected = [
        select_columns(row, *columns) for row in plain.reloaded_incidents(awkward_data)
    ]
    assert_same_rows(result.table.select(*columns), expected)
    assert set(Path(path, "file_year=2023").rglob("*")) == unaffected_paths
    assert select_columns(result.figures, "files", "unusable_files") == {
        "files": 19,
        "unusable_files": 11,
    }


def test_ingest_without_usable_files_fails_and_reports_file_statuses(
    spark, source, tmp_path
):
    files = source("incident_files").filter("body IS NULL")
    result = ingest_incidents(
        files, source("code_lists"), f"{tmp_path}/table", f"{tmp_path}/report"
    )
    assert (
        result.failure and result.table.isEmpty() and not (tmp_path / "table").exists()
    )
    statuses = storage.read_table(spark, f"{tmp_path}/report").select("status")
    assert statuses.collect() == [("empty",), ("empty",)]


def test_period_report_prunes_partitions_outside_range(spark, source, tmp_path):
    bootstrap_history(source("incidents"), str(tmp_path))
    next(tmp_path.glob("file_year=2024/file_month=3/*/*.parquet")).write_bytes(
        b"spoilt on purpose"
    )
    report = build_period_report(spark, str(tmp_path), (2023, 12), (2024, 2))
    assert {(row.file_year, row.file_month) for row in report.collect()} == {
        (2023, 12),
        (2024, 1),
    }


def test_upserts_are_order_independent_and_idempotent(
    spark, source, awkward_data, tmp_path
):
    incidents = source("incidents")
    for load_id in ("late", "early", "late"):
        batch_df = incidents.filter((col("file_month") < 6) == (load_id == "early"))
        result = upsert_load(
            batch_df, load_id, f"{tmp_path}/offenses", f"{tmp_path}/side"
        )
    assert_same_rows(result.table, awkward_data.stated("incident_supplement_upsert"))
    null_id_count = incidents.filter("incident_id IS NULL").count()
    assert spark.read.parquet(f"{tmp_path}/side").count() == null_id_count > 0


def test_rejects_land_records_with_missing_source_column(source, tmp_path):
    with pytest.raises(InputError, match="asmtland"):
        ingest_parcels(
            source("land_records").drop("asmtland"),
            source("parcel_shapes"),
            str(tmp_path),
        )


def test_weather_ingest_reports_invalid_input_and_preserves_table_on_failure(
    source, tmp_path
):
    pages = source("weather_pages")
    paths = (f"{tmp_path}/days", f"{tmp_path}/report")
    first = ingest_weather(pages, *paths)
    assert (first.figures["unusable_pages"], first.figures["unusable_records"]) == (
        8,
        7,
    )
    assert (tmp_path / "days/obs_year=2024/obs_month=2").is_dir()
    second = ingest_weather(pages.filter("page_id > 8"), *paths)
    assert second.failure and second.table.count() == first.figures["rows"]


def test_census_ingest_reports_unusable_files_and_missing_counties(source, tmp_path):
    files = source("census_files")
    paths = (f"{tmp_path}/tracts", f"{tmp_path}/report")
    metrics = ingest_census(files, *paths).figures
    assert metrics["unusable_files"] == 7 and metrics["all_counties_present"]
    assert not ingest_census(files.filter("file_id = 1"), *paths).figures[
        "all_counties_present"
    ]


def count_stops_by_fetch_day(spark, output_dir):
    stops = storage.read_table(spark, f"{output_dir}/stops").filter("agency = 'bus'")
    return dict(stops.groupBy(F.day("fetch_date")).count().collect())


def test_feeds_load_incrementally_and_recover_from_failure(
    spark, source, awkward_data, tmp_path
):
    files = source("transit_files")
    output_dir = str(tmp_path)
    is_early = col("fetched_at") < make_timestamp(6, 12)
    transit.ingest_feeds(files.filter(is_early), output_dir)
    assert count_stops_by_fetch_day(spark, output_dir) == {1: 3, 3: 3, 4: 3, 6: 3}

    recorded_count = storage.read_table(spark, f"{output_dir}/deliveries").count()
    with inject_failure(storage, "write_partitions"), pytest.raises(Stopped):
        transit.ingest_feeds(files.filter(~is_early), output_dir)
    assert (
        storage.read_table(spark, f"{output_dir}/deliveries").count() == recorded_count
    )

    statuses = transit.ingest_feeds(files.filter(~is_early), output_dir).table
    assert_same_rows(statuses, awkward_data.stated("transit_ingest"))
    assert count_stops_by_fetch_day(spark, output_dir) == {1: 3, 3: 3, 4: 3, 6: 10}


def test_unchanged_feed_is_skipped_unless_forced(spark, source, tmp_path):
    bus_df = source("transit_files").filter("agency = 'bus'")
    output_dir = str(tmp_path)
    first_df, unchanged_df = (
        bus_df.filter(col("fetched_at") == make_timestamp(day)) for day in (1, 2)
    )
    assert transit.ingest_feeds(first_df, output_dir).figures["stops_rows"] == 3
    assert (
        transit.ingest_feeds(first_df.union(unchanged_df), output_dir).figures["rows"]
        == 0
    )
    assert (
        transit.ingest_feeds(unchanged_df, output_dir, force=True).figures["stops_rows"]
        == 3
    )
    assert count_stops_by_fetch_day(spark, output_dir) == {1: 3, 2: 3}
