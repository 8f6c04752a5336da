"""Ingest daily station observations from saved weather API response pages."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    current_timestamp,
    isnotnull,
    isnull,
    month,
    posexplode,
    when,
    year,
    zeroifnull,
)

from areal.functions.columns import evaluate_once
from areal.functions.dates import parse_iso_date
from areal.functions.json_text import parse_strict_json_array
from areal.functions.text import number
from areal.jobs import Outcome, run_concurrently
from areal.operators.latest import get_latest_per_key
from areal.sources.scratch import scratch_path
from areal.sources.storage import skip_write, write_table
from areal.sources.tables import load_repartitioned

STATION_DAY_KEY = ["station_id", "obs_date"]
MONTH_COLUMNS = ["obs_year", "obs_month"]

# Deduplication order: keep the last record per station and date, without merging fields.
PRECEDENCE = ["fetched_at", "page_id", "position"]

# API field for each column. The API reports degrees Celsius, millimetres and metres per second.
_MEASURES = {
    "tmax_c": "TMAX",
    "tmin_c": "TMIN",
    "tmax_f": "TMAX",
    "tmin_f": "TMIN",
    "prcp": "PRCP",
    "snow": "SNOW",
    "snwd": "SNWD",
    "awnd": "AWND",
}
_FAHRENHEIT_COLUMNS = ("tmax_f", "tmin_f")


def _measure(name: str) -> Column:
    raw_value = col(_MEASURES[name])
    return (raw_value * 9 / 5 + 32 if name in _FAHRENHEIT_COLUMNS else raw_value).alias(
        name
    )


def _parse_records(*keys: str) -> Column:
    fields = ", ".join(f"{key}: string" for key in ("STATION", "DATE", *keys))
    return parse_strict_json_array("body", f"struct<{fields}>")


def _parse_date_if_valid(record: Column) -> Column:
    return when(record["STATION"] != "", parse_iso_date(record["DATE"]))


def observations(pages: DataFrame, measures: Collection[str] = _MEASURES) -> DataFrame:
    """Parse valid records into typed rows with their `PRECEDENCE` columns, without deduplicating.

    Only the requested `measures` are parsed and returned.
    """
    keys = dict.fromkeys(_MEASURES[name] for name in measures)
    records = pages.select(
        "*", posexplode(_parse_records(*keys)).alias("position", "record")
    )
    numbers = {key: number(f"record.{key}") for key in keys}
    typed = records.select(
        "*", evaluate_once(obs_date=_parse_date_if_valid(col("record")), **numbers)
    )
    return typed.filter(isnotnull("obs_date")).select(
        col("record.STATION").alias("station_id"),
        "obs_date",
        year("obs_date").alias("obs_year"),
        month("obs_date").alias("obs_month"),
        *map(_measure, measures),
        "site",
        "station_role",
        *PRECEDENCE,
    )


def get_latest_observations(records: DataFrame) -> DataFrame:
    """Deduplicate `observations`, keeping the latest record per station and date."""
    return get_latest_per_key(records, STATION_DAY_KEY, PRECEDENCE)


def weather_days(pages: DataFrame, measures: Collection[str] = _MEASURES) -> DataFrame:
    """Return one row per station and date, by default in both Celsius and Fahrenheit."""
    return get_latest_observations(observations(pages, measures)).drop(*PRECEDENCE)


def faulty_pages(pages: DataFrame) -> DataFrame:
    """Return pages that are not JSON arrays of objects or that contain invalid records.

    A record is invalid if it lacks a station or a parseable date.
    """

    def is_invalid(record: Column) -> Column:
        return isnull(_parse_date_if_valid(record))

    validated_pages = pages.select(
        "page_id",
        "site",
        "station_role",
        "page_offset",
        "fetched_at",
        evaluate_once(
            unusable_records=array_size(F.filter(_parse_records(), is_invalid))
        ),
    ).withColumn("is_unusable", isnull("unusable_records"))
    return validated_pages.filter("is_unusable OR unusable_records > 0")


def report_faulty_pages(pages: DataFrame, report_path: str) -> dict[str, int]:
    """Write the `faulty_pages` report and return the counts of rejected pages and records."""
    totals = write_table(faulty_pages(pages), report_path).table.agg(
        count_if("is_unusable").alias("unusable_pages"),
        zeroifnull(F.sum("unusable_records")).alias("unusable_records"),
    )
    return totals.first().asDict()


def ingest_weather(pages: DataFrame, path: str, report_path: str) -> Outcome:
    """Overwrite the daily table, partitioned by year and month, unless no records are valid."""
    records = observations(pages)
    latest = get_latest_observations(records).drop(*PRECEDENCE)
    daily = latest.withColumn("ingested_at", current_timestamp())

    def write_daily_table() -> Outcome:
        if records.isEmpty():
            return skip_write(daily, path, "no record was usable")
        return write_table(daily, path, MONTH_COLUMNS)

    outcome, error_counts = run_concurrently(
        pages.sparkSession,
        write_daily_table,
        lambda: report_faulty_pages(pages, report_path),
    )
    return outcome.report("weather ingest", **error_counts)


def load_weather_days(
    spark: SparkSession, data_dir: str, measures: Collection[str]
) -> DataFrame:
    """Load `weather_days` from the source tables in `data_dir`."""
    return weather_days(load_repartitioned(spark, data_dir, "weather_pages"), measures)


def weather_page_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather pages that need refetching because some or all records are invalid."""
    return faulty_pages(load_repartitioned(spark, data_dir, "weather_pages"))


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest weather pages and return the latest typed record per station and date."""
    pages = load_repartitioned(spark, data_dir, "weather_pages")
    output_dir = scratch_path(spark, "weather")
    return ingest_weather(
        pages, f"{output_dir}/days", f"{output_dir}/faulty_pages"
    ).table
