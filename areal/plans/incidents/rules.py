"""Shared incident definitions: columns, row filters and crime type classification."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, dayofweek, lit

from areal.functions.dates import reported_date
from areal.plans.geography.neighborhoods import with_official_name
from areal.sources.tables import load

# Canonical incident columns, regardless of the source file's schema version.
COLUMNS = (
    "incident_id",
    "occurred_date",
    "occurred_time",
    "address",
    "address_secondary",
    "district",
    "neighborhood",
    "ward",
    "longitude",
    "latitude",
    "crime_code",
    "crime_description",
    "ucr_category",
    "is_crime",
    "is_unfounded",
    "firearm_used",
    "felony_misd",
    "is_supplemented",
)
COORDINATE_COLUMNS = ("longitude", "latitude")

# The month of the source file, which may differ from the month of the offense.
MONTH_COLUMNS = ("file_year", "file_month")

CRIME_TYPES = ("violent", "property", "drug", "other")


def is_unfounded() -> Column:
    """Return whether the police marked the report as unfounded; false if the flag is null."""
    return col("is_unfounded").eqNullSafe("1")


def is_non_crime() -> Column:
    """Return whether the report is marked as a non-crime; false if the flag is null."""
    return col("is_crime").eqNullSafe("0")


def is_counted() -> Column:
    """Return whether a row counts toward crime metrics. Newer files lack both flags and pass."""
    return ~(is_unfounded() | is_non_crime())


def in_file_months(start: tuple[int, int], end: tuple[int, int]) -> Column:
    """Return whether the file's (year, month) is between `start` and `end`, inclusive.

    Uses simple comparisons to allow partition pruning and predicate pushdown to row groups.
    """
    year, month = map(col, MONTH_COLUMNS)
    on_or_after_start = (year > start[0]) | ((year == start[0]) & (month >= start[1]))
    on_or_before_end = (year < end[0]) | ((year == end[0]) & (month <= end[1]))
    return on_or_after_start & on_or_before_end


def get_code_list(code_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the `code` and `mapped_to` pairs of the given code list."""
    return code_lists.filter(col("list_name") == list_name).select("code", "mapped_to")


def with_crime_type(df: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Add `crime_type` by looking up `ucr_category` in the offense list, defaulting to `other`."""
    crime_types = get_code_list(code_lists, "offense").toDF(
        "ucr_category", "crime_type"
    )
    return df.join(crime_types, "ucr_category", "left").select(
        *df.columns, coalesce("crime_type", lit("other")).alias("crime_type")
    )


def standardize_incidents(
    incidents: DataFrame, code_lists: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Add `occurred_date_iso`, `day_of_week`, `crime_type` and the official neighborhood name.

    No rows are filtered out. `day_of_week` ranges from 1 (Sunday) to 7 (Saturday).
    """
    enriched = with_official_name(with_crime_type(incidents, code_lists), neighborhoods)
    return enriched.withColumn("date", reported_date("occurred_date")).select(
        *enriched.columns,
        col("date").cast("string").alias("occurred_date_iso"),
        dayofweek("date").alias("day_of_week"),
    )


def incident_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every incident with its ISO date, weekday, crime type and official neighborhood."""
    tables = (
        load(spark, data_dir, name)
        for name in ("incidents", "code_lists", "neighborhoods")
    )
    return standardize_incidents(*tables).select(
        "incident_id",
        "occurred_date",
        "occurred_date_iso",
        "day_of_week",
        "ucr_category",
        "crime_type",
        "neighborhood",
    )
