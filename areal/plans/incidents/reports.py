"""Reports on crime volume by type, location and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    dayofweek,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    map_from_entries,
    negative,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from areal.functions.columns import evaluate_once
from areal.functions.dates import hour_of_day, to_month_index, reported_date
from areal.functions.exact import rounded_mean
from areal.jobs import Outcome
from areal.operators.lookup import with_scalar_columns
from areal.operators.ordering import get_top_n
from areal.plans.geography.neighborhoods import with_official_name
from areal.plans.incidents.features import load_crime_features, count_by_crime_type
from areal.plans.incidents.ingest import AGENCY_MONTH_KEY, bootstrap_history
from areal.plans.incidents.rules import (
    MONTH_COLUMNS,
    in_file_months,
    is_counted,
    with_crime_type,
)
from areal.sources.scratch import checkpoint, scratch_path
from areal.sources.storage import read_table, write_table
from areal.sources.tables import load

_WEEKDAYS = (
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
)

# 2**14 registers give a 16 kB HyperLogLog sketch with a standard error below 1%.
_SKETCH_BITS = 14


def build_period_report(
    spark: SparkSession,
    history_path: str,
    first: tuple[int, int],
    last: tuple[int, int],
) -> DataFrame:
    """Return row, distinct ID, firearm and felony counts per agency and month.

    `first` and `last` are inclusive (year, month) bounds. Only partitions in that range are read.
    """
    return (
        read_table(spark, history_path)
        .filter(in_file_months(first, last))
        .groupBy(*AGENCY_MONTH_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("incident_id").alias("distinct_ids"),
            count_if(col("firearm_used") == "Yes").alias("firearm_rows"),
            count_if(col("felony_misd") == "F").alias("felony_rows"),
        )
    )


def build_monthly_sketches(incidents: DataFrame) -> DataFrame:
    """Compute the row count and mergeable HLL sketches of IDs and addresses per file month."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    id_hash = when(isnotnull("incident_id"), xxhash64("incident_id"))
    address_hash = when(isnotnull("address"), xxhash64("agency", "address"))
    return incidents.groupBy(*MONTH_COLUMNS).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(id_hash, _SKETCH_BITS).alias("incidents"),
        hll_sketch_agg(address_hash, _SKETCH_BITS).alias("addresses"),
    )


def write_monthly_sketches(incidents: DataFrame, path: str) -> Outcome:
    """Write the output of `build_monthly_sketches`, which can be rolled up to any longer period."""
    return write_table(build_monthly_sketches(incidents), path).report("month sketches")


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct incidents and addresses per month, per year and overall from sketches."""
    level = when(grouping("file_year") == 1, "all").when(
        grouping("file_month") == 1, "year"
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"distinct_{name}")
        for name in ("incidents", "addresses")
    )
    periods = sketches.rollup(*MONTH_COLUMNS).agg(
        F.sum("row_count").alias("row_count"),
        *estimates,
        level.otherwise("month").alias("period_level"),
    )
    return periods.select("period_level", *periods.columns[:-1])


def incident_period_report(
    spark: SparkSession,
    data_dir: str,
    first: tuple[int, int] = (2024, 11),
    last: tuple[int, int] = (2025, 2),
) -> DataFrame:
    """Report incident metrics per agency for a range of file months from the history table."""
    path = scratch_path(spark, "incidents")
    bootstrap_history(load(spark, data_dir, "incidents"), path)
    return build_period_report(spark, path, first, last)


def distinct_incident_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct incident and address counts per month, per year and overall."""
    incidents = load(spark, data_dir, "incidents")
    return estimate_distinct_counts(
        write_monthly_sketches(incidents, scratch_path(spark, "sketches")).table
    )


def offense_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per offense category, with its crime type, to expose unmapped categories."""
    incidents = load(spark, data_dir, "incidents")
    counts = incidents.groupBy("ucr_category").agg(count("*").alias("row_count"))
    classified = with_crime_type(counts, load(spark, data_dir, "code_lists"))
    type_counts = classified.groupBy("crime_type").agg(F.sum("row_count").alias("rows"))
    totals = type_counts.agg(
        F.sum("rows").alias("all_rows"),
        map_from_entries(collect_list(struct("crime_type", "rows"))).alias("type_rows"),
    )
    row_count = col("row_count")
    return with_scalar_columns(classified, totals).select(
        "ucr_category",
        "crime_type",
        row_count,
        (row_count / col("all_rows")).alias("share"),
        (row_count / try_element_at("type_rows", "crime_type")).alias("share_of_type"),
    )


def monthly_incident_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count region-wide incidents per month and crime type, with the month-over-month change."""
    incidents = load(spark, data_dir, "incidents")
    code_lists = load(spark, data_dir, "code_lists")
    totals = checkpoint(count_by_crime_type(incidents, code_lists, *MONTH_COLUMNS))
    month_index = to_month_index(*MONTH_COLUMNS)
    previous_totals = totals.select(month_index + 1, "total_incidents").toDF(
        "next_month", "previous"
    )
    change = col("total_incidents") - col("previous")
    return totals.join(
        previous_totals, month_index == col("next_month"), "left"
    ).select(*totals.columns, change.alias("change_from_previous"))


def top_incident_neighborhoods(
    spark: SparkSession, data_dir: str, length: int = 15
) -> DataFrame:
    """Return the top neighborhoods by incident count, ranking null names as a single group."""
    counted_incidents = load(spark, data_dir, "incidents").filter(is_counted())
    counts_by_spelling = counted_incidents.groupBy("neighborhood").agg(
        count("incident_id").alias("incidents")
    )
    totals = (
        with_official_name(counts_by_spelling, load(spark, data_dir, "neighborhoods"))
        .groupBy("neighborhood")
        .agg(F.sum("incidents").alias("total_incidents"))
    )
    sort_keys = [negative("total_incidents"), isnull("neighborhood"), "neighborhood"]
    return get_top_n(totals, sort_keys, length)


def flood_crime_watchlist(
    spark: SparkSession, data_dir: str, flood_share_above: float = 0.5, length: int = 10
) -> DataFrame:
    """Return the highest-crime neighborhoods whose flood zone share exceeds `flood_share_above`."""
    income = F.max("median_income")
    flood_prone = (
        load_crime_features(spark, data_dir)
        .filter(col("flood_zone_pct") > flood_share_above)
        .groupBy("neighborhood")
        .agg(
            F.max("flood_zone_pct").alias("flood_zone_pct"),
            rounded_mean("total_incidents", 1).alias("avg_monthly_incidents"),
            rounded_mean("violent_crime_pct", 4).alias("avg_violent_pct"),
            when(income > 0, F.round(income)).alias("median_income"),
        )
    )
    return get_top_n(
        flood_prone, [negative("avg_monthly_incidents"), "neighborhood"], length
    )


def incident_weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents with a valid date by crime type and hour of day, pivoted by weekday."""
    counted_incidents = load(spark, data_dir, "incidents").filter(is_counted())
    incident_times = with_crime_type(
        counted_incidents, load(spark, data_dir, "code_lists")
    ).select(
        "crime_type",
        hour_of_day("occurred_time").alias("hour_of_day"),
        evaluate_once(weekday=dayofweek(reported_date("occurred_date"))),
    )
    weekday_counts = (
        count_if(col("weekday") == day_number).alias(day_name)
        for day_number, day_name in enumerate(_WEEKDAYS, start=1)
    )
    return (
        incident_times.filter(isnotnull("weekday"))
        .groupBy("crime_type", "hour_of_day")
        .agg(*weekday_counts, count("*").alias("row_count"))
    )
