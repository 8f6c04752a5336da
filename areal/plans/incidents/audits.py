"""Data quality audits that report which records the crime metrics exclude, and why."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    month,
    regexp_replace,
    when,
    year,
)

from areal.functions.columns import coalesce_zero
from areal.functions.dates import to_month_index, reported_date
from areal.functions.text import folded_name
from areal.operators.fuzzy import fuzzy_match_names
from areal.operators.lookup import join_lookup
from areal.plans.geography.neighborhoods import is_residential
from areal.plans.incidents.features import load_crime_features, load_crime_months
from areal.plans.incidents.rules import (
    MONTH_COLUMNS,
    is_counted,
    is_non_crime,
    is_unfounded,
)
from areal.sources.scratch import checkpoint
from areal.sources.tables import load


def suggest_official_names(incidents: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Suggest the closest official name for each name that is not official or a known spelling.

    Matching ignores case, whitespace and punctuation, and allows an edit distance of one.
    """
    valid_spellings = array_append(coalesce("spellings", array()), col("nhd_name"))
    known_names = neighborhoods.select(
        explode(valid_spellings).alias("raw_name"), lit(True).alias("known")
    )
    unknown_names = checkpoint(
        incidents.groupBy(col("neighborhood").alias("raw_name"))
        .agg(count("*").alias("row_count"))
        # An anti join would be pushed below the aggregation and run on every incident row.
        .join(known_names, "raw_name", "left")
        .filter("raw_name IS NOT NULL AND known IS NULL")
        .select("raw_name", "row_count", folded_name("raw_name").alias("text"))
    )
    official_names = neighborhoods.select(
        folded_name("nhd_name").alias("text"), col("nhd_name").alias("name")
    )
    matches = fuzzy_match_names(unknown_names.filter(col("text") != ""), official_names)
    return join_lookup(unknown_names, matches, "text").select(
        "raw_name",
        "row_count",
        col("name").alias("suggested_name"),
        "edit_distance",
        coalesce_zero("candidate_count"),
    )


def name_fix_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an official neighborhood name for each unmapped spelling in the police data."""
    incidents = load(spark, data_dir, "incidents")
    return suggest_official_names(incidents, load(spark, data_dir, "neighborhoods"))


def unparsed_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable date strings by pattern to help detect new date formats."""
    incidents = load(spark, data_dir, "incidents")
    total_rows = incidents.agg(count("*")).scalar()
    date_pattern = regexp_replace("occurred_date", "[0-9]", "9").alias("date_shape")
    return (
        incidents.filter(isnull(reported_date("occurred_date")))
        .groupBy("occurred_date")
        .count()
        .groupBy(date_pattern)
        .agg(
            F.sum("count").alias("row_count"),
            count("occurred_date").alias("distinct_values"),
            F.min("occurred_date").alias("example"),
        )
        .withColumn("share", col("row_count") / total_rows)
    )


def incident_filter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incident rows retained, and those filtered as unfounded or non-crime, per month."""
    return (
        load(spark, data_dir, "incidents")
        .groupBy(*MONTH_COLUMNS)
        .agg(
            count("*").alias("total_rows"),
            count_if(is_unfounded()).alias("unfounded_rows"),
            count_if(is_non_crime() & ~is_unfounded()).alias("non_crime_rows"),
            count_if(is_counted()).alias("kept_rows"),
            count_if(is_counted() & isnull("incident_id")).alias("kept_without_id"),
        )
    )


def late_report_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's distribution of reporting lag, from offense month to file month."""
    lag_months = to_month_index(*MONTH_COLUMNS) - to_month_index(
        year("date"), month("date")
    )
    lag_counts = (
        load(spark, data_dir, "incidents")
        .withColumn("date", reported_date("occurred_date"))
        .groupBy("agency", lag_months.try_cast("int").alias("lag_months"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("is_supplemented") == "Yes").alias("supplement_rows"),
        )
    )
    # Each window partition has one row per lag value, regardless of the agency's incident volume.
    agency_window = Window.partitionBy("agency")
    dated_count = F.sum(when(isnotnull("lag_months"), col("row_count")))
    share = dated_count.over(
        agency_window.orderBy(asc_nulls_first("lag_months"))
    ) / dated_count.over(agency_window)
    return lag_counts.withColumn("cumulative_share", share)


def sheet_match_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count names and incidents per month with and without a valid income from the sheet.

    A spike in the unmatched counts indicates a spelling change in the police data.
    """
    is_matched = (col("median_income") > 0).eqNullSafe(True)
    agg_exprs = []
    for prefix, condition in (("matched", is_matched), ("unmatched", ~is_matched)):
        incident_count = when(condition, col("total_incidents")).otherwise(0)
        agg_exprs.append(count_if(condition).alias(f"{prefix}_names"))
        agg_exprs.append(F.sum(incident_count).alias(f"{prefix}_incidents"))
    return load_crime_features(spark, data_dir).groupBy(*MONTH_COLUMNS).agg(*agg_exprs)


def unmatched_neighborhood_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List names in the crime table with no valid income, with the reason and incident count."""
    name_totals = (
        load_crime_months(spark, data_dir)
        .groupBy("neighborhood")
        .agg(
            count("*").alias("month_rows"),
            F.sum("total_incidents").alias("total_incidents"),
        )
    )
    join_key = col("nhd_name").alias("neighborhood")
    sheet = load(spark, data_dir, "neighborhood_sheet").select(
        join_key, "income", lit(True).alias("in_sheet")
    )
    land_uses = load(spark, data_dir, "neighborhoods").select(join_key, "land_use")
    reason = (
        when(isnull("neighborhood"), "no_name")
        .when(col("in_sheet"), "bad_income")
        .when(isnull("land_use"), "unknown_name")
        .when(~is_residential(), "non_residential")
        .otherwise("not_in_sheet")
    )
    return (
        name_totals.join(sheet, "neighborhood", "left")
        .filter("income IS NULL OR income <= 0")
        .join(land_uses, "neighborhood", "left")
        .select("neighborhood", reason.alias("reason"), "month_rows", "total_incidents")
    )
