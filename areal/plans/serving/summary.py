"""Neighborhood summary: a wide table of crime, parcel, census and weather metrics."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from areal.functions.exact import rounded_mean, rounded_ratio, rounded_sum
from areal.jobs import Outcome, run_concurrently
from areal.operators.lookup import with_scalar_columns
from areal.plans.incidents.features import load_crime_features
from areal.plans.parcels.features import load_parcel_features
from areal.plans.weather.ingest import load_weather_days
from areal.sources.scratch import checkpoint, scratch_path
from areal.sources.storage import read_table, write_table

_CENSUS_METRICS = ("median_income", "housing_cost_burden", "flood_zone_pct")
_WEATHER_MEASURES = ("tmax_f", "tmin_f", "prcp", "snow")


def build_neighborhood_profiles(
    crime_features: DataFrame, parcel_features: DataFrame, pooled_share: bool = False
) -> DataFrame:
    """Build the summary, excluding weather, for each neighborhood with a positive median income.

    Averages cover only months with incidents, and monthly violent shares are weighted equally.
    With `pooled_share`, the violent share is computed from the totals across all months instead.
    """
    incident_count = F.sum("total_incidents")
    month_count = count("*")
    violent_share = rounded_mean("violent_crime_pct", 4)
    if pooled_share:
        violent_share = rounded_ratio(F.sum("violent_count"), incident_count, 4)
    crime = (
        crime_features.filter(isnotnull("neighborhood") & (col("median_income") > 0))
        .groupBy("neighborhood")
        .agg(
            incident_count.alias("total_incidents"),
            *(
                F.sum(f"{crime_type}_count").alias(f"total_{crime_type}")
                for crime_type in ("violent", "property", "drug")
            ),
            rounded_ratio(incident_count, month_count, 1).alias(
                "avg_monthly_incidents"
            ),
            violent_share.alias("avg_violent_pct"),
            month_count.alias("months_of_data"),
            # Census metrics are constant across a neighborhood's months, so max returns that value.
            *(F.max(name).alias(name) for name in _CENSUS_METRICS),
        )
    )
    parcels = parcel_features.withColumnRenamed("neighborhood_name", "neighborhood")
    joined = crime.join(parcels.drop("neighborhood_id"), "neighborhood", "left")
    non_census_cols = [name for name in joined.columns if name not in _CENSUS_METRICS]
    return joined.select(*non_census_cols, *_CENSUS_METRICS)


def summarize_regional_weather(
    weather_days: DataFrame, stations: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate daily weather into one row across the given `stations` (all by default)."""
    if stations is not None:
        weather_days = weather_days.filter(col("station_id").isin(list(stations)))
    return weather_days.agg(
        rounded_mean("tmax_f", 1).alias("avg_high_temp_f"),
        rounded_mean("tmin_f", 1).alias("avg_low_temp_f"),
        rounded_mean("prcp", 2).alias("avg_daily_precip_mm"),
        rounded_sum("snow", 0).alias("total_snowfall_mm"),
        F.round(F.max("prcp"), 2).alias("max_single_day_precip_mm"),
    )


def summarize(
    crime_features: DataFrame,
    parcel_features: DataFrame,
    weather_days: DataFrame,
    pooled_share: bool = False,
    stations: Sequence[str] | None = None,
) -> DataFrame:
    """Build the neighborhood profiles and add the regional weather metrics to each row."""
    profiles = build_neighborhood_profiles(
        crime_features, parcel_features, pooled_share
    )
    return with_scalar_columns(
        profiles, summarize_regional_weather(weather_days, stations)
    )


def build_summary(
    spark: SparkSession,
    crime_path: str,
    parcel_path: str,
    weather_path: str,
    path: str,
    **options,
) -> Outcome:
    """Overwrite the summary from the three stored tables, passing `options` to `summarize`."""
    inputs = (
        read_table(spark, input_path)
        for input_path in (crime_path, parcel_path, weather_path)
    )
    return write_table(summarize(*inputs, **options), path).report(
        "neighborhood summary"
    )


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the neighborhood profiles from `data_dir` and checkpoint them for reuse."""
    crime = load_crime_features(spark, data_dir)
    parcels = load_parcel_features(spark, data_dir)
    return checkpoint(build_neighborhood_profiles(crime, parcels))


def load_regional_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regional weather metrics from `data_dir` and checkpoint them for reuse."""
    return checkpoint(
        summarize_regional_weather(
            load_weather_days(spark, data_dir, _WEATHER_MEASURES)
        )
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary from `data_dir`, checkpointing the profiles and weather for reuse."""
    profiles, weather = run_concurrently(
        spark,
        lambda: load_profiles(spark, data_dir),
        lambda: load_regional_weather(spark, data_dir),
    )
    return with_scalar_columns(profiles, weather)


def load_lazy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary for `data_dir` as a single lazy plan, for callers that read it once."""
    return summarize(
        load_crime_features(spark, data_dir),
        load_parcel_features(spark, data_dir),
        load_weather_days(spark, data_dir, _WEATHER_MEASURES),
    )


def neighborhood_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per neighborhood with its crime, parcel, census and weather metrics."""
    scratch_dir = scratch_path(spark, "summary")
    loaders_by_path = {
        f"{scratch_dir}/crime": load_crime_features,
        f"{scratch_dir}/parcels": load_parcel_features,
        f"{scratch_dir}/weather": partial(
            load_weather_days, measures=_WEATHER_MEASURES
        ),
    }

    def write_input(path: str) -> Outcome:
        return write_table(loaders_by_path[path](spark, data_dir), path)

    run_concurrently(spark, *(partial(write_input, path) for path in loaders_by_path))
    return build_summary(spark, *loaders_by_path, f"{scratch_dir}/neighborhoods").table
