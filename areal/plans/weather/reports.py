"""Weather reports: summaries, gap-filled time series, heat waves and joins with crime data.

Each window partition has at most one row per calendar day for a station or site, so its size is
bounded by the date range regardless of how many records the station reported.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    day,
    explode,
    expr,
    isnotnull,
    last_day,
    lead,
    least,
    lit,
    month,
    months_between,
    row_number,
    sequence,
    trunc,
    unix_date,
    when,
    year,
    zeroifnull,
)

from areal.functions.columns import evaluate_once, coalesce_zero
from areal.functions.dates import reported_date
from areal.functions.exact import rounded_mean, rounded_sum
from areal.operators.profiling import aggregate_with_grand_total
from areal.plans.incidents.rules import is_counted, with_crime_type
from areal.plans.weather.ingest import load_weather_days
from areal.sources.tables import load

# Measures that can be filled from a helper station, mapped to the columns recording their source.
_FILL_SOURCE_COLUMNS = {
    "tmax_c": "tmax_source",
    "tmin_c": "tmin_source",
    "prcp": "prcp_source",
}
_STATION_ROLES = ("main", "helper")

_TEMPERATURE_COLUMNS = ("tmax_c", "tmin_c", "tmax_f", "tmin_f")


def summarize_stations(daily: DataFrame) -> DataFrame:
    """Aggregate temperature, rain and snow per station, plus a grand total (null `station_id`)."""
    return aggregate_with_grand_total(
        daily,
        "station_id",
        count("obs_date").alias("day_count"),
        *(rounded_mean(name, 2).alias(f"avg_{name}") for name in _TEMPERATURE_COLUMNS),
        rounded_mean("prcp", 2).alias("avg_prcp_mm"),
        F.round(F.max("prcp"), 2).alias("max_prcp_mm"),
        F.round(F.max("snow"), 2).alias("max_snow_mm"),
        rounded_sum("snow", 2).alias("total_snow_mm"),
    ).drop("is_total")


def fill_daily_gaps(daily: DataFrame) -> DataFrame:
    """Build each site's daily series over its main station's date range, filled from helpers."""
    role_col = col("station_role")
    per_day = (
        daily.filter(role_col.isin(*_STATION_ROLES))
        .groupBy("site", "obs_date")
        .agg(
            F.max(when(role_col == "main", col("obs_date"))).alias("main_date"),
            *(
                avg(when(role_col == role, col(measure))).alias(f"{role}_{measure}")
                for measure in _FILL_SOURCE_COLUMNS
                for role in _STATION_ROLES
            ),
        )
    )
    # Build a date spine by exploding each observed date into itself and the missing dates after it.
    site_window = Window.partitionBy("site")
    gap_end = date_sub(lead("obs_date").over(site_window.orderBy("obs_date")), 1)
    start = F.min("main_date").over(site_window)
    end = F.max("main_date").over(site_window)
    date_spine = (
        per_day.withColumns({"first": start, "until": least(gap_end, end)})
        .filter("obs_date BETWEEN first AND until")
        .withColumn("day", explode(sequence("obs_date", "until")))
    )
    is_observed = col("day") == col("obs_date")
    values, sources = [], []
    for measure, source_column in _FILL_SOURCE_COLUMNS.items():
        main, helper = (
            when(is_observed, col(f"{role}_{measure}")) for role in _STATION_ROLES
        )
        values.append(coalesce(main, helper).alias(measure))
        source_role = when(isnotnull(main), "main").when(isnotnull(helper), "helper")
        sources.append(source_role.otherwise("none").alias(source_column))
    return date_spine.select("site", col("day").alias("obs_date"), *values, *sources)


def find_heat_waves(
    daily: DataFrame, min_tmax_f: float = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive hot days per station; a missing day ends a run."""
    hot_day_rank = row_number().over(
        Window.partitionBy("station_id").orderBy("obs_date")
    )
    return (
        daily.filter(col("tmax_f") >= min_tmax_f)
        .withColumn("run", unix_date("obs_date") - hot_day_rank)
        .groupBy("station_id", "run")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").cast("int").alias("day_count"),
            F.max("tmax_f").alias("peak_tmax_f"),
        )
        .filter(col("day_count") >= min_days)
        .drop("run")
    )


def join_daily_incidents(
    daily: DataFrame, incidents: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Join region-wide weather averages with incident counts for each date with weather data."""
    weather = daily.groupBy("obs_date").agg(
        count("*").alias("station_count"),
        avg("tmax_f").alias("mean_tmax_f"),
        avg("prcp").alias("mean_prcp_mm"),
    )
    incident_counts = (
        with_crime_type(incidents.filter(is_counted()), code_lists)
        .select("crime_type", evaluate_once(obs_date=reported_date("occurred_date")))
        .groupBy("obs_date")
        .agg(
            count("*").alias("incident_count"),
            count_if(col("crime_type") == "violent").alias("violent_count"),
        )
    )
    return weather.join(incident_counts, "obs_date", "left").select(
        *weather.columns,
        coalesce_zero("incident_count"),
        coalesce_zero("violent_count"),
    )


def weather_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperature, rain and snow per weather station and across all stations."""
    return summarize_stations(
        load_weather_days(spark, data_dir, [*_TEMPERATURE_COLUMNS, "prcp", "snow"])
    )


def weather_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reported, missing and measured days for every month in each station's date range."""
    count_columns = {
        "day_count": "obs_date",
        "days_with_tmax": "tmax_c",
        "days_with_prcp": "prcp",
    }
    monthly_counts = (
        load_weather_days(spark, data_dir, ["tmax_c", "prcp"])
        .groupBy("station_id", trunc("obs_date", "month").alias("first_day"))
        .agg(*(count(column).alias(name) for name, column in count_columns.items()))
    )
    # Add zero-count rows for missing months between each reported month and the next.
    next_reported = lead("first_day").over(
        Window.partitionBy("station_id").orderBy("first_day")
    )
    gap_months = zeroifnull(months_between(next_reported, "first_day").cast("int") - 1)
    months = (
        monthly_counts.withColumn("silent", gap_months)
        .withColumn("later", explode(sequence(lit(0), "silent")))
        .withColumns(
            {name: expr(f"IF(later = 0, {name}, 0)") for name in count_columns}
        )
        .withColumn("last_day", last_day(add_months("first_day", "later")))
    )
    return months.select(
        "station_id",
        year("last_day").alias("obs_year"),
        month("last_day").alias("obs_month"),
        "day_count",
        (day("last_day") - col("day_count")).alias("missing_days"),
        "days_with_tmax",
        "days_with_prcp",
    )


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's complete daily series, filling main station gaps from helper stations."""
    return fill_daily_gaps(load_weather_days(spark, data_dir, _FILL_SOURCE_COLUMNS))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's runs of three or more days at or above 90 degrees Fahrenheit."""
    return find_heat_waves(load_weather_days(spark, data_dir, ["tmax_f"]))


def weather_incident_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily incident counts with region-wide temperature and precipitation."""
    incidents = load(spark, data_dir, "incidents")
    code_lists = load(spark, data_dir, "code_lists")
    daily = load_weather_days(spark, data_dir, ["tmax_f", "prcp"])
    return join_daily_incidents(daily, incidents, code_lists)
