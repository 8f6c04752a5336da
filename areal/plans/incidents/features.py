"""Aggregate crime counts by neighborhood and month and enrich them with neighborhood metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lit,
    sequence,
    try_divide,
)

from areal.functions.columns import coalesce_zero
from areal.functions.dates import to_month_index, reported_date, from_month_index
from areal.functions.exact import rounded_ratio
from areal.jobs import Outcome, log, run_concurrently
from areal.operators.lookup import with_scalar_columns
from areal.plans.geography.census import load_census
from areal.plans.geography.metrics import (
    neighborhood_population,
    aggregate_tract_incomes,
)
from areal.plans.geography.neighborhoods import residential, with_official_name
from areal.plans.geography.overlay import load_overlay
from areal.plans.incidents.rules import (
    CRIME_TYPES,
    MONTH_COLUMNS,
    is_counted,
    with_crime_type,
)
from areal.sources.scratch import scratch_path
from areal.sources.storage import table_exists, read_table, write_table
from areal.sources.tables import load, load_if_present, source_path

GRAIN = ["neighborhood", *MONTH_COLUMNS]
COUNT_COLUMNS = [
    "total_incidents",
    *(f"{crime_type}_count" for crime_type in CRIME_TYPES),
]

# Maps neighborhood sheet columns to their names in the crime table.
_SHEET_METRICS = {
    "income": "median_income",
    "housing_cost_burden_ratio": "housing_cost_burden",
    "flood_zone_pct": "flood_zone_pct",
}


def count_by_crime_type(
    incidents: DataFrame, code_lists: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute `COUNT_COLUMNS` for `is_counted` rows. Null IDs count by type, not in the total."""
    type_counts = (
        count_if(col("crime_type") == crime_type).alias(f"{crime_type}_count")
        for crime_type in CRIME_TYPES
    )
    classified = with_crime_type(incidents.filter(is_counted()), code_lists)
    return classified.groupBy(*group_cols).agg(
        count("incident_id").alias("total_incidents"), *type_counts
    )


def sum_monthly_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum partial counts per neighborhood and month, and add the violent crime share."""
    totals = partial_counts.groupBy(*GRAIN).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    violent_share = rounded_ratio("violent_count", "total_incidents", 4)
    return totals.withColumn("violent_crime_pct", violent_share)


def crime_months(
    incidents: DataFrame, code_lists: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Return counts by type and the violent share per official neighborhood name and file month.

    Rows are pre-aggregated by raw spelling, so name normalization processes one row per spelling
    and month rather than every incident in a high-volume neighborhood.
    """
    counts_by_spelling = count_by_crime_type(incidents, code_lists, *GRAIN)
    return sum_monthly_counts(with_official_name(counts_by_spelling, neighborhoods))


def with_sheet_metrics(monthly_counts: DataFrame, sheet: DataFrame | None) -> DataFrame:
    """Add the sheet's income, housing cost burden and flood share; null if unmatched or no sheet.

    The sheet has no population data, so `population` and `crime_rate_per_1000` are always null
    here; see `with_rates`.
    """
    if sheet is None:
        enriched = monthly_counts.withColumns(
            dict.fromkeys(_SHEET_METRICS.values(), lit(None).cast("double"))
        )
    else:
        metrics = sheet.select("nhd_name", *_SHEET_METRICS)
        renamed = metrics.toDF("neighborhood", *_SHEET_METRICS.values())
        enriched = monthly_counts.join(renamed, "neighborhood", "left")
    return enriched.withColumns(
        {
            "population": lit(None).cast("int"),
            "crime_rate_per_1000": lit(None).cast("double"),
        }
    )


def _join_metrics(monthly_counts: DataFrame, metrics: DataFrame) -> DataFrame:
    renamed = metrics.withColumnRenamed("neighborhood_name", "neighborhood")
    return monthly_counts.join(renamed, "neighborhood", "left")


def with_rates(monthly_counts: DataFrame, populations: DataFrame) -> DataFrame:
    """Add `population` and rates per 1,000 residents (null if population is unknown or zero)."""
    rate_cols = {
        "crime_rate_per_1000": "total_incidents",
        "violent_rate_per_1000": "violent_count",
    }
    return _join_metrics(
        monthly_counts, populations.select("neighborhood_name", "population")
    ).withColumns(
        {
            rate_col: try_divide(count_col, "population") * 1000
            for rate_col, count_col in rate_cols.items()
        }
    )


def fill_missing_months(
    monthly_counts: DataFrame, incidents: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Return one row per residential neighborhood and month, from the first to the last file month.

    Includes `total_incidents` and `violent_count` (zero where `monthly_counts` has no row), the
    `month` index from `to_month_index`, and the `first_month` and `last_month` of the range.
    """
    month_index = to_month_index(*MONTH_COLUMNS)
    bounds = incidents.agg(
        F.min(month_index).alias("first_month"), F.max(month_index).alias("last_month")
    )
    names = residential(neighborhoods).select(col("nhd_name").alias("neighborhood"))
    grid = with_scalar_columns(names, bounds).withColumn(
        "month", explode(sequence(*bounds.columns))
    )
    date_spine = grid.withColumns(
        dict(zip(MONTH_COLUMNS, from_month_index("month"), strict=True))
    )
    return date_spine.join(monthly_counts, GRAIN, "left").select(
        *date_spine.columns,
        coalesce_zero("total_incidents"),
        coalesce_zero("violent_count"),
    )


def with_trailing_metrics(series: DataFrame) -> DataFrame:
    """Compute trailing 12-month metrics and year-over-year change from `fill_missing_months`."""
    ordered_window = Window.partitionBy("neighborhood").orderBy("month")
    trailing_window = ordered_window.rowsBetween(-11, Window.currentRow)
    total = col("total_incidents")
    violent = col("violent_count")
    return series.select(
        *GRAIN,
        total,
        violent,
        avg(total).over(trailing_window).alias("trailing_mean"),
        try_divide(
            F.sum(violent).over(trailing_window), F.sum(total).over(trailing_window)
        ).alias("trailing_violent_share"),
        (total - lag(total, 12).over(ordered_window)).alias("change_from_year_before"),
    )


def _collect_input_metrics(incidents: DataFrame) -> dict[str, int]:
    row_count = count("*")
    parsed_count = count(reported_date("occurred_date"))
    retained_count = count_if(is_counted())
    metrics = incidents.agg(
        parsed_count.alias("parsed_dates"),
        (row_count - parsed_count).alias("unparsed_dates"),
        retained_count.alias("kept_incidents"),
        (row_count - retained_count).alias("removed_incidents"),
    )
    return metrics.first().asDict()


def build_crime_features(
    incident_path: str,
    output_path: str,
    code_lists: DataFrame,
    neighborhoods: DataFrame,
    sheet: DataFrame | None = None,
) -> Outcome:
    """Build the crime table from `incident_path` and write it partitioned by year and month."""
    spark = neighborhoods.sparkSession
    if sheet is None:
        log.warning(
            "there is no neighborhood sheet, so the crime table is not enriched"
        )
    incidents = read_table(spark, incident_path)
    features = with_sheet_metrics(
        crime_months(incidents, code_lists, neighborhoods), sheet
    )
    is_matched = isnotnull(coalesce(*_SHEET_METRICS.values()))
    outcome, input_metrics = run_concurrently(
        spark,
        lambda: write_table(
            features,
            output_path,
            MONTH_COLUMNS,
            with_sheet=is_matched,
            without_sheet=~is_matched,
        ),
        lambda: _collect_input_metrics(incidents),
    )
    return outcome.report("crime features", **input_metrics)


def build_crime_income(
    incident_path: str,
    output_path: str,
    code_lists: DataFrame,
    neighborhoods: DataFrame,
    census_path: str | None = None,
    overlay_path: str | None = None,
) -> Outcome:
    """Write the crime table, enriched with income if both the census and overlay tables exist."""
    spark = neighborhoods.sparkSession
    monthly_counts = crime_months(
        read_table(spark, incident_path), code_lists, neighborhoods
    )
    if all(path and table_exists(spark, path) for path in (overlay_path, census_path)):
        incomes = aggregate_tract_incomes(
            read_table(spark, overlay_path), read_table(spark, census_path)
        )
        enriched = _join_metrics(monthly_counts, incomes)
    else:
        log.warning(
            "the census or the overlay is missing, so the crime table is not enriched"
        )
        enriched = monthly_counts.withColumns(
            {
                "median_income_weighted": lit(None).cast("double"),
                "tract_count": lit(None).cast("long"),
            }
        )
    outcome = write_table(
        enriched, output_path, with_income=isnotnull("median_income_weighted")
    )
    return outcome.report("crime and income")


def _load_lookups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "code_lists"), load(spark, data_dir, "neighborhoods")


def load_crime_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `crime_months` from the source tables in `data_dir`."""
    return crime_months(
        load(spark, data_dir, "incidents"), *_load_lookups(spark, data_dir)
    )


def load_crime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the crime table from the source tables in `data_dir` without writing it."""
    sheet = load_if_present(spark, data_dir, "neighborhood_sheet")
    return with_sheet_metrics(load_crime_months(spark, data_dir), sheet)


def load_filled_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the `fill_missing_months` series from the source tables in `data_dir`."""
    return fill_missing_months(
        load_crime_months(spark, data_dir),
        load(spark, data_dir, "incidents"),
        load(spark, data_dir, "neighborhoods"),
    )


def crime_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crime counts by type per neighborhood and month, with neighborhood sheet metrics."""
    return build_crime_features(
        source_path(data_dir, "incidents"),
        scratch_path(spark, "crime"),
        *_load_lookups(spark, data_dir),
        load_if_present(spark, data_dir, "neighborhood_sheet"),
    ).table


def crime_month_tract_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crime counts by type per neighborhood and month, with weighted census tract income."""
    scratch_dir = scratch_path(spark, "crime")
    census_path = f"{scratch_dir}/census"
    overlay_path = f"{scratch_dir}/overlay"
    run_concurrently(
        spark,
        lambda: write_table(load_census(spark, data_dir), census_path),
        lambda: write_table(load_overlay(spark, data_dir), overlay_path),
    )
    return build_crime_income(
        source_path(data_dir, "incidents"),
        f"{scratch_dir}/months",
        *_load_lookups(spark, data_dir),
        census_path,
        overlay_path,
    ).table


def crime_rate_per_1000(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly incidents per 1,000 residents, apportioning population from census tracts."""
    monthly_counts = load_crime_months(spark, data_dir).select(
        *GRAIN, "total_incidents", "violent_count"
    )
    return with_rates(monthly_counts, neighborhood_population(spark, data_dir))


def crime_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly crime per residential neighborhood, with trailing metrics."""
    return with_trailing_metrics(load_filled_months(spark, data_dir))
