"""Parse tract-level census estimates from saved API responses that each start with a header row."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    posexplode,
    transform,
    try_divide,
    when,
)

from areal.functions.columns import evaluate_once
from areal.functions.json_text import parse_strict_json_array
from areal.functions.text import number
from areal.jobs import Outcome, log, run_concurrently
from areal.operators.latest import get_latest_per_key
from areal.plans.geography.region import COUNTIES
from areal.sources.scratch import scratch_path
from areal.sources.storage import write_table
from areal.sources.tables import load

# Census variables: median household income, population, renter households, and the four brackets
# of renters who pay 30 percent of their income or more.
INCOME = "B19013_001E"
POPULATION = "B01001_001E"
RENTERS = "B25070_001E"
BURDENED_RENTERS = ("B25070_007E", "B25070_008E", "B25070_009E", "B25070_010E")

_COLUMNS = (
    "NAME",
    "state",
    "county",
    "tract",
    INCOME,
    POPULATION,
    RENTERS,
    *BURDENED_RENTERS,
)


def _parse_body() -> Column:
    return parse_strict_json_array("body", "array<string>")


def _parse_estimate(name: str) -> Column:
    """Parse an estimate, converting the API's negative missing-value sentinels to null."""
    value = number(name)
    return when(value >= 0, value)


def parse_census_rows(census_files: DataFrame) -> DataFrame:
    """Parse the data rows of all valid files, extracting the relevant columns as strings."""
    parsed_files = census_files.select(
        "file_id", "fetched_at", evaluate_once(grid=_parse_body())
    )
    header = get("grid", 0)
    column_indices = transform(
        lit(list(_COLUMNS)), lambda name: array_position(header, name) - 1
    )
    rows = parsed_files.withColumns(
        {"header": header, "places": column_indices.cast("array<int>")}
    ).select(
        "file_id",
        "fetched_at",
        "header",
        "places",
        posexplode("grid").alias("position", "cells"),
    )
    # Concatenated responses contain repeated header rows.
    return rows.filter("size(cells) = size(header) AND cells != header").select(
        "file_id",
        "fetched_at",
        "position",
        *(
            get("cells", get("places", i)).alias(name)
            for i, name in enumerate(_COLUMNS)
        ),
    )


def get_latest_tract_estimates(
    census_files: DataFrame, counties: Sequence[str] = COUNTIES
) -> DataFrame:
    """Return the latest estimates and rent burden ratio for each tract in `counties`."""
    rows = (
        parse_census_rows(census_files)
        .withColumn("geoid", concat("state", "county", "tract"))
        .filter(col("county").isin(*counties) & isnotnull("geoid"))
    )
    burdened_renters = reduce(operator.add, map(_parse_estimate, BURDENED_RENTERS))
    return get_latest_per_key(
        rows, ["geoid"], ["fetched_at", "file_id", "position"]
    ).select(
        "geoid",
        "county",
        col("NAME").alias("tract_name"),
        nullifzero(_parse_estimate(INCOME)).alias("median_income"),
        _parse_estimate(POPULATION).alias("population"),
        _parse_estimate(RENTERS).alias("renter_households"),
        try_divide(burdened_renters, _parse_estimate(RENTERS)).alias(
            "housing_cost_burden"
        ),
    )


def ingest_census(
    census_files: DataFrame,
    path: str,
    report_path: str,
    counties: Sequence[str] = COUNTIES,
) -> Outcome:
    """Write the tract table to `path` and a report of invalid files to `report_path`."""
    county_conditions = {f"county_{code}": col("county") == code for code in counties}
    invalid_files = census_files.filter(isnull(_parse_body())).select(
        "file_id", "fetched_at"
    )
    outcome, error_report = run_concurrently(
        census_files.sparkSession,
        lambda: write_table(
            get_latest_tract_estimates(census_files, counties),
            path,
            **county_conditions,
        ),
        lambda: write_table(invalid_files, report_path),
    )
    missing_counties = [name for name in county_conditions if not outcome.figures[name]]
    if missing_counties:
        log.warning("the census files have no tract of %s", ", ".join(missing_counties))
    return outcome.report(
        "census ingest",
        unusable_files=error_report.figures["rows"],
        all_counties_present=not missing_counties,
    )


def load_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest tract estimates from the source tables in `data_dir`."""
    return get_latest_tract_estimates(load(spark, data_dir, "census_files"))


def census_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per census tract, with the rent burden ratio and sentinels set to null."""
    output_dir = scratch_path(spark, "census")
    census_files = load(spark, data_dir, "census_files")
    return ingest_census(
        census_files, f"{output_dir}/tracts", f"{output_dir}/unusable"
    ).table
