"""Aggregate tract estimates and flood exposure to neighborhoods using area weights."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    try_divide,
    when,
    zeroifnull,
)

from areal.functions import geometry
from areal.functions.columns import evaluate_once
from areal.functions.projection import DEGREES, UTM_METRES, reproject_rings
from areal.jobs import Outcome, run_concurrently
from areal.operators.lookup import join_lookup
from areal.plans.geography import overlay
from areal.plans.geography.census import load_census
from areal.sources.geojson import write_layer
from areal.sources.scratch import scratch_path
from areal.sources.sheets import write_sheet
from areal.sources.tables import load_repartitioned

METRICS_SCHEMA = """
    neighborhood_name string, tract_count bigint, median_income double,
    housing_cost_burden double, flood_zone_pct double"""


def weighted_mean(value_col: str) -> Column:
    """Aggregate to a mean weighted by `area_weight`, excluding null values and their weights."""
    weight = col("area_weight")
    mean = try_divide(
        F.sum(col(value_col) * weight), F.sum(when(isnotnull(value_col), weight))
    )
    # Clamp the mean so that neighborhoods within one tract do not differ by floating-point error.
    return least(greatest(mean, F.min(value_col)), F.max(value_col))


def apportioned_sum(value_col: str) -> Column:
    """Sum a count weighted by `area_weight`, assuming a uniform distribution within each tract."""
    return F.sum(col(value_col) * col("area_weight"))


def _aggregate_by_neighborhood(
    weights: DataFrame, census: DataFrame, **aggregations: Column
) -> DataFrame:
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    return (
        join_lookup(weights, census, "geoid")
        .groupBy("neighborhood_name")
        .agg(*agg_exprs)
    )


def compute_census_metrics(
    weights: DataFrame, census: DataFrame, flood_shares: DataFrame
) -> DataFrame:
    """Compute income, rent burden and flood share for each neighborhood that overlaps a tract."""
    weighted_means = _aggregate_by_neighborhood(
        weights,
        census,
        tract_count=count("*"),
        median_income=weighted_mean("median_income"),
        housing_cost_burden=weighted_mean("housing_cost_burden"),
    )
    return weighted_means.join(flood_shares, "neighborhood_name", "left").select(
        *weighted_means.columns, zeroifnull("flood_share").alias("flood_zone_pct")
    )


def aggregate_tract_incomes(weights: DataFrame, census: DataFrame) -> DataFrame:
    """Compute each neighborhood's weighted income in whole dollars and contributing tract count.

    Neighborhoods where no tract reports an income are excluded.
    """
    income = F.round(weighted_mean("median_income"))
    incomes = _aggregate_by_neighborhood(
        weights,
        census,
        median_income_weighted=income,
        tract_count=count("median_income"),
    )
    return incomes.filter(col("tract_count") > 0)


def estimate_populations(weights: DataFrame, census: DataFrame) -> DataFrame:
    """Apportion population and renter households to neighborhoods by area.

    The share of a tract that lies outside all neighborhoods is left unallocated.
    """
    return _aggregate_by_neighborhood(
        weights,
        census,
        population=apportioned_sum("population"),
        renter_households=apportioned_sum("renter_households"),
        tract_count=count("*"),
        tracts_without_population=count_if(isnull("population")),
    )


def publish_metrics(
    weights: DataFrame, census: DataFrame, flood_shares: DataFrame, path: str
) -> Outcome:
    """Write the neighborhood metrics as CSV and report how many rows have a value for each."""
    outcome = write_sheet(
        compute_census_metrics(weights, census, flood_shares),
        path,
        with_income=isnotnull("median_income"),
        with_cost_burden=isnotnull("housing_cost_burden"),
        in_flood_zone=col("flood_zone_pct") > 0,
    )
    return outcome.report("neighborhood metrics")


def to_sheet_schema(metrics: DataFrame) -> DataFrame:
    """Map computed metrics to the manual sheet's schema, for use as a drop-in replacement."""
    return metrics.select(
        col("neighborhood_name").alias("nhd_name"),
        col("median_income").alias("income"),
        col("housing_cost_burden").alias("housing_cost_burden_ratio"),
        "flood_zone_pct",
    )


def publish_metrics_layer(
    boundaries: DataFrame, metrics: DataFrame, path: str
) -> Outcome:
    """Write boundaries as GeoJSON, with the output of `compute_census_metrics` as properties.

    Boundaries without a matching row in `metrics` are excluded.
    """
    utm_rings = reproject_rings("rings", DEGREES, UTM_METRES)
    layer = boundaries.select("*", evaluate_once(in_metres=utm_rings)).select(
        *boundaries.columns, geometry.area("in_metres").alias("area_m2")
    )
    metric_columns = ["median_income", "housing_cost_burden", "flood_zone_pct"]
    joined = layer.join(metrics, "neighborhood_name").select(
        *layer.columns, *metric_columns
    )
    return write_layer(joined, path).report("metrics layer")


def _load_metric_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    tracts, flood_zones, boundaries = run_concurrently(
        spark,
        lambda: overlay.tract_tiles(load_repartitioned(spark, data_dir, "tracts")),
        lambda: overlay.tile_flood_zones(
            load_repartitioned(spark, data_dir, "flood_zones")
        ),
        lambda: overlay.boundary_tiles(overlay.load_boundaries(spark, data_dir)),
    )
    weights = overlay.compute_tract_weights(tracts, boundaries)
    return (
        weights,
        load_census(spark, data_dir),
        overlay.compute_flood_shares(flood_zones, boundaries),
    )


def neighborhood_census_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighborhood's area-weighted income and rent burden, and its flood zone share."""
    return publish_metrics(
        *_load_metric_inputs(spark, data_dir), scratch_path(spark, "metrics")
    ).table


def neighborhood_metrics_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map layer of neighborhoods with their income, rent burden and flood share."""
    metrics = compute_census_metrics(*_load_metric_inputs(spark, data_dir))
    boundaries = overlay.load_boundaries(spark, data_dir)
    return publish_metrics_layer(
        boundaries, metrics, scratch_path(spark, "layer")
    ).table


def neighborhood_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population and renter households per neighborhood, apportioned from tracts by area."""
    return estimate_populations(
        overlay.load_overlay(spark, data_dir), load_census(spark, data_dir)
    )
