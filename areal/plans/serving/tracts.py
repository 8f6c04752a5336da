"""Crime, vacancy, census and flood metrics by census tract, assigned by coordinates only."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, try_divide, when, zeroifnull

from areal.functions.columns import coalesce_zero
from areal.functions.exact import exact_sum
from areal.functions.text import is_yes
from areal.jobs import Outcome, run_concurrently
from areal.operators.containment import deduplicate_shapes, with_containing_shape
from areal.operators.tiles import Tiles, tile_shapes
from areal.plans.geography import overlay
from areal.plans.geography.census import load_census
from areal.plans.geography.region import MIN_CELL_DEGREES, in_region
from areal.plans.incidents.rules import COORDINATE_COLUMNS, is_counted, with_crime_type
from areal.plans.parcels.features import positive_or_null
from areal.plans.parcels.ingest import load_parcels
from areal.sources.scratch import checkpoint_with_metrics, scratch_path
from areal.sources.storage import write_table
from areal.sources.tables import load, load_repartitioned


def _aggregate_by_tract(
    rows: DataFrame, tiles: Tiles, count: str, **aggs: Column
) -> tuple[DataFrame, int]:
    """Return the row `count` and additive `aggs` per `geoid`, and the number of rows in no tract."""
    x, y = (
        when(in_region(*COORDINATE_COLUMNS), col(name)) for name in COORDINATE_COLUMNS
    )
    aggs = {count: F.count("*"), **aggs}
    by_point = rows.groupBy(x.alias("x"), y.alias("y")).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    totals = (
        (exact_sum if dtype == "double" else F.sum)(name).alias(name)
        for name, dtype in by_point.select(*aggs).dtypes
    )
    by_tract, metrics = checkpoint_with_metrics(
        with_containing_shape(by_point, tiles, "geoid").groupBy("geoid").agg(*totals),
        outside=zeroifnull(F.sum(when(isnull("geoid"), col(count)))),
    )
    return by_tract, metrics["outside"]


def build_tract_profile(
    tracts: DataFrame,
    incidents: DataFrame,
    parcels: DataFrame,
    census: DataFrame,
    flood_zones: DataFrame,
    serving_dir: str,
) -> Outcome:
    """Overwrite `tract_profile` in `serving_dir`. `incidents` must have a `crime_type` column.

    Each point is assigned to the containing tract with the lowest geoid. Counts of unmatched
    points are reported.
    """
    spark, tracts = tracts.sparkSession, overlay.filter_tracts_by_county(tracts)
    geographic_tiles, projected_tiles, flood_tiles = run_concurrently(
        spark,
        lambda: tile_shapes(deduplicate_shapes(tracts, "geoid"), MIN_CELL_DEGREES),
        lambda: overlay.tract_tiles(tracts),
        lambda: overlay.tile_flood_zones(flood_zones),
    )
    counted_incidents = incidents.filter(is_counted())
    violent_count = count_if(col("crime_type") == "violent")
    assessed_value = positive_or_null("assessed_value")
    parcel_aggs = {
        "vacant": count_if(is_yes("is_vacant")),
        "assessed": F.count(assessed_value),
        "value": exact_sum(assessed_value),
    }
    (crime_stats, unmatched_incident_count), (parcel_stats, unmatched_parcel_count) = (
        run_concurrently(
            spark,
            lambda: _aggregate_by_tract(
                counted_incidents,
                geographic_tiles,
                "incident_count",
                violent=violent_count,
            ),
            lambda: _aggregate_by_tract(
                parcels, geographic_tiles, "parcel_count", **parcel_aggs
            ),
        )
    )

    joined = tracts.select("geoid")
    for df in (
        crime_stats,
        parcel_stats,
        census,
        overlay.compute_tract_flood_shares(flood_tiles, projected_tiles),
    ):
        joined = joined.join(df, "geoid", "left")
    profile = joined.select(
        "geoid",
        coalesce_zero("incident_count"),
        try_divide("violent", "incident_count").alias("violent_share"),
        coalesce_zero("parcel_count"),
        try_divide("vacant", "parcel_count").alias("vacancy_rate"),
        try_divide("value", "assessed").alias("avg_assessed_value"),
        "population",
        "median_income",
        (try_divide(coalesce_zero("incident_count"), "population") * 1000).alias(
            "incidents_per_1000"
        ),
        col("flood_share").alias("flood_zone_pct"),
    )
    return write_table(profile, f"{serving_dir}/tract_profile").report(
        "tract profile",
        incidents_outside=unmatched_incident_count,
        parcels_outside=unmatched_parcel_count,
    )


def tract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crime, vacancy, census and flood metrics for each census tract."""
    return build_tract_profile(
        load_repartitioned(spark, data_dir, "tracts"),
        with_crime_type(
            load(spark, data_dir, "incidents"), load(spark, data_dir, "code_lists")
        ),
        load_parcels(spark, data_dir),
        load_census(spark, data_dir),
        load_repartitioned(spark, data_dir, "flood_zones"),
        scratch_path(spark, "serving"),
    ).table
