"""Spatial analysis of parcels: flood exposure, nearest transit stops and nearby crime."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from areal.functions.exact import exact_sum
from areal.functions.projection import DEGREES, UTM_METRES, reproject_points
from areal.functions.text import is_yes
from areal.jobs import run_concurrently
from areal.operators.containment import deduplicate_shapes, with_containing_shape
from areal.operators.lookup import join_lookup
from areal.operators.proximity import (
    index_points,
    index_sites,
    find_nearest_site,
    sum_weights_within_radius,
)
from areal.operators.tiles import tile_shapes
from areal.plans.geography.region import MIN_CELL_DEGREES
from areal.plans.incidents.places import aggregate_incident_points
from areal.plans.parcels.features import build_neighborhood_lookup, positive_or_null
from areal.plans.parcels.ingest import load_parcels, load_records_and_centroids
from areal.plans.transit.access import get_stop_points
from areal.plans.transit.feeds import STOPS, load_current
from areal.sources.scratch import checkpoint
from areal.sources.tables import load

_ID_COLUMNS = ("parcel_id", "address")


def _as_points(parcels: DataFrame) -> DataFrame:
    return parcels.withColumnsRenamed({"longitude": "x", "latitude": "y"})


def _project_located_parcels(parcels: DataFrame, *columns: str) -> DataFrame:
    """Project parcels with coordinates to UTM, checkpointed for reuse in the search and join."""
    located = _as_points(parcels).filter(isnotnull("x")).select(*columns, "x", "y")
    return checkpoint(reproject_points(located, DEGREES, UTM_METRES))


def compute_flood_exposure(
    records: DataFrame, centroids: DataFrame, flood_zones: DataFrame
) -> DataFrame:
    """Aggregate the count and value of parcels in special flood hazard areas by neighborhood code.

    A record counts once for each centroid of its parcel, and once if it has none.
    """
    hazard_zones = deduplicate_shapes(
        flood_zones.filter(col("sfha_tf") == "T"), "fld_ar_id"
    )
    tiles = tile_shapes(hazard_zones, MIN_CELL_DEGREES)
    points = _as_points(centroids).groupBy("parcel_id", "x", "y").count()
    points_with_zone = with_containing_shape(points, tiles, "fld_ar_id")
    centroid_counts = points_with_zone.groupBy("parcel_id").agg(
        F.sum("count").alias("located"),
        F.sum(when(isnotnull("fld_ar_id"), col("count"))).alias("exposed"),
    )
    parcels = join_lookup(records, centroid_counts, "parcel_id")
    value = positive_or_null("assessed_value")
    return parcels.groupBy("neighborhood").agg(
        F.sum(coalesce("located", lit(1))).alias("parcel_count"),
        zeroifnull(F.sum("located")).alias("located_count"),
        zeroifnull(F.sum("exposed")).alias("exposed_count"),
        zeroifnull(exact_sum(value * col("exposed"))).alias("exposed_assessed_value"),
    )


def find_nearest_stops(
    parcels: DataFrame, stops: DataFrame, kept: Sequence[str] = _ID_COLUMNS
) -> DataFrame:
    """Find the nearest stop and its Euclidean distance in metres for parcels with coordinates."""
    stop_points = reproject_points(get_stop_points(stops), DEGREES, UTM_METRES)
    parcel_points, stop_index = run_concurrently(
        parcels.sparkSession,
        lambda: _project_located_parcels(parcels, *kept),
        lambda: index_sites(stop_points, ["agency", "stop_id"]),
    )
    return join_lookup(
        parcel_points, find_nearest_site(parcel_points, stop_index), ["x", "y"]
    ).select(*kept, "agency", "stop_id", col("distance").alias("distance_m"))


def nearby_incidents(
    parcels: DataFrame,
    incidents: DataFrame,
    radius_m: float = 100,
    kept: Sequence[str] = _ID_COLUMNS,
) -> DataFrame:
    """Count qualifying incidents within `radius_m` metres of each located parcel's centroid."""
    parcel_points, incident_index = run_concurrently(
        parcels.sparkSession,
        lambda: _project_located_parcels(parcels, *kept, "is_vacant"),
        lambda: index_points(aggregate_incident_points(incidents), radius_m),
    )
    return join_lookup(
        parcel_points,
        sum_weights_within_radius(parcel_points, incident_index),
        ["x", "y"],
    ).select(
        *kept,
        is_yes("is_vacant").alias("vacant"),
        zeroifnull("weight").alias("nearby_incidents"),
    )


def compute_crime_gradient(
    parcels: DataFrame, incidents: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Compare mean `nearby_incidents` of vacant and occupied parcels per residential neighborhood."""
    groups = {"vacant": col("vacant"), "occupied": ~col("vacant")}
    means = {
        n: avg(when(in_group, col("nearby_incidents")))
        for n, in_group in groups.items()
    }
    incident_counts = nearby_incidents(parcels, incidents, kept=["neighborhood"])
    metrics = incident_counts.groupBy("neighborhood").agg(
        *(
            count_if(in_group).alias(f"{name}_parcels")
            for name, in_group in groups.items()
        ),
        *(mean.alias(f"{name}_mean_incidents") for name, mean in means.items()),
        (means["vacant"] - means["occupied"]).alias("incident_gap"),
        try_divide(means["vacant"], means["occupied"]).alias("incident_ratio"),
    )
    return (
        build_neighborhood_lookup(neighborhoods)
        .join(metrics, "neighborhood")
        .drop("neighborhood")
    )


def parcel_flood_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcel counts and assessed value in special flood hazard areas by neighborhood code."""
    records, centroids = load_records_and_centroids(spark, data_dir)
    return compute_flood_exposure(
        records, centroids, load(spark, data_dir, "flood_zones")
    )


def parcel_nearest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest transit stop for each parcel, with no distance limit."""
    return find_nearest_stops(
        load_parcels(spark, data_dir), load_current(spark, data_dir, STOPS)
    )


def incidents_near_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents within 100 metres of each parcel, to compare vacant and occupied land."""
    return nearby_incidents(
        load_parcels(spark, data_dir), load(spark, data_dir, "incidents")
    )


def vacancy_crime_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nearby incident counts of vacant and occupied parcels within each neighborhood."""
    incidents, neighborhoods = (
        load(spark, data_dir, t) for t in ("incidents", "neighborhoods")
    )
    return compute_crime_gradient(
        load_parcels(spark, data_dir), incidents, neighborhoods
    )
