"""Build the parcel snapshot: cleaned assessor records joined to their parcel centroids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, isnotnull, lit

from areal.functions import geometry
from areal.functions.columns import evaluate_once
from areal.functions.projection import DEGREES, STATE_PLANE_FEET, reproject_points
from areal.functions.text import clean_text, cleaned_code, number
from areal.jobs import Outcome, require_columns
from areal.sources.scratch import scratch_path
from areal.sources.storage import write_table
from areal.sources.tables import load, load_with_stored_schema, load_repartitioned

# Columns of the assessor's export that are required to build the snapshot.
SOURCE_COLUMNS = (
    "handle",
    "siteaddr",
    "nbrhd",
    "ward",
    "asmtland",
    "asmttotal",
    "vacantland",
)


def clean_records(land_records: DataFrame, *extra_columns: str) -> DataFrame:
    """Normalize land records to canonical column names and types.

    `appraised_value` is the land-only assessment; `assessed_value` is the total assessment.
    """
    require_columns(land_records, SOURCE_COLUMNS, "the land records")
    return land_records.select(
        *extra_columns,
        clean_text("handle").alias("parcel_id"),
        col("siteaddr").alias("address"),
        cleaned_code("nbrhd").alias("neighborhood"),
        cleaned_code("ward").alias("ward"),
        number("asmtland").alias("appraised_value"),
        number("asmttotal").alias("assessed_value"),
        clean_text("vacantland").alias("is_vacant"),
    )


def compute_parcel_centroids(
    parcel_shapes: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return `parcel_id` and centroid `latitude` and `longitude` for shapes with a positive area.

    Centroids are computed before reprojection, since geographic coordinates would distort them.
    """
    centroids = (
        parcel_shapes.select(
            *extra_columns, "handle", evaluate_once(centroid=geometry.centroid("rings"))
        )
        .filter("centroid.area > 0")
        .select(
            *extra_columns,
            clean_text("handle").alias("parcel_id"),
            "centroid.x",
            "centroid.y",
        )
    )
    return (
        reproject_points(centroids, STATE_PLANE_FEET, DEGREES)
        .filter("x != 0 AND y != 0")
        .select(
            *extra_columns,
            "parcel_id",
            col("y").alias("latitude"),
            col("x").alias("longitude"),
        )
    )


def parcel_snapshot(
    land_records: DataFrame, parcel_shapes: DataFrame, *scope: str
) -> DataFrame:
    """Return one row per land record and matching shape, with null coordinates if none matches.

    `scope` lists additional join keys, present in both inputs, that namespace the parcel ID.
    """
    centroids = compute_parcel_centroids(parcel_shapes, *scope)
    return (
        clean_records(land_records, *scope)
        .join(centroids, [*scope, "parcel_id"], "left")
        .select(
            *scope,
            "parcel_id",
            "address",
            "neighborhood",
            "ward",
            "latitude",
            "longitude",
            "appraised_value",
            "assessed_value",
            "is_vacant",
        )
    )


def ingest_parcels(
    land_records: DataFrame,
    parcel_shapes: DataFrame,
    path: str,
    source_label: str = "assessor",
) -> Outcome:
    """Overwrite the stored snapshot, rejecting input that is missing a required source column."""
    snapshot = parcel_snapshot(land_records, parcel_shapes).withColumns(
        {"source_label": lit(source_label), "ingested_at": current_timestamp()}
    )
    return write_table(snapshot, path, located=isnotnull("latitude")).report(
        "parcel ingest"
    )


def load_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `parcel_snapshot` on the source tables in `data_dir`."""
    land_records = load(spark, data_dir, "land_records")
    return parcel_snapshot(
        land_records, load_repartitioned(spark, data_dir, "parcel_shapes")
    )


def load_records_and_centroids(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return cleaned records and centroids separately, for jobs that aggregate before joining."""
    records = clean_records(load(spark, data_dir, "land_records"))
    return records, compute_parcel_centroids(
        load_repartitioned(spark, data_dir, "parcel_shapes")
    )


def parcel_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned land records with the longitude and latitude of their parcel centroids."""
    land_records = load_with_stored_schema(spark, data_dir, "land_records")
    parcel_shapes = load_repartitioned(spark, data_dir, "parcel_shapes")
    return ingest_parcels(
        land_records, parcel_shapes, scratch_path(spark, "parcels")
    ).table
