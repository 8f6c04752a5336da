"""Spatial analysis of incidents based on coordinates rather than the reported neighborhood."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    min_by,
    when,
)

from areal.functions.projection import DEGREES, UTM_METRES, reproject_points
from areal.operators.containment import with_containing_shape
from areal.operators.graph import with_component
from areal.operators.lookup import join_lookup
from areal.plans.geography.neighborhoods import tile_neighborhoods, with_official_name
from areal.plans.geography.region import in_region
from areal.plans.incidents.rules import COORDINATE_COLUMNS, is_counted
from areal.sources.scratch import checkpoint
from areal.sources.tables import load

# A grid cell's ID is cell_x * _CELL_X_STRIDE + cell_y, which orders cells by x and then by y.
_CELL_X_STRIDE = 2**32


def _counted_points(incidents: DataFrame) -> DataFrame:
    valid_incidents = incidents.filter(is_counted() & in_region(*COORDINATE_COLUMNS))
    return valid_incidents.select(*COORDINATE_COLUMNS).toDF("x", "y")


def aggregate_incident_points(incidents: DataFrame) -> DataFrame:
    """Group counted incidents in the region by x and y in metres, with the count as `weight`."""
    point_counts = (
        _counted_points(incidents).groupBy("x", "y").agg(count("*").alias("weight"))
    )
    return reproject_points(point_counts, DEGREES, UTM_METRES)


def find_hotspots(
    incidents: DataFrame, cell_metres: float = 250, min_incidents: int = 25
) -> DataFrame:
    """Find dense grid cells and cluster adjacent ones using connected components."""
    cell_cols = (floor(col(axis) / cell_metres).alias(f"cell_{axis}") for axis in "xy")
    dense_cells = checkpoint(
        reproject_points(_counted_points(incidents), DEGREES, UTM_METRES)
        .groupBy(*cell_cols)
        .agg(count("*").alias("incident_count"))
        .filter(col("incident_count") >= min_incidents)
        .withColumn("node", col("cell_x") * _CELL_X_STRIDE + col("cell_y"))
    )
    forward_neighbors = array(
        *(
            col("node") + offset
            for offset in (1, _CELL_X_STRIDE - 1, _CELL_X_STRIDE, _CELL_X_STRIDE + 1)
        )
    )
    candidate_edges = dense_cells.select(
        "node", explode(forward_neighbors), "cell_x", "cell_y"
    ).toDF("a", "b", "x", "y")
    edges = candidate_edges.join(
        dense_cells.select(col("node").alias("b")), "b", "semi"
    )
    cells = checkpoint(with_component(dense_cells, edges))
    clusters = cells.groupBy("component").agg(
        min_by("cell_x", "node").alias("cluster_x"),
        min_by("cell_y", "node").alias("cluster_y"),
        count("*").alias("cluster_cells"),
        F.sum("incident_count").alias("cluster_incidents"),
    )
    return join_lookup(cells, clusters, "component").drop("component", "node")


def audit_geocodes(incidents: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Count incident rows by reported neighborhood, geocoded neighborhood and match outcome."""

    def null_if_outside_region(coordinate_col: str) -> Column:
        return when(in_region(*COORDINATE_COLUMNS), col(coordinate_col))

    point_counts = incidents.groupBy(
        "neighborhood",
        null_if_outside_region("longitude").alias("x"),
        null_if_outside_region("latitude").alias("y"),
    ).count()
    geocoded = (
        with_containing_shape(
            point_counts, tile_neighborhoods(neighborhoods), "nhd_name"
        )
        .groupBy(
            "neighborhood",
            col("nhd_name").alias("located_name"),
            isnull("x").alias("nowhere"),
        )
        .agg(F.sum("count").alias("count"))
    )
    official_names = neighborhoods.select(
        col("nhd_name").alias("neighborhood"), lit(True).alias("is_official")
    )
    outcome = (
        when(col("nowhere"), "no_location")
        .when(isnull("located_name"), "no_boundary")
        .when(isnull("is_official"), "recovered")
        .when(col("neighborhood") == col("located_name"), "agrees")
        .otherwise("differs")
    )
    return (
        with_official_name(geocoded, neighborhoods)
        .join(official_names, "neighborhood", "left")
        .groupBy(
            col("neighborhood").alias("reported_name"),
            "located_name",
            outcome.alias("outcome"),
        )
        .agg(F.sum("count").alias("row_count"))
    )


def incident_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent dense 250-metre cells into crime hotspots, ignoring neighborhood borders."""
    return find_hotspots(load(spark, data_dir, "incidents"))


def incident_geocode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported neighborhoods with the boundaries that contain the incident coordinates."""
    incidents = load(spark, data_dir, "incidents")
    return audit_geocodes(incidents, load(spark, data_dir, "neighborhoods"))
