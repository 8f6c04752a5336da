"""Transit stop coverage by neighborhood."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull

from areal.functions.columns import evaluate_once, coalesce_zero
from areal.functions.text import number
from areal.jobs import run_concurrently
from areal.operators.containment import with_containing_shape
from areal.operators.graph import (
    BORDER_CROSSING,
    build_adjacency_links,
    find_nearest_sources,
)
from areal.plans.geography.neighborhoods import tile_neighborhoods
from areal.plans.geography.region import in_region
from areal.plans.transit.feeds import STOPS, load_current
from areal.sources.scratch import checkpoint
from areal.sources.tables import load


def get_stop_points(stops: DataFrame) -> DataFrame:
    """Return stops in the region with `x` (longitude), `y` (latitude) and an `accessible` flag."""
    points = stops.select(
        "agency",
        "stop_id",
        col("wheelchair_boarding").eqNullSafe("1").alias("accessible"),
        evaluate_once(x=number("stop_lon"), y=number("stop_lat")),
    )
    return points.filter(in_region("x", "y"))


def assign_stops_to_neighborhoods(
    stops: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Spatially join distinct stop points to their `nhd_name`, dropping unmatched stops."""
    shapes = tile_neighborhoods(neighborhoods)
    joined = with_containing_shape(
        get_stop_points(stops).distinct(), shapes, "nhd_name"
    )
    return joined.filter(isnotnull("nhd_name"))


def count_stops_by_neighborhood(
    stops: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Count distinct stops and wheelchair-accessible stops for every neighborhood."""
    counts = (
        assign_stops_to_neighborhoods(stops, neighborhoods)
        .groupBy("nhd_name", "agency", "stop_id")
        .agg(bool_or("accessible").alias("accessible"))
        .groupBy("nhd_name")
        .agg(
            count("*").alias("stop_count"),
            count_if("accessible").alias("accessible_stop_count"),
        )
    )
    return neighborhoods.join(counts, "nhd_name", "left").select(
        col("nhd_name").alias("neighborhood_name"),
        "land_use",
        coalesce_zero("stop_count"),
        coalesce_zero("accessible_stop_count"),
    )


def compute_hops_to_transit(stops: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """For each neighborhood, find the nearest one with a stop and count the borders crossed."""
    nodes = neighborhoods.select(col("nhd_num").alias("node"), "nhd_name", "rings")

    def find_served_nodes() -> DataFrame:
        with_stop = nodes.join(
            assign_stops_to_neighborhoods(stops, neighborhoods), "nhd_name", "semi"
        )
        return checkpoint(with_stop.select("node", col("nhd_name").alias("source")))

    served_nodes, edges = run_concurrently(
        stops.sparkSession,
        find_served_nodes,
        lambda: checkpoint(build_adjacency_links(nodes)),
    )
    return nodes.join(find_nearest_sources(served_nodes, edges), "node", "left").select(
        col("nhd_name").alias("neighborhood_name"),
        (col("distance") / BORDER_CROSSING).cast("int").alias("border_crossings"),
        col("source").alias("nearest_served"),
    )


def stops_per_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current transit stops and wheelchair-accessible stops per neighborhood."""
    stops = load_current(spark, data_dir, STOPS)
    return count_stops_by_neighborhood(stops, load(spark, data_dir, "neighborhoods"))


def transit_gap_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count border crossings from each neighborhood to the nearest one with a stop."""
    stops = load_current(spark, data_dir, STOPS)
    return compute_hops_to_transit(stops, load(spark, data_dir, "neighborhoods"))
