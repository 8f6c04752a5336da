"""Reports on routes, trips and stops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    md5,
    negative,
    when,
    zeroifnull,
)

from areal.functions.columns import evaluate_once, named_struct
from areal.functions.text import number
from areal.operators.lookup import NARROW_ROW_BYTES, with_join_hint
from areal.operators.ordering import get_top_n, with_previous
from areal.plans.geography.region import in_region
from areal.plans.transit.feeds import (
    DELIVERY_KEY,
    ROUTES,
    STOPS,
    TRIPS,
    parse_feed_records,
    load_current,
    filter_table_members,
    validate_files,
)
from areal.sources.scratch import checkpoint, checkpoint_with_metrics
from areal.sources.tables import load

_ROUTE_KEY = ["agency", "route_id"]


def count_trips_per_route(
    trips: DataFrame, routes: DataFrame, attribute: str
) -> DataFrame:
    """Count trips per route and join the route's minimum `attribute` value from `routes`."""
    counts = trips.groupBy(*_ROUTE_KEY).agg(count("*").alias("trip_count"))
    attributes = routes.groupBy(*_ROUTE_KEY).agg(F.min(attribute).alias(attribute))
    return counts.join(attributes, _ROUTE_KEY, "left")


def stop_changes(files: DataFrame) -> DataFrame:
    """Return the stops that changed between each agency's consecutive valid stop files.

    Files are paired by their metadata, so a pair with identical content is never parsed.
    """
    stop_files = filter_table_members(files, STOPS)
    valid_files = validate_files(stop_files).filter("acceptable")
    versions = checkpoint(
        valid_files.select("file_id", *DELIVERY_KEY, md5("body").alias("digest"))
    )
    pairs = with_previous(versions, ["agency"], ["fetched_at"], ["file_id", "digest"])
    file_pair = array(
        named_struct(file_id="previous.file_id", is_new=lit(False)),
        named_struct(file_id="file_id", is_new=lit(True)),
    )
    files_to_diff, metrics = checkpoint_with_metrics(
        pairs.filter("digest != previous.digest").select(
            *DELIVERY_KEY, inline(file_pair)
        ),
        rows=count("*"),
    )
    lookup = with_join_hint(files_to_diff, metrics["rows"] * NARROW_ROW_BYTES)
    records = parse_feed_records(
        stop_files.select("file_id", "body").join(lookup, "file_id"), STOPS
    )

    coordinates = array(number("stop_lat"), number("stop_lon"))
    stops = records.filter(isnotnull("stop_id")).withColumn(
        "stop", named_struct(position="position", name="stop_name", place=coordinates)
    )

    def get_last_record(condition: Column) -> Column:
        return F.max(when(condition, col("stop")))

    compared = stops.groupBy(*DELIVERY_KEY, "stop_id").agg(
        get_last_record(~col("is_new")).alias("old"),
        get_last_record(col("is_new")).alias("new"),
    )
    change_kind = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old.place") != col("new.place"), "moved")
        .when(~equal_null("old.name", "new.name"), "renamed")
    )
    return compared.select(
        *DELIVERY_KEY,
        "stop_id",
        change_kind.alias("change_kind"),
        col("old.name").alias("old_name"),
        col("new.name").alias("new_name"),
    ).filter(isnotnull("change_kind"))


def transit_stop_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops added, removed, moved or renamed between consecutive feed snapshots."""
    return stop_changes(load(spark, data_dir, "transit_files"))


def route_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routes and scheduled trips per agency and route type (null for unknown routes)."""
    routes, trips = (load_current(spark, data_dir, table) for table in (ROUTES, TRIPS))
    route_rows = routes.select("agency", "route_type", lit(True).alias("is_route"))
    return (
        count_trips_per_route(trips, routes, "route_type")
        .unionByName(route_rows, allowMissingColumns=True)
        .groupBy("agency", "route_type")
        .agg(
            count("is_route").alias("route_count"),
            zeroifnull(F.sum("trip_count")).alias("trip_count"),
        )
    )


def busiest_routes(spark: SparkSession, data_dir: str, length: int = 20) -> DataFrame:
    """Return the transit routes with the most scheduled trips."""
    routes, trips = (load_current(spark, data_dir, table) for table in (ROUTES, TRIPS))
    counts = count_trips_per_route(
        trips.filter(isnotnull("route_id")), routes, "route_long_name"
    )
    route_summary = counts.select(*_ROUTE_KEY, "route_long_name", "trip_count")
    return get_top_n(route_summary, [negative("trip_count"), *_ROUTE_KEY], length)


def stop_coordinate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current stops whose coordinates are missing, non-numeric or outside the region."""
    problem = (
        when(isnull("stop_lon") | isnull("stop_lat"), "missing")
        .when(isnull("x") | isnull("y"), "not_a_number")
        .when(~in_region("x", "y"), "outside_region")
    )
    return (
        load_current(spark, data_dir, STOPS)
        .select("*", evaluate_once(x=number("stop_lon"), y=number("stop_lat")))
        .select("agency", "stop_id", "stop_lat", "stop_lon", problem.alias("problem"))
        .filter(isnotnull("problem"))
    )
