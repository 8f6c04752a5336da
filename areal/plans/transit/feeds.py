"""Validate and parse GTFS feed files, and select the latest valid version of each."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    create_map,
    get,
    lit,
    nullif,
    transform,
    try_element_at,
)

from areal.functions import csv_text
from areal.functions.columns import evaluate_once
from areal.functions.text import trimmed
from areal.jobs import Outcome
from areal.operators.lookup import NARROW_ROW_BYTES, with_join_hint
from areal.operators.records import explode_records
from areal.sources.scratch import checkpoint_with_metrics, scratch_path
from areal.sources.storage import write_table
from areal.sources.tables import load

DELIVERY_KEY = ["agency", "fetched_at"]


@dataclass(frozen=True)
class FeedTable:
    """Schema of a GTFS table: its name and its required and optional columns."""

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]

    @property
    def member(self) -> str:
        return f"{self.name}.txt"

    @property
    def columns(self) -> list[str]:
        return [*self.required, *self.optional]


# Table and column names follow the General Transit Feed Specification (GTFS).
STOPS = FeedTable(
    "stops",
    required=("stop_id", "stop_name", "stop_lat", "stop_lon"),
    optional=(
        "stop_code",
        "stop_desc",
        "zone_id",
        "stop_url",
        "location_type",
        "parent_station",
        "wheelchair_boarding",
    ),
)
ROUTES = FeedTable(
    "routes",
    required=("route_id", "route_short_name", "route_long_name", "route_type"),
    optional=(
        "agency_id",
        "route_desc",
        "route_url",
        "route_color",
        "route_text_color",
    ),
)
TRIPS = FeedTable(
    "trips",
    required=("route_id", "service_id", "trip_id"),
    optional=(
        "trip_headsign",
        "trip_short_name",
        "direction_id",
        "block_id",
        "shape_id",
        "wheelchair_accessible",
        "bikes_allowed",
    ),
)
TABLES = (STOPS, ROUTES, TRIPS)


def filter_table_members(files: DataFrame, table: FeedTable) -> DataFrame:
    """Return the files whose member name matches `table`."""
    return files.filter(col("member_name") == table.member)


def validate_files(files: DataFrame) -> DataFrame:
    """Add an `acceptable` flag: the file is well-formed, with data and all required columns."""
    required_columns = create_map(
        *(
            lit(item)
            for table in TABLES
            for item in (table.member, list(table.required))
        )
    )
    missing_columns = array_except(
        try_element_at(required_columns, "member_name"), transform("header", trimmed)
    )
    is_valid = (
        (array_size(missing_columns) == 0)
        & csv_text.has_data_record("text")
        & csv_text.is_well_formed("text", "header")
    )
    return (
        files.withColumn("text", csv_text.decode_utf8("body"))
        .withColumn("header", csv_text.header("text"))
        .select(
            *files.columns, evaluate_once(acceptable=coalesce(is_valid, lit(False)))
        )
    )


def parse_feed_records(
    files: DataFrame, table: FeedTable, repartition: bool = True
) -> DataFrame:
    """Parse the `body` of valid files into rows with a `position` and the table's columns.

    Values are untrimmed strings, so IDs keep their leading zeros; empty and missing fields are
    null. With `repartition`, records are shuffled before parsing to reduce skew from large files.
    """
    passthrough_columns = [name for name in files.columns if name != "body"]
    indices = transform(
        lit(table.columns), lambda name: array_position("header", name) - 1
    )
    values = (
        nullif(get("fields", get("places", index)), lit("")).alias(name)
        for index, name in enumerate(table.columns)
    )
    decoded_files = (
        files.withColumn("text", csv_text.decode_utf8("body"))
        .select("*", evaluate_once(header=transform(csv_text.header("text"), trimmed)))
        .select(
            *passthrough_columns, indices.cast("array<int>").alias("places"), "text"
        )
    )
    records = explode_records(
        decoded_files, spread_by=DELIVERY_KEY if repartition else []
    )
    return records.select(*passthrough_columns, "position", *values)


def current_rows(files: DataFrame, table: FeedTable) -> DataFrame:
    """Return the records from each agency's latest valid file for `table`.

    The latest file is selected from the validation results and then joined back to its body, so
    the selection does not sort or shuffle file contents.
    """
    members = filter_table_members(files, table)
    valid_files = validate_files(members).filter("acceptable")
    latest, metrics = checkpoint_with_metrics(
        valid_files.groupBy("agency").agg(F.max("fetched_at").alias("fetched_at")),
        rows=count("*"),
    )
    latest_keys = with_join_hint(latest, metrics["rows"] * NARROW_ROW_BYTES)
    latest_files = members.select(*DELIVERY_KEY, "body").join(
        latest_keys, DELIVERY_KEY, "semi"
    )
    return parse_feed_records(latest_files, table).drop("position")


def publish_current(files: DataFrame, table: FeedTable, path: str) -> Outcome:
    """Write the `current_rows` of `table` to `path`."""
    return write_table(current_rows(files, table), path).report(f"current {table.name}")


def load_current(spark: SparkSession, data_dir: str, table: FeedTable) -> DataFrame:
    """Load the `current_rows` of `table` from the source tables in `data_dir`."""
    return current_rows(load(spark, data_dir, "transit_files"), table)


def _publish_to_scratch(
    spark: SparkSession, data_dir: str, table: FeedTable
) -> DataFrame:
    files = load(spark, data_dir, "transit_files")
    return publish_current(files, table, scratch_path(spark, table.name)).table


def transit_stops_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transit agency's latest valid stops, with all fields as strings."""
    return _publish_to_scratch(spark, data_dir, STOPS)


def transit_routes_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transit agency's latest valid routes, with all fields as strings."""
    return _publish_to_scratch(spark, data_dir, ROUTES)


def transit_trips_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transit agency's latest valid trips, with all fields as strings."""
    return _publish_to_scratch(spark, data_dir, TRIPS)
