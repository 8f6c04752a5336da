"""Ingest downloaded files into source tables, from one landing directory named after each table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    length,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from areal.functions.projection import DEGREES, STATE_PLANE_FEET
from areal.functions.text import cleaned_code
from areal.jobs import Outcome, log
from areal.operators.latest import get_latest_per_key
from areal.plans.parcels.ingest import SOURCE_COLUMNS
from areal.plans.transit.feeds import DELIVERY_KEY
from areal.sources import files, landing
from areal.sources.scratch import checkpoint
from areal.sources.shapefile import (
    Layers,
    Needs,
    get_attribute,
    read_archives,
    report_invalid_files,
)
from areal.sources.sheets import read_sheet
from areal.sources.storage import skip_write, write_table
from areal.sources.tables import SCHEMAS, source_path

_WHOLE_FILE_READERS = {
    "incident_files": landing.incident_files,
    "census_files": landing.census_files,
    "weather_pages": landing.weather_pages,
    "transit_archives": landing.zipped_feeds,
}

# Target CRS and required attributes for each table delivered as zipped layers.
_LAYER_SPECS = {
    "neighborhoods": (STATE_PLANE_FEET, ("nhd_num", "nhd_name")),
    "tracts": (DEGREES, ("geoid", "countyfp")),
    "flood_zones": (DEGREES, ("fld_ar_id", "fld_zone", "sfha_tf")),
    "parcel_shapes": (STATE_PLANE_FEET, ("handle",)),
    "land_records": (DEGREES, SOURCE_COLUMNS),
}

# Manually maintained sheets that supplement the neighborhoods table.
_SHEET_SCHEMAS = {
    "neighborhood_list": "nhd_num string, nhd_name string",
    "neighborhood_notes": "nhd_name string, land_use string, spelling string",
}


def read_layer_table(archives: DataFrame, table: str) -> Layers:
    """Read zipped layers as a source table, matching attributes to columns case-insensitively."""
    crs, required_columns = _LAYER_SPECS[table]
    column_names = StructType.fromDDL(SCHEMAS[table]).names
    file_statuses, records = read_archives(
        archives, crs, Needs.columns(required_columns, "rings" in column_names)
    )
    columns = (
        name if name == "rings" else get_attribute(name).alias(name)
        for name in column_names
    )
    return Layers(file_statuses, records.select(*columns))


def add_missing_neighborhoods(
    neighborhoods: DataFrame, official_list: DataFrame
) -> DataFrame:
    """Append official neighborhoods missing from the boundary files, with null geometry."""
    normalized = neighborhoods.withColumn("nhd_num", cleaned_code("nhd_num"))
    missing = official_list.join(normalized, "nhd_num", "anti")
    return normalized.unionByName(missing, allowMissingColumns=True)


def with_notes(neighborhoods: DataFrame, notes: DataFrame) -> DataFrame:
    """Set `spellings` and `land_use` from the manual notes. Land use defaults to residential."""
    notes_by_name = notes.groupBy("nhd_name").agg(
        F.min("land_use").alias("noted_use"),
        sort_array(collect_set("spelling")).alias("noted"),
    )
    columns = {
        "land_use": coalesce("noted_use", "land_use", lit("residential")),
        "spellings": col("noted"),
    }
    joined = neighborhoods.join(notes_by_name, "nhd_name", "left")
    return joined.withColumns(columns).select(*neighborhoods.columns)


def read_landing_table(spark: SparkSession, landing_root: str, table: str) -> Layers:
    """Read a table's landing directory, returning file statuses (`path`, `fault`) and records."""
    landing_dir = f"{landing_root}/{table}"
    if table == "transit_files":
        members = checkpoint(landing.transit_archives(spark, landing_dir))
        # Archive paths are flattened, so a delivery can contain duplicate member names.
        records = members.drop("path", "fault")
        records = get_latest_per_key(
            records, [*DELIVERY_KEY, "member_name"], [length("body"), "file_id"]
        )
        return Layers(members.select("path", "fault"), records)
    landed_files = landing.read_landed_files(spark, landing_dir)
    if table not in _LAYER_SPECS:
        file_statuses = landed_files.select(
            "path", when(col("length") == 0, "empty").alias("fault")
        )
        if table in _WHOLE_FILE_READERS:
            return Layers(file_statuses, _WHOLE_FILE_READERS[table](spark, landing_dir))
        return Layers(file_statuses, read_sheet(spark, landing_dir, SCHEMAS[table]))

    file_statuses, records = read_layer_table(
        landed_files.select("path", "body"), table
    )
    if table == "neighborhoods":
        official_list, notes = (
            _read_manual_sheet(spark, landing_root, sheet) for sheet in _SHEET_SCHEMAS
        )
        records = with_notes(add_missing_neighborhoods(records, official_list), notes)
    return Layers(file_statuses, records)


def ingest_sources(
    spark: SparkSession, landing_root: str, data_dir: str
) -> dict[str, Outcome]:
    """Overwrite each source table that has a landing directory.

    Other tables are left unchanged, or created empty if they do not exist. Invalid files are
    reported in `<data_dir>/faults/<table>` and the rest are loaded. If skipping invalid files
    leaves no rows, the existing table is preserved.
    """
    outcomes = {}
    for table, schema in SCHEMAS.items():
        path = source_path(data_dir, table)
        if files.exists(spark, f"{landing_root}/{table}"):
            file_statuses, records = read_landing_table(spark, landing_root, table)
            invalid_count = report_invalid_files(
                file_statuses, f"{data_dir}/faults/{table}"
            ).figures["rows"]
            if invalid_count and files.exists(spark, path) and records.isEmpty():
                outcome = skip_write(records, path, "no file was usable")
            else:
                outcome = write_table(records, path)
            outcomes[table] = outcome.report(table, faulty_files=invalid_count)
        elif not files.exists(spark, path):
            log.warning("nothing has landed for %s, so it starts out empty", table)
            write_table(spark.createDataFrame([], schema), path)
    return outcomes


def _read_manual_sheet(spark: SparkSession, landing_root: str, sheet: str) -> DataFrame:
    if files.exists(spark, f"{landing_root}/{sheet}"):
        return read_sheet(spark, f"{landing_root}/{sheet}", _SHEET_SCHEMAS[sheet])
    return spark.createDataFrame([], _SHEET_SCHEMAS[sheet])
