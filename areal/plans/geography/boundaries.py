"""Publish the neighborhood boundary layer, import third-party layers and measure shapes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    to_json,
    try_element_at,
    when,
)

from areal.functions import geometry
from areal.functions.projection import (
    DEGREES,
    STATE_PLANE_FEET,
    UTM_METRES,
    reproject_rings,
)
from areal.functions.text import cleaned_code
from areal.jobs import QualityCheckError, Outcome, log
from areal.operators.latest import get_latest_per_key
from areal.operators.lookup import join_lookup
from areal.operators.profiling import labelled
from areal.plans.geography.neighborhoods import residential
from areal.sources import geojson
from areal.sources.scratch import scratch_path
from areal.sources.shapefile import (
    Needs,
    get_attribute,
    read_archives,
    report_invalid_files,
)
from areal.sources.storage import write_table
from areal.sources.tables import load_repartitioned

# Property names that publishers use for a neighborhood's name and ID, in priority order.
NAME_PROPERTIES = ("NHD_NAME", "NAME", "NEIGHBORHD", "LABEL", "NHOOD")
ID_PROPERTIES = ("NHD_NUM", "NBRHD", "ID", "NUM", "OBJECTID")


def build_boundary_layer(neighborhoods: DataFrame) -> DataFrame:
    """Return the ID, name and longitude/latitude `rings` of each residential neighborhood."""
    rings = when(
        geometry.has_geometry("rings"),
        reproject_rings("rings", STATE_PLANE_FEET, DEGREES),
    )
    return residential(neighborhoods).select(
        "neighborhood_id", "neighborhood_name", rings.alias("rings")
    )


def publish_boundaries(
    neighborhoods: DataFrame, path: str, expected_count: int | None = None
) -> Outcome:
    """Write the boundary layer as GeoJSON. Names are written even if no geometry is available."""
    layer = build_boundary_layer(neighborhoods)
    if expected_count is not None and (count := layer.count()) != expected_count:
        raise QualityCheckError(
            f"expected {expected_count} neighborhoods but the layer has {count}"
        )
    outcome = geojson.write_layer(layer, path)
    names_only = not outcome.figures["with_geometry"]
    if names_only:
        log.warning("no boundary is available, so %s holds names only", path)
    return outcome.report("boundary layer", names_only=names_only)


def publish_boundaries_from_archives(
    archives: DataFrame, official_list: DataFrame, path: str, report_path: str
) -> Outcome:
    """Write the boundary layer from zipped shapefiles, given as one `body` per `source_id`.

    `official_list` contains every `nhd_num`, `nhd_name` and `land_use`, with its expected source.
    Each feature records its source's `outcome`: `loaded`, `no_archive` or the archive's error code.
    Sources that fail to load produce names without geometry. Errors are written to `report_path`.
    """
    requirements = Needs(
        True, [("no_name_column", NAME_PROPERTIES), ("no_id_column", ID_PROPERTIES)]
    )
    file_statuses, records = read_archives(
        archives.select("source_id", "body"), needs=requirements
    )
    error_report = report_invalid_files(file_statuses, report_path)
    outcomes = file_statuses.select(
        "source_id", coalesce("fault", lit("loaded")).alias("outcome")
    )
    join_keys = ["source_id", "nhd_num"]
    keyed_records = records.withColumn(
        "nhd_num", cleaned_code(get_attribute(*ID_PROPERTIES))
    )
    shapes = get_latest_per_key(
        keyed_records.drop("attributes"), join_keys, ["layer", "record"]
    )

    neighborhoods = residential(
        official_list.select("source_id", "nhd_num", "nhd_name", "land_use")
    )
    layer = join_lookup(neighborhoods, outcomes, "source_id").join(
        shapes, join_keys, "left"
    )
    layer = layer.fillna({"outcome": "no_archive"}).select(
        "neighborhood_id", "neighborhood_name", "source_id", "outcome", "rings"
    )
    return geojson.write_layer(layer, path).report(
        "boundary downloads", names_only_sources=error_report.figures["rows"]
    )


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Read the layer written by `publish_boundaries`."""
    return geojson.read_layer(
        spark, path, "neighborhood_id bigint, neighborhood_name string"
    )


def import_boundaries(path: str, neighborhoods: DataFrame, report_path: str) -> Outcome:
    """Read the feature collections at `path`, detecting each file's name and ID properties.

    If a file has no ID property, IDs are looked up by name in `neighborhoods`. Files without a name
    property are skipped. The properties detected in each file are written to `report_path`.
    """
    collections = geojson.read_collections(
        neighborhoods.sparkSession, path
    ).withColumns(
        {
            "name_property": geojson.first_property(NAME_PROPERTIES),
            "id_property": geojson.first_property(ID_PROPERTIES),
        }
    )
    is_name_missing = isnull("name_property")
    file_counts = write_table(
        collections.drop("features"), report_path, nameless=is_name_missing
    ).figures
    if file_counts["nameless"]:
        log.warning(
            "%s files have no name property; see %s",
            file_counts["nameless"],
            report_path,
        )

    features = geojson.explode_features(
        collections.filter(~is_name_missing)
    ).withColumn("nhd_name", try_element_at("properties", "name_property"))
    neighborhood_code = when(isnull("id_property"), col("nhd_num")).otherwise(
        cleaned_code(try_element_at("properties", "id_property"))
    )
    boundaries = join_lookup(
        features, neighborhoods.select("nhd_name", "nhd_num"), "nhd_name"
    ).select(
        neighborhood_code.try_cast("long").alias("neighborhood_id"),
        col("nhd_name").alias("neighborhood_name"),
        "polygon_count",
        "hole_count",
        "rings",
    )
    return Outcome(boundaries).report(
        "boundary import",
        files=file_counts["rows"],
        files_without_name=file_counts["nameless"],
    )


def measure_shapes(shapes: DataFrame) -> DataFrame:
    """Replace `rings`, given in UTM metres, with each shape's area, perimeter and centroid."""
    passthrough_columns = [name for name in shapes.columns if name != "rings"]
    centroid = when(geometry.has_geometry("rings"), geometry.centroid("rings"))
    return shapes.withColumn("centroid", centroid).select(
        *passthrough_columns,
        col("centroid.area").alias("area_m2"),
        geometry.perimeter("rings").alias("perimeter_m"),
        col("centroid.x").alias("centroid_easting"),
        col("centroid.y").alias("centroid_northing"),
    )


def build_archive_inventory(archives: DataFrame, report_path: str) -> DataFrame:
    """List every record in zipped shapefiles and tables, with attributes and shape measurements.

    `archives` contains each ZIP file's `path` and `body`, as returned by
    `landing.read_landed_files`. Unreadable archives are skipped and reported at `report_path`.
    """
    file_statuses, records = read_archives(archives.select("path", "body"))
    report_invalid_files(file_statuses, report_path)
    records = records.select(
        "layer",
        to_json("attributes").alias("attributes"),
        geometry.vertex_count("rings").alias("vertex_count"),
        reproject_rings("rings", DEGREES, UTM_METRES).alias("rings"),
    )
    return measure_shapes(records)


def boundary_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish residential boundaries in longitude/latitude and return them with bounding boxes."""
    neighborhoods = load_repartitioned(spark, data_dir, "neighborhoods")
    layer = publish_boundaries(neighborhoods, scratch_path(spark, "boundaries")).table
    return layer.withColumns(
        {
            "vertex_count": geometry.vertex_count("rings"),
            "min_lon": geometry.min_coordinate("rings", "x"),
            "max_lon": geometry.max_coordinate("rings", "x"),
            "min_lat": geometry.min_coordinate("rings", "y"),
            "max_lat": geometry.max_coordinate("rings", "y"),
        }
    )


def polygon_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute area, perimeter and centroid in metres per neighborhood, tract and flood zone."""
    layer_specs = {
        "neighborhoods": ("nhd_num", STATE_PLANE_FEET),
        "tracts": ("geoid", DEGREES),
        "flood_zones": ("fld_ar_id", DEGREES),
    }
    projected_layers = {
        table: load_repartitioned(spark, data_dir, table).select(
            col(id_col).alias("shape_id"),
            reproject_rings("rings", crs, UTM_METRES).alias("rings"),
        )
        for table, (id_col, crs) in layer_specs.items()
    }
    return measure_shapes(labelled("layer", projected_layers))
