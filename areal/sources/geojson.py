"""GeoJSON readers and writers, converting between nested polygons and flat `rings`.

Layers are written as newline-delimited features, which GIS tools read as a GeoJSON sequence.
Unlike a feature collection, this format can be written and read by many tasks in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    exists,
    expr,
    flatten,
    from_json,
    get,
    inline,
    lit,
    map_contains_key,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from areal.functions import geometry
from areal.functions.columns import evaluate_once, named_struct
from areal.jobs import QualityCheckError, Outcome

_MULTIPOLYGON_SCHEMA = "array<array<array<array<double>>>>"

# Coordinates are read as strings because their nesting depth depends on the geometry type.
_COLLECTION_SCHEMA = """
    features array<struct<
        properties: map<string, string>, geometry: struct<type: string, coordinates: string>>>"""


def write_layer(shapes: DataFrame, path: str) -> Outcome:
    """Overwrite `path` with one feature per row, then read it back to verify the row count.

    `rings` becomes the geometry, in RFC 7946 winding order, and all other columns the properties.
    The reported metrics are `rows` and `with_geometry`.
    """
    properties_schema = shapes.drop("rings").schema
    polygons_df = with_polygons(shapes)
    multipolygon = named_struct(type=lit("MultiPolygon"), coordinates="polygons")
    features = polygons_df.select(
        lit("Feature").alias("type"),
        struct(*properties_schema.names).alias("properties"),
        when(geometry.has_geometry("rings"), multipolygon).alias("geometry"),
        # Nesting moves each hole after its outer ring; this lets readers restore the original order.
        flatten("members").alias("ring_order"),
    )
    observation = Observation()
    counts = count("*").alias("rows"), count("geometry").alias("with_geometry")
    features.observe(observation, *counts).write.json(
        path, "overwrite", ignoreNullFields=False
    )

    spark = shapes.sparkSession
    metrics = observation.get
    read_count = spark.read.text(path).count()
    if read_count != metrics["rows"]:
        raise QualityCheckError(
            f"wrote {metrics['rows']} features to {path} but read back {read_count}"
        )
    return Outcome(
        read_layer(spark, path, properties_schema).select(*shapes.columns), metrics
    )


def read_layer(
    spark: SparkSession, path: str, properties: StructType | str
) -> DataFrame:
    """Read a layer's `rings` and the given properties, exactly as passed to `write_layer`."""
    fields = (
        properties
        if isinstance(properties, StructType)
        else StructType.fromDDL(properties)
    )
    schema = StructType.fromDDL(
        f"geometry struct<coordinates: {_MULTIPOLYGON_SCHEMA}>, ring_order array<int>"
    )
    features = spark.read.json(path, schema.add("properties", fields), mode="FAILFAST")
    rings = expr(
        """
        transform(
            sort_array(zip_with(
                ring_order, flatten(geometry.coordinates), (place, ring) -> struct(place, ring))),
            entry -> transform(reverse(entry.ring), p -> named_struct('x', p[0], 'y', p[1])))"""
    )
    return features.select("properties.*", rings.alias("rings"))


def with_polygons(shapes: DataFrame) -> DataFrame:
    """Add `polygons` (`rings` as MultiPolygon coordinates) and `members` (their ring indices)."""
    polygons = expr("""
        transform(members, polygon -> transform(
            polygon, k -> transform(reverse(rings[k]), v -> array(v.x, v.y))))""")
    return (
        shapes.select(*shapes.drop("rings").columns, evaluate_once(rings="rings"))
        .withColumn("ring_areas", geometry.ring_areas("rings"))
        .withColumn(
            "members", geometry.group_rings_into_polygons("rings", "ring_areas")
        )
        .select(*shapes.columns, "members", polygons.alias("polygons"))
    )


def read_collections(spark: SparkSession, path: str) -> DataFrame:
    """Read each feature collection file as a row of `file` and `features` (null if malformed)."""
    raw_df = spark.read.text(path, wholetext=True)
    return raw_df.select(
        col("_metadata.file_path").alias("file"),
        evaluate_once(features=from_json("value", _COLLECTION_SCHEMA)["features"]),
    )


def first_property(candidates: Sequence[str]) -> Column:
    """Return the first of `candidates` that is a property of any feature in the collection."""

    def is_present(name: Column) -> Column:
        return exists(
            "features", lambda feature: map_contains_key(feature.properties, name)
        )

    return get(F.filter(lit(list(candidates)), is_present), 0)


def explode_features(collections: DataFrame) -> DataFrame:
    """Explode `features` into rows of `properties`, `polygon_count`, `hole_count` and `rings`.

    Winding order varies by publisher, so holes are identified by their position in the polygon.
    """
    passthrough_cols = [name for name in collections.columns if name != "features"]
    coordinates = expr("""
        CASE geometry.type
            WHEN 'MultiPolygon' THEN geometry.coordinates
            WHEN 'Polygon' THEN concat('[', geometry.coordinates, ']') END""")
    features = collections.select(*passthrough_cols, inline("features")).withColumn(
        "polygons",
        F.filter(
            from_json(coordinates, _MULTIPOLYGON_SCHEMA), lambda rings: size(rings) > 0
        ),
    )
    raw_rings = expr(
        "transform(flatten(polygons), r -> transform(r, p -> named_struct('x', p[0], 'y', p[1])))"
    )
    is_outer = expr(
        "flatten(transform(polygons, rings -> transform(rings, (r, k) -> k = 0)))"
    )
    oriented_rings = expr(
        "transform(given, (r, k) -> IF((areas[k] > 0) = is_outer[k], r, reverse(r)))"
    )
    return (
        features.withColumn("given", raw_rings)
        .select(
            "*", evaluate_once(areas=geometry.ring_areas("given"), is_outer=is_outer)
        )
        .select(
            *passthrough_cols,
            "properties",
            zeroifnull(array_size("polygons")).alias("polygon_count"),
            zeroifnull(array_size("given") - array_size("polygons")).alias(
                "hole_count"
            ),
            oriented_rings.alias("rings"),
        )
    )
