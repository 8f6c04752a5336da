"""Lookup tables and tiles derived from the official neighborhood list, for use in joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_distinct, coalesce, col, explode

from areal.functions.projection import DEGREES, STATE_PLANE_FEET, reproject_rings
from areal.operators.containment import deduplicate_shapes
from areal.operators.lookup import join_lookup
from areal.operators.tiles import Tiles, tile_shapes
from areal.plans.geography.region import MIN_CELL_DEGREES


def is_residential() -> Column:
    """Check whether the land use is residential, as opposed to a park or cemetery."""
    return col("land_use") == "residential"


def residential(neighborhoods: DataFrame) -> DataFrame:
    """Filter to residential neighborhoods and add `neighborhood_id` and `neighborhood_name`."""
    return neighborhoods.filter(is_residential()).withColumns(
        {
            "neighborhood_id": col("nhd_num").try_cast("long"),
            "neighborhood_name": col("nhd_name"),
        }
    )


def spellings(neighborhoods: DataFrame) -> DataFrame:
    """Return one row per `nhd_name` and distinct `spelling` that police data uses for it."""
    distinct_spellings = array_distinct(array_compact("spellings"))
    return neighborhoods.select(
        "nhd_name", explode(distinct_spellings).alias("spelling")
    )


def with_official_name(df: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Normalize known alternate spellings in `neighborhood` to the official name.

    If a spelling maps to several names, the lexicographically smallest is used.
    """
    name_lookup = (
        spellings(neighborhoods)
        .groupBy(col("spelling").alias("neighborhood"))
        .agg(F.min("nhd_name").alias("official"))
    )
    joined = join_lookup(df, name_lookup, "neighborhood")
    return joined.withColumn(
        "neighborhood", coalesce("official", "neighborhood")
    ).select(*df.columns)


def tile_neighborhoods(neighborhoods: DataFrame) -> Tiles:
    """Tile all neighborhoods by `nhd_name` for point-in-polygon lookups in longitude/latitude."""
    shapes = deduplicate_shapes(neighborhoods, "nhd_name")
    reprojected = shapes.withColumn(
        "rings", reproject_rings("rings", STATE_PLANE_FEET, DEGREES)
    )
    return tile_shapes(reprojected, MIN_CELL_DEGREES)
