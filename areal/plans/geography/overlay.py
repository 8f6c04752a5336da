"""Spatial overlay of census tracts and flood zones with neighborhoods.

The functions expect `boundaries` as returned by `build_boundary_layer`. Areas are measured in UTM
metres, never in degrees.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, try_divide, when, zeroifnull

from areal.functions import geometry
from areal.functions.columns import coalesce_zero
from areal.functions.projection import DEGREES, UTM_METRES, reproject_rings
from areal.jobs import Outcome, run_concurrently
from areal.operators.outlines import compute_intersection_outlines
from areal.operators.overlay import compute_intersection_areas
from areal.operators.tiles import Tiles, tile_shapes
from areal.plans.geography.boundaries import build_boundary_layer
from areal.plans.geography.region import COUNTIES, MIN_CELL_METRES
from areal.sources.geojson import write_layer
from areal.sources.scratch import scratch_path
from areal.sources.storage import skip_write, write_table
from areal.sources.tables import load, load_repartitioned

# Intersections up to this many square metres are slivers: the shapes are treated as only touching.
_MAX_SLIVER_AREA = 1.0


def filter_tracts_by_county(
    tracts: DataFrame, counties: Sequence[str] = COUNTIES
) -> DataFrame:
    """Return the tracts in `counties`."""
    return tracts.filter(col("countyfp").isin(*counties))


def _project_to_utm(shapes: DataFrame, *columns: str) -> DataFrame:
    return shapes.select(
        *columns, reproject_rings("rings", DEGREES, UTM_METRES).alias("rings")
    )


def boundary_tiles(boundaries: DataFrame) -> Tiles:
    """Project the neighborhood boundaries to UTM and tile them for overlay."""
    shapes = _project_to_utm(boundaries, "neighborhood_id", "neighborhood_name")
    shapes_with_area = shapes.withColumn("neighborhood_area_m2", geometry.area("rings"))
    return tile_shapes(shapes_with_area, MIN_CELL_METRES)


def tract_tiles(tracts: DataFrame, counties: Sequence[str] = COUNTIES) -> Tiles:
    """Project the tracts in `counties` to UTM and tile them for overlay."""
    shapes = _project_to_utm(
        filter_tracts_by_county(tracts, counties), "geoid", "countyfp"
    )
    shapes_with_area = shapes.withColumn("tract_area_m2", geometry.area("rings"))
    return tile_shapes(shapes_with_area, MIN_CELL_METRES)


def tile_flood_zones(flood_zones: DataFrame) -> Tiles:
    """Project the flood zones to UTM and tile them for overlay."""
    return tile_shapes(
        _project_to_utm(flood_zones, "fld_ar_id", "fld_zone"), MIN_CELL_METRES
    )


def _compute_overlaps(
    left: Tiles, right: Tiles, keys: Sequence[str], whole: str
) -> DataFrame:
    """Compute intersection areas, excluding slivers.

    Areas within floating-point tolerance of the total area in column `whole` are snapped to it.
    """
    shared_area = col("shared_area")
    snapped_area = when(shared_area > col(whole) * (1 - 1e-10), col(whole)).otherwise(
        shared_area
    )
    intersections = compute_intersection_areas(left, right, keys).withColumn(
        "shared_area", snapped_area
    )
    return intersections.filter(shared_area > _MAX_SLIVER_AREA)


def compute_tract_weights(tracts: Tiles, boundaries: Tiles) -> DataFrame:
    """Return one row per tract-neighborhood overlap; `area_weight` is its share of the tract."""
    keys = [
        "geoid",
        "countyfp",
        "neighborhood_id",
        "neighborhood_name",
        "tract_area_m2",
    ]
    return _compute_overlaps(tracts, boundaries, keys, whole="tract_area_m2").select(
        *keys,
        col("shared_area").alias("intersect_area_m2"),
        try_divide("shared_area", "tract_area_m2").alias("area_weight"),
    )


def compute_flood_shares(
    flood_zones: Tiles, boundaries: Tiles, *group_by: str
) -> DataFrame:
    """Compute flood shape count, overlap area and area share per neighborhood and `group_by`.

    Overlapping flood shapes are counted separately, so a share can exceed 1.
    """
    keys = ["neighborhood_name", "neighborhood_area_m2", *group_by]
    return (
        _compute_overlaps(
            flood_zones, boundaries, [*keys, "fld_ar_id"], whole="neighborhood_area_m2"
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("shape_count"), F.sum("shared_area").alias("flood_area_m2")
        )
        .withColumn("flood_share", try_divide("flood_area_m2", "neighborhood_area_m2"))
        .drop("neighborhood_area_m2")
    )


def compute_tract_flood_shares(flood_zones: Tiles, tracts: Tiles) -> DataFrame:
    """Compute `flood_share` for each tract with geometry, as defined in `compute_flood_shares`."""
    keys = ["geoid", "tract_area_m2"]
    overlaps = _compute_overlaps(
        flood_zones, tracts, [*keys, "fld_ar_id"], whole="tract_area_m2"
    )
    all_tract_rows = overlaps.unionByName(
        tracts.rows.select(*keys), allowMissingColumns=True
    )
    share = try_divide(zeroifnull(F.sum("shared_area")), F.max("tract_area_m2"))
    return all_tract_rows.groupBy("geoid").agg(share.alias("flood_share"))


def sum_weights_by_tract(weights: DataFrame) -> DataFrame:
    """Compute `neighborhood_count` and `weight_sum` for each tract in `weights`."""
    return weights.groupBy("geoid").agg(
        count("*").alias("neighborhood_count"), F.sum("area_weight").alias("weight_sum")
    )


def _tile_tracts_and_boundaries(
    tracts: DataFrame, boundaries: DataFrame
) -> list[Tiles]:
    return run_concurrently(
        tracts.sparkSession,
        partial(tract_tiles, tracts),
        partial(boundary_tiles, boundaries),
    )


def tract_overlay(tracts: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Tile both layers and compute their tract weights."""
    return compute_tract_weights(*_tile_tracts_and_boundaries(tracts, boundaries))


def build_overlay(tracts: DataFrame, boundaries: DataFrame, path: str) -> Outcome:
    """Write the tract weights and report statistics on their per-tract sums (1 is full coverage)."""
    tiled_tracts, tiled_boundaries = _tile_tracts_and_boundaries(tracts, boundaries)
    weights = compute_tract_weights(tiled_tracts, tiled_boundaries)
    if not tiled_boundaries.levels:
        return skip_write(weights, path, "no neighborhood has geometry").report(
            "tract overlay"
        )
    outcome = write_table(weights, path)
    weight_stats = sum_weights_by_tract(outcome.table).agg(
        count("*").alias("tracts"),
        F.min("weight_sum").alias("least_weight_sum"),
        avg("weight_sum").alias("mean_weight_sum"),
        F.max("weight_sum").alias("greatest_weight_sum"),
    )
    return outcome.report("tract overlay", **weight_stats.first().asDict())


def compute_intersections(tracts: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return each tract weight with its intersection geometry in longitude/latitude."""
    layers = _tile_tracts_and_boundaries(tracts, boundaries)
    join_keys = ["geoid", "neighborhood_id"]
    weights = compute_tract_weights(*layers).select(*join_keys, "area_weight")
    intersections = weights.join(
        compute_intersection_outlines(*layers, join_keys), join_keys, "left"
    )
    return intersections.withColumn(
        "rings", reproject_rings("rings", UTM_METRES, DEGREES)
    )


def publish_intersections(
    tracts: DataFrame, boundaries: DataFrame, path: str
) -> Outcome:
    """Write the tract-neighborhood intersections as GeoJSON."""
    return write_layer(compute_intersections(tracts, boundaries), path).report(
        "overlay pieces"
    )


def load_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the boundary layer from the source tables in `data_dir`."""
    return build_boundary_layer(load_repartitioned(spark, data_dir, "neighborhoods"))


def load_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tract weights from the source tables in `data_dir`."""
    return tract_overlay(
        load_repartitioned(spark, data_dir, "tracts"), load_boundaries(spark, data_dir)
    )


def tract_overlay_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the area weights used to interpolate tract estimates to neighborhoods."""
    tracts = load_repartitioned(spark, data_dir, "tracts")
    boundaries = load_boundaries(spark, data_dir)
    return build_overlay(tracts, boundaries, scratch_path(spark, "overlay")).table


def overlay_piece_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometry of every tract-neighborhood intersection, for use in maps."""
    tracts = load_repartitioned(spark, data_dir, "tracts")
    boundaries = load_boundaries(spark, data_dir)
    return publish_intersections(
        tracts, boundaries, scratch_path(spark, "pieces")
    ).table


def tract_weight_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tract's coverage by residential neighborhoods; a sum near 1 is full coverage."""
    weight_sum = col("weight_sum")
    coverage = (
        when(isnull(weight_sum), "none")
        .when(weight_sum < 0.99, "partial")
        .when(weight_sum > 1.01, "excess")
        .otherwise("full")
    )
    tracts = filter_tracts_by_county(load(spark, data_dir, "tracts")).select("geoid")
    return tracts.join(
        sum_weights_by_tract(load_overlay(spark, data_dir)), "geoid", "left"
    ).select(
        "geoid",
        coalesce_zero("neighborhood_count"),
        coalesce_zero("weight_sum"),
        coverage.alias("coverage"),
    )


def flood_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neighborhood's flood exposure by hazard zone.

    The breakdown distinguishes land at real risk from land that is only covered by the flood map.
    """
    flood_zones, boundaries = run_concurrently(
        spark,
        lambda: tile_flood_zones(load_repartitioned(spark, data_dir, "flood_zones")),
        lambda: boundary_tiles(load_boundaries(spark, data_dir)),
    )
    return compute_flood_shares(flood_zones, boundaries, "fld_zone")
