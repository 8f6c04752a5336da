"""Split shapes into grid tiles so that spatial joins can run as equi-joins.

The grid has multiple levels: cells at level k are 4**k units wide. Each shape's level depends on
its extent and vertex count, so small shapes do not concentrate in one cell, a large simple shape
produces few tiles, and a river with thousands of vertices produces many small ones. A tile stores
only the edges needed for point-in-polygon tests within its cell.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_set,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    sqrt,
    when,
    zeroifnull,
)

from areal.functions import geometry
from areal.operators.lookup import (
    repartition_for_compute,
    fits_broadcast,
    with_join_hint,
)
from areal.sources.scratch import checkpoint_with_metrics

CELL = ["level", "cell_x", "cell_y"]

# Approximate number of a shape's vertices per column of grid cells.
_VERTICES_PER_COLUMN = 64
_MAX_VERTICES_PER_TASK = 8192
_BYTES_PER_EDGE = 48
_BYTES_PER_TILE = 160


@dataclass(frozen=True)
class Tiles:
    """Checkpointed tiles: each has its shape's columns and bounding `box`, `CELL` and `edges`."""

    rows: DataFrame
    levels: list[int]
    size_bytes: int

    def join_side(self) -> DataFrame:
        return with_join_hint(self.rows, self.size_bytes)

    @cached_property
    def parts(self) -> list["Tiles"]:
        """Split the tiles into at most two join sides: broadcastable levels, then the rest.

        A few outlier shapes can add levels, and each shuffled level shuffles the other side of the
        join once more. When tiles are split, their levels are sorted by ascending size in bytes.
        """
        if len(self.levels) < 2 or fits_broadcast(self.rows, self.size_bytes):
            return [self]
        sizes = dict(self.rows.groupBy("level").agg(_estimate_size_bytes()).collect())
        sorted_levels = sorted(sizes, key=lambda level: (sizes[level], level))
        broadcast_count = sum(
            fits_broadcast(self.rows, size)
            for size in accumulate(map(sizes.get, sorted_levels))
        )
        return [
            Tiles(
                self.rows.filter(col("level").isin(levels)),
                levels,
                sum(map(sizes.get, levels)),
            )
            for levels in (
                sorted_levels[:broadcast_count],
                sorted_levels[broadcast_count:],
            )
            if levels
        ]


def cell_size(level: str = "level") -> Column:
    """Return the cell width, a power of two so that cell borders are exact in floating point."""
    return F.pow(lit(4.0), level)


def tile_shapes(shapes: DataFrame, min_cell_size: float) -> Tiles:
    """Tile the `rings` of `shapes`, keeping other columns. Rows without geometry produce no tiles.

    Each level in use adds one probe per row on the other side of a join. `min_cell_size` prevents
    a few tiny shapes from adding extra levels.

    A shape with too many vertices would cause a straggler task. The first pass replaces it with a
    placeholder point and saves its rings in `uncut`. A second job, run only if such shapes exist,
    distributes their bands across partitions.
    """
    leveled_shapes = shapes.withColumn("box", geometry.bounds("rings"))
    leveled_shapes = leveled_shapes.withColumn("level", _grid_level(min_cell_size))
    is_oversized = geometry.vertex_count("rings") > _MAX_VERTICES_PER_TASK
    placeholder = array(array_repeat(col("rings")[0][0], 2))
    deferred_columns = {
        "uncut": when(is_oversized, col("rings")),
        "rings": when(is_oversized, placeholder).otherwise(col("rings")),
    }
    first_pass, metrics = checkpoint_with_metrics(
        _build_tiles(leveled_shapes.withColumns(deferred_columns)),
        levels=collect_set("level"),
        size_bytes=zeroifnull(_estimate_size_bytes()),
        giants=count("uncut"),
    )
    tiles = first_pass.filter(isnull("uncut")).drop("uncut")
    if metrics["giants"]:
        oversized = first_pass.filter(isnotnull("uncut")).withColumnRenamed(
            "uncut", "rings"
        )
        oversized_tiles, oversized_metrics = checkpoint_with_metrics(
            _build_tiles(oversized.select(*leveled_shapes.columns), spread=True),
            size_bytes=_estimate_size_bytes(),
        )
        tiles = tiles.unionByName(oversized_tiles)
        metrics["size_bytes"] += oversized_metrics["size_bytes"]
    return Tiles(tiles, sorted(metrics["levels"]), metrics["size_bytes"])


def _estimate_size_bytes() -> Column:
    return F.sum(F.size("edges").cast("long") * _BYTES_PER_EDGE + _BYTES_PER_TILE)


def _build_tiles(shapes: DataFrame, spread: bool = False) -> DataFrame:
    fragments = _split_along_axis(
        _split_along_axis(shapes.withColumn("size", cell_size()), "x", spread), "y"
    )
    # The point-in-polygon test casts a ray upward, so keep only the edges that it could cross.
    candidate_edges = expr("""
        filter(edges, e -> greatest(e.y1, e.y2) >= cell_y * size
            AND greatest(e.x1, e.x2) >= cell_x * size
            AND least(e.x1, e.x2) < (cell_x + 1) * size)""")
    return fragments.withColumn("edges", geometry.edges("rings")).select(
        *shapes.drop("rings", "level").columns, *CELL, candidate_edges.alias("edges")
    )


def _trim_rings(rings: str, axis: str, low: str, high: str) -> Column:
    """Drop vertices that do not affect the shape between `low` and `high` along `axis`.

    Consecutive vertices beyond one bound are reduced to their two endpoints. The edge joining them
    is also beyond that bound, so the shape is unchanged within the bounds and no new vertices have
    to be computed.
    """
    prev_coord = f"ring[pmod(i - 1, size(ring) - 1)].{axis}"
    next_coord = f"ring[i + 1].{axis}"
    trimmed_ring = f"""
        filter(ring, (v, i) -> i < size(ring) - 1 AND NOT (
            (v.{axis} < {low} AND {prev_coord} < {low} AND {next_coord} < {low})
            OR (v.{axis} > {high} AND {prev_coord} > {high} AND {next_coord} > {high})))"""
    return expr(f"""
        transform(
            filter(transform({rings}, ring -> {trimmed_ring}), ring -> size(ring) > 0),
            ring -> concat(ring, slice(ring, 1, 1)))""")


def _grid_level(min_cell_size: float) -> Column:
    width = expr("box.east - box.west")
    height = expr("box.north - box.south")
    # A simple shape spans about half a grid column, so it often fits in a single cell.
    vertex_count = greatest(
        geometry.vertex_count("rings"), lit(_VERTICES_PER_COLUMN // 2)
    )
    column_width = greatest(width, height) * _VERTICES_PER_COLUMN / vertex_count
    # The second bound keeps the tile count proportional to the vertex count.
    target_size = greatest(
        column_width, sqrt(width * height / vertex_count), lit(min_cell_size)
    )
    return F.round(log(target_size) / math.log(4)).cast("int")


def _split_along_axis(shapes: DataFrame, axis: str, spread: bool = False) -> DataFrame:
    """Split each shape into one row per strip of cells along `axis`.

    Splitting into bands of strips first avoids scanning all of a long shape once per strip.
    """
    cell_col = f"cell_{axis}"
    spans = shapes.withColumns(
        {
            "first": floor(geometry.min_coordinate("rings", axis) / col("size")),
            "last": floor(geometry.max_coordinate("rings", axis) / col("size")),
        }
    ).withColumn("step", expr("greatest(16L, ceil(sqrt(last - first)))"))
    bands = spans.withColumn("band", expr("explode(sequence(first, last, step))"))
    bands = (
        repartition_for_compute(bands, "box", "band") if spread else bands
    ).withColumn(
        "rings",
        when(expr("last - first < step"), col("rings")).otherwise(
            _trim_rings("rings", axis, "band * size", "(band + step) * size")
        ),
    )
    strips = bands.withColumn(
        cell_col, expr("explode(sequence(band, least(band + step - 1, last)))")
    )
    return strips.withColumn(
        "rings",
        _trim_rings("rings", axis, f"{cell_col} * size", f"({cell_col} + 1) * size"),
    )
