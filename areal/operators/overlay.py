"""Polygon intersection areas for two layers, computed with a join and an aggregation.

A polygon is the signed sum of the regions under its edges: left-to-right edges add and
right-to-left edges subtract. The intersection area of two polygons is therefore the signed sum,
over all edge pairs, of the area under both edges. This has a closed form, holds for concave
polygons, holes and multipolygons, and needs no special case for touching or coincident boundaries.
Tiling limits the number of edge pairs.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, least, lit

from areal.operators.tiles import CELL, Tiles, cell_size


def compute_intersection_areas(
    left: Tiles, right: Tiles, key_cols: Sequence[str]
) -> DataFrame:
    """Compute `shared_area` grouped by `key_cols`, which may come from either layer.

    `key_cols` must uniquely identify a polygon pair. Nearby polygons that do not overlap yield
    near-zero areas due to floating-point error, so callers should filter by their own threshold.
    """
    edge_pairs_df = (
        find_overlapping_tiles(left, right)
        .withColumn("e", explode("own_edges"))
        .withColumns(
            {
                "west": expr("greatest(least(e.x1, e.x2), x0)"),
                "east": expr("least(greatest(e.x1, e.x2), x0 + size)"),
            }
        )
        .filter("west < east AND greatest(e.y1, e.y2) > y0")
        .withColumn("f", explode("edges"))
        .withColumns(
            {
                "west": expr("greatest(least(f.x1, f.x2), west)"),
                "east": expr("least(greatest(f.x1, f.x2), east)"),
            }
        )
        .filter("west < east AND greatest(f.y1, f.y2) > y0")
    )
    return (
        _with_area_under_both(edge_pairs_df)
        .groupBy(*key_cols)
        .agg(F.sum("under").alias("shared_area"))
    )


def find_overlapping_tiles(left: Tiles, right: Tiles) -> DataFrame:
    """Return overlapping tile pairs, with `own_edges` from the finer tile and `edges` from the other.

    The finer tile's cell has origin (`x0`, `y0`) and width `size`.
    """
    pair_dfs = [
        _join_containing_tiles(left, part, "level >= own_level") for part in right.parts
    ]
    pair_dfs += [
        _join_containing_tiles(right, part, "level > own_level") for part in left.parts
    ]
    return reduce(DataFrame.unionByName, pair_dfs)


def _join_containing_tiles(
    finer: Tiles, coarser: Tiles, level_condition: str
) -> DataFrame:
    """Join each `finer` tile to `coarser` tiles with a containing cell and overlapping bounding box."""
    finer_df = finer.rows.withColumnsRenamed(
        {name: f"own_{name}" for name in ("level", "edges", "box")}
    )
    probe_df = (
        finer_df.withColumn("size", cell_size("own_level"))
        .withColumns({"x0": expr("cell_x * size"), "y0": expr("cell_y * size")})
        .withColumn("level", explode(lit(coarser.levels).cast("array<int>")))
        .filter(level_condition)
        .withColumns(
            {
                name: expr(f"shiftright({name}, 2 * (level - own_level))")
                for name in CELL[1:]
            }
        )
    )
    return probe_df.join(coarser.join_side(), CELL).filter("""
        own_box.west < box.east AND box.west < own_box.east
        AND own_box.south < box.north AND box.south < own_box.north""")


def _with_area_under_both(edge_pairs_df: DataFrame) -> DataFrame:
    """Add `under`, the signed area in the cell below edges e and f from `west` to `east`."""
    heights = {
        f"{edge}_{side}": expr(
            f"{edge}.y1 - y0 + ({edge}.y2 - {edge}.y1)"
            f" * (({side} - {edge}.x1) / ({edge}.x2 - {edge}.x1))"
        )
        for edge in "ef"
        for side in ("west", "east")
    }
    # The lower envelope of the two edges has at most one breakpoint, where they cross.
    breakpoint_sql = """
        IF((e_west - f_west) * (e_east - f_east) < 0,
           (e_west - f_west) / ((e_west - f_west) - (e_east - f_east)), 0D)"""
    lower_envelope = {
        "at_west": least("e_west", "f_west"),
        "at_east": least("e_east", "f_east"),
        "at_bend": expr(
            "least(e_west + bend * (e_east - e_west), f_west + bend * (f_east - f_west))"
        ),
    }
    signed_area_sql = f"""
        sign(e.x2 - e.x1) * sign(f.x2 - f.x1) * (east - west) * (
            bend * {_mean_height_sql("at_west", "at_bend")}
            + (1 - bend) * {_mean_height_sql("at_bend", "at_east")})"""
    return (
        edge_pairs_df.withColumns(heights)
        .withColumn("bend", expr(breakpoint_sql))
        .withColumns(lower_envelope)
        .withColumn("under", expr(signed_area_sql))
    )


def _mean_height_sql(start: str, end: str) -> str:
    """Build SQL for the mean height of a line segment clamped to the cell's vertical extent."""
    return f"({_mean_excess_sql(start, end, '0D')} - {_mean_excess_sql(start, end, 'size')})"


def _mean_excess_sql(start: str, end: str, threshold: str) -> str:
    return f"""
        CASE WHEN {start} <= {threshold} AND {end} <= {threshold} THEN 0D
             WHEN {start} >= {threshold} AND {end} >= {threshold} THEN ({start} + {end}) / 2 - {threshold}
             ELSE pow(greatest({start}, {end}) - {threshold}, 2) / (2 * abs({start} - {end})) END"""
