"""Point-in-polygon join."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode_outer,
    expr,
    floor,
    isnotnull,
    lit,
    pmod,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from areal.functions import geometry
from areal.operators.lookup import repartition_for_compute, fits_broadcast
from areal.operators.tiles import CELL, Tiles, cell_size

_BITMAP_WORDS = 1 << 18


def deduplicate_shapes(shapes: DataFrame, label_col: str) -> DataFrame:
    """Deduplicate shapes by `rings`, keeping the smallest label, to limit join fan-out.

    Shapes are compared by a 128-bit hash, so the aggregation only handles hashes and labels.
    """
    digest = (
        xxhash64(lit(salt), "rings", transform("rings", F.size)) for salt in (1, 2)
    )
    min_labels = shapes.groupBy(*digest).agg(F.min(label_col).alias(label_col))
    return repartition_for_compute(shapes.select("rings", label_col), label_col).join(
        min_labels, label_col, "semi"
    )


def with_containing_shape(points: DataFrame, tiles: Tiles, label_col: str) -> DataFrame:
    """Add the smallest `label_col` among the shapes containing each point (`x`, `y`), or null.

    Boundaries count as inside; the interiors of holes do not. Rows in `points` must be unique, so
    aggregate duplicates first. This also avoids skew from frequently reported locations.

    Each point probes every level, but a probe is dropped as soon as it is known not to match. A
    point is therefore shuffled about once for the join and once for the final aggregation,
    regardless of the number of levels.
    """
    levels = lit(tiles.levels).cast("array<int>")
    probes = points.withColumn("probed", explode_outer(levels)).withColumn(
        "found", lit(None)
    )
    probe_level = col("probed")
    size = cell_size("probed")
    cell = [probe_level, floor(col("x") / size), floor(col("y") / size)]
    join_conditions = [
        *(col(name) == value for name, value in zip(CELL, cell, strict=True)),
        expr("x >= box.west AND x <= box.east AND y >= box.south AND y <= box.north"),
        geometry.covers("edges", "x", "y"),
    ]
    pending_levels = [level for part in tiles.parts for level in part.levels]
    # Always keep the last level's probe so that unmatched points remain in the output.
    keep_condition = isnotnull("found") | probe_level.eqNullSafe(
        pending_levels[-1] if pending_levels else None
    )
    for part in tiles.parts:
        if len(part.levels) > 1 and not fits_broadcast(part.rows, part.size_bytes):
            probes = _prune_empty_cells(probes, cell, part, keep_condition)
        pending_levels = pending_levels[len(part.levels) :]
        probes = (
            probes.join(part.join_side(), join_conditions, "left")
            .select(
                *points.columns,
                probe_level,
                coalesce("found", label_col).alias("found")
            )
            .filter(keep_condition | probe_level.isin(pending_levels))
        )
    return probes.groupBy(*points.columns).agg(F.min("found").alias(label_col))


def _prune_empty_cells(
    probes: DataFrame, cell: list[Column], tiles: Tiles, keep_condition: Column
) -> DataFrame:
    """Keep probes that satisfy `keep_condition` or whose `cell` may contain a tile.

    Occupied cells are hashed into a fixed-size bitmap. Collisions only cause false positives.
    """
    word, bit = _bitmap_position(map(col, CELL))
    mask = call_function("shiftleft", lit(1).cast("long"), bit)
    bitmap = tiles.rows.groupBy(word.alias("word")).agg(bit_or(mask).alias("bits"))
    word, bit = _bitmap_position(cell)
    joined = probes.join(broadcast(bitmap), word == bitmap["word"], "left")
    return joined.filter(keep_condition | (bit_get(bitmap["bits"], bit) == 1)).select(
        *probes.columns
    )


def _bitmap_position(cell: Iterable[Column]) -> tuple[Column, Column]:
    cell_hash = xxhash64(*(column.cast("long") for column in cell))
    return pmod(cell_hash, lit(_BITMAP_WORDS)), shiftrightunsigned(cell_hash, 58).cast(
        "int"
    )
