"""Exact distance joins between points with planar coordinates x and y."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    hypot,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from areal.functions.columns import evaluate_once, named_struct
from areal.operators.lookup import (
    NARROW_ROW_BYTES,
    repartition_for_compute,
    join_lookup,
    with_join_hint,
    with_scalar_columns,
)
from areal.sources.scratch import checkpoint_with_metrics

# Minimum and maximum squared distances from the point (x, y) to a bounding box.
_MIN_SQUARED_DISTANCE = "pow(greatest(x_min - x, x - x_max, 0D), 2) + pow(greatest(y_min - y, y - y_max, 0D), 2)"
_MAX_SQUARED_DISTANCE = (
    "pow(greatest(x - x_min, x_max - x), 2) + pow(greatest(y - y_min, y_max - y), 2)"
)

# Each cell is as wide as the search radius and is divided into 2**5 boxes per axis.
_BOX_BITS = 5

# Each level of the search tree splits a cell into 2**2 parts per axis. Cells with few sites are
# leaves and are not split further.
_LEVEL_BITS = 2
_MAX_LEVEL = 15
_SITES_PER_LEAF = 32

# The first pass searches the 3x3 cells around a query point, unless they contain too many sites. It
# uses the largest cell size at which most sites fall in sparse cells.
_SITES_PER_CELL = 8
_MAX_NEIGHBOR_SITES = 128


def _bbox_aggregates() -> list[Column]:
    agg_funcs = {"min": F.min, "max": F.max}
    return [
        func(axis).alias(f"{axis}_{name}")
        for axis in "xy"
        for name, func in agg_funcs.items()
    ]


@dataclass(frozen=True)
class PointIndex:
    """Grid index of checkpointed points for searches within `radius`."""

    points: DataFrame
    count: int
    radius: float


@dataclass(frozen=True)
class SiteTree:
    """Hierarchical grid index of checkpointed sites, with `cell_size` tuned to their typical density."""

    sites: DataFrame
    count: int
    cell_size: float
    labels: Sequence[str]


def index_points(points_df: DataFrame, radius: float) -> PointIndex:
    """Index points that have a `weight` column for `sum_weights_within_radius`."""
    box_size = radius / 2**_BOX_BITS
    indexed_df, metrics = checkpoint_with_metrics(
        points_df.withColumns(
            {f"box_{axis}": floor(col(axis) / box_size) for axis in "xy"}
        ),
        rows=F.count("*"),
    )
    return PointIndex(indexed_df, metrics["rows"], radius)


def sum_weights_within_radius(centers_df: DataFrame, index: PointIndex) -> DataFrame:
    """Return x, y and the total `weight` within the radius of each distinct center.

    Centers with no points in range are omitted. Weights are pre-aggregated into small boxes. Boxes
    entirely within the radius contribute their totals, and individual points are checked only in
    boxes that cross the boundary, so the work per center grows more slowly than the number of
    nearby points.
    """
    points_df = index.points
    radius = index.radius
    size_bytes = index.count * NARROW_ROW_BYTES
    boxes_df = points_df.groupBy("box_x", "box_y").agg(
        F.sum("weight").alias("weight"), *_bbox_aggregates()
    )

    probe_df = centers_df.select("x", "y").distinct()
    for axis in "xy":
        boxes_df = boxes_df.withColumn(
            f"cell_{axis}", shiftright(f"box_{axis}", _BOX_BITS)
        )
        min_cell, max_cell = (
            floor((col(axis) + offset) / radius) for offset in (-radius, radius)
        )
        probe_df = probe_df.withColumn(
            f"cell_{axis}", explode(sequence(min_cell, max_cell))
        )

    squared_radius = lit(radius * radius)
    candidates_df = probe_df.join(
        with_join_hint(boxes_df, size_bytes), ["cell_x", "cell_y"]
    )
    interior_df = candidates_df.filter(
        expr(_MAX_SQUARED_DISTANCE) <= squared_radius
    ).select("x", "y", "weight")
    renamed_points_df = points_df.withColumnsRenamed({"x": "point_x", "y": "point_y"})
    boundary_df = (
        candidates_df.filter(
            (expr(_MIN_SQUARED_DISTANCE) <= squared_radius)
            & (expr(_MAX_SQUARED_DISTANCE) > squared_radius)
        )
        .select("x", "y", "box_x", "box_y")
        .join(with_join_hint(renamed_points_df, size_bytes), ["box_x", "box_y"])
        .filter(expr("pow(point_x - x, 2) + pow(point_y - y, 2)") <= squared_radius)
        .select("x", "y", "weight")
    )
    return (
        interior_df.unionByName(boundary_df)
        .groupBy("x", "y")
        .agg(F.sum("weight").alias("weight"))
    )


def index_sites(sites: DataFrame, label_cols: Sequence[str]) -> SiteTree:
    """Index sites, identified by `label_cols`, for `find_nearest_site`."""
    tie_breakers = {}
    for label in label_cols:
        tie_breakers |= {f"no_{label}": isnull(label), label: label}
    sites, metrics = checkpoint_with_metrics(
        sites.groupBy("x", "y").agg(F.min(named_struct(**tie_breakers)).alias("site")),
        rows=F.count("*"),
        x=F.min("x"),
        y=F.min("y"),
        width=expr("greatest(max(x) - min(x), max(y) - min(y))"),
    )
    resolution = (metrics["width"] or 1.0) / (2 ** (_LEVEL_BITS * _MAX_LEVEL) - 1)
    sites = sites.withColumns(
        {
            f"grid_{axis}": floor((col(axis) - (metrics[axis] or 0.0)) / resolution)
            for axis in "xy"
        }
    )
    return SiteTree(
        sites, metrics["rows"], resolution * 2 ** _estimate_cell_bits(sites), label_cols
    )


def find_nearest_site(places: DataFrame, tree: SiteTree) -> DataFrame:
    """Return x, y and the nearest site's labels and `distance` for each distinct query point.

    There is no distance limit. Ties are broken by ascending labels, nulls last. The result is empty
    if there are no sites.

    A single join on adjacent cells resolves points that have a site nearby. Only the rest, which
    are far from any site or in dense areas, fall back to the tree search.
    """
    first_pass_df, metrics = checkpoint_with_metrics(
        _search_adjacent_cells(places.select("x", "y").distinct(), tree),
        open=count_if(isnull("best")),
    )
    matched_df = first_pass_df.filter(isnotnull("best"))
    if metrics["open"] and tree.count:
        matched_df = matched_df.unionByName(
            _search_tree(first_pass_df.filter(isnull("best")).drop("best"), tree)
        )
    return matched_df.select(
        "x", "y", *(f"best.site.{label}" for label in tree.labels), "best.distance"
    )


def _squared_distance(point: Column) -> Column:
    return (point["x"] - col("x")) ** 2 + (point["y"] - col("y")) ** 2


def _site_candidate(point: Column) -> Column:
    return named_struct(distance=sqrt(_squared_distance(point)), site=point["site"])


def _search_adjacent_cells(places: DataFrame, tree: SiteTree) -> DataFrame:
    """Add `best`, the nearest site in the 3x3 neighborhood, or null unless provably nearest overall."""
    cell_exprs = {f"cell_{axis}": floor(col(axis) / tree.cell_size) for axis in "xy"}
    replicated_df = tree.sites
    for name, cell_idx in cell_exprs.items():
        replicated_df = replicated_df.withColumn(
            name, explode(sequence(cell_idx - 1, cell_idx + 1))
        )
    sparse_cells_df = (
        replicated_df.groupBy(*cell_exprs)
        .count()
        .filter(col("count") <= _MAX_NEIGHBOR_SITES)
    )
    points = collect_list(struct("x", "y", "site")).alias("points")
    neighbors_df = (
        replicated_df.join(sparse_cells_df.hint("rebalance"), [*cell_exprs], "semi")
        .groupBy(*cell_exprs)
        .agg(points)
    )
    candidates_df = join_lookup(
        places.withColumns(cell_exprs), neighbors_df, [*cell_exprs]
    ).select(
        "x", "y", evaluate_once(best=array_min(transform("points", _site_candidate)))
    )
    # The margin allows for rounding error when assigning a coordinate to its cell.
    is_global_nearest = col("best.distance") < 0.999 * tree.cell_size
    return candidates_df.withColumn("best", when(is_global_nearest, col("best")))


def _search_tree(places: DataFrame, tree: SiteTree) -> DataFrame:
    """Find the nearest site (`best`) for each query point with a branch-and-bound tree search.

    Cells that cannot contain a better match are pruned. Each point therefore visits only a few
    cells per level, however remote it is, and stops at its own leaves regardless of the tree's
    depth elsewhere.
    """
    top_level_df = _boxes(tree.sites, 1).agg(collect_list(struct("*")).alias("boxes"))
    candidates_df = with_scalar_columns(
        repartition_for_compute(places, "x", "y"), top_level_df
    ).select("x", "y", lit(float("inf")).alias("bound"), inline("boxes"))
    upper_bound = F.min(least("bound", _squared_distance(col("anchor"))))
    leaf_dfs = []
    for level in range(1, _MAX_LEVEL + 1):
        frontier_df, metrics = checkpoint_with_metrics(
            candidates_df.withColumn("nearest", expr(_MIN_SQUARED_DISTANCE))
            .filter("nearest <= bound")
            .withColumn("bound", upper_bound.over(Window.partitionBy("x", "y")))
            .filter("nearest <= bound")
            .select("x", "y", "bound", "cell", "is_leaf"),
            open=count_if(~col("is_leaf")),
        )
        leaf_dfs.append(frontier_df.filter("is_leaf").withColumn("level", lit(level)))
        if not metrics["open"]:
            break
        # Upper levels, where many query points share a few cells, are always small enough to broadcast.
        max_boxes = min(tree.count, 4 ** (_LEVEL_BITS * (level + 1)))
        boxes_df = with_join_hint(
            _boxes(tree.sites, level + 1), max_boxes * NARROW_ROW_BYTES
        )
        parents_df = frontier_df.filter("NOT is_leaf").selectExpr(
            "x", "y", "bound", "cell AS parent"
        )
        candidates_df = parents_df.join(boxes_df, "parent")

    levels = explode(sequence(lit(1), lit(len(leaf_dfs))))
    sites = tree.sites.withColumn("level", levels).select(
        "level",
        _cell_id("level").alias("cell"),
        struct("x", "y", "site").alias("point"),
    )
    sites = with_join_hint(sites, len(leaf_dfs) * tree.count * NARROW_ROW_BYTES)
    return (
        reduce(DataFrame.unionByName, leaf_dfs)
        .join(sites, ["level", "cell"])
        .filter(_squared_distance(col("point")) <= col("bound"))
        .groupBy("x", "y")
        .agg(F.min(_site_candidate(col("point"))).alias("best"))
    )


def _cell_id(level: int | str) -> Column:
    """Return the ID of the site's cell at `level`. The root cell has ID 0."""
    shift = f"{_LEVEL_BITS} * ({_MAX_LEVEL} - {level})"
    return expr(
        f"shiftleft(shiftright(grid_x, {shift}), 32) + shiftright(grid_y, {shift})"
    )


def _estimate_cell_bits(sites: DataFrame) -> int:
    """Return log2 of the largest cell size at which at least 75% of sites fall in sparse cells."""
    bits = explode(sequence(lit(0), lit(_LEVEL_BITS * _MAX_LEVEL))).alias("bits")
    cell_exprs = (expr(f"shiftright(grid_{axis}, bits)") for axis in "xy")
    cell_counts_df = (
        sites.select("grid_x", "grid_y", bits).groupBy("bits", *cell_exprs).count()
    )
    sparse_fraction = expr(
        f"sum(IF(count <= {_SITES_PER_CELL}, count, 0)) / sum(count)"
    ).alias("share")
    valid_sizes_df = (
        cell_counts_df.groupBy("bits").agg(sparse_fraction).filter("share >= 0.75")
    )
    return valid_sizes_df.agg(zeroifnull(F.max("bits"))).first()[0]


def _boxes(sites: DataFrame, level: int) -> DataFrame:
    """Return each non-empty cell's parent, bounding box, most central site (`anchor`) and leaf flag."""
    width = 2 ** (_LEVEL_BITS * (_MAX_LEVEL - level))
    center_distance = hypot(*(col(f"grid_{axis}") % width - width / 2 for axis in "xy"))
    return sites.groupBy(
        _cell_id(level - 1).alias("parent"), _cell_id(level).alias("cell")
    ).agg(
        *_bbox_aggregates(),
        F.min(named_struct(off_centre=center_distance, x="x", y="y")).alias("anchor"),
        ((F.count("*") <= _SITES_PER_LEAF) | (level == _MAX_LEVEL)).alias("is_leaf"),
    )
