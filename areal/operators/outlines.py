"""Polygon intersection outlines for two layers, clipped tile by tile.

Each tile pair is decomposed into vertical slabs in which no edge starts, ends or crosses another.
Within a slab, the intersection of both polygons and the cell is a few trapezoids. Summing their
signed top and bottom edges along each supporting line cancels the internal boundaries between slabs
and tiles, leaving the outline's vertices. Slabs and their shared boundaries are processed within
the tile's row, so little more than the vertices is shuffled. Only vertex ordering is done per
polygon pair, using array sorts.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    concat,
    expr,
    inline,
    sort_array,
    struct,
)

from areal.functions import geometry
from areal.functions.columns import evaluate_once
from areal.operators.lookup import repartition_for_compute
from areal.operators.overlay import find_overlapping_tiles
from areal.operators.tiles import Tiles

# Slivers thinner than this, in coordinate units, are treated as floating-point error.
_MIN_THICKNESS = 1e-7
# Keeps the work per row proportional to tile size, even when every edge spans every slab.
_SLABS_PER_ROW = 64
_SPANS_PER_BATCH = 4096

_ENDPOINTS_TYPE = "array<struct<line: struct<slope: double, x1: double, y1: double>, x: double, flow: long>>"


def compute_intersection_outlines(
    left: Tiles, right: Tiles, key_cols: Sequence[str]
) -> DataFrame:
    """Return the intersection `rings` of each overlapping polygon pair, identified by `key_cols`."""
    tile_key = [*key_cols, "x0", "y0"]
    tiles_df = repartition_for_compute(
        find_overlapping_tiles(left, right).select(
            *tile_key, "size", "own_edges", "edges"
        ),
        *tile_key,
    )
    corners = (
        _split_into_slabs(tiles_df, key_cols)
        .select(
            *key_cols,
            inline(
                arrow_udf(_find_endpoints_batched, _ENDPOINTS_TYPE)("spans", "cuts")
            ),
        )
        .groupBy(*key_cols, "line.slope", "line.x1", "line.y1", "x")
        .agg(F.sum("flow").alias("flow"))
        .filter("flow != 0")
    )
    sorted_corners = sort_array(collect_list(struct("slope", "x1", "y1", "x", "flow")))
    pairs_df = corners.groupBy(*key_cols).agg(sorted_corners.alias("corners"))
    return pairs_df.select(
        *key_cols,
        arrow_udf(_assemble_rings, geometry.RINGS_TYPE)("corners").alias("rings"),
    )


def _height_sql(edge: str, x: str) -> str:
    return f"({edge}.line.y1 + {edge}.line.slope * ({x} - {edge}.line.x1))"


def _spans_sql(edges: str, shape_id: int) -> str:
    """Build SQL that clips `edges` to the cell's x range.

    Each resulting span has its line, x extent and winding number contribution (`turn`).
    """
    return f"""
        transform(
            filter({edges}, e -> e.x1 != e.x2
                AND greatest(e.x1, e.x2) > x0 AND least(e.x1, e.x2) < x0 + size),
            e -> named_struct(
                'line', named_struct(
                    'slope', (e.y2 - e.y1) / (e.x2 - e.x1),
                    'x1', IF(e.y1 = e.y2, 0D, least(e.x1, e.x2)),
                    'y1', IF(e.x1 < e.x2, e.y1, e.y2)),
                'west', greatest(least(e.x1, e.x2), x0),
                'east', least(greatest(e.x1, e.x2), x0 + size),
                'shape', {shape_id},
                'turn', IF(e.x1 < e.x2, 1, -1)))"""


def _crossings_sql(left_spans: str, right_spans: str) -> str:
    """Build SQL for the x coordinates at which spans from two arrays cross."""
    west = "greatest(e.west, f.west)"
    east = "least(e.east, f.east)"
    dy_west, dy_east = (
        f"({_height_sql('e', x)} - {_height_sql('f', x)})" for x in (west, east)
    )
    return f"""
        flatten(transform({left_spans}, e -> transform(
            filter({right_spans}, f -> e.west < f.east AND f.west < e.east AND {dy_west} * {dy_east} < 0
                AND least(abs({dy_west}), abs({dy_east})) > {_MIN_THICKNESS}),
            f -> {west} + ({east} - {west}) * {dy_west} / ({dy_west} - {dy_east}))))"""


def _split_into_slabs(tiles_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Split each tile into rows with its `spans` and a chunk of its slab boundaries (`cuts`).

    The cell is treated as a third polygon.
    """
    cell_edges_sql = """array(
        named_struct('x1', x0, 'y1', y0 + size, 'x2', x0 + size, 'y2', y0 + size),
        named_struct('x1', x0 + size, 'y1', y0, 'x2', x0, 'y2', y0))"""
    edge_sources = {"ones": "own_edges", "others": "edges", "frame": cell_edges_sql}
    spans = {
        name: expr(_spans_sql(edge_sources[name], shape_id))
        for shape_id, name in enumerate(edge_sources)
    }
    extents = ", ".join(f"{name}.west, {name}.east" for name in edge_sources)
    crossings = f"{_crossings_sql('ones', 'others')}, {_crossings_sql('frame', 'concat(ones, others)')}"
    cuts = expr(f"sort_array(array_distinct(concat({extents}, {crossings})))")
    return (
        tiles_df.select(*key_cols, evaluate_once(**spans))
        .select(*key_cols, evaluate_once(cuts=cuts, spans=concat(*edge_sources)))
        .withColumn(
            "first", expr(f"explode(sequence(1, size(cuts) - 1, {_SLABS_PER_ROW}))")
        )
        .select(
            *key_cols,
            "spans",
            F.slice("cuts", "first", _SLABS_PER_ROW + 1).alias("cuts"),
        )
    )


def _find_endpoints_batched(spans: pa.Array, cuts: pa.Array) -> pa.Array:
    """Apply `_find_trapezoid_endpoints` in sub-batches with a bounded number of spans."""
    batch_ids = spans.value_lengths().to_numpy().cumsum() // _SPANS_PER_BATCH
    offsets = [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(spans)]
    return pa.concat_arrays(
        [_find_trapezoid_endpoints(spans[a:b], cuts[a:b]) for a, b in pairwise(offsets)]
    )


def _find_trapezoid_endpoints(spans: pa.Array, cuts: pa.Array) -> pa.Array:
    """Find, per row, each `x` where a `line` starts or stops bounding the three-polygon intersection.

    The cumulative `flow` along a span is 1 on a trapezoid's top edge and -1 on its bottom edge.
    """
    lines, *fields = spans.flatten().flatten()
    slope, x1, y1, west, east, shape_id, direction = (
        f.to_numpy() for f in (*lines.flatten(), *fields)
    )
    row_idx = spans.value_parent_indices().to_numpy()
    # Complex numbers sort by real part first, so encoding (row, x) lets one search cover all rows.
    cut_keys = cuts.value_parent_indices().to_numpy() + 1j * cuts.flatten().to_numpy()
    stops = np.searchsorted(cut_keys, row_idx + 1j * east, "right")
    counts = stops - np.searchsorted(cut_keys, row_idx + 1j * west)
    span_idx = np.repeat(np.arange(len(row_idx)), counts)
    cut_idx = np.arange(len(span_idx)) + (stops - counts.cumsum())[span_idx]
    x = cut_keys.imag[cut_idx]
    y = y1[span_idx] + slope[span_idx] * (x - x1[span_idx])

    mid_y = (y[:-1] + y[1:]) / 2
    sweep_idx = np.flatnonzero((np.diff(span_idx) == 0) & (np.diff(x) > _MIN_THICKNESS))
    sweep_idx = sweep_idx[
        np.argsort(cut_idx[sweep_idx] - 1j * mid_y[sweep_idx], kind="stable")
    ]
    winding_deltas = direction[span_idx[sweep_idx]] * (
        shape_id[span_idx[sweep_idx]] == np.arange(3)[:, None]
    )
    prefix_sums = winding_deltas.cumsum(axis=1)
    slab_start = np.searchsorted(cut_idx[sweep_idx], cut_idx[sweep_idx])
    winding = (prefix_sums - (prefix_sums - winding_deltas)[:, slab_start]).min(axis=0)
    is_inside = (
        (winding[:-1] > 0)
        & (np.diff(slab_start) == 0)
        & (-np.diff(mid_y[sweep_idx]) > _MIN_THICKNESS)
    )

    boundary_sign = np.zeros(len(span_idx), np.int64)
    boundary_sign[sweep_idx[:-1][is_inside]] += 1
    boundary_sign[sweep_idx[1:][is_inside]] -= 1
    flow = np.diff(boundary_sign, prepend=0)
    endpoint_idx = np.flatnonzero(flow)
    fields = [lines.take(span_idx[endpoint_idx]), x[endpoint_idx], flow[endpoint_idx]]
    endpoints = pa.StructArray.from_arrays(fields, ["line", "x", "flow"])
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx[span_idx[endpoint_idx]], np.arange(len(spans) + 1)),
        endpoints,
    )


def _assemble_rings(corners: pa.Array) -> pa.Array:
    """Build closed rings from each polygon pair's vertices, which must be sorted by line and x."""
    slope, x1, y1, x, flow = (field.to_numpy() for field in corners.flatten().flatten())
    y = y1 + slope * (x - x1)
    pair_idx = corners.value_parent_indices().to_numpy()
    flow = flow.cumsum()
    # Edges point east where the cumulative flow is positive and west where it is negative.
    edges = np.flatnonzero(flow)
    starts = edges + (flow[edges] < 0)
    ends = edges + (flow[edges] > 0)
    # At each x, the edge with the k-th lowest start follows the edge with the k-th lowest end.
    outgoing, incoming = (
        np.lexsort((y[idx], x[idx], pair_idx[idx])) for idx in (starts, ends)
    )
    predecessors = np.empty_like(outgoing)
    predecessors[outgoing] = incoming
    ring_ids, order = _find_cycles(predecessors)

    has_vertical_edge = np.abs(y[starts] - y[ends[predecessors]]) > _MIN_THICKNESS
    vertex_mask = np.column_stack([has_vertical_edge, np.ones_like(has_vertical_edge)])
    vertex_mask &= (np.bincount(ring_ids, vertex_mask.sum(axis=1))[ring_ids] > 2)[
        :, None
    ]
    vertices = np.column_stack([starts, ends])[order][vertex_mask[order]]
    ring_starts = np.unique(
        np.repeat(ring_ids[order], vertex_mask[order].sum(axis=1)), return_index=True
    )[1]
    ring_offsets = np.append(ring_starts, len(vertices))
    closed_vertices = np.insert(vertices, ring_offsets[1:], vertices[ring_starts])
    points = pa.StructArray.from_arrays(
        [x[closed_vertices], y[closed_vertices]], ["x", "y"]
    )
    rings = pa.ListArray.from_arrays(
        ring_offsets + np.arange(len(ring_offsets)), points
    )
    pair_offsets = np.searchsorted(
        pair_idx[vertices[ring_starts]], np.arange(len(corners) + 1)
    )
    return pa.ListArray.from_arrays(pair_offsets, rings)


def _find_cycles(predecessors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decompose a permutation into cycles using pointer jumping.

    Return each element's cycle ID (the smallest index in its cycle) and all indices sorted by
    cycle and position within it.
    """
    cycle_ids = np.arange(len(predecessors))
    steps = np.zeros_like(predecessors)
    stride = 1
    while (needs_update := cycle_ids[predecessors] < cycle_ids).any():
        steps = np.where(needs_update, steps[predecessors] + stride, steps)
        cycle_ids = np.minimum(cycle_ids, cycle_ids[predecessors])
        predecessors = predecessors[predecessors]
        stride = 2 * stride
    return cycle_ids, np.lexsort((steps, cycle_ids))
