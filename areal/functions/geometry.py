"""Planar geometry functions for shapes stored as arrays of closed rings.

Outer rings run clockwise and holes counter-clockwise. A null or empty array is an empty geometry.
The functions take column names and are written in SQL, where nested lambdas are more readable.
"""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, hypot, lit, when

from areal.functions.columns import named_struct

RINGS_TYPE = "array<array<struct<x:double,y:double>>>"


def _ring_edges_sql(ring: str) -> str:
    return f"""
        transform(slice({ring}, 2, size({ring})), (head, i) -> named_struct(
            'x1', {ring}[i].x, 'y1', {ring}[i].y, 'x2', head.x, 'y2', head.y))"""


def _triangle_fan_sql(ring: str, template: str) -> str:
    """Build SQL applying `template` to the signed area and centroid of each fan triangle."""
    a, b = f"{ring}[0]", f"{ring}[i + 1]"
    triangle_sql = template.format(
        area=f"((c.x - {a}.x) * ({b}.y - {a}.y) - ({b}.x - {a}.x) * (c.y - {a}.y)) / 2",
        x=f"({a}.x + {b}.x + c.x) / 3",
        y=f"({a}.y + {b}.y + c.y) / 3",
    )
    return f"transform(slice({ring}, 3, greatest(size({ring}) - 3, 0)), (c, i) -> {triangle_sql})"


def _covers_sql(edges_sql: str, x: str, y: str) -> str:
    # Winding number: sum the signed crossings of an upward ray. A point on an edge makes it null.
    cross_product = f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"
    return f"""
        aggregate({edges_sql}, 0, (winding, e) -> CASE
            WHEN ({x} < e.x1 AND {x} < e.x2) OR ({x} > e.x1 AND {x} > e.x2) THEN winding
            WHEN {cross_product} = 0 AND {y} >= least(e.y1, e.y2) AND {y} <= greatest(e.y1, e.y2) THEN NULL
            WHEN {x} < e.x2 AND {cross_product} < 0 THEN winding + 1
            WHEN {x} < e.x1 AND {cross_product} > 0 THEN winding - 1
            ELSE winding END,
        winding -> winding IS DISTINCT FROM 0)"""


def has_geometry(rings: str) -> Column:
    """Check whether the shape has at least one ring; never null."""
    return expr(f"coalesce(size({rings}) > 0, false)")


def vertex_count(rings: str) -> Column:
    """Count the stored vertices, including closing vertices; 0 for an empty geometry."""
    return expr(
        f"coalesce(aggregate({rings}, 0, (total, ring) -> total + size(ring)), 0)"
    )


def min_coordinate(rings: str, axis: str) -> Column:
    """Return the minimum x or y coordinate across all vertices."""
    return expr(f"array_min(transform({rings}, ring -> array_min(ring.{axis})))")


def max_coordinate(rings: str, axis: str) -> Column:
    """Return the maximum x or y coordinate across all vertices."""
    return expr(f"array_max(transform({rings}, ring -> array_max(ring.{axis})))")


def bounds(rings: str) -> Column:
    """Return the bounding box as a struct of `west`, `east`, `south` and `north`."""
    return named_struct(
        west=min_coordinate(rings, "x"),
        east=max_coordinate(rings, "x"),
        south=min_coordinate(rings, "y"),
        north=max_coordinate(rings, "y"),
    )


def edges(rings: str) -> Column:
    """Return the directed edges of all rings as structs of x1, y1, x2 and y2."""
    return expr(f"flatten(transform({rings}, ring -> {_ring_edges_sql('ring')}))")


def covers(shape_edges: str, x: str, y: str) -> Column:
    """Check whether a point is inside or on the boundary of a shape, given the shape's `edges`."""
    return expr(_covers_sql(shape_edges, x, y))


def perimeter(rings: str) -> Column:
    """Return the total length of all rings, including holes; null for an empty geometry."""
    length = aggregate(
        edges(rings),
        lit(0.0),
        lambda acc, edge: acc + hypot(edge.x2 - edge.x1, edge.y2 - edge.y1),
    )
    return when(has_geometry(rings), length)


def ring_areas(rings: str) -> Column:
    """Return the signed area of each ring: positive for outer rings, negative for holes."""
    ring_area = f"aggregate({_triangle_fan_sql('ring', '{area}')}, 0D, (total, part) -> total + part)"
    return expr(f"transform({rings}, ring -> {ring_area})")


def area(rings: str) -> Column:
    """Return the area of the outer rings minus the holes; null for an empty geometry."""
    total = aggregate(
        ring_areas(rings), lit(0.0), lambda acc, ring_area: acc + ring_area
    )
    return when(has_geometry(rings), total)


def centroid(rings: str) -> Column:
    """Return a struct of the area and centroid x and y; x and y are null if the area is zero."""
    triangles = _triangle_fan_sql(
        "ring", "named_struct('area', {area}, 'x', {x}, 'y', {y})"
    )
    return expr(f"""
        aggregate(
            flatten(transform({rings}, ring -> {triangles})),
            named_struct('area', 0D, 'x', 0D, 'y', 0D),
            (total, part) -> named_struct(
                'area', total.area + part.area,
                'x', total.x + part.area * part.x,
                'y', total.y + part.area * part.y),
            total -> named_struct(
                'area', total.area,
                'x', try_divide(total.x, total.area),
                'y', try_divide(total.y, total.area)))""")


def group_rings_into_polygons(rings: str, areas: str) -> Column:
    """Group ring indices into polygons, each an outer ring followed by its holes.

    `areas` is the name of the `ring_areas` column. Each hole is assigned to the smallest outer
    ring that contains it. A hole with no enclosing ring becomes its own polygon.
    """
    x, y = (f"(({rings}[k][0].{axis} + {rings}[k][1].{axis}) / 2)" for axis in "xy")
    covers_hole = _covers_sql(_ring_edges_sql(f"{rings}[shell.position]"), x, y)
    shell_indices = f"""
        transform({areas}, (own, k) -> IF(own >= 0, k, coalesce(
            array_min(filter(
                transform({areas}, (other, j) -> named_struct('area', other, 'position', j)),
                shell -> shell.area >= -own AND {covers_hole})).position,
            k)))"""
    ring_indices = f"transform({areas}, (own, k) -> k)"
    return expr(
        f"""
        transform(array({shell_indices}), owner -> transform(
            filter({ring_indices}, k -> owner[k] = k),
            k -> concat(array(k), filter({ring_indices}, j -> j != k AND owner[j] = k))))[0]"""
    )
