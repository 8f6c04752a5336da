"""Reference geometry, independent of the library: quadrature, clipping and winding numbers."""

import math
from itertools import pairwise

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(24)


class TransverseMercator:
    """A transverse Mercator grid, as the meridian arc continued to complex latitudes."""

    def __init__(
        self,
        meridian,
        origin,
        scale,
        easting,
        unit=1.0,
        axis=6378137.0,
        inv_f=298.257222101,
    ):
        self.meridian = meridian
        self.scale = scale
        self.unit = unit
        self.axis = axis
        self.e = math.sqrt(2 / inv_f - 1 / inv_f**2)
        self.offset = (
            -scale * self._arc(np.array([math.radians(origin)]))[0] + 1j * easting
        )

    def _radius(self, latitude):
        return (
            self.axis * (1 - self.e**2) * (1 - (self.e * np.sin(latitude)) ** 2) ** -1.5
        )

    def _arc(self, latitude):
        return (
            self._radius(np.outer(latitude, (_NODES + 1) / 2)) @ _WEIGHTS * latitude / 2
        )

    def _isometric(self, latitude):
        return np.arctanh(np.sin(latitude)) - self.e * np.arctanh(
            self.e * np.sin(latitude)
        )

    def _latitude(self, isometric):
        sine = np.tanh(isometric)
        for _ in range(12):
            sine = np.tanh(isometric + self.e * np.arctanh(self.e * sine))
        return np.arcsin(sine)

    def from_degrees(self, points):
        longitude, latitude = np.radians(
            np.reshape(points, (-1, 2)) - (self.meridian, 0)
        ).T
        arc = self._arc(self._latitude(self._isometric(latitude) + 1j * longitude))
        projected = (self.scale * arc + self.offset) / self.unit
        return list(zip(projected.imag.tolist(), projected.real.tolist(), strict=True))

    def to_degrees(self, points):
        x, y = np.reshape(points, (-1, 2)).T
        arc = ((y + 1j * x) * self.unit - self.offset) / self.scale
        latitude = arc / self.axis
        for _ in range(6):
            latitude = latitude - (self._arc(latitude) - arc) / self._radius(latitude)
        isometric = self._isometric(latitude)
        longitudes = np.degrees(isometric.imag) + self.meridian
        latitudes = np.degrees(self._latitude(isometric.real))
        return list(zip(longitudes.tolist(), latitudes.tolist(), strict=True))


FEET = TransverseMercator(-90.5, 35 + 50 / 60, 1 - 1 / 15000, 250_000, unit=1200 / 3937)
UTM_METRES = TransverseMercator(-93, 0, 0.9996, 500_000)


def box(west, south, east, north):
    """Return a rectangle as a clockwise ring. Reverse it to get a hole."""
    corners = [
        (west, south),
        (west, north),
        (east, north),
        (east, south),
        (west, south),
    ]
    return [(float(x), float(y)) for x, y in corners]


def make_star_ring(rng, x, y, radius, num_vertices):
    """Return a random star-shaped clockwise ring around (x, y)."""
    ring = []
    for i in range(num_vertices):
        angle = -2 * math.pi * i / num_vertices
        distance = radius * rng.uniform(0.5, 1)
        ring.append((x + distance * math.cos(angle), y + distance * math.sin(angle)))
    return [*ring, ring[0]]


def rings_to_points(rings, *transforms):
    """Convert stored rings to lists of (x, y) and apply the coordinate transforms in order."""
    rings = [[(vertex["x"], vertex["y"]) for vertex in ring] for ring in rings or []]
    for transform in transforms:
        rings = [transform(ring) for ring in rings]
    return rings


def _cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _triangulate(rings):
    """Fan-triangulate each ring, yielding (triangle, signed area). Clockwise is positive."""
    for ring in rings:
        for b, c in pairwise(ring[1:]):
            yield (ring[0], b, c), -_cross_product(ring[0], b, c) / 2


def area(rings):
    return math.fsum(signed_area for _, signed_area in _triangulate(rings))


def centroid(rings):
    triangles, signed_areas = zip(*_triangulate(rings), strict=True)
    return tuple(
        np.average(np.mean(triangles, axis=1), axis=0, weights=signed_areas).tolist()
    )


def perimeter(rings):
    return sum(math.dist(a, b) for ring in rings for a, b in pairwise(ring))


def bounds(rings):
    xs, ys = zip(*(point for ring in rings for point in ring), strict=True)
    return min(xs), min(ys), max(xs), max(ys)


def _clip_to_half_plane(ring, a, b):
    """Clip a closed ring to the half-plane on the right of the line from a to b."""
    clipped = []
    for p, q in pairwise(ring):
        side_p = _cross_product(a, b, p)
        side_q = _cross_product(a, b, q)
        if side_p <= 0:
            clipped.append(p)
        if side_p * side_q < 0:
            t = side_p / (side_p - side_q)
            clipped.append((p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])))
    return clipped + clipped[:1]


def shared_area(left_rings, right_rings):
    total = 0.0
    for triangle, signed_area in _triangulate(left_rings):
        clockwise = triangle if signed_area > 0 else triangle[::-1]
        clipped_rings = right_rings if signed_area else []
        for a, b in pairwise((*clockwise, clockwise[0])):
            clipped_rings = [_clip_to_half_plane(ring, a, b) for ring in clipped_rings]
        total += math.copysign(1, signed_area) * area(clipped_rings)
    return total


def intersection_areas(left_shapes, right_shapes, min_area):
    """Return the intersection areas greater than `min_area`, keyed by (left key, right key)."""
    right_bounds = {key: bounds(rings) for key, rings in right_shapes.items() if rings}
    areas = {}
    for left_key, rings in left_shapes.items():
        west, south, east, north = bounds(rings) if rings else (0, 0, 0, 0)
        for right_key, (w, s, e, n) in right_bounds.items():
            if rings and w < east and west < e and s < north and south < n:
                areas[left_key, right_key] = shared_area(rings, right_shapes[right_key])
    return {pair: overlap for pair, overlap in areas.items() if overlap > min_area}


def covers_points(rings, points):
    """Return a mask of the points inside the shape (nonzero winding number) or on its boundary."""
    points = np.reshape(points, (-1, 2)) @ (1, 1j)
    covered = np.zeros(len(points), bool)
    if rings:
        west, south, east, north = bounds(rings)
        x, y = points.real, points.imag
        in_bbox = (west <= x) & (x <= east) & (south <= y) & (y <= north)
        winding_angle, on_boundary = 0.0, False
        for ring in rings:
            for a, b in pairwise(ring):
                rotation = (complex(*b) - points[in_bbox]) * np.conj(
                    complex(*a) - points[in_bbox]
                )
                winding_angle = winding_angle + np.angle(rotation)
                on_boundary = on_boundary | (
                    (rotation.imag == 0) & (rotation.real <= 0)
                )
        covered[in_bbox] = on_boundary | (np.abs(winding_angle) > math.pi)
    return covered


def min_covering_keys(shapes, points):
    """Return the smallest key among the shapes covering each point, or None if uncovered."""
    points = np.reshape(points, (-1, 2))
    covering_keys = np.full(len(points), None, object)
    for key in sorted(shapes, reverse=True):
        covering_keys[covers_points(shapes[key], points)] = key
    return covering_keys.tolist()


def max_distance_outside(rings, points):
    """Return the maximum distance from any point to the shape, or 0 if all are covered."""
    outside = (np.reshape(points, (-1, 2)) @ (1, 1j))[
        ~covers_points(rings, points), None
    ]
    edges = np.array(
        [(a, b) for ring in rings for a, b in pairwise(ring) if a != b]
    ) @ (1, 1j)
    start = edges[:, 0]
    direction = edges[:, 1] - edges[:, 0]
    edge_fraction = np.clip(((outside - start) / direction).real, 0, 1)
    return (
        np.abs(outside - start - edge_fraction * direction).min(axis=1).max(initial=0)
    )
