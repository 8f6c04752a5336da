"""Tests for projection, overlay, containment and distance joins against known results."""

import math
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from areal.functions import projection
from areal.functions.geometry import RINGS_TYPE
from areal.operators import lookup, proximity
from areal.operators.containment import with_containing_shape
from areal.operators.outlines import compute_intersection_outlines
from areal.operators.overlay import compute_intersection_areas, find_overlapping_tiles
from areal.operators.proximity import (
    index_points,
    index_sites,
    find_nearest_site,
    sum_weights_within_radius,
)
from areal.operators.tiles import tile_shapes
from tests.support import plain_geometry as plain
from tests.support.compare import count_shuffled_rows
from tests.support.plain_geometry import box, make_star_ring


def polygon(*vertices):
    return [(float(x), float(y)) for x, y in (*vertices, vertices[0])]


L_SHAPE = polygon((0, 0), (0, 3), (1, 3), (1, 1), (3, 1), (3, 0))
U_SHAPE = polygon((0, 0), (0, 4), (1, 4), (1, 1), (4, 1), (4, 4), (5, 4), (5, 0))
SQUARE_WITH_HOLE = [box(0, 0, 4, 4), box(1, 1, 3, 3)[::-1]]
GRID = [(x, y) for x in range(20) for y in range(20)]

# Each case is (left shape, right shape, intersection area, intersection ring count).
OVERLAY_CASES = {
    "same": ([box(0, 0, 2, 2)], [box(0, 0, 2, 2)], 4, 1),
    "side by side": ([box(0, 0, 1, 1)], [box(1, 0, 2, 1)], 0, 0),
    "one on top": ([box(0, 0, 1, 1)], [box(0, 1, 1, 2)], 0, 0),
    "slanted border": (
        [polygon((0, 0), (0, 3), (7, 3))],
        [polygon((0, 0), (7, 3), (7, 0))],
        0,
        0,
    ),
    "concave": ([L_SHAPE], [box(0.5, 0.5, 3, 3)], 2.25, 1),
    "two arms": ([U_SHAPE], [box(-1, 2, 6, 3)], 2, 2),
    "around a hole": (SQUARE_WITH_HOLE, [box(0.5, 0.5, 3.5, 3.5)], 5, 2),
    "in the hole": (SQUARE_WITH_HOLE, [box(1, 1, 3, 3)], 0, 0),
    "detached": ([box(0, 0, 1, 1), box(8, 8, 9, 9)], [box(0.5, 0.5, 8.5, 8.5)], 0.5, 2),
}


def tiled(spark, shapes, key):
    return tile_shapes(
        spark.createDataFrame(shapes.items(), f"{key} string, rings {RINGS_TYPE}"), 0.01
    )


def compute_overlap_areas(spark, left, right):
    result = compute_intersection_areas(
        tiled(spark, left, "a"), tiled(spark, right, "b"), ["a", "b"]
    )
    return {(a, b): area for a, b, area in result.collect() if abs(area) > 1e-7}


def compute_overlap_outlines(spark, left, right):
    result = compute_intersection_outlines(
        tiled(spark, left, "a"), tiled(spark, right, "b"), ["a", "b"]
    )
    return {(a, b): plain.rings_to_points(rings) for a, b, rings in result.collect()}


def make_random_shapes(rng, count):
    """Generate shapes of widely varying size and vertex count so they tile at different levels."""
    star_params = [(0.4, 5), (3, 9), (20, 6), (15, 150)]
    return {
        str(n): [
            make_star_ring(
                rng, rng.uniform(-9, 9), rng.uniform(-9, 9), *star_params[n % 4]
            )
        ]
        for n in range(count)
    }


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffled"])
def either_join(settings, request):
    settings({"spark.sql.autoBroadcastJoinThreshold": request.param})


@pytest.mark.parametrize(
    ("system", "grid"),
    [
        (projection.UTM_METRES, plain.UTM_METRES),
        (projection.STATE_PLANE_FEET, plain.FEET),
    ],
)
def test_projection_is_accurate_to_a_micrometre_across_region(spark, system, grid):
    coords = [(float(x), float(y)) for x in range(-97, -86) for y in range(35, 45)]
    points_df = spark.createDataFrame(coords, "x double, y double")
    projected = projection.reproject_points(points_df, projection.DEGREES, system)
    restored = projection.reproject_points(projected, system, projection.DEGREES)
    np.testing.assert_allclose(
        projected.collect(), grid.from_degrees(coords), atol=1e-6, rtol=0
    )
    np.testing.assert_allclose(restored.collect(), coords, atol=1e-11, rtol=0)


def test_intersection_areas_of_known_shapes(spark):
    areas = compute_overlap_areas(
        spark,
        *(
            {name: case[side] for name, case in OVERLAY_CASES.items()}
            for side in (0, 1)
        ),
    )
    for name, (_, _, expected_area, _) in OVERLAY_CASES.items():
        assert areas.get((name, name), 0) == pytest.approx(expected_area), name


def test_outlines_of_known_shapes_have_no_tile_seams(spark):
    outlines = compute_overlap_outlines(
        spark,
        *({name: case[i] for name, case in OVERLAY_CASES.items()} for i in (0, 1)),
    )
    for name in OVERLAY_CASES:
        rings = outlines.get((name, name), [])
        assert (plain.area(rings), len(rings)) == pytest.approx(
            OVERLAY_CASES[name][2:]
        ), name


def test_intersection_areas_of_random_shapes_match_reference_clipping(
    spark, either_join
):
    left = make_random_shapes(Random(1), 12)
    right = make_random_shapes(Random(2), 12)
    assert compute_overlap_areas(spark, left, right) == pytest.approx(
        plain.intersection_areas(left, right, 1e-7)
    )


def test_outlier_shapes_do_not_reshuffle_other_layer(spark, monkeypatch):
    lots = {f"{x} {y}": [box(x + 0.2, y + 0.2, x + 0.8, y + 0.8)] for x, y in GRID}
    lot_tiles = tiled(spark, lots, "a")
    zone_tiles = tiled(
        spark, lots | {str(n): [box(0, 0, n, n)] for n in (2, 8, 32, 128)}, "b"
    )
    monkeypatch.setattr(lookup, "_LARGEST_BROADCAST_BYTES", lot_tiles.size_bytes // 2)
    pairs = find_overlapping_tiles(lot_tiles, zone_tiles).select("a", "b")
    assert count_shuffled_rows(pairs) <= 4 * len(lots)
    expected = [
        (f"{x} {y}", str(n)) for x, y in GRID for n in (2, 8, 32, 128) if max(x, y) < n
    ]
    assert sorted(pairs.collect()) == sorted(expected + [(lot, lot) for lot in lots])


def test_outlines_of_random_shapes_enclose_intersection_area(spark):
    left = make_random_shapes(Random(3), 8)
    right = make_random_shapes(Random(3), 10)
    outlines = compute_overlap_outlines(spark, left, right)
    areas = {pair: plain.area(rings) for pair, rings in outlines.items() if rings}
    assert areas == pytest.approx(plain.intersection_areas(left, right, 1e-7))


def test_high_vertex_count_shapes_are_outlined_in_many_small_tiles(spark):
    def make_gear_shape(offset):
        angles = -np.linspace(0, 2 * np.pi, 60_000, endpoint=False)
        ring = (
            (5000 + 3 * np.sin(2000 * angles)) * np.exp(1j * angles)
            + 7e5
            + 43e5j
            + offset
        )
        return [[(z.real, z.imag) for z in np.append(ring, ring[0]).tolist()]]

    shapes = {"a": make_gear_shape(0), "b": make_gear_shape(2 + 1j)}
    layers = [tiled(spark, {key: rings}, key) for key, rings in shapes.items()]
    pair_count, max_edges = (
        find_overlapping_tiles(*layers)
        .selectExpr("count(*)", "max(size(own_edges))")
        .first()
    )
    assert pair_count > 1000 and max_edges < 1000

    rings = plain.rings_to_points(
        compute_intersection_outlines(*layers, list(shapes)).first().rings
    )
    expected = compute_intersection_areas(*layers, list(shapes)).first().shared_area
    assert plain.area(rings) == pytest.approx(expected, abs=0.1)
    vertices = [vertex for ring in rings for vertex in ring][::1000]
    assert all(
        plain.max_distance_outside(shape, vertices) < 1e-3 for shape in shapes.values()
    )


def test_outlines_shuffle_vertices_instead_of_slabs(spark):
    bars = [
        box(1 + n / 100, 1 + n / 10, 9 + n / 100, 1.05 + n / 10) for n in range(100)
    ]
    layers = [
        tile_shapes(
            spark.createDataFrame([(key, rings)], f"{key} string, rings {RINGS_TYPE}"),
            16,
        )
        for key, rings in (("a", bars), ("b", [box(0.5, 0.5, 15, 15)]))
    ]
    result = compute_intersection_outlines(*layers, ["a", "b"])
    assert count_shuffled_rows(result) < 5 * 4 * len(bars)
    rings = plain.rings_to_points(result.first().rings)
    assert sorted(sorted(ring[1:]) for ring in rings) == sorted(
        sorted(bar[1:]) for bar in bars
    )


def test_elongated_shape_is_split_into_tiles_with_few_edges(spark):
    bank = [(step / 10, step / 10 + 3 * math.sin(step / 20)) for step in range(5000)]
    river = [(x, y + 1) for x, y in bank] + bank[::-1]
    tiles = tiled(spark, {"river": [[*river, river[0]]]}, "name").rows
    tile_count, max_edges = tiles.selectExpr("count(*)", "max(size(edges))").first()
    assert tile_count < len(river) and max_edges < len(river) / 50


def test_containment_includes_boundaries_and_excludes_holes(spark, either_join):
    shapes = {
        "frame": SQUARE_WITH_HOLE,
        "u": [U_SHAPE],
        "kite": [polygon((4, 4), (6, 8), (8, 4), (6, 2))],
    }
    shapes |= {
        f"z{name}": rings for name, rings in make_random_shapes(Random(4), 2).items()
    }
    shapes["zz"] = [make_star_ring(Random(5), -4, -4, 6, 400)]
    coords = [(x / 2, y / 2) for x in range(-22, 22) for y in range(-22, 22)]
    points_df = spark.createDataFrame([*coords, (None, 1.0)], "x double, y double")
    result = with_containing_shape(
        points_df, tiled(spark, shapes, "name"), "name"
    ).collect()
    expected = dict(zip(coords, plain.min_covering_keys(shapes, coords), strict=True))
    assert {(x, y): name for x, y, name in result} == expected | {(None, 1.0): None}
    assert [expected[point] for point in ((1, 2), (4, 4), (5, 6))] == [
        "frame",
        "frame",
        "kite",
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000])
def test_points_are_not_shuffled_once_per_tile_level(
    spark, monkeypatch, broadcast_bytes
):
    shapes = {
        f"lot {x} {y}": [box(x + 0.2, y + 0.2, x + 0.8, y + 0.8)] for x, y in GRID
    }
    shapes |= {f"far {n}": [box(-1 - n, -1 - n, -1, -1)] for n in (8, 32, 128)}
    shapes |= {"kiosk": [box(0.45, 0.45, 0.55, 0.55)], "park": [box(0, 0, 2, 2)]}
    tiles = tiled(spark, shapes, "name")
    monkeypatch.setattr(lookup, "_LARGEST_BROADCAST_BYTES", broadcast_bytes)
    coords = [
        (x + offset, y + 0.5) for x, y in GRID for offset in (0.1, 0.3, 0.5, 0.6, 0.7)
    ]
    coords += [(-20.0, -20.0), (900.0, 900.0)]
    result = with_containing_shape(
        spark.createDataFrame(coords, ["x", "y"]), tiles, "name"
    )
    assert len(tiles.levels) == 6 and count_shuffled_rows(result) < 3 * len(coords)
    expected = zip(coords, plain.min_covering_keys(shapes, coords), strict=True)
    assert sorted(result.collect()) == sorted(
        (*point, name) for point, name in expected
    )


def make_random_points(rng, count, x, y, stddev):
    return [(rng.gauss(x, stddev), rng.gauss(y, stddev)) for _ in range(count)]


def test_weight_sum_within_radius_is_exact_in_and_around_dense_cluster(
    spark, either_join
):
    rng = Random(6)
    coords = (
        make_random_points(rng, 3000, 90, 0, 5)
        + make_random_points(rng, 500, 0, 0, 300)
        + [(60.0, 80.0)]
    )
    centres = make_random_points(rng, 200, 0, 0, 120) + [
        (0.0, 0.0),
        (0.0, 0.0),
        (9e4, 0.0),
    ]
    points_df = spark.createDataFrame(
        [(*point, 2) for point in coords], ["x", "y", "weight"]
    )
    result = sum_weights_within_radius(
        spark.createDataFrame(centres, ["x", "y"]), index_points(points_df, 100)
    )
    expected = {
        c: 2 * sum(math.dist(c, point) <= 100 for point in coords) for c in centres
    }
    assert sorted(result.collect()) == sorted(
        (*c, total) for c, total in expected.items() if total
    )


def test_nearest_site_is_exact_for_clusters_distant_points_and_ties(spark, either_join):
    rng = Random(7)
    site_coords = make_random_points(rng, 300, 0, 0, 20) + make_random_points(
        rng, 100, 0, 0, 2000
    )
    sites = [(*point, f"s{index}") for index, point in enumerate(site_coords)]
    sites += [
        (9000.0, 1.0, None),
        (9000.0, 1.0, "b"),
        (9000.0, -1.0, "a"),
        (-9000.0, 0.0, None),
    ]
    query_points = (
        make_random_points(rng, 100, 0, 0, 50)
        + make_random_points(rng, 100, 0, 0, 1e6)
        + [(9000.0, 0.0)]
    )
    tree = index_sites(
        spark.createDataFrame(sites, "x double, y double, name string"), ["name"]
    )
    result = find_nearest_site(
        spark.createDataFrame(query_points, ["x", "y"]), tree
    ).collect()
    assert len(result) == len(query_points)
    for x, y, name, distance in result:
        nearest = min(
            (math.dist((x, y), site[:2]), site[2] is None, site[2]) for site in sites
        )
        assert name == nearest[2] and distance == pytest.approx(nearest[0])


def test_dense_cluster_does_not_increase_search_depth_for_distant_points(spark):
    grid = [(100.0 * x, 100.0 * y) for x in range(20) for y in range(20)]
    sites = [
        (*point, str(point))
        for point in grid + make_random_points(Random(8), 100, 0, 0, 1e-3)
    ]
    tree = index_sites(spark.createDataFrame(sites, ["x", "y", "name"]), ["name"])
    for query_point, levels, distance in (
        ((1503.0, 1504.0), 0, 5),
        ((1900.0, 9e5), 1, 898_100),
    ):
        with patch.object(proximity, "_boxes", wraps=proximity._boxes) as boxes_spy:
            result = find_nearest_site(
                spark.createDataFrame([query_point], ["x", "y"]), tree
            )
        assert (boxes_spy.call_count, result.first().distance) == (levels, distance)


@pytest.mark.parametrize("sites", [[], [(3.0, 4.0, "only")]])
def test_nearest_site_with_at_most_one_site(spark, sites):
    points_df = spark.createDataFrame([(0.0, 0.0)], "x double, y double")
    tree = index_sites(
        spark.createDataFrame(sites, "x double, y double, name string"), ["name"]
    )
    result = find_nearest_site(points_df, tree)
    assert result.collect() == [(0.0, 0.0, "only", 5.0)] * len(sites)
