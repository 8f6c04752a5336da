"""Tests for connected components and shortest paths. Small blocks force cross-block processing."""

from random import Random
from unittest.mock import patch

import pytest

from areal.functions.geometry import RINGS_TYPE
from areal.operators import graph
from areal.operators.graph import (
    BORDER_CROSSING,
    build_adjacency_links,
    find_nearest_sources,
    with_component,
)
from tests.support.compare import group_by_key
from tests.support.plain_geometry import box


@pytest.mark.parametrize("links_per_block", [10, 10_000])
def test_connected_components_of_chain_star_and_isolated_nodes(spark, links_per_block):
    chain = Random(1).sample(range(500), 500)
    links = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(501, 700)),
    ]
    links += [(700, 701), (701, 700), (702, 702)]
    # Use the randomly ordered node IDs as coordinates to spread the chain across all blocks.
    links_df = spark.createDataFrame(links, "a long, b long").selectExpr(
        "*", "a AS x", "b AS y"
    )
    result = with_component(spark.range(704).toDF("node"), links_df, links_per_block)
    groups = group_by_key(result.collect(), lambda row: row.component).values()
    expected = [range(500), range(500, 700), (700, 701), (702,), (703,)]
    assert sorted(sorted(row.node for row in rows) for rows in groups) == list(
        map(list, expected)
    )


@pytest.mark.parametrize("links_per_block", [150, 10_000])
def test_nearest_sources_on_a_grid(spark, links_per_block):
    cells = [(x, y) for x in range(40) for y in range(8)]
    links = [
        (str((x, y)), str(neighbor), 1, float(x), float(y))
        for x, y in cells
        for neighbor in ((x + 1, y), (x, y + 1))
        if neighbor in cells
    ]
    links.append(("island", "reef", 1, 99.0, 99.0))
    sources = {"b": (0, 0), "a": (2, 6)}
    result = find_nearest_sources(
        spark.createDataFrame(
            [(str(pos), name) for name, pos in sources.items()], ["node", "source"]
        ),
        spark.createDataFrame(
            links, "a string, b string, length int, x double, y double"
        ),
        links_per_block,
    )
    assert {
        node: (distance, source) for node, distance, source in result.collect()
    } == {
        str((x, y)): min(
            (abs(x - pos[0]) + abs(y - pos[1]), name) for name, pos in sources.items()
        )
        for x, y in cells
    }


def test_zigzag_path_along_block_boundary_converges_in_few_iterations(spark):
    links = spark.range(2000).selectExpr(
        "id a", "id + 1 b", "1 length", "id x", "id % 2 y"
    )
    with patch.object(graph, "_improve", wraps=graph._improve) as improve_spy:
        result = find_nearest_sources(
            spark.createDataFrame([(0, "start")], ["node", "source"]), links
        )
    assert (
        result.filter("distance = node").count() == 2001 and improve_spy.call_count < 10
    )


def test_relaxation_returns_only_updated_nodes(spark):
    candidates = [(0, 0, "b"), (1, 1, "b"), (2, 9, "b"), (3, 1, "a")]
    arcs = [(0, 1, node, node + 1) for node in range(4)]
    updates = graph._improve(
        spark.createDataFrame(candidates, ["node", "distance", "source"]),
        spark.createDataFrame(arcs, ["block", "length", "node", "other"]),
    )
    assert sorted(updates.collect()) == [(2, 2, "b"), (4, 2, "a")]


def test_duplicate_shapes_are_adjacent_without_pairwise_links(spark):
    shapes = [(f"copy {i}", [box(0, 0, 1, 1)]) for i in range(200)]
    shapes += [
        ("side", [box(1, 0, 2, 1)]),
        ("next", [box(2, 0, 3, 1)]),
        ("corner", [box(3, 1, 4, 2)]),
    ]
    links = build_adjacency_links(
        spark.createDataFrame(shapes, f"node string, rings {RINGS_TYPE}")
    )
    assert links.count() < 5 * len(shapes)

    sources = spark.createDataFrame([("copy 7", "start")], ["node", "source"])
    reachable = find_nearest_sources(sources, links).collect()
    crossings = {row.node: row.distance / BORDER_CROSSING for row in reachable}
    edge_node_crossings = [
        crossings.pop(node) for node in crossings.keys() - dict(shapes).keys()
    ]
    assert edge_node_crossings == [0.5] * 4
    assert crossings == {name: 1 for name, _ in shapes[:201]} | {"copy 7": 0, "next": 2}
