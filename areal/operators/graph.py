"""Connected components and shortest paths over undirected links between nodes `a` and `b`.

Traversing one link per Spark job would take one job per hop of the longest path. Instead, links are
spatially partitioned by their `x`, `y` position into compact blocks of bounded size. Each task
traverses paths within its block, and joins propagate the results between blocks.
"""

import heapq
import math
from collections import defaultdict
from functools import partial
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    to_json,
    xxhash64,
)

from areal.functions import geometry
from areal.functions.columns import named_struct
from areal.jobs import run_concurrently
from areal.operators.lookup import join_lookup
from areal.operators.ordering import with_range_slices
from areal.sources.scratch import (
    checkpoint,
    materialize_and_count,
    checkpoint_with_metrics,
)

LINKS_PER_BLOCK = 200_000
_PASSES_PER_COMPACTION = 16

# The path `length` between two adjacent shapes in `build_adjacency_links`.
BORDER_CROSSING = 2


def build_adjacency_links(shapes: DataFrame) -> DataFrame:
    """Build links between shapes (`node`, `rings`) that share an edge.

    Returns `a`, `b`, `length` and a point `x`, `y` on the border. An edge shared by more than two
    shapes becomes a hub node, half a `BORDER_CROSSING` from each shape. This avoids a quadratic
    number of links between overlapping shapes.
    """
    endpoints = [named_struct(x=f"x{i}", y=f"y{i}") for i in (1, 2)]
    edges = (
        shapes.select("node", inline(geometry.edges("rings")))
        .filter("x1 != x2 OR y1 != y2")
        .select(
            "node", least(*endpoints).alias("start"), greatest(*endpoints).alias("end")
        )
    )
    shared_edges = (
        edges.groupBy("start", "end")
        .agg(
            F.min("node").alias("a"),
            F.max("node").alias("b"),
            F.count("*").alias("owners"),
        )
        .filter("a != b")
    )
    direct_links = shared_edges.filter("owners = 2").withColumn(
        "length", lit(BORDER_CROSSING)
    )
    hubs = shared_edges.filter("owners > 2").select(
        "start", "end", to_json(array("start", "end")).alias("b")
    )
    hub_links = edges.join(hubs, ["start", "end"]).withColumns(
        {"a": col("node"), "length": lit(BORDER_CROSSING // 2)}
    )
    columns = ["a", "b", "length", "start"]
    return (
        direct_links.select(*columns)
        .unionByName(hub_links.select(*columns))
        .groupBy("a", "b", "length")
        .agg(F.min("start.x").alias("x"), F.min("start.y").alias("y"))
    )


def with_component(
    nodes: DataFrame, links: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Add `component`, the representative node of the connected component containing each `node`.

    Components are first computed within each block. Those that span blocks are then contracted
    iteratively: each merges into whichever of itself and its neighbors has the lowest hash. Each
    iteration shrinks the graph by a constant factor (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    schema = links.select(col("a").alias("node"), col("a").alias("root")).schema
    links, link_count = _materialize_and_count(links)
    blocks = _with_blocks(
        links, _block_count(links, link_count, links_per_block), "x", "y"
    )
    roots = checkpoint(blocks.groupBy("block").applyInArrow(_find_roots, schema))
    leader_mappings = [roots.groupBy("node").agg(F.min("root").alias("leader"))]
    cross_block_links = (
        join_lookup(roots, leader_mappings[0], "node")
        .select("root", "leader")
        .toDF("a", "b")
    )
    links, link_count = _materialize_and_count(_deduplicate_links(cross_block_links))
    while link_count:
        leader_mappings.append(
            checkpoint(_assign_leaders(links, salt=len(leader_mappings)))
        )
        links, link_count = materialize_and_count(
            _contract_links(links, leader_mappings[-1])
        )

    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        merged = join_lookup(leaders, components.toDF("leader", "later"), "leader")
        components = merged.select("node", coalesce("later", "leader").alias("leader"))
    return nodes.join(components, "node", "left").select(
        *nodes.columns, coalesce("leader", "node").alias("component")
    )


def find_nearest_sources(
    sources: DataFrame, links: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return the nearest `source` and its `distance` for each `node` reachable from `sources`.

    `sources` has `node` and `source` columns, and links have an integer `length`. Ties are broken
    by the smallest source.

    In each iteration, every block with an updated node runs a local shortest-path search, and only
    the nodes it improves are materialized. Further iterations are needed only to cross block
    boundaries. Iterations cycle through several partitionings, so a path that runs along a boundary
    does not cost one iteration per crossing.
    """
    links, link_count = _materialize_and_count(links)
    block_count = _block_count(links, link_count, links_per_block)
    partition_jobs = (
        partial(_with_blocks, links, block_count, *axes) for axes in ("xy", "x", "y")
    )
    partitionings = run_concurrently(links.sparkSession, *partition_jobs)
    candidates = frontier = sources.select(
        "node", lit(0).cast("long").alias("distance"), "source"
    )
    for iteration, blocks in enumerate(cycle(partitionings), start=1):
        arcs = blocks.select("block", "length", _explode_both_directions())
        active_blocks = arcs.join(frontier, "node", "semi").select("block").distinct()
        frontier, improved_count = materialize_and_count(
            _improve(candidates, arcs.join(active_blocks, "block", "semi"))
        )
        if not improved_count:
            return _min_distance_per_node(candidates)
        candidates = candidates.unionByName(frontier)
        if iteration % _PASSES_PER_COMPACTION == 0:
            candidates, _ = materialize_and_count(_min_distance_per_node(candidates))


def _materialize_and_count(links: DataFrame) -> tuple[DataFrame, int]:
    links, metrics = checkpoint_with_metrics(links, size=F.count("*"))
    return links, metrics["size"]


def _explode_both_directions() -> Column:
    return inline(
        array(named_struct(node="a", other="b"), named_struct(node="b", other="a"))
    )


def _assign_leaders(links: DataFrame, salt: int) -> DataFrame:
    """Return the `leader` that each linked `node` merges into in this iteration."""
    node_priority, neighbor_priority = (
        named_struct(priority=xxhash64(lit(salt), endpoint), leader=endpoint)
        for endpoint in ("node", "other")
    )
    leader = F.min(least(node_priority, neighbor_priority))["leader"].alias("leader")
    return links.select(_explode_both_directions()).groupBy("node").agg(leader)


def _contract_links(links: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate links."""
    for endpoint in "ab":
        joined = links.join(leaders.withColumnRenamed("node", endpoint), endpoint)
        links = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return _deduplicate_links(links)


def _deduplicate_links(links: DataFrame) -> DataFrame:
    ordered = links.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter("a != b").distinct()


def _find_roots(links: pa.Table) -> pa.Table:
    """Run union-find on one block's links and return the root of each node."""
    parents = {}

    def find_root(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist(), strict=True):
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parents[max_root] = min_root
    nodes, node_type = list(parents), links["a"].type
    return pa.table(
        {
            "node": pa.array(nodes, node_type),
            "root": pa.array(map(find_root, nodes), node_type),
        }
    )


def _block_count(links: DataFrame, size: int, links_per_block: int) -> int:
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(size / links_per_block))


def _with_blocks(links: DataFrame, count: int, *axes: str) -> DataFrame:
    """Add `block` by range-partitioning links into equal-sized groups along one or two axes."""
    sort_cols = [axes[-1], "a", "b"]
    if len(axes) > 1 and (strip_count := math.isqrt(count)) > 1:
        links = with_range_slices(links, [axes[0], "a", "b"], strip_count)
        sort_cols = ["slice", *sort_cols]
    return with_range_slices(links, sort_cols, count).withColumnRenamed(
        "slice", "block"
    )


def _min_distance_per_node(offers: DataFrame) -> DataFrame:
    best = F.min(struct("distance", "source")).alias("best")
    return offers.groupBy("node").agg(best).select("node", "best.*")


def _improve(offers: DataFrame, arcs: DataFrame) -> DataFrame:
    """Search each block of `arcs` and return nodes that improve on their candidates in `offers`."""
    distances = _min_distance_per_node(
        offers.join(arcs.select("node").distinct(), "node", "semi")
    )
    return (
        join_lookup(arcs, distances, "node")
        .groupBy("block")
        .applyInArrow(_run_dijkstra, distances.schema)
    )


def _run_dijkstra(arcs: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm on one block, starting from the nodes with a known distance."""
    neighbors = defaultdict(list)
    best_costs = {}
    improved = {}
    columns = (
        arcs.select(["node", "other", "length", "distance", "source"])
        .to_pydict()
        .values()
    )
    for node, neighbor, length, distance, source in zip(*columns, strict=True):
        neighbors[node].append((neighbor, length))
        if distance is not None:
            best_costs[node] = distance, source
    queue = sorted((cost, node) for node, cost in best_costs.items())
    while queue:
        cost, node = heapq.heappop(queue)
        for neighbor, length in neighbors[node] if cost == best_costs[node] else ():
            new_cost = cost[0] + length, cost[1]
            if neighbor not in best_costs or new_cost < best_costs[neighbor]:
                best_costs[neighbor] = improved[neighbor] = new_cost
                heapq.heappush(queue, (new_cost, neighbor))
    cost_columns = ([cost[i] for cost in improved.values()] for i in (0, 1))
    schema = arcs.select(["node", "distance", "source"]).schema
    return pa.table([list(improved), *cost_columns], schema=schema)
