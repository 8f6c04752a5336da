"""Compute connected components over document id edges with few shuffles."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from areal.llm.stages import stored

LINKS_PER_BLOCK = 500_000

_COMPONENT_SCHEMA = "doc_id long, component_id long"


def find_connected_components(
    edges: DataFrame, num_edges: int, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Map each `doc_id` in `edges` (`a`, `b`) to `component_id`, the minimum id in its component.

    Edges are range-partitioned by `a`, which should be the center of a star, and components are
    computed locally in each partition. An id that appears in several partitions adds edges between
    its local roots. This much smaller graph is contracted in the same way until it fits in one
    partition. `num_edges` only sizes the partitions, so an estimate is enough.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    levels = []
    partitioned_edges = edges.repartitionByRange(
        max(parallelism, math.ceil(num_edges / links_per_block)), "a", "b"
    )
    while True:
        roots_by_doc = partitioned_edges.mapInArrow(
            _find_local_components, _COMPONENT_SCHEMA
        ).groupBy("doc_id")
        level, _ = stored(
            roots_by_doc.agg(sort_array(collect_set("component_id")).alias("roots"))
        )
        levels.append(level.select("doc_id", get("roots", 0).alias("component_id")))
        edges = _link_roots(level, salt=len(levels))
        if (num_edges := edges.count()) <= links_per_block:
            break
        partitioned_edges = edges.repartitionByRange(
            math.ceil(num_edges / links_per_block), "a", "b"
        )

    components, _ = stored(
        edges.repartition(1).mapInArrow(_find_local_components, _COMPONENT_SCHEMA)
    )
    for level in reversed(levels):
        joined = level.join(
            components.toDF("component_id", "later"), "component_id", "left"
        )
        components = joined.select(
            "doc_id", coalesce("later", "component_id").alias("component_id")
        )
    return components


def _link_roots(level: DataFrame, salt: int) -> DataFrame:
    """Build edges between each id's roots, with the lower-hash endpoint as `a` so chains contract."""
    pairs = level.selectExpr(
        "roots[0] AS one", "explode(slice(roots, 2, size(roots))) AS other"
    )
    endpoints = [
        struct(xxhash64(lit(salt), column), col(column).alias("id"))
        for column in pairs.columns
    ]
    return pairs.select(
        least(*endpoints)["id"].alias("a"), greatest(*endpoints)["id"].alias("b")
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition, mapping each id to the minimum id in its local component."""
    edges = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    ids, endpoints = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *edges]), return_inverse=True
    )
    parent = np.arange(len(ids))
    while np.diff(roots := parent[endpoints], axis=0).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    yield pa.record_batch([ids, ids[parent]], ["doc_id", "component_id"])
