"""Connected components of a graph given as bigint edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, sort_array, xxhash64

from orderflow.operators.joins import skew_join
from orderflow.sources.scratch import materialize, release

# At this size, a task's edge arrays use about 120 MB of memory.
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return each `node` in the (source, target) edges, with a representative node of its component as `root`.

    Each pass computes local components within every partition. A node that spans several partitions
    links their local roots, and those links form a smaller graph for the next pass. Roots are chosen in a new
    pseudo-random order each time, so even a long chain takes only logarithmically many passes. The
    recursion ends when the edges fit in a single task.
    """
    edges = materialize(edges.select("source", "target"), "edges")
    if edges.count() < EDGES_PER_TASK:
        components = materialize(
            _merge_within_partitions(edges.coalesce(1), seed), "components"
        )
        release(edges)
        return components

    local_roots = _merge_within_partitions(partition_edges(edges.distinct()), seed)
    # A node has at most one root per partition.
    roots = materialize(
        local_roots.groupBy("node").agg(sort_array(collect_set("root")).alias("roots")),
        "roots",
    )
    release(edges)
    nodes = roots.selectExpr("node", "roots[0] AS root")
    root_edges = roots.selectExpr(
        "roots[0] AS source", "explode(slice(roots, 2, size(roots))) AS target"
    )
    root_components = connected_components(root_edges, seed + 1)
    joined = skew_join(
        nodes, root_components.toDF("root", "final_root"), "root", "left"
    )
    components = materialize(
        joined.selectExpr("node", "coalesce(final_root, root) AS root"), "components"
    )
    release(roots, root_components)
    return components


def partition_edges(edges: DataFrame) -> DataFrame:
    """Range-partition distinct edges, about `EDGES_PER_TASK` per task, so high-degree nodes are split across tasks."""
    return edges.repartitionByRange(
        edges.count() // EDGES_PER_TASK + 1, "source", "target"
    )


def _merge_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Run union-find within each partition, mapping each node to the lowest-hash node of its local component."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = [
            np.column_stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not arrays:
            return
        hashes, endpoints = np.concatenate(arrays).reshape(-1, 2).T
        # xxhash64 is collision-free on bigints, so indexing the distinct hashes also indexes the nodes.
        _, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = np.arange(len(first_indices))
        sources, targets = node_indices.reshape(-1, 2).T
        while (roots_differ := roots[sources] != roots[targets]).any():
            sources = roots[sources[roots_differ]]
            targets = roots[targets[roots_differ]]
            np.minimum.at(
                roots, np.maximum(sources, targets), np.minimum(sources, targets)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})

    hashed = edges.select(
        xxhash64(lit(seed), "source"), "source", xxhash64(lit(seed), "target"), "target"
    )
    return hashed.mapInArrow(union_find, "node bigint, root bigint")
