"""Connected components for graphs whose edges do not fit on one machine.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), with the small-star step extended to merge all nodes connected within a batch of
edges. Path lengths shrink geometrically, no step collects all neighbours of a high-degree node, and
each task holds only one batch in memory regardless of partition size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchboard.operators.groups import join_skewed
from launchboard.storage.scratch import checkpointed

EDGE_SCHEMA = "node bigint, root bigint"
MAX_EDGES_PER_BATCH = 1 << 21


def connected_components(
    input_edges: DataFrame, edges_per_batch: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node ID in its component.

    ``input_edges`` has two bigint columns; edges are undirected and may contain duplicates.
    ``edges_per_batch`` bounds per-task memory and does not affect the result.
    """
    edges = input_edges.select(
        F.greatest(*input_edges.columns).alias("node"),
        F.least(*input_edges.columns).alias("root"),
    )
    while True:
        edges = checkpointed(_merge_local_components(edges, edges_per_batch))
        if _is_star_forest(edges):
            return edges
        edges = _large_star(edges)


def to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a ``(2, n)`` edge array to at most one edge per node, preserving connectivity."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    node_indices = np.arange(len(nodes))
    roots = node_indices.copy()
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_leaf = roots != node_indices
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _merge_local_components(edges: DataFrame, edges_per_batch: int) -> DataFrame:
    """Point each node at the smallest node it is connected to within the same batch of edges."""

    def merge_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        return to_star_edges(
            np.hstack(
                [[column.to_numpy() for column in batch.columns] for batch in batches]
            )
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_batch:
                star_edges = merge_batches(buffer)
                # Carry over the largest node's edge, since that node may have more edges in the next batch.
                yield star_edges[:-1]
                buffer = [star_edges[-1:]]
        if buffer:
            yield merge_batches(buffer)

    return (
        edges.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(merge_partition, EDGE_SCHEMA)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Run the large-star step: redirect each edge to the smallest parent of its root, if any."""
    grandparents = edges.groupBy("node").agg(F.min("root")).toDF("root", "grandparent")
    return (
        join_skewed(edges, grandparents, ["root"], "left")
        .select("node", F.coalesce("grandparent", "root").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    return (
        edges.select(F.posexplode(F.array("node", "root")).alias("end", "id"))
        .groupBy("id")
        .agg((F.bool_or(F.col("end") == 0) & (F.count("*") > 1)).alias("is_unsettled"))
        .filter("is_unsettled")
        .isEmpty()
    )
