"""Distributed connected components for graphs that do not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.runtime import checkpoint


def connected_components(pairs: DataFrame, batch_edges: int = 2**19) -> DataFrame:
    """Return ``node`` and ``component_id`` (the smallest reachable id) for each node connected to a different node.

    ``pairs`` has two columns of integer ids. Each iteration reassigns every node's children to its smallest neighbour,
    then replaces each batch of edges with stars using union-find. These are the large-star and small-star steps of
    Kiveris et al. (2014), which converge in a logarithmic number of iterations in practice. A task holds about
    ``batch_edges`` edges at a time. To avoid skew, a high-degree node's edges are aggregated map-side or partitioned
    by their other endpoint, never collected in one task.
    """
    pairs = (
        pairs.toDF("node", "parent")
        .dropna()
        .select(F.col("node").cast("long"), F.col("parent").cast("long"))
    )
    edges = checkpoint(_to_star_edges(pairs.hint("rebalance"), batch_edges))
    while True:
        endpoints = edges.union(edges.select("parent", "parent"))
        labels = endpoints.groupBy("node").agg(
            F.min("parent").alias("component_id"), F.max("parent").alias("highest")
        )
        labels = checkpoint(labels)
        if labels.where(F.col("component_id") != F.col("highest")).isEmpty():
            return labels.drop("highest")
        labelled_edges = edges.join(
            labels.withColumnRenamed("node", "parent"), "parent"
        )
        edges_by_node = labelled_edges.select(
            "node", F.col("component_id").alias("parent")
        ).repartition("node")
        edges = checkpoint(
            _to_star_edges(edges_by_node.sortWithinPartitions("node"), batch_edges)
        )


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node id in its connected component."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _to_star_edges(edges: DataFrame, batch_edges: int) -> DataFrame:
    """Rewrite edges so each node points to the smallest node reachable within its batch, preserving components."""

    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in _overlapping_batches(batches, batch_edges):
            nodes, node_indices = np.unique(pairs, return_inverse=True)
            parents = nodes[
                label_components(len(nodes), *node_indices.reshape(-1, 2).T)
            ]
            yield pa.record_batch(
                {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
            )

    return edges.mapInArrow(run_union_find, "node long, parent long")


def _overlapping_batches(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[np.ndarray]:
    """Yield batches that overlap by one edge, so a node's parents are merged even across a batch boundary."""
    buffer = np.empty((0, 2), np.int64)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, np.column_stack([batch["node"], batch["parent"]])]
        )
        while len(buffer) > batch_size + 1:
            yield buffer[: batch_size + 1]
            buffer = buffer[batch_size:]
    yield buffer
