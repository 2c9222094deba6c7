"""Compute connected components from an edge list."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from hearthmark.sources.storage import materialize_to_storage

EDGE_SCHEMA = "node bigint, parent bigint"

_BATCHES_PER_CONTRACTION = 100


class DisjointSets:
    """Union-find over `range(size)`. `lowest[i]` is the smallest member of the set containing i."""

    def __init__(self, size: int) -> None:
        self.lowest = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `left[i]` and `right[i]` for every i."""
        while True:
            left = self.lowest[left]
            right = self.lowest[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left, right = (
                np.maximum(left, right)[is_disjoint],
                np.minimum(left, right)[is_disjoint],
            )
            np.minimum.at(self.lowest, left, right)
            while not np.array_equal(
                grandparents := self.lowest[self.lowest], self.lowest
            ):
                self.lowest = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    Edges between `node` and `parent` are undirected. Each iteration contracts the edges within
    each partition into stars, then points every edge at its parent's smallest parent, so a chain
    converges in a logarithmic number of iterations. Edges are partitioned by their larger endpoint,
    which spreads the leaves of a large star across partitions and avoids skew. Every iteration is
    materialized to storage, so losing an executor recomputes at most one iteration.
    """
    edges = edges.select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node", "parent")
        stars = materialize_to_storage(by_node.mapInArrow(_contract_edges, EDGE_SCHEMA))
        shortcuts = materialize_to_storage(_shortcut_edges(stars))
        if shortcuts.isEmpty():
            return stars.withColumnRenamed("parent", "root")
        edges = stars.join(shortcuts, "parent", "left").select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate(
            [edges["node"].to_numpy(), edges["parent"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        union_find = DisjointSets(len(nodes))
        union_find.unite(*np.split(node_indices, 2))
        parents = nodes[union_find.lowest]
        is_leaf = parents != nodes
        yield pa.record_batch({"node": nodes[is_leaf], "parent": parents[is_leaf]})


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Return the smallest parent of each node with multiple parents, or a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.min("parent").alias("grandparent"), count("*").alias("n_links"))
        .filter(col("grandparent").isNotNull() & (col("n_links") > 1))
        .select(col("node").alias("parent"), "grandparent")
    )
