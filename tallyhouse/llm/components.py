"""Distributed connected components for graphs that do not fit on a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges from a ``node`` to a smaller ``target`` to one edge from each node to its component's minimum.

    Each iteration replaces both endpoints of an edge with their smallest neighbours, which shortens paths
    geometrically. High-degree nodes need no special handling: minima are partially aggregated before the shuffle, and
    Spark can split skewed partitions in both joins.
    """
    edges = materialize(edges.select("node", "target").distinct())
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("target").alias("parent"))
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("target", "beyond"), "target", "left"
        )
        endpoints = F.col("parent"), F.coalesce("beyond", "target")
        low = F.least(*endpoints)
        high = F.greatest(*endpoints)
        updated = joined.select(
            F.explode(F.array("node", high)).alias("node"),
            low.alias("target"),
            ((low != F.col("target")) | (low != high)).alias("moved"),
        )
        updated = materialize(
            updated.filter("node != target")
            .groupBy("node", "target")
            .agg(F.max("moved").alias("moved"))
        )
        edges = updated.drop("moved")
        if updated.filter("moved").isEmpty():
            return edges


class UnionFind:
    """Disjoint sets over ``range(size)``, used to prune redundant edges within a task before the shuffle."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def find(self, nodes: np.ndarray) -> np.ndarray:
        """Return the root of each node's set, which is its smallest element."""
        roots = self._parents[nodes]
        while not np.array_equal(ancestors := self._parents[roots], roots):
            roots = self._parents[nodes] = ancestors
        return roots

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of nodes."""
        while len(left):
            left, right = self.find(left), self.find(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )
