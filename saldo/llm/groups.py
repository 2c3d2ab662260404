"""Group near-duplicates into connected components without materializing the full edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.operators.graph import connected_components
from saldo.operators.joins import lookup_join
from saldo.scratch import materialize


class UnionFind:
    """Union-find over a task's rows. Reduces any number of edges to a spanning forest."""

    def __init__(self, size: int) -> None:
        self._parent = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of rows."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            disjoint = left != right
            left, right = (
                np.minimum(left, right)[disjoint],
                np.maximum(left, right)[disjoint],
            )
            np.minimum.at(self._parent, right, left)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        """Find the root of each row's set, with path compression."""
        while True:
            grandparents = self._parent[self._parent[rows]]
            if np.array_equal(grandparents, self._parent[rows]):
                return grandparents
            self._parent[rows] = grandparents


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component_id``, the component's minimum ``first_id``.

    ``nodes`` has one row of ``node`` and ``first_id`` per node; ``edges`` has ``src`` and ``dst``.
    """
    linked_nodes = materialize(
        connected_components(edges).join(nodes.select("node", "first_id"), "node")
    )
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(linked_nodes, component_ids, ["component"]).select(
        "node", "component_id"
    )
