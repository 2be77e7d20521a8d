"""Distributed connected components for graphs too large for a single machine.

Edges point from a node to a smaller one. Each iteration partitions the edges by node and contracts them locally into
stars. Pointer jumping then redirects each edge to its parent's smallest parent, halving long chains. Partitioning by
child and looking up parents with a salted join avoids skew, so a giant component never ends up in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.llm.batches import rebatch_by_key
from rotorwatch.llm.rows import salted_join
from rotorwatch.workspace import materialize

LINKS = "node long, parent long"

_LINKS_AT_ONCE = 1 << 19


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node, where the root is the smallest node in its component.

    ``edges`` must have two non-null long columns. Edge direction, duplicate edges and self-loops are ignored.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    while True:
        stars = materialize(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, LINKS)
        )
        if _has_converged(stars):
            return stars.toDF("node", "root")
        grandparents = (
            stars.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges = salted_join(stars, grandparents, "parent").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


class UnionFind:
    """Union-find over an array of nodes, which may contain duplicates. Nodes are referenced by array index."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._rank = np.unique(nodes, return_inverse=True)
        self._root = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        pairs = self._rank[np.stack([left, right])]
        while True:
            pairs = self._root[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
            if not pairs.size:
                return
            np.minimum.at(self._root, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return a spanning forest with an edge from each non-root node to the smallest node in its component."""
        roots = self._nodes[self._root]
        has_parent = roots != self._nodes
        return pa.record_batch(
            [self._nodes[has_parent], roots[has_parent]], ["node", "parent"]
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node", _LINKS_AT_ONCE):
        union_find = UnionFind(
            np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
        )
        union_find.link(*np.arange(2 * edges.num_rows).reshape(2, -1))
        yield union_find.stars()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form disjoint stars, i.e. no node with a parent appears in a second edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    nodes = endpoints.groupBy("end").agg(
        F.expr("max(is_child) = 1 AND count(1) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
