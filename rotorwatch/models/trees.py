"""Binary decision trees as table rows: one row per tree, one array entry per node."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rotorwatch.functions.vectors import block_slices
from rotorwatch.models.crowns import (
    TopLevelTables,
    traverse_top_levels,
    build_top_level_tables,
)

TREE_COLUMNS = "axis array<int>, cut array<double>, jump array<int>, value array<int>"
NODE_TYPES = {"axis": np.int32, "cut": np.float64, "jump": np.int32, "value": np.int32}

# Maximum number of labelled rows used to fit one classifier tree. This bounds both training cost and model size.
MAX_FIT_ROWS = 50_000

# Values are stored in fixed point, as integer multiples of 1 / VALUE_SCALE. Their sums are exact, so scores are
# bitwise identical regardless of summation order or machine.
VALUE_SCALE = 1 << 24

_TRAVERSALS_PER_BLOCK = 1 << 15
_STEPS_BETWEEN_CHECKS = 4
# Evaluate many points against a few trees at a time to keep those trees in the CPU cache.
_BLOCK_POINTS = 1024
_PACKED_TRAVERSALS = 1 << 14
# Packing the trees breaks even at about this many points.
_PACKING_THRESHOLD = 4096

# Either a leaf value or (feature index, threshold, left subtree, right subtree). Values <= threshold go left.
NestedTree = float | tuple[int, float, "Nested", "Nested"]


def leaf_values(tree: NestedTree, columns: np.ndarray) -> np.ndarray:
    """Return each point's leaf value in a small tree. ``columns`` has one row of values per feature.

    Every split is evaluated on all points. Up to a few hundred nodes, this is faster than per-point traversal.
    """
    nodes, left_child_ids = [tree], {}
    for node_id, node in enumerate(nodes):
        if isinstance(node, tuple):
            left_child_ids[node_id] = len(nodes)
            nodes += node[2:]
    leaf_ids = dict(
        enumerate(np.arange(len(nodes), dtype=np.min_scalar_type(len(nodes))))
    )
    for node_id, child_id in reversed(left_child_ids.items()):
        (axis, threshold, *_), left, right = (
            nodes[node_id],
            leaf_ids.pop(child_id),
            leaf_ids.pop(child_id + 1),
        )
        leaf_ids[node_id] = left ^ (
            (left ^ right) * (columns[axis] > threshold).view(np.uint8)
        )
    values = np.array([0.0 if isinstance(node, tuple) else node for node in nodes])
    return values.take(np.broadcast_to(leaf_ids[0], columns.shape[1]))


class Trees(NamedTuple):
    """A tree ensemble stored as flat node arrays, with each tree's start index in ``roots``.

    Traversal advances ``jump`` nodes, plus one if the value of feature ``axis`` exceeds the threshold ``cut``. A leaf
    has a ``jump`` of 0 and an infinite threshold, so traversal stops there.
    """

    roots: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    jump: np.ndarray
    value: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "Trees":
        sizes = np.asarray(pc.list_value_length(table["axis"]), dtype=np.intp)
        return cls(
            np.cumsum(sizes) - sizes,
            *(np.asarray(pc.list_flatten(table[name])) for name in NODE_TYPES),
        )

    @classmethod
    def from_levels(
        cls,
        tree_ids: np.ndarray,
        axis: np.ndarray,
        threshold: np.ndarray,
        left_child: np.ndarray,
        value: np.ndarray,
    ) -> "Trees":
        """Build from the nodes of all trees in level order, with siblings adjacent. ``left_child`` is -1 for leaves."""
        order = np.argsort(tree_ids, kind="stable")
        positions = np.argsort(order)
        child_offsets = np.where(left_child >= 0, positions[left_child] - positions, 0)
        return cls(
            positions[: tree_ids.max() + 1],
            axis[order],
            threshold[order],
            child_offsets[order],
            value[order],
        )

    def to_arrow(self, **extra_cols: Sequence) -> pa.Table:
        """Return an Arrow table with one row per tree, appending any ``extra_cols``."""
        offsets = np.append(self.roots, len(self.axis)).astype(np.int32)
        nodes = {
            name: np.asarray(getattr(self, name), dtype=dtype)
            for name, dtype in NODE_TYPES.items()
        }
        return pa.table(
            {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in nodes.items()
            }
            | extra_cols
        )

    def total(self, points: np.ndarray) -> np.ndarray:
        """Return the sum of each point's leaf values across all trees."""
        if len(points) > _PACKING_THRESHOLD:
            return PackedTrees.of(self).total(points)
        totals = np.zeros(len(points), dtype=np.int64)
        for rows in block_slices(len(points), _BLOCK_POINTS):
            for trees in block_slices(
                len(self.roots), _TRAVERSALS_PER_BLOCK // (rows.stop - rows.start)
            ):
                totals[rows] += self.value[
                    self._leaves(points[rows], self.roots[trees])
                ].sum(axis=0, dtype=np.int64)
        return totals

    def leaf_values(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf value for each tree and point."""
        return self.value[self._leaves(points, self.roots)]

    def nested(self, node: int) -> NestedTree:
        """Return the subtree rooted at ``node`` as nested tuples."""
        if not self.jump[node]:
            return float(self.value[node])
        left = node + self.jump[node]
        return (
            int(self.axis[node]),
            float(self.cut[node]),
            self.nested(left),
            self.nested(left + 1),
        )

    def explain(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bias (the sum of root values) and feature contributions, which add up to :meth:`total`.

        The change in value from a node to its child is attributed to the node's split feature (Saabas, 2014).
        """
        contributions = np.zeros(points.shape)
        num_features = points.shape[1]
        for rows in block_slices(len(points), _TRAVERSALS_PER_BLOCK // len(self.roots)):
            values = points[rows].ravel()
            row_offsets, node = (
                grid.ravel()
                for grid in np.meshgrid(
                    np.arange(0, values.size, num_features), self.roots
                )
            )
            while node.size:
                flat_index = row_offsets + self.axis.take(node)
                child = (
                    node
                    + self.jump.take(node)
                    + (values.take(flat_index) > self.cut.take(node))
                )
                deltas = self.value.take(child) - self.value.take(node)
                contributions[rows] += np.bincount(
                    flat_index, deltas, values.size
                ).reshape(-1, num_features)
                active = np.flatnonzero(self.jump.take(child) > 0)
                row_offsets = row_offsets.take(active)
                node = child.take(active)
        return np.column_stack(
            [
                np.full(len(points), self.value[self.roots].sum(dtype=float)),
                contributions,
            ]
        )

    def _leaves(self, points: np.ndarray, roots: np.ndarray) -> np.ndarray:
        values = points.ravel()
        leaves = np.repeat(roots, len(points))
        traversal_ids = np.arange(len(leaves))
        node = leaves.copy()
        row_offsets = np.tile(np.arange(0, points.size, points.shape[1]), len(roots))
        while traversal_ids.size:
            for _ in range(_STEPS_BETWEEN_CHECKS):
                node += self.jump.take(node) + (
                    values.take(row_offsets + self.axis.take(node))
                    > self.cut.take(node)
                )
            leaves[traversal_ids] = node
            active = np.flatnonzero(self.jump.take(node) > 0)
            traversal_ids = traversal_ids.take(active)
            node = node.take(active)
            row_offsets = row_offsets.take(active)
        return leaves.reshape(len(roots), len(points))


class PackedTrees(NamedTuple):
    """Trees bit-packed into one integer per node, so each traversal step takes two lookups instead of four.

    A feature value is replaced by its rank: the number of that feature's thresholds (``cuts``) below it. From high to
    low, a node's bits hold its left child, the complement of its threshold's rank and its feature index. Adding a
    point's rank to the middle field carries into the child field if and only if the point goes right. A leaf is its
    own child and never carries.

    If ``crowns`` is set, its lookup tables replace traversal of each tree's top levels.
    """

    roots: np.ndarray
    nodes: np.ndarray
    value: np.ndarray
    cuts: tuple[np.ndarray, ...]
    rank_shift: int
    child_shift: int
    crowns: TopLevelTables | None = None

    @classmethod
    def of(cls, trees: Trees) -> "PackedTrees":
        axes = range(int(trees.axis.max(initial=0)) + 1)
        is_split = trees.jump > 0
        splits = [np.flatnonzero(is_split & (trees.axis == axis)) for axis in axes]
        thresholds, ranks = zip(
            *(
                np.unique(trees.cut[node_ids], return_inverse=True)
                for node_ids in splits
            )
        )
        rank_shift = axes[-1].bit_length()
        rank_bits = max(map(len, thresholds)).bit_length()
        if len(is_split).bit_length() + rank_bits + rank_shift > 63:
            raise ValueError(
                f"{len(is_split)} nodes on {len(axes)} features are too many for one task to apply."
            )
        nodes = (np.arange(len(is_split)) + trees.jump) << rank_bits
        for node_ids, rank in zip(splits, ranks):
            nodes[node_ids] |= (1 << rank_bits) - 1 - rank
        return cls(
            trees.roots,
            nodes << rank_shift | trees.axis,
            trees.value,
            thresholds,
            rank_shift,
            rank_shift + rank_bits,
        )

    @classmethod
    def crowned(cls, trees: Trees) -> "PackedTrees":
        """Pack the trees and add lookup tables for their top levels. Use for deep trees that score many points."""
        return cls.of(trees)._replace(
            crowns=build_top_level_tables(
                trees.roots, trees.axis, trees.cut, trees.jump
            )
        )

    def total(self, points: np.ndarray) -> np.ndarray:
        """Return the sum of each point's leaf values across all trees."""
        totals = np.zeros(len(points), dtype=np.int64)
        for rows in block_slices(len(points), _BLOCK_POINTS):
            # Replace NaN with -inf so that it never exceeds a threshold.
            columns = np.fmax(points[rows].T, -np.inf)
            ranks = (
                np.column_stack(list(map(np.searchsorted, self.cuts, columns)))
                << self.rank_shift
            )
            root_nodes = np.broadcast_to(
                self.roots[:, None], (len(self.roots), len(ranks))
            )
            start_nodes = (
                traverse_top_levels(self.crowns, columns) if self.crowns else root_nodes
            )
            for trees in block_slices(
                len(self.roots), _PACKED_TRAVERSALS // len(ranks)
            ):
                totals[rows] += self.value.take(
                    self._leaves(ranks, start_nodes[trees])
                ).sum(axis=0, dtype=np.int64)
        return totals

    def _leaves(self, ranks: np.ndarray, start_nodes: np.ndarray) -> np.ndarray:
        leaves = start_nodes.flatten()
        traversal_ids = np.arange(len(leaves))
        node = self.nodes.take(leaves)
        row_offsets = np.tile(
            np.arange(0, ranks.size, len(self.cuts)), len(start_nodes)
        )
        num_steps = 2 * _STEPS_BETWEEN_CHECKS
        axis_mask = (1 << self.rank_shift) - 1
        while traversal_ids.size:
            for _ in range(num_steps):
                flat_index = node & axis_mask
                flat_index += row_offsets
                # Indices are always in range, and "wrap" is the cheapest bounds-checking mode.
                child = ranks.take(flat_index, mode="wrap")
                child += node
                child >>= self.child_shift
                node = self.nodes.take(child, mode="wrap")
            leaves[traversal_ids] = child
            active = np.flatnonzero(node >> self.child_shift != child)
            traversal_ids = traversal_ids.take(active)
            node = node.take(active)
            row_offsets = row_offsets.take(active)
            num_steps = _STEPS_BETWEEN_CHECKS
        return leaves.reshape(start_nodes.shape)
