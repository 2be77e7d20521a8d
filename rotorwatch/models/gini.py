"""Executor-side random forest training: grow a small batch of trees on a bounded sample of rows."""

import math

import numpy as np
import pyarrow as pa

from rotorwatch.functions.vectors import block_slices
from rotorwatch.models.trees import TREE_COLUMNS, VALUE_SCALE, Trees

# Schema of a fitted tree, with its total and positive bootstrap weights and its purity gain per feature.
GROWN_TREE_COLUMNS = (
    f"{TREE_COLUMNS}, weight double, positive_weight double, gains array<double>"
)

_BLOCK_ROWS = 1 << 17
# Each sample is bit-packed into one integer sort key: node, feature rank, bootstrap weight and label.
_RANK_SHIFT, _NODE_SHIFT = 9, 36
_RANK_MASK = (1 << _NODE_SHIFT - _RANK_SHIFT) - 1


def grow_trees(
    features: np.ndarray, labels: np.ndarray, num_trees: int, rng: np.random.Generator
) -> pa.Table:
    """Grow ``num_trees`` trees, each on its own bootstrap sample, until their leaves are pure or cannot be split.

    Every threshold between two values is evaluated on ``floor(sqrt(d))`` random features. Each node stores its fraction
    of positive labels.
    """
    sorted_values = np.sort(features, axis=0)
    ranks = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(sorted_values.T, features.T)]
    ).astype(np.int32)
    block_sizes = [
        block.stop - block.start
        for block in block_slices(num_trees, _BLOCK_ROWS // len(features))
    ]
    return pa.concat_tables(
        [
            _grow_level_wise(sorted_values, ranks, labels, size, rng)
            for size in block_sizes
        ]
    )


def _grow_level_wise(
    sorted_values: np.ndarray,
    ranks: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    rng: np.random.Generator,
) -> pa.Table:
    """Grow all trees one level at a time, so that each NumPy call is vectorized over all active nodes."""
    num_rows, num_features = ranks.shape
    bootstrap = np.stack(
        [
            np.bincount(draws, minlength=num_rows)
            for draws in rng.integers(num_rows, size=(num_trees, num_rows))
        ]
    )
    node, row = np.nonzero(bootstrap)
    weight_label = 2 * bootstrap[node, row] + labels.take(row)

    tree = np.arange(num_trees)
    levels = []
    node_offset = 0
    while tree.size:
        class_counts = np.bincount(
            2 * node + (weight_label & 1), weight_label >> 1, 2 * tree.size
        ).reshape(-1, 2)
        is_impure = class_counts.all(axis=1)
        node, row, weight_label = _filter_nodes(is_impure, node, row, weight_label)
        feature, low_rank, high_rank = best_splits = np.zeros(
            (3, tree.size), dtype=np.intp
        )
        best_splits[:, is_impure] = _best_splits(
            ranks, node, row, weight_label, int(is_impure.sum()), rng
        )
        is_split = high_rank > low_rank
        node, row, weight_label = _filter_nodes(
            is_split[is_impure], node, row, weight_label
        )

        low = sorted_values[low_rank, feature]
        high = sorted_values[high_rank, feature]
        threshold = np.where(
            low / 2 + high / 2 < high, np.maximum(low / 2 + high / 2, low), low
        )
        node_offset += tree.size
        left_child = np.where(is_split, node_offset + 2 * (np.cumsum(is_split) - 1), -1)
        levels.append(
            (
                tree,
                feature,
                np.where(is_split, threshold, np.inf),
                left_child,
                class_counts,
            )
        )

        node = 2 * node + (
            ranks.take(row * num_features + feature[is_split].take(node))
            > low_rank[is_split].take(node)
        )
        tree = np.repeat(tree[is_split], 2)

    tree, feature, threshold, left_child, class_counts = (
        np.concatenate(column) for column in zip(*levels)
    )
    weight = class_counts.sum(axis=1)
    positive_weight = class_counts[:, 1]
    gains = _sum_split_gains(
        tree,
        feature,
        left_child,
        np.square(positive_weight) / weight,
        (num_trees, num_features),
    )
    trees = Trees.from_levels(
        tree,
        feature,
        threshold,
        left_child,
        np.rint(positive_weight / weight * VALUE_SCALE),
    )
    return trees.to_arrow(
        weight=weight[:num_trees],
        positive_weight=positive_weight[:num_trees],
        gains=list(gains),
    )


def _filter_nodes(
    node_mask: np.ndarray, node: np.ndarray, row: np.ndarray, weight_label: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Keep the samples in the nodes selected by ``node_mask`` and reindex those nodes from 0."""
    if node_mask.all():
        return node, row, weight_label
    indices = np.flatnonzero(node_mask.take(node))
    return (
        (np.cumsum(node_mask) - 1).take(node.take(indices)),
        row.take(indices),
        weight_label.take(indices),
    )


def _best_splits(
    ranks: np.ndarray,
    node: np.ndarray,
    row: np.ndarray,
    weight_label: np.ndarray,
    num_nodes: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return each node's best feature from a random subset, and the ranks on either side of its best threshold.

    If all features in the subset are constant, the next subset is tried. A node that cannot be split gets equal ranks.
    """
    num_features = ranks.shape[1]
    candidates = rng.permuted(np.tile(np.arange(num_features), (num_nodes, 1)), axis=1)
    best_splits = np.zeros((3, num_nodes), dtype=np.intp)
    best_purity = np.full(num_nodes, -1.0)
    pending = np.arange(num_nodes)
    for subset in block_slices(num_features, math.isqrt(num_features)):
        if not pending.size:
            break
        row_offsets = row * num_features
        base_keys = node << _NODE_SHIFT | weight_label
        node_sizes = np.bincount(node)
        for feature in candidates[pending, subset].T:
            rank = ranks.take(row_offsets + feature.take(node)).astype(np.int64)
            purity, low_rank, high_rank = _best_cuts(
                np.sort(base_keys | rank << _RANK_SHIFT), node_sizes
            )
            improved = purity > best_purity[pending]
            best_purity[pending[improved]] = purity[improved]
            best_splits[:, pending[improved]] = (
                feature[improved],
                low_rank[improved],
                high_rank[improved],
            )
        is_pending = best_purity[pending] < 0
        pending = pending[is_pending]
        node, row, weight_label = _filter_nodes(is_pending, node, row, weight_label)
    return best_splits


def _best_cuts(
    sorted_keys: np.ndarray, node_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's maximum post-split purity (-1 if unsplittable) and the ranks on either side of that split."""
    ends = np.cumsum(node_sizes)
    starts = ends - node_sizes
    rank = sorted_keys >> _RANK_SHIFT & _RANK_MASK

    def compute_child_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cumulative = np.cumsum(values).astype(float)
        start_sums = cumulative[starts] - values[starts]
        end_sums = cumulative[ends - 1]
        return (
            cumulative - np.repeat(start_sums, node_sizes),
            np.repeat(end_sums, node_sizes) - cumulative,
        )

    weight = (sorted_keys & (1 << _RANK_SHIFT) - 1) >> 1
    (left, right), (left_positive, right_positive) = compute_child_sums(
        weight
    ), compute_child_sums(weight * (sorted_keys & 1))
    purity = np.square(left_positive) / left + np.square(right_positive) / np.maximum(
        right, 1
    )
    purity[:-1][rank[:-1] == rank[1:]] = purity[ends - 1] = -1
    max_purity = np.maximum.reduceat(purity, starts)
    max_indices = np.flatnonzero(purity == np.repeat(max_purity, node_sizes))
    best_indices = max_indices[np.searchsorted(max_indices, starts)]
    return max_purity, rank[best_indices], rank[best_indices + 1]


def _sum_split_gains(
    tree: np.ndarray,
    feature: np.ndarray,
    left_child: np.ndarray,
    node_purity: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the purity gain of all splits by tree and feature."""
    parent = np.flatnonzero(left_child >= 0)
    gain = (
        node_purity[left_child[parent]]
        + node_purity[left_child[parent] + 1]
        - node_purity[parent]
    )
    gains = np.zeros(shape)
    np.add.at(gains, (tree[parent], feature[parent]), np.maximum(gain, 0))
    return gains
