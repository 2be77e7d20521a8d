"""Executor-side bitmask traversal of the top levels of deep trees (Lucchese et al., "QuickScorer", SIGIR 2015).

A tree's *top levels* are the 63 splits with the largest subtrees. They have up to 64 exit nodes, assigned one bit each
from left to right. A split that sends a sample right masks out the exits in its left subtree, and the sample reaches
the first unmasked exit. Masks are precomputed per feature, so traversal takes one lookup per feature at any depth.
"""

import numpy as np

from rotorwatch.functions.vectors import block_slices

TREES_PER_LOOKUP = 16
_SPLITS = 63

# The sorted top-level thresholds per feature; the mask row index for each tree batch and bin between thresholds; the
# mask rows, holding the reachable exits of each tree in the batch; and the node index of each exit of each tree.
TopLevelTables = tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray, np.ndarray]


def build_top_level_tables(
    roots: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    child_offset: np.ndarray,
) -> TopLevelTables:
    """Build the top-level lookup tables for trees in the :class:`rotorwatch.models.trees.Trees` layout."""
    left = np.arange(len(child_offset)) + child_offset
    tree = np.repeat(np.arange(len(roots)), np.diff(roots, append=len(child_offset)))
    subtree_sizes = np.split(
        _count_subtree_paths(_levels(roots, left, child_offset > 0), left), roots[1:]
    )
    top_nodes = np.concatenate(
        [
            root + np.argsort(sizes)[-_SPLITS:]
            for root, sizes in zip(roots, subtree_sizes)
        ]
    )
    is_top_split = np.zeros(len(child_offset), bool)
    is_top_split[top_nodes] = child_offset[top_nodes] > 0

    levels, splits = _levels(roots, left, is_top_split), np.flatnonzero(is_top_split)
    exit_counts = _count_subtree_paths(levels, left)
    first_bit = np.zeros(len(child_offset), np.int64)
    for level in levels:
        first_bit[left[level]], first_bit[left[level] + 1] = (
            first_bit[level],
            first_bit[level] + exit_counts[left[level]],
        )
    exit_nodes = np.setdiff1d(
        np.concatenate([roots, left[splits], left[splits] + 1]), splits
    )
    exits = np.zeros((len(roots), _SPLITS + 1), np.intp)
    exits[tree[exit_nodes], first_bit[exit_nodes]] = exit_nodes

    splits = splits[np.argsort(threshold[splits])]
    splits_by_feature = [
        splits[feature[splits] == i] for i in range(int(feature.max(initial=0)) + 1)
    ]
    mask_indices, masks, num_masks = [], [], 0
    for batch in block_slices(len(roots), TREES_PER_LOOKUP):
        for feature_splits in splits_by_feature:
            in_batch = (batch.start <= tree[feature_splits]) & (
                tree[feature_splits] < batch.stop
            )
            batch_splits = feature_splits[in_batch]
            reachable = np.full((in_batch.sum() + 1, TREES_PER_LOOKUP), -1, np.int64)
            reachable[
                1 + np.arange(len(batch_splits)), tree[batch_splits] - batch.start
            ] = ~(~(-1 << exit_counts[left[batch_splits]]) << first_bit[batch_splits])
            mask_indices.append(num_masks + np.append(0, np.cumsum(in_batch)))
            masks.append(np.bitwise_and.accumulate(reachable))
            num_masks += len(reachable)
    mask_indices = (
        np.concatenate(mask_indices)
        .astype(np.min_scalar_type(num_masks))
        .reshape(-1, len(splits) + len(splits_by_feature))
    )
    return (
        tuple(threshold[feature_splits] for feature_splits in splits_by_feature),
        mask_indices,
        np.vstack(masks),
        exits,
    )


def traverse_top_levels(
    tables: TopLevelTables, feature_values: np.ndarray
) -> np.ndarray:
    """Return the exit node for each tree and sample. ``feature_values`` has one row per feature."""
    thresholds, mask_indices, masks, exits = tables
    bin_offsets = np.cumsum(
        [0, *(len(feature_thresholds) + 1 for feature_thresholds in thresholds[:-1])]
    )
    bins = bin_offsets[:, None] + np.array(
        list(map(np.searchsorted, thresholds, feature_values))
    )
    nodes = np.empty((len(exits), feature_values.shape[1]), np.intp)
    for batch, batch_mask_indices in zip(
        block_slices(len(exits), TREES_PER_LOOKUP), mask_indices
    ):
        reachable = np.full((feature_values.shape[1], TREES_PER_LOOKUP), -1, np.int64)
        for indices in batch_mask_indices.take(bins):
            reachable &= masks.take(indices, axis=0, mode="wrap")
        lowest_bit = (
            np.frexp(reachable & -reachable)[1].T[: batch.stop - batch.start] - 1
        )
        nodes[batch] = exits.take(
            lowest_bit + exits.shape[1] * np.arange(batch.start, batch.stop)[:, None]
        )
    return nodes


def _levels(
    roots: np.ndarray, left: np.ndarray, is_split: np.ndarray
) -> list[np.ndarray]:
    """Return the split nodes at each depth, starting from the roots."""
    levels = [roots[is_split[roots]]]
    while levels[-1].size:
        children = np.concatenate([left[levels[-1]], left[levels[-1]] + 1])
        levels.append(children[is_split[children]])
    return levels


def _count_subtree_paths(levels: list[np.ndarray], left: np.ndarray) -> np.ndarray:
    """Count the paths through the splits in ``levels`` that end in each node's subtree."""
    path_counts = np.ones(len(left), np.int64)
    for level in reversed(levels):
        path_counts[level] = path_counts[left[level]] + path_counts[left[level] + 1]
    return path_counts
