"""Histogram-based split finding for one second-order tree (Chen and Guestrin, KDD 2016; Ke et al., NIPS 2017).

Leaves are kept in a priority queue and the one with the highest gain is split first. One data pass per split would be
slow, so growth is simulated with the gains known so far, and one pass evaluates the children of all nodes it split.
This repeats until every split is evaluated, which yields the exact best-first tree in about one pass per level.
"""

import heapq
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

BINS = 256

# The decision path from the root to a node. Each step is (feature, last bin that goes left, whether it goes right).
Path = tuple[tuple[int, int, bool], ...]


@dataclass(frozen=True)
class SecondOrderBoosting:
    """Hyperparameters for second-order (Newton) boosting with log loss.

    Attributes:
        rounds: The number of trees.
        rate: The learning rate applied to each leaf's Newton step.
        depth: The maximum tree depth. If this is the only limit, trees grow level-wise.
        leaves: The maximum number of leaves per tree. If set, trees grow leaf-wise (best-first) and become unbalanced.
        l2: The L2 regularization on leaf values.
        row_share: The probability that a row is sampled for a tree.
        feature_share: The fraction of features sampled for a tree.
        min_rows: The minimum number of sampled rows in a child.
        min_hessian: The minimum sum of the hessian, ``p * (1 - p)``, in a child.
    """

    rounds: int
    rate: float
    depth: int | None = None
    leaves: int | None = None
    l2: float = 1.0
    row_share: float = 1.0
    feature_share: float = 1.0
    min_rows: int = 1
    min_hessian: float = 1.0

    def __post_init__(self) -> None:
        if not self.leaves and not 0 < (self.depth or 0) <= 12:
            raise ValueError(
                "Limit the trees to a number of leaves, or to a depth from 1 to 12."
            )
        if (
            min(self.rounds, self.rate, self.min_rows, self.min_hessian) <= 0
            or self.l2 < 0
        ):
            raise ValueError(
                "rounds, rate, min_rows and min_hessian must be positive, and l2 must not be negative."
            )
        if not (0 < self.row_share <= 1 and 0 < self.feature_share <= 1):
            raise ValueError(
                "row_share and feature_share must lie above 0 and at most at 1."
            )

    def step(self, grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
        """Return the log-odds update for leaves with the given gradient and hessian sums."""
        return -self.rate * grad / np.maximum(hess + self.l2, np.finfo(float).tiny)


@dataclass(eq=False)
class Node:
    """A tree node. ``sums`` holds its row count, gradient and hessian; ``histogram`` holds them by feature and bin."""

    path: Path = ()
    sums: np.ndarray | None = None
    histogram: np.ndarray | None = None
    gain: float = 0.0
    children: tuple["Node", ...] = ()

    def examine(self, histogram: np.ndarray, settings: SecondOrderBoosting) -> None:
        """Set ``children`` and ``gain`` from the best valid split. Ties go to the first feature and bin."""
        self.histogram = histogram
        if self.sums is None:
            self.sums = histogram[:, 0].sum(axis=1)
        nonempty_bins = np.flatnonzero(histogram[0])
        cumulative = histogram.cumsum(axis=2)
        left = cumulative.reshape(3, -1).take(nonempty_bins, axis=1)
        # Use each feature's own total, so that rounding error from a large bin never ends up in a small child.
        right = cumulative[:, :, -1].take(nonempty_bins // BINS, axis=1) - left
        valid_splits = np.minimum(left[0], right[0]) >= settings.min_rows
        valid_splits = np.flatnonzero(
            valid_splits & (np.minimum(left[2], right[2]) >= settings.min_hessian)
        )
        if not valid_splits.size:
            return

        def score_leaf(sums: np.ndarray) -> np.ndarray:
            return np.square(sums[1]) / (sums[2] + settings.l2)

        gains = (
            score_leaf(left.take(valid_splits, axis=1))
            + score_leaf(right.take(valid_splits, axis=1))
            - score_leaf(self.sums)
        )
        if gains.max() > 0:
            best, self.gain = valid_splits[gains.argmax()], float(gains.max())
            split = divmod(int(nonempty_bins[best]), BINS)
            sides = (False, left), (True, right)
            self.children = tuple(
                Node((*self.path, (*split, is_right)), sums[:, best].copy())
                for is_right, sums in sides
            )

    def __lt__(self, other: "Node") -> bool:
        return (-self.gain, self.path) < (-other.gain, other.path)


def grow_tree(
    root: Node,
    settings: SecondOrderBoosting,
    evaluate_children: Callable[[list[Node]], None],
) -> list[Node]:
    """Grow a tree and return its split nodes in split order. ``evaluate_children`` must process at least one node."""
    max_splits = (settings.leaves or math.inf) - 1
    max_depth = settings.depth or math.inf
    while True:
        queue, splits = [root], []
        while queue and queue[0].children and len(splits) < max_splits:
            splits.append(heapq.heappop(queue))
            for child in splits[-1].children:
                heapq.heappush(queue, child)
        expandable = splits[:-1] if len(splits) == max_splits else splits
        pending = [
            node
            for node in expandable
            if node.children[0].histogram is None and len(node.path) + 1 < max_depth
        ]
        if not pending:
            return splits
        evaluate_children(pending)
