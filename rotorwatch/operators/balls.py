"""The per-task step of the k-nearest-neighbor search: find a cell's points within each query's search radius.

The cell's points are grouped into balls by nearest pivot. A ball is pruned if its surface, or the hyperplane between
its pivot and the query's nearest pivot, is outside the search radius (Lu et al., "Efficient Processing of k
Nearest Neighbor Joins using MapReduce", VLDB 2012). One matrix product prunes nearly all points of the other balls.
It runs in single precision with an error margin; the remaining candidates get exact distances, which shrink the radius.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rotorwatch.functions.vectors import block_slices, squared_distances, to_matrix

BALL_ROWS = 512
# Relative tolerance for rounding error wherever a distance bound is used to prune candidates.
ROUNDING = 1e-9

# For float32: machine epsilon, the smallest normal number, and a norm limit that keeps sums from overflowing.
_SPACING = 2.0**-23
_TINY = 2.0**-126
_LARGEST_NORM = 2.0**125
_BLOCK_PAIRS = 1 << 18
_BLOCK_VISITORS = 1 << 13


class _Pairs(NamedTuple):
    visitor: np.ndarray
    distance: np.ndarray
    neighbor_row: np.ndarray

    @classmethod
    def joined(cls, parts: list["_Pairs"]) -> "_Pairs":
        empty = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        return cls(*map(np.concatenate, zip(empty, *parts)))

    def best(self, k: int) -> "_Pairs":
        order = np.lexsort(self[::-1])
        query_idx = self.visitor[order]
        order = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        return _Pairs(*(values[order] for values in self))


class BallIndex:
    """Nearest-neighbor index over the ``row_index`` and ``features`` of a cell's points."""

    def __init__(self, cell: pa.Table):
        self._ids = np.asarray(cell["row_index"], np.int64)
        self._points = to_matrix(cell["features"])
        self._pivots = self._points[np.argsort(self._ids)[::BALL_ROWS]]
        pivot_dists = self._to_pivots(self._points)
        nearest_pivot = pivot_dists.argmin(axis=1)
        self._members = [
            np.flatnonzero(nearest_pivot == ball) for ball in range(len(self._pivots))
        ]
        self._radii = np.array(
            [
                pivot_dists[rows, ball].max(initial=0)
                for ball, rows in enumerate(self._members)
            ]
        )
        self._between_pivots = self._to_pivots(self._pivots)

    def nearest_to_own(self, k: int, query_mask: np.ndarray) -> pa.ListArray:
        """Run :meth:`nearest` for the indexed points selected by ``query_mask``, returning null for the others."""
        reach = np.full(len(self._ids), np.inf)
        for rows in (rows for rows in self._members if len(rows) > k):
            query_rows = rows[query_mask[rows]]
            points = self._points[rows]
            for block, bounds in _lower_bounds(self._points[query_rows], points):
                closest = points[np.argpartition(bounds, k, axis=1)[:, : k + 1]]
                reach[query_rows[block]] = squared_distances(
                    self._points[query_rows[block], None], closest
                ).max(axis=1)
        neighbors = self.nearest(
            self._ids[query_mask],
            self._points[query_mask],
            np.sqrt(reach[query_mask]),
            k,
        )
        return neighbors.take(pa.array(np.cumsum(query_mask) - 1, mask=~query_mask))

    def nearest(
        self, ids: np.ndarray, queries: np.ndarray, reach: np.ndarray, k: int
    ) -> pa.ListArray:
        """Return ``distance, neighbor_row`` for each query's ``k`` nearest other points within radius ``reach``."""
        reach, results = reach * (1 + ROUNDING), []
        knn_dists = np.repeat(reach[:, None], k, axis=1)
        for block in block_slices(len(queries), _BLOCK_VISITORS):
            candidates = [
                pairs
                for rows, pruned in zip(
                    self._members,
                    self._out_of_reach(queries[block], reach[block, None]).T,
                )
                for pairs in self._within_reach(
                    rows, block.start + np.flatnonzero(~pruned), ids, queries, knn_dists
                )
            ]
            results.append(_Pairs.joined(candidates).best(k))
        query_idx, distance, neighbor_row = _Pairs.joined(results)
        entries = pa.StructArray.from_arrays(
            [distance, neighbor_row], ["distance", "neighbor_row"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(query_idx, np.arange(len(ids) + 1)).astype(np.int32),
            entries,
        )

    def _to_pivots(self, points: np.ndarray) -> np.ndarray:
        points = np.asfortranarray(points)
        return np.sqrt(
            np.column_stack(
                [squared_distances(points, pivot) for pivot in self._pivots]
            )
        )

    def _out_of_reach(self, queries: np.ndarray, reach: np.ndarray) -> np.ndarray:
        pivot_dists = self._to_pivots(queries)
        min_dist = pivot_dists.min(axis=1, keepdims=True)
        pivot_gaps = self._between_pivots[pivot_dists.argmin(axis=1)]
        # Where a distance overflows, the only safe lower bound is 0.
        bounds = np.where(np.isfinite(pivot_dists), pivot_dists * (1 - ROUNDING), 0)
        with np.errstate(invalid="ignore", over="ignore"):
            return (bounds - self._radii > reach) | (
                np.square(bounds) - np.square(min_dist) > 2 * pivot_gaps * reach
            )

    def _within_reach(
        self,
        rows: np.ndarray,
        query_rows: np.ndarray,
        ids: np.ndarray,
        queries: np.ndarray,
        knn_dists: np.ndarray,
    ) -> Iterator[_Pairs]:
        """Yield each query's candidate neighbor pairs, updating ``knn_dists`` in place and keeping it ascending."""
        k = knn_dists.shape[1]
        with np.errstate(over="ignore"):
            limits = (
                np.square(knn_dists[query_rows, -1:] * (1 + 4 * _SPACING)) + _TINY
            ).astype(np.float32)
        for block, bounds in _lower_bounds(queries[query_rows], self._points[rows]):
            active = np.flatnonzero(bounds.min(axis=1) <= limits[block, 0])
            query_idx, row = np.divmod(
                np.flatnonzero(bounds[active] <= limits[block][active]), len(rows)
            )
            query_idx = query_rows[block][active[query_idx]]
            row = rows[row]
            distance = np.sqrt(
                squared_distances(
                    queries.take(query_idx, axis=0), self._points.take(row, axis=0)
                )
            )
            is_candidate = (ids[query_idx] != self._ids[row]) & (
                distance <= knn_dists[query_idx, -1]
            )
            pairs = _Pairs(
                query_idx[is_candidate],
                distance[is_candidate],
                self._ids[row[is_candidate]],
            ).best(k)
            # Bitonic merge: the element-wise minimum of an ascending and a descending list is the k smallest of both.
            position = (
                k
                - 1
                - (
                    np.arange(len(pairs.visitor))
                    - np.searchsorted(pairs.visitor, pairs.visitor)
                )
            )
            knn_dists[pairs.visitor, position] = np.minimum(
                knn_dists[pairs.visitor, position], pairs.distance
            )
            knn_dists[pairs.visitor] = np.sort(knn_dists[pairs.visitor], axis=1)
            yield pairs


def _lower_bounds(
    queries: np.ndarray, points: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield query blocks with lower bounds on their squared distance to each point, one matrix product per block."""
    if not (len(queries) and len(points)):
        return
    center = np.median(points, axis=0)
    queries, points = queries - center, points - center
    margin = 2 * (points.shape[1] + 4) * _SPACING
    query_norms, point_norms = (
        (1 - margin) * np.einsum("ij,ij->i", matrix, matrix)
        for matrix in (queries, points)
    )
    left = np.column_stack([queries, query_norms, np.ones(len(queries))])
    right = np.vstack([-2 * points.T, np.ones(len(points)), point_norms])
    # Where a norm overflows, the only safe lower bound is 0.
    left[~(query_norms < _LARGEST_NORM)] = right[:, ~(point_norms < _LARGEST_NORM)] = 0
    left = left.astype(np.float32)
    right = right.astype(np.float32)
    for block in block_slices(len(queries), _BLOCK_PAIRS // len(points)):
        yield block, left[block] @ right
