"""Per-task step of lexical search: find the top-k documents of one segment without scoring every document.

A sparse table returns the maximum impact in any range of a posting list in constant time (Bender and Farach-Colton,
2000). Summing these maxima over the query terms gives an upper bound on the score of any document in an interval.
Intervals with the highest bounds are processed first: the document with the maximum impact is scored, and the interval
is split in two around it. The search stops when no interval can contain a document that beats the current k-th result.
"""

import numpy as np

# Intervals are dequeued in batches so that the NumPy operations are vectorized.
_MIN_BATCH_SIZE = 64
_MAX_RANGES_PER_BATCH = 1 << 16
_SCATTER_BITS, _SCATTER_FACTOR = 20, 648_055


class PostingLists:
    """Concatenated posting lists with the given ``sizes``.

    Within each list, the document positions (``places``) are ascending and less than the count ``documents``.
    """

    def __init__(
        self, sizes: np.ndarray, places: np.ndarray, impacts: np.ndarray, documents: int
    ):
        self._documents = documents
        # Append a sentinel key larger than all others, with impact 0, so that lookups need no bounds check.
        self._keys = np.append(
            np.repeat(np.arange(len(sizes)), sizes) * documents + places,
            len(sizes) * documents,
        )
        self._impacts = np.append(impacts, 0)
        # Break impact ties in pseudo-random order. Otherwise a run of duplicates would be split one document at a time.
        order = np.argsort(
            impacts << _SCATTER_BITS | places * _SCATTER_FACTOR % (1 << _SCATTER_BITS)
        )
        self._ranked_impacts = np.append(0, impacts[order])
        self._ranked_places = np.append(0, places[order])

        # Row j holds the maximum rank of the 2 ** j postings starting at each offset. Range queries never span lists.
        self._table = np.zeros(
            (int(sizes.max()).bit_length(), len(self._keys)), np.int32
        )
        self._table[0, order] = np.arange(1, len(order) + 1)
        for level, (row, next_row) in enumerate(zip(self._table, self._table[1:])):
            np.maximum(
                row[: -(1 << level)], row[1 << level :], out=next_row[: -(1 << level)]
            )
        self._levels = np.log2(np.arange(sizes.max() + 1).clip(1)).astype(np.int64)

    def best_documents(
        self, list_ids: np.ndarray, k: int, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and scores of the top ``k`` documents that score at least ``min_score``.

        ``min_score`` must be positive. Ties go to the lower position.
        """
        base_keys = list_ids[:, None] * self._documents
        max_batch_size = max(_MAX_RANGES_PER_BATCH // len(list_ids), 1)
        top_docs = top_scores = np.empty(0, np.int64)
        start, end = np.array([[0], [self._documents]])
        queue = self._intervals(
            start, end, self._seek(base_keys, start), self._seek(base_keys, end)
        )
        while True:
            bounds, starts = queue[:2]
            if len(top_docs) == k:
                queue = queue[
                    :,
                    (bounds > top_scores[-1])
                    | ((bounds == top_scores[-1]) & (starts < top_docs[-1])),
                ]
            else:
                queue = queue[:, bounds >= min_score]
            if not queue.size:
                return top_docs, top_scores
            order = np.argsort(-queue[0], kind="stable")
            batch, pending = np.split(
                order, [min(max(_MIN_BATCH_SIZE, len(order) // 2), max_batch_size)]
            )
            _, start, end, pivot = queue[:, batch[np.argsort(queue[1, batch])]]

            low, pivot_offset, high = (
                self._seek(base_keys, position) for position in (start, pivot, end)
            )
            has_term = self._keys.take(pivot_offset) == base_keys + pivot
            score = (self._impacts.take(pivot_offset) * has_term).sum(axis=0)
            top_docs = np.append(top_docs, pivot[score >= min_score])
            top_scores = np.append(top_scores, score[score >= min_score])
            top_indices = np.lexsort((top_docs, -top_scores))[:k]
            top_docs = top_docs[top_indices]
            top_scores = top_scores[top_indices]
            subintervals = zip(
                (start, pivot, low, pivot_offset),
                (pivot + 1, end, pivot_offset + has_term, high),
            )
            queue = np.hstack(
                [
                    queue[:, pending],
                    self._intervals(
                        *(np.concatenate(pair, -1) for pair in subintervals)
                    ),
                ]
            )

    def _seek(self, base_keys: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Return the offset of each list's first posting at or after each document position."""
        return self._keys.searchsorted(base_keys + places)

    def _intervals(
        self, start: np.ndarray, end: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Build queue entries (upper bound, start, end, max-impact position) for the postings ``[low, high)``."""
        level = self._levels.take(high - low)
        row_offset = level * len(self._keys)
        ranks = np.maximum(
            self._table.take(row_offset + low),
            self._table.take(row_offset + high - (1 << level)),
        ) * (high > low)
        upper_bound = self._ranked_impacts.take(ranks).sum(axis=0)
        return np.array(
            [upper_bound, start, end, self._ranked_places.take(ranks.max(axis=0))]
        )
