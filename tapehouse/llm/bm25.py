"""A BM25 inverted index that uses block-max WAND to retrieve all items that reach their score thresholds.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). A posting's impact is
its BM25 score divided by its item's threshold, so an item is retrieved when its impacts sum to at least 1.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from operator import attrgetter

import numpy as np

from tapehouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from tapehouse.llm.words import Hashes

K1, B = 1.2, 0.75

# Just below 1, so that rounding errors can't drop an item that reaches its threshold exactly.
_THRESHOLD = 1 - 1e-9
_FILTER_SLOTS_PER_TERM = 16


class Bm25Index:
    """An inverted index over items, which are given as term sequences and identified by input position.

    An item's threshold is the lower of `min_score_ratio` times its self-score and the minimum score of any
    `min_run` consecutive terms. A query containing such a run therefore always retrieves the item.
    """

    def __init__(
        self, items: Hashes, min_score_ratio: float, min_run: int, block_size: int = 32
    ):
        n_items = len(items.counts)
        self._terms, term_ids = np.unique(items.values, return_inverse=True)
        posting_keys, posting_indices, tf = np.unique(
            term_ids * n_items + lengths_to_segment_ids(items.counts),
            return_inverse=True,
            return_counts=True,
        )
        posting_terms, self._items = np.divmod(posting_keys, n_items)
        doc_freq = find_runs(posting_terms)[1]
        idf = np.log1p((n_items - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_lengths = (
            items.counts[self._items] * n_items / max(len(items.values), 1)
        )
        scores = (
            idf[posting_terms]
            * tf
            * (K1 + 1)
            / (tf + K1 * (1 - B + B * relative_lengths))
        )

        min_run_scores = _min_window_sums(
            (scores / tf)[posting_indices], items.counts, min_run
        )
        self.thresholds = np.minimum(
            min_score_ratio * np.bincount(self._items, scores, n_items), min_run_scores
        )
        self._impacts = scores / self.thresholds[self._items]
        self._list_offsets = lengths_to_offsets(doc_freq)
        self.bounds = np.maximum.reduceat(self._impacts, self._list_offsets[:-1])

        block_starts, block_lengths = find_runs(
            posting_terms, concat_ranges(0, doc_freq) // block_size
        )
        self._block_offsets = np.searchsorted(block_starts, self._list_offsets)
        self._block_bounds = np.maximum.reduceat(self._impacts, block_starts)
        self._block_ends = self._items[block_starts + block_lengths - 1]

        self._may_be_term = np.zeros(
            1 << (_FILTER_SLOTS_PER_TERM * len(self._terms)).bit_length(), bool
        )
        self._may_be_term[self._terms & (len(self._may_be_term) - 1)] = True

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and term ids of the `hashes` that are present in the index."""
        positions = np.flatnonzero(
            self._may_be_term[hashes & (len(self._may_be_term) - 1)]
        )
        term_ids = np.minimum(
            np.searchsorted(self._terms, hashes[positions]), len(self._terms) - 1
        )
        is_term = self._terms[term_ids] == hashes[positions]
        return positions[is_term], term_ids[is_term]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query id, item id, BM25 score) for every match that reaches the item's threshold.

        Queries are given as parallel arrays of query ids and term ids. WAND terminates immediately when a
        query's term upper bounds can't reach the threshold, so that check is vectorised across all queries.
        """
        query_ids, term_ids = np.divmod(
            np.unique(query_ids * len(self._terms) + term_ids), len(self._terms)
        )
        starts, lengths = find_runs(query_ids)
        has_pivot = np.add.reduceat(self.bounds[term_ids], starts) >= _THRESHOLD
        for start, length in zip(starts[has_pivot], lengths[has_pivot]):
            for item, impact in _block_max_wand(
                [self._cursor(term_id) for term_id in term_ids[start : start + length]]
            ):
                yield int(query_ids[start]), item, float(impact * self.thresholds[item])

    def _cursor(self, term_id: int) -> "_Cursor":
        postings = slice(*self._list_offsets[term_id : term_id + 2])
        blocks = slice(*self._block_offsets[term_id : term_id + 2])
        return _Cursor(
            self._items[postings],
            self._impacts[postings],
            self._block_ends[blocks],
            self._block_bounds[blocks],
        )


class _Cursor:
    """A cursor over one term's posting list, sorted by item. Once exhausted, `item` is infinity."""

    def __init__(
        self,
        items: np.ndarray,
        impacts: np.ndarray,
        block_ends: np.ndarray,
        block_bounds: np.ndarray,
    ):
        self._items = items
        self._impacts = impacts
        self._place = 0
        self._block_ends = [*block_ends.tolist(), math.inf]
        self._block_bounds = [*block_bounds.tolist(), 0.0]
        self.bound = max(self._block_bounds)
        self.item: float = int(items[0])

    @property
    def impact(self) -> float:
        return self._impacts[self._place]

    def block_at(self, item: float) -> tuple[float, float]:
        """Return the maximum impact and the last item of the block that would contain `item`."""
        block = bisect_left(self._block_ends, item)
        return self._block_bounds[block], self._block_ends[block]

    def advance_to(self, item: float) -> None:
        self._place = bisect_left(self._items, item, self._place)
        self.item = (
            int(self._items[self._place])
            if self._place < len(self._items)
            else math.inf
        )


def _block_max_wand(cursors: list[_Cursor]) -> Iterator[tuple[int, float]]:
    while True:
        cursors.sort(key=attrgetter("item"))
        pivot = bisect_left(
            list(accumulate(cursor.bound for cursor in cursors)), _THRESHOLD
        )
        if pivot == len(cursors) or (pivot_item := cursors[pivot].item) == math.inf:
            return
        active_cursors = [cursor for cursor in cursors if cursor.item <= pivot_item]
        block_bounds, block_ends = zip(
            *(cursor.block_at(pivot_item) for cursor in active_cursors)
        )
        if sum(block_bounds) < _THRESHOLD:
            next_item = min(
                [
                    min(block_ends) + 1,
                    *(cursor.item for cursor in cursors[len(active_cursors) :]),
                ]
            )
        elif active_cursors[0].item < pivot_item:
            next_item = pivot_item
        else:
            if (
                impact := sum(cursor.impact for cursor in active_cursors)
            ) >= _THRESHOLD:
                yield int(pivot_item), impact
            next_item = pivot_item + 1
        for cursor in active_cursors:
            cursor.advance_to(next_item)


def _min_window_sums(
    scores: np.ndarray, counts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return each item's minimum sum of `window_size` consecutive scores, or infinity if it has too few."""
    n_windows = np.maximum(counts - window_size + 1, 0)
    starts = concat_ranges(lengths_to_offsets(counts)[:-1], n_windows)
    sums = np.zeros(n_windows.sum())
    for offset in range(window_size):
        sums += scores[starts + offset]
    min_sums = np.full(len(counts), np.inf)
    np.minimum.at(min_sums, lengths_to_segment_ids(n_windows), sums)
    return min_sums
