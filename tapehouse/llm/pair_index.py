"""Vectorised byte-pair encoding (BPE) merges over a batch of words, using an index of pair occurrences."""

import heapq

import numpy as np

from tapehouse.llm.arrays import lengths_to_offsets, concat_ranges, find_runs

_TOMBSTONE = -1


class Merges:
    """A tokenizer's merge rules as rows of (left id, right id, merged id). The row index is the merge rank."""

    def __init__(self, rows: list[tuple[int, int, int]]):
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(rows)}
        if any(
            rank_by_token.get(token, -1) >= rank
            for rank, row in enumerate(rows)
            for token in row[:2]
        ):
            raise ValueError(
                "A merge uses a token that a later merge makes, so ranks can't be applied in order"
            )
        self.rows = rows
        pair_keys = np.array(
            [(left << 32) | right for left, right, _ in rows] + [np.iinfo(np.int64).max]
        )
        self._ranks = np.argsort(pair_keys)
        self._pairs = pair_keys[self._ranks]

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        pair_keys = (left.astype(np.int64) << 32) | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(self._pairs[indices] == pair_keys, self._ranks[indices], -1)


class PairIndex:
    """An index from each mergeable pair to its positions, over words stored as linked lists of symbols.

    Only ranks that occur are visited, and a merge updates only its own positions and their neighbours, so
    the work is proportional to the number of symbols even for a very long word. Positions invalidated by an
    earlier merge are skipped when their rank is processed.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, merges: Merges):
        """Index `symbols`, the concatenated symbol ids of words with the given `lengths`, which must be non-zero."""
        sentinel = len(symbols)
        self._merges = merges
        self._offsets = lengths_to_offsets(lengths)
        self._symbols = np.append(symbols, _TOMBSTONE).astype(np.int32)
        self._next = np.minimum(np.arange(1, sentinel + 2, dtype=np.int32), sentinel)
        self._previous = np.arange(-1, sentinel, dtype=np.int32)
        self._next[self._offsets[1:] - 1] = sentinel
        self._previous[self._offsets[:-1]] = sentinel
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._index(np.arange(sentinel, dtype=np.int32))

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges in ascending rank order. Return all token ids and the token count of each word."""
        while self._active_ranks:
            self._merge(heapq.heappop(self._active_ranks))
        is_token = self._symbols != _TOMBSTONE
        return self._symbols[is_token], np.diff(
            lengths_to_offsets(is_token)[self._offsets]
        )

    def _index(self, positions: np.ndarray) -> None:
        ranks = self._merges.ranks_of(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        order = np.argsort(ranks)
        starts, lengths = find_runs(ranks[order])
        for rank, start, length in zip(
            ranks[order[starts]].tolist(), starts.tolist(), lengths.tolist()
        ):
            if rank < 0:
                continue
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(
                positions[order[start : start + length]]
            )

    def _merge(self, rank: int) -> None:
        left, right, merged = self._merges.rows[rank]
        positions = np.concatenate(self._positions.pop(rank))
        positions = positions[
            (self._symbols[positions] == left)
            & (self._symbols[self._next[positions]] == right)
        ]
        if len(positions) == 0:
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self._next[positions]
        self._symbols[positions], self._symbols[right_positions] = merged, _TOMBSTONE
        self._next[positions] = self._next[right_positions]
        self._previous[self._next[positions]] = positions
        self._index(np.concatenate([self._previous[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in a run of identical symbols by keeping every other one, from the leftmost."""
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            concat_ranges(0, find_runs(np.cumsum(is_run_start))[1]) % 2 == 0
        ]
