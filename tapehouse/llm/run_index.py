"""A run-length compressed Burrows-Wheeler index with streaming computation of matching statistics.

See Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs Bounded
Space" (2020), and Boucher et al., "PHONI: Streamed Matching Statistics with Multi-Genome References" (2021).
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tapehouse.llm.arrays import changes, lengths_to_offsets, find_runs

_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9


class MatchingStatistics(NamedTuple):
    """For each text position, a pointer to a matching suffix and the length of their common prefix in bytes."""

    pointers: np.ndarray
    lengths: np.ndarray


class RunLengthIndex:
    """A run-length encoded Burrows-Wheeler transform (BWT) of separator-terminated byte strings.

    The suffix array is discarded after construction. The index stores three values per run: its first row,
    the LF mapping of that row, and one suffix-array sample taken at the end of a run. A bit vector of run
    starts maps any row to its run in constant time.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        symbols = np.insert(
            data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
        )
        self._text = np.append(symbols, np.uint16(_END))
        self._lengths = np.diff(offsets)
        self.starts = offsets[:-1] + np.arange(len(self._lengths))

        suffix_array, ranks = _build_suffix_array(self._text)
        bwt = self._text[suffix_array - 1]
        self._run_starts, run_lengths = find_runs(bwt)
        end_samples = suffix_array[self._run_starts + run_lengths - 1]
        symbol_order = np.argsort(bwt[self._run_starts], kind="stable")
        self._run_targets, self._sample_above = np.empty(
            (2, len(symbol_order)), np.int64
        )
        self._run_targets[symbol_order] = lengths_to_offsets(run_lengths[symbol_order])[
            :-1
        ]
        self._sample_above[symbol_order] = np.roll(end_samples[symbol_order], 1)
        self._start_bits = (
            np.packbits(np.pad(changes(bwt), (0, -len(bwt) % 64)))
            .view(">u8")
            .astype("u8")
        )
        self._runs_before = lengths_to_offsets(np.bitwise_count(self._start_bits))
        self._separator_rows = ranks[self.starts + self._lengths]

    @property
    def n_runs(self) -> int:
        return len(self._run_starts)

    def matching_statistics(self, max_length: int) -> MatchingStatistics:
        """Match each suffix against its lexicographic predecessor, up to `max_length` bytes.

        All strings are traversed backwards in lockstep. Within a run, a suffix and its predecessor are
        preceded by the same byte, so the match extends by one. At the first row of a run, the match restarts
        from the suffix-array sample at the end of that byte's previous run.
        """
        stats = MatchingStatistics(
            np.arange(len(self._text)), np.zeros(len(self._text), np.int64)
        )
        windows = sliding_window_view(
            np.pad(self._text, (0, max_length)), max_length + 1
        )
        row, remaining, position = (
            self._separator_rows,
            self._lengths,
            self.starts + self._lengths,
        )
        pointer = np.append(len(self._text) - 1, position[np.argsort(row)])[row - 1]
        length = np.zeros_like(position)
        while (active := remaining > 0).any():
            row, remaining, position, pointer, length = (
                x[active] for x in (row, remaining, position, pointer, length)
            )
            run = self._run_of(row)
            run_offset = row - self._run_starts[run]
            row, remaining, position = (
                self._run_targets[run] + run_offset,
                remaining - 1,
                position - 1,
            )
            pointer, length = pointer - 1, np.minimum(length + 1, max_length)

            restarts = np.flatnonzero(run_offset == 0)
            pointer[restarts] = (self._sample_above[run[restarts]] - 1) % len(
                self._text
            )
            mismatches = windows[position[restarts]] != windows[pointer[restarts]]
            mismatches[:, -1] = True
            length[restarts] = np.minimum(mismatches.argmax(axis=1), length[restarts])
            stats.pointers[position], stats.lengths[position] = pointer, length
        return stats

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        shifts = (63 - (rows & 63)).astype(np.uint64)
        return (
            self._runs_before[word_indices]
            + np.bitwise_count(self._start_bits[word_indices] >> shifts)
            - 1
        )


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse, using prefix doubling that re-sorts only tied suffixes."""
    prefix_len = 63 // _SYMBOL_BITS
    padded = np.pad(text, (0, prefix_len))
    keys = np.zeros(len(text), np.int64)
    for offset in range(prefix_len):
        keys = (keys << _SYMBOL_BITS) | padded[offset : offset + len(text)]
    suffix_array = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    tied = np.arange(len(text))
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = sorted_suffixes = suffix_array[tied][order]
        is_first = changes(keys[order])
        ranks[sorted_suffixes] = group_ranks = np.maximum.accumulate(tied * is_first)
        unresolved = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        tied = tied[unresolved]
        keys = (group_ranks[unresolved] << 32) | ranks[
            sorted_suffixes[unresolved] + prefix_len
        ]
        prefix_len *= 2
    return suffix_array, ranks
