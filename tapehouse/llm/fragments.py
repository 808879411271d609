"""Split texts into fragments by minimizer, so that identical windows in any two texts get the same anchor.

A window's anchor is its minimizer: the smallest hash of the byte n-grams inside it (Roberts et al., 2004).
It depends only on the window's bytes. A fragment is a run of consecutive windows with the same anchor, so
each window of a text belongs to exactly one fragment.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tapehouse.llm.arrays import (
    to_binary_array,
    changes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

MIN_WINDOW = 16


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's source row, start offset in that row's text, length and anchor."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray

    def take(self, indexer: np.ndarray) -> "Fragments":
        return Fragments(*(column[indexer] for column in self))


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Fragments:
    """Split concatenated texts into ordered fragments of at most `window` windows each."""
    anchors = _window_anchors(data, window)
    window_stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = changes(anchors)
    is_boundary[offsets] = is_boundary[window_stops] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    n_fragments = np.where(
        boundaries[:-1] < window_stops[rows], -(-np.diff(boundaries) // window), 0
    )

    rows = np.repeat(rows, n_fragments)
    starts = np.repeat(boundaries[:-1], n_fragments) + window * concat_ranges(
        0, n_fragments
    )
    n_windows = np.minimum(np.repeat(boundaries[1:], n_fragments) - starts, window)
    return Fragments(
        rows, starts - offsets[rows], n_windows + window - 1, mix64(anchors[starts])
    )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return short, possibly overlapping slices of `data` as a binary array."""
    width = lengths.max(initial=1)
    windows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return to_binary_array(
        windows[np.arange(width) < lengths[:, None]], lengths_to_offsets(lengths)
    ).cast(pa.binary())


def _window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the window anchor at each offset, including the end offset. N-grams are about half a window long."""
    n_words = window // MIN_WINDOW
    padded = np.pad(data, (0, window))
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,)).copy()
    hashes = np.full(len(words) - 8 * (n_words - 1), window, np.uint64)
    for word in range(n_words):
        hashes = mix64(hashes + words[8 * word : 8 * word + len(hashes)])
    covered = 1
    ngrams_per_window = window - 8 * n_words + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes
