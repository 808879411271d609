"""Word shingle sets, exact Jaccard similarity and MinHash signatures."""

import numpy as np
import pyarrow as pa

from tapehouse.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from tapehouse.llm.words import Hashes, ngram_hashes, pad_short_texts, word_hashes

_CELLS_PER_BLOCK = 1 << 22


def shingle_sets(texts: pa.Array, n_words: int) -> Hashes:
    """Return the sorted, distinct hashes of each text's `n_words`-word shingles. A shorter text is one shingle."""
    ngrams = ngram_hashes(pad_short_texts(word_hashes(texts), n_words), n_words)
    for text_ngrams in np.split(ngrams.values, lengths_to_offsets(ngrams.counts)[1:-1]):
        text_ngrams.sort()
    text_ids = lengths_to_segment_ids(ngrams.counts)
    is_first = changes(text_ids, ngrams.values)
    return Hashes(
        ngrams.values[is_first],
        np.bincount(text_ids[is_first], minlength=len(ngrams.counts)),
    )


def jaccard_similarities(left: Hashes, right: Hashes) -> np.ndarray:
    """Return the pairwise Jaccard similarities of the left and right sets. Two empty sets have similarity 0.

    Intersection sizes are computed by multiplying incidence matrices over the shingles present on both sides.
    """
    distinct, codes = np.unique(
        np.append(left.values, right.values), return_inverse=True
    )
    left_freq, right_freq = (
        np.bincount(side, minlength=len(distinct))
        for side in np.split(codes, [len(left.values)])
    )
    is_shared = (left_freq > 0) & (right_freq > 0)
    sizes = np.append(left.counts, right.counts)
    rows = lengths_to_segment_ids(sizes)[is_shared[codes]]
    cols = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]

    n_shared = is_shared.sum()
    block_width = _CELLS_PER_BLOCK // (len(sizes) + 1) + 1
    intersections = np.zeros((len(left.counts), len(right.counts)))
    for start in range(0, n_shared, block_width):
        in_block = (cols >= start) & (cols < start + block_width)
        incidence = np.zeros(
            (len(sizes), min(block_width, n_shared - start)), np.float32
        )
        incidence[rows[in_block], cols[in_block] - start] = 1
        intersections += incidence[: len(left.counts)] @ incidence[len(left.counts) :].T
    return intersections / np.maximum(
        left.counts[:, None] + right.counts - intersections, 1
    )


def minhash_digits(sets: Hashes, n_permutations: int) -> np.ndarray:
    """Return each set's MinHash signature, with 16 bits per fixed permutation. Empty sets get all zeros."""
    keys = (
        mix64(np.arange(1, 2 * n_permutations + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(-1, 2)
    )
    values = sets.values.astype(np.uint32)
    starts = lengths_to_offsets(sets.counts)[:-1][sets.counts > 0]
    minima = np.empty((n_permutations, len(starts)), np.uint64)
    permuted = np.empty_like(values)
    for i, (mask, multiplier) in enumerate(keys):
        np.multiply(
            np.bitwise_xor(values, mask, out=permuted), multiplier | 1, out=permuted
        )
        minima[i] = np.minimum.reduceat(permuted, starts)
    signatures = np.zeros((len(sets.counts), n_permutations), np.uint16)
    signatures[sets.counts > 0] = mix64(minima).T
    return signatures
