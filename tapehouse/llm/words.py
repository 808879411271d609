"""64-bit hashing of words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapehouse.llm.arrays import (
    hash_values,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    decode_strings,
)


class Hashes(NamedTuple):
    """The concatenated hashes of a batch of texts, and the number of hashes per text."""

    values: np.ndarray
    counts: np.ndarray


def word_hashes(texts: pa.Array, keep_punctuation: bool = True) -> Hashes:
    """Hash lowercased, whitespace-split words. Without `keep_punctuation`, keep only letters, marks and digits."""
    word_lists = pc.utf8_split_whitespace(
        pa.array(decode_strings(texts), pa.large_string())
    )
    words = word_lists.flatten().dictionary_encode()
    vocab = pc.utf8_lower(words.dictionary)
    if not keep_punctuation:
        vocab = pc.replace_substring_regex(vocab, r"[^\pL\pM\pN]+", "")
    indices = words.indices.to_numpy()
    is_word = (pc.binary_length(vocab).to_numpy() > 0)[indices]
    return Hashes(
        hash_values(vocab)[indices[is_word]],
        np.diff(lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]),
    )


def ngram_hashes(words: Hashes, n: int) -> Hashes:
    """Hash every sequence of `n` consecutive words. Texts with fewer than `n` words yield no n-grams."""
    counts = np.maximum(words.counts - n + 1, 0)
    n_windows = max(len(words.values) - n + 1, 0)
    ngrams = np.zeros(n_windows, np.uint64)
    for offset in range(n):
        ngrams = mix64(ngrams + words.values[offset : offset + n_windows])
    return Hashes(
        ngrams[concat_ranges(lengths_to_offsets(words.counts)[:-1], counts)], counts
    )


def pad_short_texts(words: Hashes, n: int) -> Hashes:
    """Zero-pad non-empty texts with fewer than `n` words, so that each yields one n-gram."""
    counts = np.where(words.counts > 0, np.maximum(words.counts, n), 0)
    values = np.zeros(counts.sum(), np.uint64)
    values[concat_ranges(lengths_to_offsets(counts)[:-1], words.counts)] = words.values
    return Hashes(values, counts)
