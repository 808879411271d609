"""Language identification with hyperdimensional profiles.

See Joshi, Halseth and Kanerva, "Language Geometry using Random Indexing" (2016). Each letter has a random
vector of +1 and -1. A trigram's vector binds its three letter vectors by rotating each by its position and
multiplying them elementwise. A profile bundles trigram vectors by summing them. A text is assigned the language
whose profile has the highest cosine similarity to its own.

Trigrams are weighted by the square root of their count, so that a few frequent ones don't dominate. Weights
are rounded to integers, which makes the sums independent of how the rows are partitioned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, posexplode

from tapehouse.llm.arrays import (
    MEGABYTE,
    to_list_array,
    changes,
    code_points,
    split_batches,
    decode_strings,
    split_text_array,
)
from tapehouse.llm.tables import configure_executors, read_table
from tapehouse.runtime import ensure_min_parallelism

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1000

_CODE_POINT_BITS = 21
_TRIGRAMS_PER_BLOCK = 2048
_PREDICTION_SCHEMA = "lang_pred string, score double, n_letters long"


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned languages in sorted order, each with a unit-length profile vector."""

    languages: tuple[str, ...]
    vectors: np.ndarray


class _TrigramCounts(NamedTuple):
    """Trigram counts per owner (a text or a language), sorted by trigram."""

    trigrams: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def learn_profiles(docs: DataFrame) -> LanguageProfiles:
    """Learn language profiles from all rows with non-null `text` and `lang`. Rows are not deduplicated."""
    configure_executors(docs.sparkSession)
    labelled = ensure_min_parallelism(docs.select("lang", "text").dropna())
    counts = labelled.mapInArrow(
        _count_by_language, "lang string, trigram long, n long"
    )
    totals = counts.groupBy("lang", "trigram").agg(F.sum("n").alias("n"))
    partial_profiles = totals.mapInArrow(
        _bundle_by_language, "lang string, vector array<double>"
    )
    sums = (
        partial_profiles.select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
    )
    profile_table = sums.limit(MAX_LANGUAGES * DIMENSIONS + 1).toArrow()
    if profile_table.num_rows > MAX_LANGUAGES * DIMENSIONS:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    profile_table = profile_table.sort_by([("lang", "ascending"), ("pos", "ascending")])
    vectors = profile_table["value"].to_numpy().reshape(-1, DIMENSIONS)
    return LanguageProfiles(
        tuple(profile_table["lang"].unique().to_pylist()), _l2_normalize(vectors)
    )


def detect_language(text: Column | str, profiles: LanguageProfiles) -> Column:
    """Return a struct of `lang_pred`, `score` and `n_letters`, computed over the full text without truncation.

    The score is the cosine similarity to the predicted language's profile, clipped at 0. Ties are broken by
    language sort order. A text that is null or has no letters is labelled 'und' with score 0, as is every text
    if `profiles` is empty.
    """
    configure_executors(SparkSession.active())

    @arrow_udf(_PREDICTION_SCHEMA)
    def guess_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_languages(chunk, profiles)
                for chunk in split_text_array(texts, MEGABYTE)
            ]
        )

    return guess_language(text)


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.1,
    min_letters_for_score: int = 100,
) -> DataFrame:
    """Filter `docs` to the rows whose `text` is in a learned language.

    Drops texts labelled 'und', and texts of at least `min_letters_for_score` letters that score below `min_score`.
    Shorter texts score low in any language, so they are exempt from the score threshold.
    """
    prediction = detect_language("text", profiles)
    passes_score_check = (prediction["score"] >= min_score) | (
        prediction["n_letters"] < min_letters_for_score
    )
    return docs.filter((prediction["lang_pred"] != UNDETERMINED) & passes_score_check)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on three quarters of them. Null ids are never held out.

    Duplicate rows are preserved. Other columns are ignored, and empty input returns no rows.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = detect_language("text", learn_profiles(docs.filter(~held_out)))
    predictions = ensure_min_parallelism(docs).select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*")


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", MEGABYTE):
        languages = chunk["lang"].dictionary_encode()
        trigram_counts = _count_trigrams(chunk["text"], languages.indices.to_numpy())
        yield pa.record_batch(
            {
                "lang": languages.dictionary.take(trigram_counts.owners),
                "trigram": trigram_counts.trigrams,
                "n": trigram_counts.counts,
            }
        )


def _bundle_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("trigram")
        languages = batch["lang"].dictionary_encode()
        trigram_counts = _TrigramCounts(
            batch["trigram"].to_numpy(),
            languages.indices.to_numpy(),
            batch["n"].to_numpy(),
        )
        vectors = _bundle_trigram_vectors(
            trigram_counts, len(languages.dictionary), np.float64
        )
        lengths = np.full(len(vectors), DIMENSIONS)
        yield pa.record_batch(
            {
                "lang": languages.dictionary,
                "vector": to_list_array(vectors.ravel(), lengths),
            }
        )


def _predict_languages(texts: pa.Array, profiles: LanguageProfiles) -> pa.StructArray:
    trigram_counts = _count_trigrams(texts, np.arange(len(texts)))
    n_letters = np.bincount(
        trigram_counts.owners, trigram_counts.counts, len(texts)
    ).astype(np.int64)
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if profiles.languages:
        has_letters = n_letters > 0
        vectors = _bundle_trigram_vectors(trigram_counts, len(texts), np.float32)[
            has_letters
        ].astype(np.float64)
        cosines = (_l2_normalize(vectors) @ profiles.vectors.T).round(12)
        labels[has_letters] = np.array(profiles.languages, object)[
            cosines.argmax(axis=1)
        ]
        scores[has_letters] = cosines.max(axis=1).clip(0, 1)
    columns = [pa.array(labels, pa.string()), pa.array(scores), pa.array(n_letters)]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "n_letters"])


def _count_trigrams(texts: pa.Array, owners: np.ndarray) -> _TrigramCounts:
    """Count the lowercase character trigrams centred on each letter. Non-letters map to code point 0."""
    padded = [f" {text} " for text in decode_strings(texts)]
    codes = code_points("".join(padded))
    unique_codes = np.flatnonzero(np.bincount(codes))
    letters = [
        ord(char.lower()[0]) if char.isalpha() else 0 for char in map(chr, unique_codes)
    ]
    code_to_symbol = np.zeros(unique_codes[-1] + 1, np.int64)
    alphabet, code_to_symbol[unique_codes] = np.unique(letters, return_inverse=True)
    symbols = code_to_symbol[codes]
    base = len(alphabet)

    keys = ((symbols[:-2] * base + symbols[1:-1]) * base + symbols[2:]) * len(texts)
    keys += np.repeat(owners, [len(text) for text in padded])[1:-1]
    keys, counts = np.unique(keys[symbols[1:-1] > 0], return_counts=True)
    first, second, third, owner = np.unravel_index(keys, (base, base, base, len(texts)))
    trigrams = (
        (alphabet[first] << 2 * _CODE_POINT_BITS)
        | (alphabet[second] << _CODE_POINT_BITS)
        | alphabet[third]
    )
    return _TrigramCounts(trigrams, owner, counts)


def _bundle_trigram_vectors(
    trigram_counts: _TrigramCounts, n_owners: int, dtype: type
) -> np.ndarray:
    """Return each owner's weighted sum of trigram vectors, computed in blocks to bound memory usage."""
    is_first = changes(trigram_counts.trigrams)
    unique_trigrams = trigram_counts.trigrams[is_first]
    columns = np.cumsum(is_first) - 1
    vectors = np.zeros((n_owners, DIMENSIONS), dtype)
    for start in range(0, len(unique_trigrams), _TRIGRAMS_PER_BLOCK):
        block = unique_trigrams[start : start + _TRIGRAMS_PER_BLOCK]
        block_slice = slice(*np.searchsorted(columns, [start, start + len(block)]))
        weights = np.zeros((n_owners, len(block)), dtype)
        weights[trigram_counts.owners[block_slice], columns[block_slice] - start] = (
            np.rint(4 * np.sqrt(trigram_counts.counts[block_slice]))
        )
        vectors += weights @ _encode_trigrams(block).astype(dtype)
    return vectors


def _encode_trigrams(trigrams: np.ndarray) -> np.ndarray:
    vectors = np.ones((len(trigrams), DIMENSIONS), np.int8)
    for position in range(3):
        codes, inverse = np.unique(
            (trigrams >> position * _CODE_POINT_BITS) % (1 << _CODE_POINT_BITS),
            return_inverse=True,
        )
        vectors *= np.roll(
            [_letter_vector(code) for code in codes.tolist()], position, axis=1
        )[inverse]
    return vectors


@lru_cache(maxsize=8192)
def _letter_vector(point: int) -> np.ndarray:
    return np.random.default_rng(point).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
