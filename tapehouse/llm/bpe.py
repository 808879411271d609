"""Byte-pair encoding and decoding that matches the output of the tokenizers library.

Each task processes its partition in batches of several megabytes, deduplicates the words, and applies the
merges to all of them in one `PairIndex`. The tokenizers library is used only for normalisation and
pre-tokenization, so that Unicode classes match it exactly. The encoding itself requires no shuffle.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, sha2, size
from tokenizers import Tokenizer

from tapehouse.llm.arrays import (
    MEGABYTE,
    to_list_array,
    code_points,
    lengths_to_offsets,
    split_batches,
    decode_strings,
)
from tapehouse.llm.pair_index import Merges, PairIndex
from tapehouse.llm.tables import configure_executors, read_table
from tapehouse.llm.tokenizer_files import TokenizerFile
from tapehouse.runtime import ensure_min_parallelism

WORD_TOKENIZER = "word_bpe_49k.json"

_CHUNK_BYTES = 12 * MEGABYTE
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")

# Byte-level vocabularies map printable bytes to their own code points, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, 0x100)
)


def encode(
    docs: DataFrame, tokenizer: TokenizerFile, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row's full `text` and return `doc_id` and `token_ids`, without adding special tokens.

    Null or empty text yields no tokens, and a special token's string within the text is encoded as that token.
    Each input row produces one output row, regardless of its id. `with_decoded` adds the output of `decode` in the
    same pass. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer_broadcast = _broadcast_tokenizer(docs.sparkSession, tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _load_codec(tokenizer_broadcast.value)
        for batch in split_batches(batches, "text", _CHUNK_BYTES):
            encoded = batch.append_column("token_ids", codec.encode(batch["text"]))
            for sub_batch in split_batches([encoded], "text", MEGABYTE):
                decoded = (
                    {"decoded": codec.decode(sub_batch["token_ids"])}
                    if with_decoded
                    else {}
                )
                yield pa.record_batch(
                    {
                        "doc_id": sub_batch["doc_id"],
                        "token_ids": sub_batch["token_ids"],
                        **decoded,
                    }
                )
            pa.default_memory_pool().release_unused()

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return ensure_min_parallelism(
        docs.select(col("doc_id").cast("long"), "text")
    ).mapInArrow(encode_partition, schema)


def decode(encoded: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Decode each row's `token_ids` and return `doc_id` and the `decoded` text.

    Special tokens are kept. Null and out-of-vocabulary ids are skipped, and a null list decodes to an
    empty string. A tokenizer without a decoder joins its tokens with spaces.
    """
    tokenizer_broadcast = _broadcast_tokenizer(encoded.sparkSession, tokenizer)

    @arrow_udf("string")
    def decode_ids(token_ids: pa.Array) -> pa.Array:
        return _load_codec(tokenizer_broadcast.value).decode(token_ids)

    return encoded.select("doc_id", decode_ids("token_ids").alias("decoded"))


def encode_with_digests(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Run `encode` and add the token count and SHA-256 digests of the token ids and the decoded text."""
    return encode(docs, tokenizer, with_decoded=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute digests of each document's word-level tokens and decoded text, for comparison across runs."""
    tokenizer = TokenizerFile.named(WORD_TOKENIZER, tokenizer_dir)
    return encode_with_digests(
        read_table(spark, data_dir, "documents"), tokenizer
    ).drop("token_ids")


class _Codec:
    """Encoder and decoder backed by the lookup tables of one byte-level BPE tokenizer."""

    def __init__(self, file: TokenizerFile):
        spec = _load_and_validate_spec(file)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        self._file = file
        self._merges = Merges(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merge_pairs]
        )

        # Represent each added token as a single-character placeholder word so that merges leave it intact.
        alphabet = [chr(codepoint) for codepoint in range(max(_CODE_POINT_TO_BYTE) + 1)]
        self._stand_ins = {
            token: chr(codepoint)
            for codepoint, token in enumerate(added_tokens, len(alphabet))
        }
        self._inner_ids = np.array(
            [vocabulary.get(char, -1) for char in alphabet] + [*added_tokens.values()],
            np.int32,
        )
        self._final_ids = np.array(
            [vocabulary.get(char + suffix, -1) for char in alphabet]
            + [*added_tokens.values()]
        )
        added_token_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added_token = re.compile(f"({added_token_pattern or '(?!)'})")

        splitter_spec = spec | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        splitter = Tokenizer.from_str(json.dumps(splitter_spec))
        self._normalise = (
            splitter.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._split = splitter.pre_tokenizer.pre_tokenize_str

        self._has_decoder = spec["decoder"] is not None
        to_bytes = _token_to_bytes if self._has_decoder else str.encode
        bytes_by_id = {
            token_id: to_bytes(token)
            for token, token_id in (vocabulary | added_tokens).items()
        }
        self._tokens = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 2)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks, chunk_offsets = self._file.chunks(texts)
        words, word_offsets = self._words(chunks.dictionary)
        char_codes = code_points("".join(decode_strings(words.dictionary)))
        lengths = pc.utf8_length(words.dictionary).to_numpy()
        symbols = self._inner_ids[char_codes]
        word_ends = np.cumsum(lengths) - 1
        symbols[word_ends] = self._final_ids[char_codes[word_ends]]
        ids_by_word = to_list_array(
            *PairIndex(symbols, lengths, self._merges).merge_all()
        )
        ids_by_chunk = _concat_lists(ids_by_word.take(words.indices), word_offsets)
        return _concat_lists(ids_by_chunk.take(chunks.indices), chunk_offsets)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        lengths = np.diff(
            lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                offsets
            ]
        )
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), lengths),
            b"" if self._has_decoder else b" ",
        )
        return pa.array(decode_strings(joined), pa.string())

    def _words(self, chunks: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        words, offsets = [], [0]
        for chunk in decode_strings(chunks):
            for part in self._added_token.split(chunk):
                if part in self._stand_ins:
                    words.append(self._stand_ins[part])
                else:
                    words += [word for word, _ in self._split(self._normalise(part))]
            offsets.append(len(words))
        return pa.array(words, pa.large_string()).dictionary_encode(), np.array(offsets)


@lru_cache(maxsize=2)
def _load_codec(file: TokenizerFile) -> _Codec:
    return _Codec(file)


def _broadcast_tokenizer(spark: SparkSession, tokenizer: TokenizerFile) -> Broadcast:
    """Validate and broadcast the tokenizer. Raises ValueError before any job starts if it is unsupported."""
    _load_codec(tokenizer)
    configure_executors(spark)
    return spark.sparkContext.broadcast(tokenizer)


def _load_and_validate_spec(file: TokenizerFile) -> dict:
    if not (
        file.steps
        and file.steps[-1]["type"] == "ByteLevel"
        and file.has_plain_added_tokens
    ):
        raise ValueError(
            "Only byte-level .json tokenizers with plain added tokens are supported"
        )
    spec = json.loads(file.content)
    model = spec["model"]
    if model["type"] != "BPE" or any(
        model.get(option) for option in _UNSUPPORTED_OPTIONS
    ):
        raise ValueError(
            f"Only BPE models without {', '.join(_UNSUPPORTED_OPTIONS)} are supported"
        )
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    if any(
        chr(codepoint) + suffix not in model["vocab"]
        for codepoint in _CODE_POINT_TO_BYTE
        for suffix in suffixes
    ):
        raise ValueError("The vocabulary must have a token for every byte")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError("Only the byte-level decoder is supported")
    return spec


def _token_to_bytes(token: str) -> bytes:
    is_byte_level = all(ord(char) in _CODE_POINT_TO_BYTE for char in token)
    return (
        token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
        if is_byte_level
        else token.encode()
    )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
