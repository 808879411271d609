"""Token counting with a persistent cache keyed by content digest, so each text is tokenized once per tokenizer.

The cache is a Parquet table of (`digest`, `n_tokens`), partitioned by a digest of the tokenizer file and its
library version. Each row is valid independently of the others, so interrupted runs and duplicate inserts from
separate runs are safe.
"""

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, regexp_replace, sha2, trim, unhex

from tapehouse.llm.arrays import (
    MEGABYTE,
    lengths_to_offsets,
    split_batches,
    decode_strings,
    split_text_array,
)
from tapehouse.llm.tables import (
    materialise,
    configure_executors,
    read_table,
    text_or_empty,
)
from tapehouse.llm.tokenizer_files import TokenizerFile
from tapehouse.operators.keys import broadcast_if_small, salted_left_join
from tapehouse.runtime import new_scratch_path
from tapehouse.sources.filesystem import FileSystem

BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_LIMIT = 512

_CHUNK_BYTES = 12 * MEGABYTE


class TokenCountCache:
    """A persistent token count cache for one tokenizer. `cache_dir` must be accessible to all executors."""

    def __init__(self, spark: SparkSession, cache_dir: str, tokenizer: TokenizerFile):
        library = tokenizers if tokenizer.is_json else sentencepiece
        self.spark = spark
        self.tokenizer = tokenizer
        self.version = hashlib.sha256(
            library.__version__.encode() + tokenizer.content
        ).hexdigest()
        self._folder = f"{str(cache_dir).rstrip('/')}/tokenizer={self.version}"

    def stored(self) -> DataFrame:
        """Read the current cache entries."""
        FileSystem(self.spark, self._folder).make_folder(self._folder)
        return self.spark.read.schema("digest binary, n_tokens long").parquet(
            self._folder
        )

    def count_tokens(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_bytes` and `n_tokens` for each row's full `text`, without adding special tokens.

        Cache misses are deduplicated, tokenized and appended to the cache. Null text is treated as empty. The output
        has one row per input row regardless of id, so empty input gives empty output. Other columns are ignored.
        """
        n_bytes = octet_length(text_or_empty()).cast("long")
        digests = materialise(
            docs.select("doc_id", n_bytes.alias("n_bytes"), self._digest()), "digests"
        )
        misses = (
            digests.select("digest")
            .distinct()
            .join(self.stored(), "digest", "left_anti")
        )
        self._add(docs, materialise(misses, "misses"))
        counts = self.stored().dropDuplicates(["digest"])
        return salted_left_join(digests, counts, "digest", "doc_id").select(
            "doc_id", "n_bytes", "n_tokens"
        )

    def _content(self) -> Column:
        """Return the text, with whitespace normalized if that cannot affect the token count."""
        if self.tokenizer.drops_white_space:
            return trim(regexp_replace(text_or_empty(), r"[ \t\r\n]+", " "))
        return text_or_empty()

    def _digest(self) -> Column:
        return unhex(sha2(self._content(), 256)).alias("digest")

    def _add(self, docs: DataFrame, misses: DataFrame) -> None:
        if (n_misses := misses.count()) == 0:
            return
        configure_executors(self.spark)
        broadcast = self.spark.sparkContext.broadcast(self.tokenizer)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text", _CHUNK_BYTES):
                yield pa.record_batch(
                    {
                        "digest": batch["digest"],
                        "n_tokens": _count(batch["text"], broadcast.value),
                    }
                )

        texts = docs.select(self._digest(), self._content().alias("text"))
        uncached = texts.join(
            broadcast_if_small(misses, n_misses), "digest", "left_semi"
        ).dropDuplicates(["digest"])
        uncached.mapInArrow(
            count_partition, "digest binary, n_tokens long"
        ).write.parquet(self._folder, "append")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 512-token context limit.

    Pass `cache_dir` to persist the counts across runs. Otherwise, the run starts with an empty cache.
    """
    tokenizer = TokenizerFile.named(BYTE_TOKENIZER, tokenizer_dir)
    cache = TokenCountCache(
        spark, cache_dir or new_scratch_path(spark, "token-counts"), tokenizer
    )
    counts = cache.count_tokens(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def _count(texts: pa.Array, tokenizer: TokenizerFile) -> np.ndarray:
    chunks, offsets = tokenizer.chunks(texts)
    encode = _load_encoder(tokenizer)
    batches = split_text_array(chunks.dictionary, MEGABYTE)
    counts = np.array(
        [len(tokens) for batch in batches for tokens in encode(decode_strings(batch))],
        np.int64,
    )
    return np.diff(lengths_to_offsets(counts[chunks.indices.to_numpy()])[offsets])


@lru_cache(maxsize=2)
def _load_encoder(file: TokenizerFile) -> Callable[[list[str]], list]:
    """Load the library's native encoder in single-threaded mode, since Spark allocates one core per task."""
    if not file.is_json:
        model = sentencepiece.SentencePieceProcessor(model_proto=file.content)
        return lambda texts: model.encode(texts, num_threads=1)
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)
