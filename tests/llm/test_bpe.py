import os
import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapehouse.llm import bpe
from tapehouse.llm.arrays import decode_strings
from tapehouse.llm.pair_index import Merges, PairIndex
from tapehouse.llm.tokenizer_files import TokenizerFile
from tests.llm.corpus import (
    count_row_occurrences,
    write_tables,
    make_dataframe,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *" \n\t  \x1c'.aAΣİ́ß1",
    "'s",
    "'LL",
    "  ",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=20
).map("".join)
BATCHES = st.lists(TEXTS, min_size=1, max_size=5)


def library(filename):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / filename))


def test_overlapping_pairs_merge_left_to_right_within_word_boundaries():
    index = PairIndex(
        np.array([0] * 8),
        np.array([5, 1, 2]),
        Merges([(0, 0, 1), (1, 1, 2), (1, 0, 3)]),
    )
    ids, lengths = index.merge_all()
    assert (ids.tolist(), lengths.tolist()) == ([2, 0, 0, 1], [2, 1, 1])


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        Merges([(1, 0, 2), (0, 0, 1)])


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_matches_reference_tokenizer(name):
    codec = bpe._load_codec(TokenizerFile.named(name))
    reference_tokenizer = library(name)

    @settings(max_examples=150, deadline=None, database=None, derandomize=True)
    @given(BATCHES)
    def check_encoding(batch):
        assert codec.encode(pa.array(batch)).to_pylist() == [
            reference_tokenizer.encode(text).ids for text in batch
        ]

    check_encoding()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunking_preserves_pre_tokenization(name):
    tokenizer_file = TokenizerFile.named(name)
    tokenizer = library(name)

    def pre_tokenize(text):
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(BATCHES)
    @example(["x  ", "y", "", "a.", "a", ".\n\n b"])
    def check_chunking(batch):
        chunks, offsets = tokenizer_file.chunks(pa.array(batch))
        for text, start, stop in zip(batch, offsets, offsets[1:]):
            assert sum(
                map(pre_tokenize, decode_strings(chunks[start:stop])), []
            ) == pre_tokenize(text)

    check_chunking()


def test_round_trip_hashes_match_reference_tokenizer(spark, sample_dir, tmp_path):
    texts = [text for _, text, _ in read_sample_rows(sample_dir, "documents")]
    rows = with_edge_case_rows(
        [*texts, generate_text(1, 100_000), "a" * 100_001, "x<|endoftext|>y"]
    )
    expected = Counter()
    tokenizer = library(bpe.WORD_TOKENIZER)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        expected[
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        ] += 1
    result_df = bpe.bpe_round_trip(spark, write_tables(tmp_path, documents=rows))
    assert (
        count_row_occurrences(
            result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
        )
        == expected
    )


def test_byte_level_round_trip_preserves_text(spark):
    rows = with_edge_case_rows([generate_text(1, 500), "a <|endoftext|> b"])
    tokenizer = TokenizerFile.named(TOKENIZER_FILES[1])
    decoded_df = bpe.decode(
        bpe.encode(make_dataframe(spark, "documents", rows), tokenizer), tokenizer
    )
    assert count_row_occurrences(decoded_df, "doc_id", "decoded") == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decode_matches_reference_tokenizer(spark, name):
    sequences = [
        random.Random(seed).sample(range(400 if seed % 2 else 52_000), 30)
        for seed in range(40)
    ]
    sequences += [[], None, [None, -1, 5]]
    encoded_df = spark.createDataFrame(
        enumerate(sequences), "doc_id long, token_ids array<int>"
    )
    tokenizer = library(name)
    for doc_id, text in bpe.decode(encoded_df, TokenizerFile.named(name)).collect():
        token_ids = [
            token_id
            for token_id in sequences[doc_id] or []
            if token_id is not None and token_id >= 0
        ]
        assert text == tokenizer.decode(token_ids, skip_special_tokens=False)


def test_empty_table_and_unsupported_tokenizer(spark, tmp_path):
    assert bpe.bpe_round_trip(spark, write_tables(tmp_path, documents=[])).count() == 0
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            make_dataframe(spark, "documents", []),
            TokenizerFile.named("piece_bpe_32k.model"),
        )
