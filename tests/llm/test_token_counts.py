from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tapehouse.llm.token_counts import BYTE_TOKENIZER, TokenCountCache, token_counts
from tapehouse.llm.tokenizer_files import TokenizerFile
from tests.llm.corpus import (
    count_row_occurrences,
    write_tables,
    make_dataframe,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)


@pytest.mark.parametrize(
    "name", [BYTE_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, sample_dir, tmp_path, name):
    file = TokenizerFile.named(name)
    tokenizer = (
        Tokenizer.from_buffer(file.content)
        if file.is_json
        else SentencePieceProcessor(model_proto=file.content)
    )
    texts = [text for _, text, _ in read_sample_rows(sample_dir, "documents")]
    rows = with_edge_case_rows(
        [*texts, generate_text(1, 50_000), "a <|endoftext|>  b<s>", "a  \n b", "a b"]
    )
    result_df = TokenCountCache(spark, str(tmp_path), file).count_tokens(
        make_dataframe(spark, "documents", rows)
    )
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]
    assert count_row_occurrences(result_df, "doc_id", "n_bytes", "n_tokens") == Counter(
        expected
    )


def test_only_distinct_cache_misses_are_stored(spark, tmp_path):
    cache = TokenCountCache(spark, str(tmp_path), TokenizerFile.named(BYTE_TOKENIZER))
    cache_sizes = []
    for texts in (["a b", "a b", None, ""], ["a b", "c"], ["c", ""]):
        assert cache.count_tokens(
            make_dataframe(spark, "documents", enumerate(texts))
        ).count() == len(texts)
        cache_sizes.append(cache.stored().count())
    assert cache_sizes == [2, 3, 3]
    assert (
        TokenCountCache(spark, str(tmp_path), TokenizerFile.named("word_bpe_49k.json"))
        .stored()
        .count()
        == 0
    )


def test_cached_counts_are_used_despite_duplicate_entries(spark, tmp_path):
    cache = TokenCountCache(spark, str(tmp_path), TokenizerFile.named(BYTE_TOKENIZER))
    # No tokenizer would produce this count, so it can only come from the cache.
    duplicates_df = spark.range(2).selectExpr(
        "unhex(sha2('a b', 256)) AS digest", "99L AS n_tokens"
    )
    duplicates_df.write.parquet(str(tmp_path / f"tokenizer={cache.version}"))
    assert count_row_occurrences(
        cache.count_tokens(make_dataframe(spark, "documents", [(1, "a b")])), "n_tokens"
    ) == {(99,): 1}


def test_token_limit_is_inclusive(spark, tmp_path):
    result_df = token_counts(
        spark, write_tables(tmp_path, documents=[(1, " a" * 512), (2, " a" * 513)])
    )
    assert sorted(result_df.collect()) == [(1, 1024, 512, False), (2, 1026, 513, True)]
    assert token_counts(spark, write_tables(tmp_path, documents=[])).count() == 0
