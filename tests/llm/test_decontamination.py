"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tapehouse.llm.bm25 import K1, B, Bm25Index
from tapehouse.llm.decontamination import (
    benchmark_decontamination,
    drop_contaminated,
    find_contamination,
)
from tapehouse.llm.words import Hashes
from tests.llm.corpus import (
    count_row_occurrences,
    write_tables,
    make_dataframe,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)

QUESTION = generate_text(101, 30)
ANSWER = generate_text(102, 20)


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_wand_search_matches_exhaustive_scoring(block_size):
    rng = random.Random(1)
    weights = [1 / rank for rank in range(1, 81)]
    items = [rng.choices(range(80), weights, k=rng.randint(0, 15)) for _ in range(200)]
    queries = [set(rng.choices(range(90), k=rng.randint(1, 20))) for _ in range(60)]
    index = Bm25Index(
        Hashes(np.array(sum(items, []), np.uint64), np.array([*map(len, items)])),
        0.5,
        6,
        block_size,
    )
    doc_freq = Counter(term for item in items for term in set(item))
    avg_length = np.mean([*map(len, items)])

    def compute_bm25(query, item):
        length_norm = K1 * (1 - B + B * len(item) / avg_length)
        term_freqs = {term: tf for term, tf in Counter(item).items() if term in query}
        return sum(
            math.log(201 / (doc_freq[term] + 0.5)) * tf * (K1 + 1) / (tf + length_norm)
            for term, tf in term_freqs.items()
        )

    scores = {
        (q, i): compute_bm25(query, item)
        for q, query in enumerate(queries)
        for i, item in enumerate(items)
        if item
    }
    expected = {
        pair: score
        for pair, score in scores.items()
        if score >= index.thresholds[pair[1]] - 1e-9
    }
    query_ids, hashes = np.array(
        [(q, term) for q, query in enumerate(queries) for term in query]
    ).T
    positions, terms = index.look_up(hashes.astype(np.uint64))
    assert len(expected) > 100
    assert {
        (q, i): score for q, i, score in index.search(query_ids[positions], terms)
    } == pytest.approx(expected)


def test_detects_injected_items_without_false_positives(spark, medium_dir):
    def normalize_text(text):
        return " ".join(
            "".join(filter(str.isalnum, word)) for word in text.lower().split()
        )

    items = [
        (item_id, normalize_text(text))
        for item_id, text in read_sample_rows(medium_dir, "benchmark")
    ]
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text, _ in read_sample_rows(medium_dir, "documents")
    }
    result_rows = benchmark_decontamination(spark, medium_dir).collect()
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {row.doc_id: row.item_ids for row in result_rows} == expected
    assert all(row.contaminated == (row.n_items > 0) for row in result_rows)


def test_question_and_answer_are_verified_separately(spark):
    words = f"{QUESTION} {ANSWER}".split()
    texts = [
        f"{QUESTION.upper()}?! -- {ANSWER}",
        QUESTION,
        ANSWER,
        " ".join("other" if n % 10 == 9 else word for n, word in enumerate(words)),
        " ".join(words[:12]),
        " ".join(reversed(words)),
    ]
    docs_df = make_dataframe(
        spark,
        "documents",
        [
            (n, f"{generate_text(n, 100)} {text} {generate_text(9, 99)}")
            for n, text in enumerate(texts)
        ],
    )
    matches_df = find_contamination(
        docs_df, make_dataframe(spark, "items", [(7, QUESTION, ANSWER)])
    )
    assert count_row_occurrences(
        matches_df,
        "document.doc_id",
        "item_id",
        "question_overlap",
        "answer_overlap",
        "start",
    ) == Counter(
        [
            (0, 7, 1.0, 1.0, 100),
            (1, 7, 1.0, 0.0, 100),
            (2, 7, 0.0, 1.0, 100),
            (3, 7, 0.9, 0.9, 100),
        ]
    )


def test_detects_ngram_overlap_at_every_offset_and_in_every_shard(spark):
    items = [(n, generate_text(1000 + n, 300), None) for n in range(5)]
    rows = [
        (n, " ".join([generate_text(n, n), *items[n % 5][1].split()[n : n + 13]]))
        for n in range(200)
    ]
    matches_df = find_contamination(
        make_dataframe(spark, "documents", rows),
        make_dataframe(spark, "items", items),
        shard_bytes=3000,
    )
    assert count_row_occurrences(
        matches_df, "document.doc_id", "item_id", "longest_run"
    ) == Counter((n, n % 5, 13) for n in range(200))


def test_detects_very_long_item(spark):
    long_text = generate_text(1, 100_000, "abc")
    matches_df = find_contamination(
        make_dataframe(spark, "documents", [(1, f"x y {long_text}")]),
        make_dataframe(spark, "items", [(1, long_text, None)]),
    )
    assert count_row_occurrences(matches_df, "n_shared", "start") == {(100_000, 2): 1}


def test_filter_preserves_clean_and_edge_case_rows(spark):
    docs_df = make_dataframe(
        spark,
        "documents",
        with_edge_case_rows(
            [QUESTION, f"{generate_text(1, 300_000)} {QUESTION}", generate_text(2, 50)]
        ),
    )
    items = [
        (None, QUESTION, None),
        (None, QUESTION, None),
        (2, None, None),
        (3, "a", ""),
    ]
    clean_df = drop_contaminated(docs_df, make_dataframe(spark, "items", items))
    assert Counter(clean_df.collect()) == Counter(
        row for row in docs_df.collect() if QUESTION not in (row.text or "")
    )


def test_empty_tables(spark, tmp_path):
    assert (
        benchmark_decontamination(
            spark, write_tables(tmp_path, documents=[], benchmark=[(1, QUESTION)])
        ).count()
        == 0
    )
    result_df = benchmark_decontamination(
        spark, write_tables(tmp_path, documents=[(1, QUESTION)], benchmark=[])
    )
    assert result_df.collect() == [(1, False, 0, [])]
