from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tapehouse.llm.jaccard import (
    LshForest,
    drop_near_duplicates,
    jaccard_join,
    find_similar_documents,
)
from tapehouse.llm.shingles import minhash_digits, shingle_sets, jaccard_similarities
from tests.llm.corpus import (
    count_row_occurrences,
    replace_random_words,
    write_tables,
    make_dataframe,
    generate_text,
    read_sample_rows,
)
from tests.llm.links import expected_classes


def brute_force_classes(rows):
    doc_words = [(row[1] or "").lower().split() for row in rows]
    doc_shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in doc_words
    ]
    adjacency = np.array(
        [
            [5 * len(a & b) >= 4 * len(a | b) > 0 for b in doc_shingles]
            for a in doc_shingles
        ]
    )
    return expected_classes([row[0] for row in rows], adjacency)


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    result_df = jaccard_join(spark, sample_dir)
    assert count_row_occurrences(
        result_df, "doc_id", "n_links", "class_id"
    ) == brute_force_classes(read_sample_rows(sample_dir, "documents"))


def test_handles_large_clusters_chains_and_ties_across_blocks(spark, tiny_batches):
    texts = [
        replace_random_words(generate_text(1, 200), seed, seed % 5)
        for seed in range(90)
    ]
    texts += [
        " ".join(generate_text(2, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts += [
        generate_text(seed, 40 + 10 * extra + 4)
        for seed in range(10, 40)
        for extra in (0, 1)
    ]
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, 12)}" for seed in range(50, 70)
    ]
    rows = [((n * 37) % 211, text) for n, text in enumerate(texts)]
    result_df = find_similar_documents(
        make_dataframe(spark, "documents", rows), block_rows=16
    )
    assert count_row_occurrences(
        result_df, "doc_id", "n_links", "class_id"
    ) == brute_force_classes(rows)


def test_minhash_collision_rate_approximates_jaccard_similarity():
    doc_shingles = shingle_sets(
        pa.array([generate_text(1, 404), generate_text(1, 504)]), 5
    )
    signatures = minhash_digits(doc_shingles, 4000)
    assert jaccard_similarities(doc_shingles, doc_shingles)[0, 1] == 0.8
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(0.8, abs=0.025)


def test_prefix_depth_decreases_until_expected_and_measured_recall_meet_target():
    assert LshForest(target_recall=0.9).depth_for({}) == 8
    assert LshForest().depth_for({}) == 6
    assert LshForest(target_recall=0.9).depth_for({8: 80, 4: 15, 2: 5}) == 4


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 250_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (5, "Two words"),
        (6, "two\nWORDS "),
        (7, "two"),
    ]
    rows += [
        (8, long_text),
        (9, replace_random_words(long_text, 1, 50)),
        (5, "Two words"),
        (None, "two words"),
        (None, "two words"),
    ]
    docs_df = make_dataframe(spark, "documents", rows)
    expected_singletons = [
        (doc_id, 0, doc_id) for doc_id in (1, 2, 3, 4, 7, None, None)
    ]
    expected_connected = [(5, 1, 5), (5, 1, 5), (6, 1, 5), (8, 1, 8), (9, 1, 8)]
    assert count_row_occurrences(
        find_similar_documents(docs_df), "doc_id", "n_links", "class_id"
    ) == Counter(expected_singletons + expected_connected)


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    text = generate_text(1, 200)
    expected_rows = [
        (2, replace_random_words(text, 1, 1)),
        (3, "a"),
        (3, "b"),
        (4, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        make_dataframe(
            spark, "documents", [*expected_rows, expected_rows[0], (7, text), (8, text)]
        )
    )
    assert Counter(deduplicated_df.collect()) == Counter(
        make_dataframe(spark, "documents", expected_rows).collect()
    )


def test_empty_table(spark, tmp_path):
    assert jaccard_join(spark, write_tables(tmp_path, documents=[])).count() == 0
