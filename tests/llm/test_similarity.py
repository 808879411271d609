"""Tests that the cost of skewed groups grows roughly linearly with row count, not quadratically."""

import numpy as np
import pyarrow as pa
import pytest

from tapehouse.llm.arrays import to_list_array
from tapehouse.llm.embeddings import NNDescentConfig
from tapehouse.llm.jaccard import LshForest, find_similar_documents
from tapehouse.llm.shingles import shingle_sets
from tapehouse.llm.similarity import label_components, link_within_groups
from tapehouse.runtime import distribute_package
from tests.llm.corpus import (
    count_row_occurrences,
    replace_random_words,
    make_dataframe,
    generate_text,
)
from tests.plans import measured_work

SIZE = 1000


def near_vectors():
    vectors = 1 + 0.1 * np.random.default_rng(1).normal(size=(SIZE, 64))
    return pa.array((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())


def near_sets():
    shingles = shingle_sets(
        pa.array(
            [
                replace_random_words(generate_text(1, 200), seed, 2)
                for seed in range(SIZE)
            ]
        ),
        5,
    )
    return to_list_array(shingles.values.view(np.int64), shingles.counts)


@pytest.mark.parametrize(
    ("metric", "payloads"),
    [(NNDescentConfig(), near_vectors), (LshForest(), near_sets)],
)
def test_large_near_duplicate_group_avoids_blockwise_comparison(
    spark, tmp_path, metric, payloads
):
    distribute_package(spark)
    members = pa.table(
        {
            "node": range(SIZE),
            "group": [0] * SIZE,
            "weight": [2] * SIZE,
            "payload": payloads(),
        }
    )
    with measured_work(spark, tmp_path) as execution_metrics:
        linked_df = link_within_groups(
            spark.createDataFrame(members), metric, block_rows=10
        )
        assert count_row_occurrences(linked_df, "n_links", "class_id") == {
            (2 * (SIZE - 1), 0): SIZE
        }
    assert execution_metrics.rows_shuffled < 20 * SIZE


def test_documents_that_only_share_a_passage_are_not_compared(spark, tmp_path):
    docs_df = make_dataframe(
        spark,
        "documents",
        [
            (n, f"{generate_text(0, 60)} {generate_text(n + 1, 20)}")
            for n in range(SIZE)
        ],
    )
    with measured_work(spark, tmp_path) as execution_metrics:
        assert count_row_occurrences(
            find_similar_documents(docs_df, block_rows=5), "n_links"
        ) == {(0,): SIZE}
    assert execution_metrics.rows_shuffled < SIZE * SIZE / 5


def test_long_chain_forms_one_connected_component():
    nodes = np.random.default_rng(1).permutation(SIZE)
    assert label_components(nodes[:-1], nodes[1:], SIZE + 1).tolist() == [0] * SIZE + [
        SIZE
    ]
