import math
from collections import Counter

import numpy as np
import pytest

from tapehouse.llm import embeddings
from tapehouse.llm.embeddings import (
    NNDescentConfig,
    RecallNotReached,
    embedding_near_duplicates,
    find_similar_vectors,
)
from tests.llm.corpus import count_row_occurrences, write_tables, make_dataframe
from tests.llm.links import expected_classes

NEIGHBOUR_SCHEMA = "node long, neighbour long, cosine double, is_new boolean"


def make_clustered_vectors(cluster_specs):
    rng = np.random.default_rng(1)
    clusters = [
        rng.normal(size=32) + noise_std * rng.normal(size=(size, 32))
        for size, noise_std in cluster_specs
    ]
    return rng.permutation(np.concatenate(clusters))


def make_unit_vector(degrees):
    return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]


def test_matches_brute_force_for_pairs_and_dense_clusters(spark):
    vectors = make_clustered_vectors(
        [(1, 0)] * 800 + [(2, 0.2)] * 100 + [(150, 0.22), (200, 0.1), (40, 0)]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    result_df = find_similar_vectors(
        make_dataframe(spark, "embeddings", enumerate(vectors.tolist())),
        NNDescentConfig(leaf_size=128),
        64,
    )
    expected = expected_classes(
        list(range(len(unit_vectors))), unit_vectors @ unit_vectors.T >= 0.95
    )
    assert (
        count_row_occurrences(result_df, "vec_id", "n_links", "component_id")
        == expected
    )


def test_local_join_pairs_neighbours_only_if_one_is_new(spark, tiny_batches):
    nodes_df = spark.createDataFrame(
        [(n, make_unit_vector(n)) for n in range(300)],
        "node long, payload array<double>",
    )
    edges = [
        (n, n + step, 0.5, step == 1 and n % 2 == 0)
        for n in range(0, 300, 3)
        for step in (1, 2)
    ]
    candidates_df = embeddings.generate_neighbour_candidates(
        nodes_df, spark.createDataFrame(edges, NEIGHBOUR_SCHEMA), NNDescentConfig()
    )
    expected = {
        (n + a, n + b): make_unit_vector(1)[0]
        for n in range(0, 300, 6)
        for a, b in ((1, 2), (2, 1))
    }
    assert {
        (row.node, row.neighbour): row.cosine for row in candidates_df.collect()
    } == pytest.approx(expected)


def test_saturated_neighbour_lists_double_in_size(spark):
    edges = [
        (n_links, n, 0.99 if n < n_links else 0.5, True)
        for n_links in (1, 2, 3, 4, 30)
        for n in range(40)
    ]
    candidates_df = spark.createDataFrame(edges, NEIGHBOUR_SCHEMA)
    neighbours_df = embeddings.update_neighbour_lists(
        candidates_df.limit(0),
        candidates_df,
        NNDescentConfig(n_neighbours=2, max_neighbours=16),
    )
    assert count_row_occurrences(neighbours_df, "node") == {
        (1,): 2,
        (2,): 4,
        (3,): 4,
        (4,): 8,
        (30,): 16,
    }


def test_raises_when_target_recall_is_not_reached(spark):
    vectors_df = make_dataframe(
        spark,
        "embeddings",
        enumerate(make_clustered_vectors([(2, 0.2)] * 300).tolist()),
    )
    with pytest.raises(RecallNotReached):
        find_similar_vectors(
            vectors_df,
            NNDescentConfig(trees_per_iteration=1, leaf_size=2, max_iterations=1),
        )


def test_handles_edge_case_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        (1, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (3, make_unit_vector(18.1)),
        (4, make_unit_vector(36.2)),
        (5, make_unit_vector(54.5)),
        (6, [1.0, 0.0, 0.0]),
    ]
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(100, 112), None, 5, 6)
    ]
    expected_connected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (3, 3, 1, False),
        (4, 1, 1, False),
    ]
    result_df = embedding_near_duplicates(
        spark, write_tables(tmp_path, embeddings=rows)
    )
    assert count_row_occurrences(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == Counter(expected_singletons + expected_connected)


def test_empty_table(spark, tmp_path):
    assert (
        embedding_near_duplicates(spark, write_tables(tmp_path, embeddings=[])).count()
        == 0
    )
