import random
from itertools import combinations

import pytest

from tapehouse.llm.families import COMMON_SHINGLE_MIN_DOCS, split_into_families
from tapehouse.operators import keys


def compute_families(spark, shingle_sets, **options):
    rows = [(node, 0, sorted(shingles)) for node, shingles in enumerate(shingle_sets)]
    members_df = spark.createDataFrame(
        rows, "node long, group long, payload array<long>"
    )
    return dict(
        split_into_families(members_df, 0.8, **options)
        .select("node", "group")
        .collect()
    )


def test_splits_pairs_that_share_only_boilerplate(spark):
    boilerplate = set(range(-70, 0))
    near_duplicates = [
        boilerplate | set(range(100 * pair + shift, 100 * pair + 30))
        for pair in range(600)
        for shift in (0, 1)
    ]
    singletons = [
        boilerplate | set(range(100 * i, 100 * i + 30)) for i in range(600, 700)
    ]
    assert compute_families(spark, near_duplicates + singletons) == {
        node: node - node % 2 for node in range(len(near_duplicates))
    }


@pytest.mark.parametrize("max_broadcast", [0, keys.MAX_BROADCAST_KEYS])
def test_splits_large_families_that_share_only_boilerplate(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", max_broadcast)
    templates = [
        set(range(-70, 0)) | set(range(100 * family, 100 * family + 30))
        for family in range(3)
    ]
    shingle_sets = [
        templates[node % 3] | {1000 + node}
        for node in range(3 * (COMMON_SHINGLE_MIN_DOCS + 50))
    ]
    assert compute_families(spark, shingle_sets) == {
        node: node % 3 for node in range(len(shingle_sets))
    }


@pytest.mark.parametrize("common_from", [2, 5, 512])
def test_similar_pairs_stay_in_the_same_family(spark, common_from):
    rng = random.Random(1)
    templates = [rng.sample(range(3000), rng.randint(1, 40)) for _ in range(60)]
    shingle_sets = [
        {
            shingle if rng.random() < 0.93 else rng.randrange(3000)
            for shingle in template
        }
        for template in templates * 5
    ]
    # Subset/superset pairs exactly at the Jaccard threshold: each superset's prefix has as many unshared shingles as a match allows.
    shingle_sets += [
        set(range(10_000 * size, 10_000 * size + multiplier * size))
        for size in range(1, 30)
        for multiplier in (4, 5)
    ]
    family_by_node = compute_families(spark, shingle_sets, common_from=common_from)
    similar_pairs = [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert len(similar_pairs) > 200
    assert all(
        family_by_node[left] == family_by_node[right] for left, right in similar_pairs
    )


def test_empty_table(spark):
    assert compute_families(spark, []) == {}
