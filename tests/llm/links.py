"""Brute-force node degrees and connected components, used as a reference for the similarity joins."""

from collections import Counter

import numpy as np


def expected_classes(ids: list[int], adjacency: np.ndarray) -> Counter:
    """Return (ID, degree, minimum ID in its connected component) for each node of a dense adjacency matrix."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    labels = np.array(ids)
    while not np.array_equal(
        new_labels := np.minimum(
            labels, np.where(adjacency, labels, labels.max()).min(axis=1)
        ),
        labels,
    ):
        labels = new_labels
    return Counter(zip(ids, adjacency.sum(axis=1).tolist(), labels.tolist()))
