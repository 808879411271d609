"""Document self-join on the Jaccard similarity of word shingles, using a MinHash LSH forest.

See Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005). In each tree a
document has a label of MinHash digits, and the tree is the trie of all labels, stored as its sorted leaves.
Similar documents share a long prefix in some tree. The required prefix length starts at the full label and is
reduced until both the expected recall at the threshold and the recall from a brute-force audit reach the target.
Documents that share such a prefix are candidates, and each connected component of candidates is then verified
exactly. A group that is too large for one block is first split by prefix filtering (see `families`), which
loses no links.

The leaves are range-partitioned, so a heavily skewed prefix is spread across tasks.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    flatten,
    get,
    posexplode,
    sha2,
    shiftright,
    size,
    sort_array,
    substring,
    transform,
    unhex,
)

from tapehouse.llm.arrays import (
    MEGABYTE,
    to_list_array,
    to_binary_array,
    flatten_lists,
    lengths_to_offsets,
    split_batches,
    concat_ranges,
    find_runs,
)
from tapehouse.llm.families import split_into_families
from tapehouse.llm.shingles import minhash_digits, shingle_sets, jaccard_similarities
from tapehouse.llm.similarity import (
    BLOCK_ROWS,
    Copies,
    assign_component_groups,
    link_within_groups,
    sample_audit_rows,
)
from tapehouse.llm.tables import materialise, configure_executors, read_table
from tapehouse.llm.words import Hashes
from tapehouse.operators.keys import broadcast_if_small, salted_left_join
from tapehouse.runtime import ensure_min_parallelism

log = logging.getLogger(__name__)

_DIGIT_BYTES = 2
_MAX_PROBE_BYTES = 32_768
_MEMBER_SCHEMA = (
    "node long, group long, group_size long, weight long, payload array<long>"
)


@dataclass(frozen=True)
class LshForest:
    """Jaccard similarity threshold and search parameters for the LSH forest.

    The recall audit compares `n_probes` documents of at most 32 kB, sampled by digest, with all others.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999
    n_trees: int = 32
    max_depth: int = 8
    n_probes: int = 256

    def labels(self, sets: Hashes) -> np.ndarray:
        """Return the MinHash digits of each set's label in each tree."""
        return minhash_digits(sets, self.n_trees * self.max_depth).reshape(
            -1, self.n_trees, self.max_depth
        )

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair exactly at the threshold shares a `depth`-digit prefix in some tree."""
        return 1 - (1 - self.threshold**depth) ** self.n_trees

    def depth_for(self, links_by_depth: dict[int, int]) -> int:
        """Return the longest prefix length that meets the target recall, given true link counts by match depth."""
        for depth in range(self.max_depth, 1, -1):
            n_missed = sum(
                count
                for match_depth, count in links_by_depth.items()
                if match_depth < depth
            )
            audited_recall = 1 - n_missed / max(sum(links_by_depth.values()), 1)
            log.info(
                "Prefixes of %d: recall %.5f expected, %.5f audited",
                depth,
                self.expected_recall(depth),
                audited_recall,
            )
            if min(self.expected_recall(depth), audited_recall) >= self.target_recall:
                return depth
        return 1

    def links(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        return (
            jaccard_similarities(
                Hashes(*flatten_lists(left)), Hashes(*flatten_lists(right))
            )
            >= self.threshold
        )

    def centre(self, payloads: Column) -> Column:
        """Return the shingles that occur in more than half of the sets."""

        def select_majority_shingles(shingles: Column) -> Column:
            half = shiftright(size(payloads), 1)
            return array_distinct(
                F.filter(
                    shingles, lambda shingle, i: get(shingles, i + half) == shingle
                )
            )

        return transform(
            array(sort_array(flatten(payloads))), select_majority_shingles
        )[0]

    def within_half(self, payload: Column, other: Column) -> Column:
        min_similarity = (1 + self.threshold) / 2 + 1e-9
        return (
            size(array_intersect(payload, other)) * (1 + min_similarity)
            >= (size(payload) + size(other)) * min_similarity
        )


def find_similar_documents(
    docs: DataFrame, forest: LshForest = LshForest(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return `doc_id`, `n_links` and `class_id` (the smallest id in its connected component) for each row.

    Two documents are linked if the Jaccard similarity of the shingle sets of their full `text` is at least the
    threshold. Text is lowercased and split on whitespace, and shingles are compared by 64-bit hash. A text shorter
    than the shingle size is a single shingle. A row has no links if its id is null, or if its text is null or has
    no words. Rows that share an id are treated as one document, using the text with the smallest digest. Other
    columns are ignored, and empty input returns no rows.
    """
    configure_executors(docs.sparkSession)
    input_docs = docs.select(col("doc_id").cast("long").alias("id"), "text")
    texts = ensure_min_parallelism(input_docs).withColumn(
        "digest", unhex(sha2("text", 256))
    )
    copies = Copies.fold(
        texts.mapInArrow(
            partial(_compute_signatures, forest),
            "id long, digest binary, bytes int, labels binary",
        )
    )
    depth = forest.depth_for(_audit_match_depths(texts, copies.distinct, forest))

    groups = assign_component_groups(
        _generate_candidate_edges(copies.distinct, forest, depth)
    )
    with_group_size = salted_left_join(
        groups,
        groups.groupBy("group").agg(F.count("*").alias("group_size")),
        "group",
        "node",
    )
    candidates = materialise(
        with_group_size.join(
            copies.distinct.select("node", "digest", "weight"), "node"
        ),
        "candidates",
    )
    members = materialise(
        _join_texts(texts, candidates).mapInArrow(
            partial(_with_shingles, forest), _MEMBER_SCHEMA
        ),
        "shingles",
    )
    is_large = col("group_size") > block_rows
    families = members.filter(~is_large).unionByName(
        split_into_families(members.filter(is_large), forest.threshold)
    )
    linked = link_within_groups(families.drop("group_size"), forest, block_rows)
    return copies.unfold(input_docs.select("id"), linked).withColumnRenamed(
        "id", "doc_id"
    )


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep one unmodified copy of the document with the smallest id in each `find_similar_documents` component.

    Rows with a null id can't be identified as duplicates, so they are all kept.
    """
    components = find_similar_documents(docs, forest)
    canonical_ids = components.filter(col("doc_id") == col("class_id")).select("doc_id")
    deduplicated = docs.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return docs.filter(col("doc_id").isNull()).unionByName(deduplicated)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at a Jaccard threshold of 0.8 over five-word shingles."""
    components = find_similar_documents(read_table(spark, data_dir, "documents"))
    return components.select(
        "doc_id",
        "class_id",
        "n_links",
        col("doc_id").eqNullSafe(col("class_id")).alias("kept"),
    )


def _join_texts(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each row of the narrow `nodes` DataFrame to its text."""
    lookup = broadcast_if_small(nodes, nodes.count())
    return (
        texts.withColumnRenamed("id", "node")
        .join(lookup, ["node", "digest"])
        .dropDuplicates(["node", "digest"])
    )


def _audit_match_depths(
    texts: DataFrame, distinct_docs: DataFrame, forest: LshForest
) -> dict[int, int]:
    """Count the probes' true links by longest matching prefix in any tree, excluding identical shingle sets."""
    sampled = sample_audit_rows(
        distinct_docs.filter(col("bytes") <= _MAX_PROBE_BYTES), forest.n_probes
    )
    probes = (
        _join_texts(texts, sampled.select("node", "digest"))
        .toArrow()["text"]
        .combine_chunks()
    )
    broadcast_probes = texts.sparkSession.sparkContext.broadcast(
        shingle_sets(probes, forest.shingle_words)
    )
    matches = texts.select("text").mapInArrow(
        partial(_match_probes, forest, broadcast_probes), "matched long, n long"
    )
    return dict(matches.groupBy("matched").agg(F.sum("n")).collect())


def _generate_candidate_edges(
    distinct_docs: DataFrame, forest: LshForest, depth: int
) -> DataFrame:
    """Generate edges connecting the leaves under each trie node at `depth`, with at most one edge per leaf."""
    label_bytes = forest.max_depth * _DIGIT_BYTES
    labels = array(
        *(
            substring("labels", 1 + tree * label_bytes, label_bytes)
            for tree in range(forest.n_trees)
        )
    )
    leaves = distinct_docs.select(posexplode(labels).alias("tree", "label"), "node")
    sorted_leaves = leaves.repartitionByRange(*leaves.columns).sortWithinPartitions(
        *leaves.columns
    )
    edges = materialise(
        sorted_leaves.mapInArrow(
            partial(_link_subtree_leaves, depth),
            "node long, first long, tree int, prefix binary",
        ),
        "subtrees",
    )
    boundary_leaves = edges.filter(col("first").isNull())
    boundary_edges = boundary_leaves.withColumn(
        "first", F.min("node").over(Window.partitionBy("tree", "prefix"))
    )
    return (
        edges.filter(col("first").isNotNull())
        .unionByName(boundary_edges)
        .select("node", "first")
    )


def _compute_signatures(
    forest: LshForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", MEGABYTE):
        sets = shingle_sets(chunk["text"], forest.shingle_words)
        labels = forest.labels(sets)
        packed = to_binary_array(
            labels.view(np.uint8).ravel(), np.arange(len(labels) + 1) * labels[0].nbytes
        )
        columns = {
            "bytes": pc.binary_length(chunk["text"]).cast(pa.int32()),
            "labels": packed.cast(pa.binary()),
        }
        yield pa.record_batch(
            {"id": chunk["id"], "digest": chunk["digest"], **columns}
        ).filter(sets.counts > 0)


def _match_probes(
    forest: LshForest, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    probe_labels = forest.labels(shared.value)
    counts = np.zeros(forest.max_depth + 1, np.int64)
    for chunk in split_batches(batches, "text", 2 * MEGABYTE):
        sets = shingle_sets(chunk["text"], forest.shingle_words)
        similarities = jaccard_similarities(sets, shared.value)
        is_link = (similarities >= forest.threshold) & (similarities < 1)
        rows = np.flatnonzero(is_link.any(axis=1))
        linked_sets = Hashes(
            sets.values[
                concat_ranges(lengths_to_offsets(sets.counts)[rows], sets.counts[rows])
            ],
            sets.counts[rows],
        )
        for labels, probe_mask in zip(forest.labels(linked_sets), is_link[rows]):
            match_depths = (
                np.logical_and.accumulate(probe_labels[probe_mask] == labels, axis=2)
                .sum(axis=2)
                .max(axis=1)
            )
            counts += np.bincount(match_depths, minlength=len(counts))
    yield pa.record_batch({"matched": np.arange(len(counts)), "n": counts})


def _link_subtree_leaves(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit an edge from each leaf to the `first` leaf of its subtree.

    A batch's first and last subtrees may span batch boundaries. Their first leaves are emitted with a null `first`
    so that the caller can merge them across batches.
    """
    for leaves in batches:
        prefixes = pc.binary_slice(leaves["label"], 0, depth * _DIGIT_BYTES)
        nodes = leaves["node"].to_numpy()
        starts, sizes = find_runs(
            leaves["tree"].to_numpy(), prefixes.dictionary_encode().indices.to_numpy()
        )
        first_nodes = np.repeat(nodes[starts], sizes)
        is_boundary = np.isin(np.arange(len(nodes)), starts[[0, -1]])
        edges = {
            "node": nodes,
            "first": pa.array(first_nodes, mask=is_boundary),
            "tree": leaves["tree"],
            "prefix": prefixes,
        }
        yield pa.record_batch(edges).filter(is_boundary | (nodes != first_nodes))


def _with_shingles(
    forest: LshForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", MEGABYTE):
        sets = shingle_sets(chunk["text"], forest.shingle_words)
        payload = to_list_array(sets.values.view(np.int64), sets.counts)
        yield chunk.select(["node", "group", "group_size", "weight"]).append_column(
            "payload", payload
        )
