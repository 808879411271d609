"""Near-duplicate detection for embeddings using NN-descent.

See Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures"
(2011). Every vector keeps a short list of the nearest neighbours found so far. Each iteration seeds the lists from
new random-projection trees and then compares each vector's neighbours with one another (the local join), since a
neighbour's neighbour is likely a neighbour. Edges at or above the similarity threshold are kept as links.

A list that contains only links is saturated and may be missing more, so its capacity is doubled. Finally, the
vectors in each connected component are compared exactly, block by block. Iteration stops when the number of
linked vectors converges and a brute-force audit confirms the recall.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sha2,
    sqrt,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tapehouse.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from tapehouse.llm.similarity import (
    BLOCK_ROWS,
    Copies,
    assign_component_groups,
    label_components,
    link_within_groups,
    sample_audit_rows,
)
from tapehouse.llm.tables import materialise, configure_executors, read_table
from tapehouse.operators.ranking import top

log = logging.getLogger(__name__)

_EDGE_SCHEMA = "node long, neighbour long, cosine double, is_spanning boolean"
_PLANES_PER_TREE = 64
_MATMUL_BLOCK_ROWS = 128


class RecallNotReached(RuntimeError):
    """Raised when the audited recall is still below the target after the last iteration."""


@dataclass(frozen=True)
class NNDescentConfig:
    """Cosine similarity threshold and search parameters for NN-descent.

    Neighbour lists start with `n_neighbours` entries and double up to `max_neighbours`. Recall is audited when an
    iteration grows the number of linked vectors by at most the fraction `settled_share`: `n_probes` vectors,
    sampled by digest, are compared with all others, and their mean recall must reach `target_recall`.
    """

    threshold: float = 0.95
    n_neighbours: int = 6
    max_neighbours: int = 24
    trees_per_iteration: int = 8
    leaf_size: int = 1024
    settled_share: float = 0.01
    target_recall: float = 0.99
    n_probes: int = 1024
    max_iterations: int = 20

    def links(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        return _cosine_similarities(left, right) >= self.threshold

    def centre(self, payloads: Column) -> Column:
        """Return the centroid of the vectors, normalized to unit length."""

        def normalize(vector: Column) -> Column:
            return zip_with(
                vector,
                array_repeat(sqrt(_dot(vector, vector)), F.size(vector)),
                try_divide,
            )

        zeros = array_repeat(lit(0.0), F.size(payloads[0]))
        return aggregate(
            payloads,
            zeros,
            lambda acc, vector: zip_with(acc, vector, lambda a, b: a + b),
            normalize,
        )

    def within_half(self, payload: Column, other: Column) -> Column:
        return _dot(payload, other) >= math.cos(math.acos(self.threshold) / 2) + 1e-9


def find_similar_vectors(
    vectors: DataFrame,
    descent: NNDescentConfig = NNDescentConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `vec_id`, `n_links` and `component_id` (the smallest id in its connected component) for each row.

    Two rows are linked if the cosine similarity of their `embedding`, in double precision, is at least the
    threshold. A row has no links if its id is null, or if its embedding is null, empty, all zeros, or contains a
    null or non-finite value. Embeddings of different dimensions never link. Rows that share an id are treated as
    one vector, using the embedding with the smallest digest. Raises `RecallNotReached` if the target recall is
    not met. Other columns are ignored, and empty input returns no rows.
    """
    configure_executors(vectors.sparkSession)
    embeddings = vectors.select(
        col("vec_id").cast("long").alias("id"), col("embedding").cast("array<double>")
    )
    embedding = col("embedding")
    is_valid = forall(embedding, lambda x: F.abs(x) < math.inf) & exists(
        embedding, lambda x: x != 0
    )
    hashed = embeddings.filter(is_valid).withColumn(
        "digest", unhex(sha2(embedding.cast("string"), 256))
    )
    copies = Copies.fold(
        hashed.mapInArrow(
            _normalize_vectors, "id long, digest binary, payload array<double>"
        )
    )

    nodes = copies.distinct.select("node", "digest", "weight", "payload")
    members = nodes.drop("digest").join(_run_nn_descent(nodes, descent), "node")
    linked = link_within_groups(members, descent, block_rows)
    return copies.unfold(embeddings.select("id"), linked).toDF(
        "vec_id", "n_links", "component_id"
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component at cosine 0.95, flagging the one to keep per component."""
    components = find_similar_vectors(read_table(spark, data_dir, "embeddings"))
    return components.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def update_neighbour_lists(
    neighbours: DataFrame, candidates: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Merge candidate edges into the neighbour lists, keeping each node's nearest neighbours.

    An edge is flagged `is_new` until it has been through a local join. A list's capacity doubles while it is full
    of links. Ties are broken by the smaller id.
    """
    edges = neighbours.unionByName(
        candidates.select("node", "neighbour", "cosine", lit(True).alias("is_new"))
    )
    deduplicated = edges.groupBy("node", "neighbour").agg(
        F.max("cosine").alias("cosine"), F.min("is_new").alias("is_new")
    )
    ranked = top(
        deduplicated,
        descent.max_neighbours,
        [desc("cosine"), "neighbour"],
        per=["node"],
    )
    n_links = count_if(col("cosine") >= descent.threshold).over(
        Window.partitionBy("node")
    )
    doublings = greatest(ceil(log2((n_links + 1) / descent.n_neighbours)), lit(0))
    with_capacity = ranked.withColumn(
        "room", descent.n_neighbours * F.pow(lit(2), doublings)
    )
    return with_capacity.filter(col("place") <= col("room")).select(*neighbours.columns)


def generate_neighbour_candidates(
    nodes: DataFrame, neighbours: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Generate candidate edges between each node's forward and reverse neighbours, where at least one is new.

    Reverse neighbours are capped at the nearest few to limit skew from hub nodes. The rest are still compared
    through their own neighbour lists.
    """
    reverse_edges = neighbours.toDF("neighbour", "node", "cosine", "is_new")
    reverse_neighbours = top(
        reverse_edges, descent.n_neighbours, [desc("cosine"), "neighbour"], per=["node"]
    ).drop("place")
    grouped_edges = (
        neighbours.unionByName(reverse_neighbours)
        .repartition("node")
        .groupBy("node", "neighbour")
    )
    neighbourhoods = grouped_edges.agg(F.max("is_new").alias("is_new")).toDF(
        "host", "node", "is_new"
    )
    active = neighbourhoods.withColumn(
        "has_news", F.max("is_new").over(Window.partitionBy("host"))
    ).filter("has_news")

    cutoff = when(
        count("*") >= descent.n_neighbours,
        least(F.min("cosine"), lit(descent.threshold)),
    )
    with_cutoff = nodes.select("node", "payload").join(
        neighbours.groupBy("node").agg(cutoff.alias("bar")), "node", "left"
    )
    members = with_cutoff.fillna({"bar": -1.0}).join(active.drop("has_news"), "node")
    return (
        members.repartition("host")
        .sortWithinPartitions("host")
        .mapInArrow(_local_join, _EDGE_SCHEMA)
    )


def _dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays, or null if their lengths differ."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda a, b: a + b
    )


def _run_nn_descent(nodes: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Run NN-descent and return the `node` and `group` of every linked vector."""
    neighbours = nodes.limit(0).selectExpr(
        "node", "node AS neighbour", "0D AS cosine", "true AS is_new"
    )
    links = neighbours.select("node", "neighbour")
    n_linked = 0
    for iteration in range(1, descent.max_iterations + 1):
        seeds = materialise(
            _generate_tree_candidates(nodes, descent, iteration), "seeds"
        )
        seeded = materialise(
            update_neighbour_lists(
                neighbours, seeds.filter(~col("is_spanning")), descent
            ),
            "neighbours",
        )
        candidates = generate_neighbour_candidates(nodes, seeded, descent)
        neighbours = materialise(
            update_neighbour_lists(
                seeded.withColumn("is_new", lit(False)), candidates, descent
            ),
            "neighbours",
        )

        for edges in (
            seeds.filter("is_spanning"),
            neighbours.filter(col("cosine") >= descent.threshold),
        ):
            links = links.unionByName(edges.select("node", "neighbour"))
        prev_n_linked = n_linked
        n_linked = links.select(explode(array("node", "neighbour"))).distinct().count()
        if (
            n_linked <= prev_n_linked * (1 + descent.settled_share)
            or iteration == descent.max_iterations
        ):
            groups = assign_component_groups(links)
            recall = _estimate_recall(nodes, groups, descent)
            log.info(
                "Iteration %d: %d linked vectors, audited recall %.4f",
                iteration,
                n_linked,
                recall,
            )
            if recall >= descent.target_recall:
                return groups
    raise RecallNotReached(
        f"The recall is below {descent.target_recall} after {descent.max_iterations} iterations"
    )


def _generate_tree_candidates(
    nodes: DataFrame, descent: NNDescentConfig, seed: int
) -> DataFrame:
    """Generate candidate edges from random-projection tree leaves, plus spanning edges for each leaf's components.

    A vector's path encodes which side of each of the tree's hyperplanes it falls on. Sorting by path and splitting
    evenly bounds the leaf size regardless of how the vectors cluster.
    """
    schema = "node long, payload array<double>, paths array<long>"
    with_paths = nodes.select("node", "payload").mapInArrow(
        partial(_with_tree_paths, descent, seed), schema
    )
    paths = with_paths.select(
        posexplode("paths").alias("tree", "path"), "node", "payload"
    )
    sort_keys = ["tree", "path", xxhash64("node", "tree", lit(seed))]
    return (
        paths.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(partial(_generate_leaf_edges, descent), _EDGE_SCHEMA)
    )


def _estimate_recall(
    nodes: DataFrame, groups: DataFrame, descent: NNDescentConfig
) -> float:
    """Return the mean fraction of each probe's true links that are in its group, or 1 if no probe has any links."""

    def with_group(df: DataFrame) -> DataFrame:
        return df.join(groups, "node", "left").withColumn(
            "group", coalesce("group", "node")
        )

    broadcast_probes = nodes.sparkSession.sparkContext.broadcast(
        with_group(sample_audit_rows(nodes, descent.n_probes)).toArrow()
    )
    count_links = partial(_count_probe_links, descent, broadcast_probes)
    counts = with_group(nodes).mapInArrow(
        count_links, "probe long, n_true long, n_found long"
    )
    probe_recalls = counts.groupBy("probe").agg(
        (F.sum("n_found") / F.sum("n_true")).alias("share")
    )
    return probe_recalls.agg(coalesce(avg("share"), lit(1.0))).first()[0]


def _normalize_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """L2-normalize each embedding, first scaling by its maximum absolute value to avoid overflow and underflow."""
    for batch in batches:
        values, lengths = flatten_lists(batch["embedding"])
        segment_ids = lengths_to_segment_ids(lengths)
        values = (
            values
            / np.maximum.reduceat(np.abs(values), find_runs(segment_ids)[0])[
                segment_ids
            ]
        )
        normalized = (
            values / np.sqrt(np.bincount(segment_ids, values * values))[segment_ids]
        )
        yield batch.select(["id", "digest"]).append_column(
            "payload", to_list_array(normalized, lengths)
        )


def _with_tree_paths(
    descent: NNDescentConfig, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_trees = descent.trees_per_iteration
    for batch in batches:
        paths = np.zeros((len(batch), n_trees), np.int64)
        for dim, (rows, matrix) in _group_by_dimension(batch["payload"]).items():
            planes = np.random.default_rng([seed, dim]).standard_normal(
                (dim, n_trees * _PLANES_PER_TREE)
            )
            paths[rows] = np.packbits(matrix @ planes > 0, axis=1).view(">i8")
        yield batch.append_column(
            "paths", to_list_array(paths.ravel(), np.full(len(batch), n_trees))
        )


def _generate_leaf_edges(
    descent: NNDescentConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, size in zip(*find_runs(batch["tree"].to_numpy())):
            for rows in np.array_split(
                np.arange(start, start + size), math.ceil(size / descent.leaf_size)
            ):
                leaf = batch.slice(rows[0], len(rows))
                nodes = leaf["node"].to_numpy()
                cosines = _cosine_similarities(leaf["payload"], leaf["payload"])
                np.fill_diagonal(cosines, -np.inf)
                roots = label_components(
                    *np.nonzero(cosines >= descent.threshold), len(nodes)
                )
                yield _build_edge_batch(
                    nodes, np.arange(len(nodes)), roots, cosines, is_spanning=True
                )
                k = min(descent.n_neighbours, len(nodes))
                top_k = np.argpartition(cosines, -k, axis=1)[:, -k:]
                yield _build_edge_batch(
                    nodes, np.repeat(np.arange(len(nodes)), k), top_k.ravel(), cosines
                )


def _local_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_host(batches):
        hosts, nodes, cutoffs = (
            batch[name].to_numpy() for name in ("host", "node", "bar")
        )
        is_new = batch["is_new"].to_numpy(zero_copy_only=False)
        cosines = _cosine_similarities(batch["payload"], batch["payload"])
        np.fill_diagonal(cosines, -np.inf)
        is_candidate = (
            (hosts[:, None] == hosts)
            & (is_new[:, None] | is_new)
            & (cosines >= cutoffs[:, None])
        )
        yield _build_edge_batch(nodes, *np.nonzero(is_candidate), cosines)


def _rebatch_by_host(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by `host` into small batches that keep each host's rows together."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        starts = find_runs(batch["host"].to_numpy())[0]
        boundaries = starts[find_runs(starts // _MATMUL_BLOCK_ROWS)[0]]
        yield from (
            batch.slice(start, size)
            for start, size in zip(boundaries, np.diff(boundaries))
        )
        remainder = [batch.slice(boundaries[-1])]
    yield from remainder


def _count_probe_links(
    descent: NNDescentConfig, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    probes = shared.value["node"].to_numpy()
    groups = shared.value["group"].to_numpy()
    payloads = shared.value["payload"].combine_chunks()
    for batch in batches:
        for start in range(0, len(batch), descent.leaf_size):
            chunk = batch.slice(start, descent.leaf_size)
            is_true_link = descent.links(payloads, chunk["payload"]) & (
                probes[:, None] != chunk["node"].to_numpy()
            )
            is_found = is_true_link & (groups[:, None] == chunk["group"].to_numpy())
            counts = {
                "probe": probes,
                "n_true": is_true_link.sum(axis=1),
                "n_found": is_found.sum(axis=1),
            }
            yield pa.record_batch(counts).filter(is_true_link.any(axis=1))


def _build_edge_batch(
    nodes: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    cosines: np.ndarray,
    is_spanning: bool = False,
) -> pa.RecordBatch:
    edges = {
        "node": nodes[rows],
        "neighbour": nodes[columns],
        "cosine": cosines[rows, columns],
    }
    return pa.record_batch(
        edges | {"is_spanning": np.full(len(rows), is_spanning)}
    ).filter(edges["cosine"] > -np.inf)


def _group_by_dimension(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, returning the row indices and a matrix of the vectors for each."""
    values, lengths = flatten_lists(vectors)
    starts, by_dim = np.cumsum(lengths) - lengths, {}
    for dim in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == dim)
        by_dim[dim] = rows, values[concat_ranges(starts[rows], lengths[rows])].reshape(
            -1, dim
        )
    return by_dim


def _cosine_similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return pairwise cosine similarities of unit vectors, with -inf where their dimensions differ."""
    cosines = np.full((len(left), len(right)), -np.inf)
    right_by_dim = _group_by_dimension(right)
    for dim, (rows, matrix) in _group_by_dimension(left).items():
        if dim in right_by_dim:
            cosines[np.ix_(rows, right_by_dim[dim][0])] = (
                matrix @ right_by_dim[dim][1].T
            )
    return cosines
