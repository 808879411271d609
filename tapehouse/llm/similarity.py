"""Similarity join helpers: exact deduplication, and candidate verification without materialising every pair.

Each candidate group is split into blocks of bounded size. A tile compares two blocks and returns only each
member's link count and a spanning forest of the links. In a large group, the members within half the distance
threshold of the centre form the core. By the triangle inequality all core members are linked to each other, so
core-to-core comparisons are skipped and verifying a huge group of near-duplicates costs about as much as a scan.
"""

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tapehouse.llm.arrays import find_roots
from tapehouse.llm.tables import materialise
from tapehouse.operators.components import connected_components
from tapehouse.operators.keys import salted_left_join
from tapehouse.operators.ranking import top

BLOCK_ROWS = 1024

# A payload longer than this counts as proportionally more rows when sizing blocks.
_VALUES_PER_ROW = 1024
# Sample size for estimating a group's centre. The choice of centre affects performance, not the resulting links.
_CENTRE_MEMBERS = 15


class Metric(Protocol):
    """A thresholded similarity measure whose distance satisfies the triangle inequality. Payloads are arrays."""

    def links(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a boolean matrix marking the left/right payload pairs that meet the threshold."""

    def centre(self, payloads: Column) -> Column:
        """Return a central payload for an array of payloads."""

    def within_half(self, payload: Column, other: Column) -> Column:
        """Check conservatively whether two payloads are within half the distance threshold."""


@dataclass(frozen=True)
class Copies:
    """Items grouped by content. `distinct` holds each digest's `node` (minimum id), `weight` and other columns."""

    items: DataFrame
    distinct: DataFrame

    @staticmethod
    def fold(df: DataFrame) -> "Copies":
        """Deduplicate rows by `digest`, keeping extra columns. An `id` with several digests uses the smallest."""
        extra_cols = [name for name in df.columns if name not in ("id", "digest")]
        by_id = (
            df.filter(col("id").isNotNull())
            .groupBy("id")
            .agg(F.min(struct("digest", *extra_cols)).alias("row"))
        )
        items = materialise(by_id.select("id", "row.*"), "items")
        distinct = items.groupBy("digest").agg(
            F.min("id").alias("node"),
            count("*").alias("weight"),
            *(first(name).alias(name) for name in extra_cols)
        )
        return Copies(items.select("id", "digest"), materialise(distinct, "distinct"))

    def unfold(self, ids: DataFrame, linked_nodes: DataFrame) -> DataFrame:
        """Expand the results in `linked_nodes` to `id`, `n_links` and `class_id` for each row of `ids`."""
        nodes = self.distinct.join(linked_nodes, "node", "left").select(
            "digest",
            (col("weight") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
            coalesce("class_id", "node").alias("class_id"),
        )
        item_links = salted_left_join(
            self.items, nodes.filter(col("n_links") > 0), "digest", "id"
        )
        return ids.join(item_links, "id", "left").select(
            "id",
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("class_id", "id").alias("class_id"),
        )


def sample_audit_rows(distinct: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by `digest` for an audit. A hash pre-filter limits the rows each task sends."""
    stride = 1 + distinct.count() // (2 * max_rows)
    return (
        distinct.filter(pmod(xxhash64("digest"), lit(stride)) == 0)
        .orderBy("digest")
        .limit(max_rows)
    )


def assign_component_groups(edges: DataFrame) -> DataFrame:
    """Return every `node` that has an edge, with the minimum node of its connected component as `group`."""
    members = connected_components(edges).withColumnRenamed("root", "group")
    return members.unionByName(
        members.select(col("group").alias("node"), "group").distinct()
    )


def link_within_groups(
    members: DataFrame, metric: Metric, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Run an exact similarity self-join within each group of `members` (`node`, `group`, `weight`, `payload`).

    Returns the linked nodes with `n_links`, the total weight of their neighbours, and `class_id`, the minimum
    node of their connected component.
    """
    members = materialise(members, "members")
    blocks = materialise(
        _assign_blocks(
            materialise(_flag_core_nodes(members, metric, block_rows), "cores")
        ),
        "blocks",
    )
    block = col("block")
    n_non_core_blocks = col("rim_blocks")
    n_partners = when(
        block < n_non_core_blocks, n_non_core_blocks + col("core_blocks")
    ).otherwise(n_non_core_blocks)
    partners = when(n_partners > 0, sequence(lit(0), n_partners - 1))
    replicated = members.join(
        blocks.select("node", "block", partners.alias("partners")), "node"
    ).select(*members.columns, "block", explode("partners").alias("partner"))
    tiles = replicated.groupBy(
        "group", least("block", "partner"), greatest("block", "partner")
    )
    tile_links = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, metric), "node long, n_links long, root long"
    )
    core_links = blocks.filter(block >= n_non_core_blocks).select(
        "node", "n_links", "root"
    )

    links = materialise(tile_links.unionByName(core_links), "links")
    components = connected_components(links.select("node", "root"))
    link_counts = (
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "node", "left")
    )
    return link_counts.select(
        "node", "n_links", coalesce("root", "node").alias("class_id")
    )


def label_components(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each of `n_nodes` nodes with the minimum node index in its connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        roots = find_roots(roots)
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _flag_core_nodes(members: DataFrame, metric: Metric, block_rows: int) -> DataFrame:
    """Compute each node's `is_core` flag and the fraction of a block's capacity it uses (`room`)."""
    block_fraction = greatest(size("payload") / _VALUES_PER_ROW, lit(1)) / block_rows
    oversized = (
        members.groupBy("group")
        .agg(F.sum(block_fraction).alias("room"))
        .filter(col("room") > 1)
    )
    samples = top(members, _CENTRE_MEMBERS, [xxhash64("node")], per=["group"]).join(
        oversized, "group", "left_semi"
    )
    centres = samples.groupBy("group").agg(
        metric.centre(sort_array(collect_list("payload"))).alias("centre")
    )
    is_core = (
        metric.within_half(col("payload"), col("centre")) & col("centre").isNotNull()
    )
    return salted_left_join(members, centres, "group", "node").select(
        "node",
        "group",
        "weight",
        block_fraction.alias("room"),
        is_core.eqNullSafe(True).alias("is_core"),
    )


def _assign_blocks(flagged_nodes: DataFrame) -> DataFrame:
    """Assign each node a `block`, with its group's block counts and its `n_links` and `root` within the core.

    Non-core (rim) blocks are numbered first, followed by core blocks.
    """
    is_core = col("is_core")
    group_stats = flagged_nodes.groupBy("group").agg(
        ceil(F.sum(when(is_core, 0).otherwise(col("room")))).alias("rim_blocks"),
        ceil(F.sum(when(is_core, col("room")).otherwise(0))).alias("core_blocks"),
        F.sum(when(is_core, col("weight"))).alias("core_weight"),
        F.min(when(is_core, col("node"))).alias("root"),
    )
    core_block = col("rim_blocks") + pmod(xxhash64("node"), "core_blocks")
    return salted_left_join(flagged_nodes, group_stats, "group", "node").select(
        "node",
        "root",
        "rim_blocks",
        "core_blocks",
        when(is_core, core_block)
        .otherwise(pmod(xxhash64("node"), "rim_blocks"))
        .alias("block"),
        (col("core_weight") - col("weight")).alias("n_links"),
    )


def _compare_tile(tile: pa.Table, metric: Metric) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, weights, blocks, partners = (
        tile[name].to_numpy() for name in ("node", "weight", "block", "partner")
    )
    payloads = tile["payload"].combine_chunks()
    left = np.flatnonzero(blocks <= partners)
    right = np.flatnonzero(blocks >= partners)
    rows, cols = np.nonzero(metric.links(payloads.take(left), payloads.take(right)))
    left, right = left[rows], right[cols]
    if blocks[0] == partners[0]:
        left, right = left[left < right], right[left < right]
    n_links = np.bincount(
        np.append(left, right), weights[np.append(right, left)], len(nodes)
    ).astype(np.int64)
    roots = nodes[label_components(left, right, len(nodes))]
    return pa.table({"node": nodes, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )
