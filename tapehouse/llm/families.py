"""Prefix filtering to split large candidate groups into families: subgroups with no links between them.

A passage shared by many documents can chain any number of unrelated ones into one group, making all-pairs
comparison quadratic. With a group's shingles sorted by ascending document frequency, two sets that reach a Jaccard
threshold t must share a shingle within the first 1 - t of each (Chaudhuri, Ganti and Kaushik, "A Primitive Operator
for Similarity Joins in Data Cleaning", 2006). Members therefore only need to be connected by these prefix shingles.

Most prefixes contain only rare shingles, which are counted in one shuffle. The remaining members include the large
families. They may be linked through common shingles alone, so they are split using full shingle frequencies
computed over that subset.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    size,
    xxhash64,
    zeroifnull,
)

from tapehouse.llm.similarity import assign_component_groups
from tapehouse.llm.tables import materialise
from tapehouse.operators.keys import is_broadcastable, salted_left_join
from tapehouse.operators.ranking import top

COMMON_SHINGLE_MIN_DOCS = 512


def split_into_families(
    members: DataFrame, threshold: float, common_from: int = COMMON_SHINGLE_MIN_DOCS
) -> DataFrame:
    """Return the rows of `members` (`node`, `group`, `payload`) that may have a link, with their family as `group`.

    A shingle is common if it occurs in at least `common_from` members. This affects performance, never the links.
    """
    rare_edges = materialise(
        _build_prefix_edges(
            members, _count_rare_shingles(members, common_from), threshold
        ),
        "ties",
    )
    unresolved = materialise(
        members.join(rare_edges.filter(isnull("first")), "node", "left_semi"), "crowd"
    )
    all_edges = rare_edges.unionByName(
        _build_prefix_edges(unresolved, _count_all_shingles(unresolved), threshold)
    ).dropna()
    return members.drop("group").join(assign_component_groups(all_edges), "node")


def _build_prefix_edges(
    members: DataFrame, shingle_counts: DataFrame, threshold: float
) -> DataFrame:
    """Return edges from each `node` to the smallest node (`first`) containing each of its prefix shingles.

    A node also gets a row with a null `first` if part of its prefix is missing from `shingle_counts`.
    """
    grouped_counts = shingle_counts.groupBy("node", "holders", "first").agg(
        count("*").alias("n")
    )
    prefix_lengths = members.select(
        "node", (ceil(size("payload") * (1 - threshold)) + 1).alias("n_leading")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        asc_nulls_last("holders"), "first"
    )
    n_preceding = zeroifnull(
        F.sum("n").over(frequency_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    in_prefix = n_preceding < F.max("n_leading").over(Window.partitionBy("node"))
    flagged = grouped_counts.unionByName(
        prefix_lengths, allowMissingColumns=True
    ).withColumn("leads", in_prefix)
    return flagged.filter("leads").select("node", "first")


def _explode_shingles(members: DataFrame) -> DataFrame:
    """Return one row per `node` and shingle, hashing each shingle with its group to keep groups separate."""
    exploded = members.select("node", "group", explode("payload").alias("shingle"))
    return exploded.select("node", xxhash64("group", "shingle").alias("shingle"))


def _count_rare_shingles(members: DataFrame, common_from: int) -> DataFrame:
    """Return the document frequency (`holders`) and smallest node (`first`) for each rare shingle of each `node`.

    Each task shuffles at most `common_from` rows per shingle, which is enough to identify it as common.
    """
    shingle_window = Window.partitionBy("shingle")
    shingle_counts = top(
        _explode_shingles(members), common_from, ["node"], per=["shingle"]
    ).select(
        "node",
        count("*").over(shingle_window).alias("holders"),
        F.min("node").over(shingle_window).alias("first"),
    )
    return shingle_counts.filter(col("holders") < common_from)


def _count_all_shingles(members: DataFrame) -> DataFrame:
    """Return the document frequency (`holders`) and smallest node (`first`) for every shingle of each `node`.

    Counts are aggregated map-side, so a frequent shingle's rows are never shuffled to a single task.
    """
    node_shingles = _explode_shingles(members)
    frequencies = node_shingles.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("first")
    )
    shared_shingles = materialise(
        frequencies.filter(col("holders") > 1), "shared-shingles"
    )
    if is_broadcastable(shared_shingles.count()):
        shingle_counts = node_shingles.join(
            broadcast(shared_shingles), "shingle", "left"
        )
    else:
        shingle_counts = salted_left_join(
            node_shingles, shared_shingles, "shingle", "node"
        )
    return shingle_counts.withColumns(
        {"holders": coalesce("holders", lit(1)), "first": coalesce("first", "node")}
    )
