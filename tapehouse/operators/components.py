"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in component size, so long chains are as cheap as clusters. Neighbourhoods are reduced with
aggregations and joins are salted, so high-degree nodes don't cause data skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tapehouse.operators.keys import salted_left_join
from tapehouse.runtime import checkpoint_to_shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest node in its component."""
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    directed_edges = checkpoint_to_shared_dir(
        directed_edges.filter(col("node") != col("root")).distinct()
    )
    while not _has_converged(directed_edges):
        directed_edges = checkpoint_to_shared_dir(
            _small_star(_large_star(directed_edges))
        )
    return directed_edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with the smallest node that root points to, if there is one."""
    parents = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return salted_left_join(edges, parents, "root", "node").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    updated_edges = salted_left_join(
        edges, _min_root_per_node(edges), "node", "root"
    ).select(
        when(col("root") == col("least"), col("node"))
        .otherwise(col("root"))
        .alias("node"),
        col("least").alias("root"),
    )
    return updated_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("as_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), F.min("as_root").alias("only_root")
    )
    return degrees.filter((col("only_root") == 0) & (col("links") > 1)).isEmpty()
