"""K-means clustering of stocks by return and volatility."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    hypot,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from tapehouse.functions.prices import annualized_return, annualized_volatility
from tapehouse.functions.statistics import is_non_constant
from tapehouse.market import open_market
from tapehouse.operators.ranking import with_global_row_number
from tapehouse.runtime import checkpoint_to_shared_dir
from tapehouse.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)

AXES = {"x": "volatility_pct", "y": "return_pct"}
MAX_ITERATIONS = 300

Point = tuple[float, float]


def compute_risk_profiles(facts: DataFrame, min_observations: int) -> DataFrame:
    """Compute annualized return and volatility, in percent, for each ticker with enough daily returns."""
    profiles = facts.groupBy("ticker").agg(
        F.count("daily_return").alias("observations"),
        (annualized_return(avg("daily_return")) * 100).alias("return_pct"),
        (annualized_volatility(stddev_samp("daily_return")) * 100).alias(
            "volatility_pct"
        ),
    )
    return profiles.filter(col("observations") >= max(min_observations, 2)).drop(
        "observations"
    )


def cluster_profiles(
    profiles: DataFrame, count: int, tolerance: float = 0.01
) -> DataFrame:
    """Scale both features to unit variance and add `cluster_no`, starting at 1 for the least volatile cluster.

    Lloyd's algorithm is initialized with equal-frequency volatility bands instead of random centroids, so the
    result is deterministic and never fits worse than those bands. Each iteration runs one aggregation that returns
    a row per cluster. It converges when the fraction of stocks that would be reassigned is at most `tolerance`.
    """
    ranked = with_global_row_number(profiles, ["volatility_pct", "ticker"], "rank")
    stddevs = (
        when(is_non_constant(col(column)), stddev_pop(column)).alias(axis)
        for axis, column in AXES.items()
    )
    stats = ranked.agg(F.count("*").alias("stocks"), *stddevs).first()
    if stats.stocks == 0:
        return profiles.withColumn("cluster_no", lit(1))
    scaled = {
        axis: col(column) / stats[axis] if stats[axis] else lit(0.0)
        for axis, column in AXES.items()
    }
    points = checkpoint_to_shared_dir(ranked.withColumns(scaled))

    assignment = _volatility_band(stats.stocks, count)
    clusters = _summarize_clusters(points, assignment, assignment)
    for iteration in range(1, MAX_ITERATIONS + 1):
        centroids = _update_centroids(clusters, count)
        next_assignment = _nearest_centroid(centroids)
        next_clusters = _summarize_clusters(points, next_assignment, assignment)
        num_reassigned = sum(cluster.newcomers for cluster in next_clusters)
        no_empty_clusters = (
            len(clusters) == len(centroids) == max(row.cluster for row in clusters)
        )
        if no_empty_clusters and num_reassigned <= tolerance * stats.stocks:
            log.info("%d clusters settled after %d passes", len(clusters), iteration)
            return points.select(*profiles.columns, assignment.alias("cluster_no"))
        assignment, clusters = next_assignment, next_clusters
    raise ArithmeticError(f"The clusters did not settle in {MAX_ITERATIONS} passes")


def _volatility_band(num_stocks: int, count: int) -> Column:
    """Map `rank` to a 1-based band. As with `ntile`, the first bands get one extra stock if there is a remainder."""
    band_size, remainder = divmod(num_stocks, count)
    upper_bounds = (band * band_size + min(band, remainder) for band in range(1, count))
    return sum(((col("rank") > bound).cast("int") for bound in upper_bounds), lit(1))


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    distances = array(*(hypot(col("x") - x, col("y") - y) for x, y in centroids))
    return array_position(distances, array_min(distances)).cast("int")


def _summarize_clusters(
    points: DataFrame, assignment: Column, previous_assignment: Column
) -> list[Row]:
    """Collect each cluster's mean, min and max points, and count of members reassigned from other clusters."""
    return (
        points.withColumns({"cluster": assignment, "earlier": previous_assignment})
        .groupBy("cluster")
        .agg(
            struct(*map(avg, AXES)).alias("mean"),
            F.min(struct(*AXES)).alias("lowest"),
            F.max(struct(*AXES)).alias("highest"),
            count_if(col("cluster") != col("earlier")).alias("newcomers"),
        )
        .collect()
    )


def _update_centroids(clusters: Sequence[Row], count: int) -> list[Point]:
    """Return the cluster means, reseeding each empty cluster with the max point of one that has distinct points."""
    splittable = [cluster for cluster in clusters if cluster.lowest != cluster.highest]
    centroids = {
        tuple(cluster.mean if cluster in splittable else cluster.lowest)
        for cluster in clusters
    }
    seed_candidates = sorted(
        {tuple(cluster.highest) for cluster in splittable} - centroids, reverse=True
    )
    return sorted([*centroids, *seed_candidates[: count - len(centroids)]])


def stock_risk_clusters(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    min_observations: int = 60,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each stock's annualized return, volatility and k-means cluster."""
    facts = open_market(spark, data_dir, settings).facts("daily_return")
    return cluster_profiles(compute_risk_profiles(facts, min_observations), count)
