"""Correlation analysis of stock and sector returns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tapehouse.market import open_market
from tapehouse.models.dimensions import with_listing
from tapehouse.operators.components import connected_components
from tapehouse.operators.correlation import (
    correlation_matrix,
    find_top_correlated_series,
    find_spanning_edges,
)
from tapehouse.operators.keys import salted_left_join
from tapehouse.operators.vectors import collect_series
from tapehouse.settings import DEFAULTS, Settings, Since


def _peer_series(facts: DataFrame, listings: DataFrame, min_days: int) -> DataFrame:
    """Build each ticker's return series, grouped by subsector. Tickers without a subsector are excluded."""
    subsectors = listings.select("ticker", col("subsector").alias("group")).dropna()
    series = collect_series(facts, ["ticker"], "daily_return", min_days)
    return series.join(subsectors, "ticker").withColumnRenamed("ticker", "name")


def find_peers(
    facts: DataFrame, listings: DataFrame, count: int, min_days: int
) -> DataFrame:
    """Find each ticker's most correlated peers, requiring at least `min_days` of overlapping returns."""
    return find_top_correlated_series(
        _peer_series(facts, listings, min_days), count, min_days
    ).select(
        col("name").alias("ticker"),
        "place",
        col("other").alias("peer_ticker"),
        "shared_days",
        "correlation",
    )


def correlated_peers(
    spark: SparkSession,
    data_dir: str,
    count: int = 3,
    min_days: int = 60,
    since: Since = "1Y",
    until: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each stock's top subsector peers by correlation of daily returns."""
    market = open_market(spark, data_dir, settings)
    return find_peers(
        market.facts("daily_return", since=since, until=until),
        market.listings,
        count,
        min_days,
    )


def group_correlated_peers(
    facts: DataFrame, listings: DataFrame, threshold: float, min_days: int
) -> DataFrame:
    """Group peers into connected components, linking pairs whose correlation is at least `threshold`.

    Each group is identified by its first ticker. Tickers with no linked peer form singleton groups.
    """
    edges = find_spanning_edges(
        _peer_series(facts, listings, min_days), threshold, min_days
    )
    non_root_members = connected_components(edges).withColumnRenamed("node", "ticker")
    group_sizes = non_root_members.groupBy("root").agg(
        (F.count("*") + 1).alias("group_size")
    )
    connected_members = salted_left_join(
        non_root_members, group_sizes, "root", "ticker"
    ).unionByName(group_sizes.withColumn("ticker", col("root")))
    all_members = (
        facts.select("ticker").distinct().join(connected_members, "ticker", "left")
    )
    group_ticker = coalesce("root", "ticker").alias("group_ticker")
    return all_members.select("ticker", group_ticker, "group_size").fillna(
        {"group_size": 1}
    )


def comovement_groups(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.8,
    min_days: int = 60,
    since: Since = "1Y",
    until: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return groups of highly correlated stocks, which offer little diversification when held together."""
    market = open_market(spark, data_dir, settings)
    return group_correlated_peers(
        market.facts("daily_return", since=since, until=until),
        market.listings,
        threshold,
        min_days,
    )


def correlate_sector_returns(facts: DataFrame) -> DataFrame:
    """Compute the correlation matrix of mean daily sector returns, pre-aggregating facts by sector and day."""
    series = collect_series(facts, ["sector"], "daily_return")
    matrix = correlation_matrix(
        series.select(
            lit("market").alias("group"), col("sector").alias("name"), "points"
        )
    )
    return matrix.withColumnsRenamed({"name": "sector_a", "other": "sector_b"})


def sector_correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    since: Since | None = None,
    until: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the pairwise correlations of daily sector returns."""
    market = open_market(spark, data_dir, settings)
    facts = market.facts("daily_return", since=since, until=until)
    return correlate_sector_returns(with_listing(facts, market.listings, "sector"))
