"""Market-wide reports: latest trading day summary, top movers and trends."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, lit

from tapehouse.functions.dates import explode_periods
from tapehouse.functions.prices import latest_value
from tapehouse.market import open_market
from tapehouse.models.dimensions import with_listing
from tapehouse.models.economy import with_daily_context
from tapehouse.operators.ranking import top_and_bottom_n, top
from tapehouse.settings import DEFAULTS, Settings, Since

HEADLINE_INDICATORS = ("selic_rate", "usd_brl", "inflation_rate")


def _market_average_columns() -> list[Column]:
    return [
        (avg("daily_return") * 100).alias("avg_daily_return_pct"),
        (avg("volatility_30d") * 100).alias("avg_volatility_pct"),
    ]


def summarize_day(facts: DataFrame) -> DataFrame:
    """Aggregate one day's facts into a single summary row, filling null metrics with 0."""
    return facts.agg(
        F.max("trade_date").alias("latest_date"),
        F.count("*").alias("total_stocks"),
        *_market_average_columns(),
        F.sum("volume").alias("total_volume"),
        *(F.max(name).cast("double").alias(name) for name in ("selic_rate", "usd_brl")),
    ).fillna(0)


def market_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the latest trading day: stock count, mean return and volatility, volume, policy and USD rates."""
    market = open_market(spark, data_dir, settings)
    return summarize_day(
        market.latest_facts(
            "daily_return", "volatility_30d", "volume", "selic_rate", "usd_brl"
        )
    )


def rank_movers(facts: DataFrame, listings: DataFrame, count: int) -> DataFrame:
    """Return the top and bottom `count` stocks by daily return from one day's facts."""
    enriched_facts = with_listing(facts, listings, "company_name", "sector")
    return top_and_bottom_n(
        enriched_facts, "daily_return", count, "ticker", sides=("gainers", "losers")
    ).select(
        col("side").alias("direction"),
        "place",
        "ticker",
        "company_name",
        "sector",
        "close_price",
        (col("daily_return") * 100).alias("daily_return_pct"),
        "volume",
    )


def top_movers(
    spark: SparkSession, data_dir: str, count: int = 10, settings: Settings = DEFAULTS
) -> DataFrame:
    """The biggest gainers and the biggest losers of the latest trading day."""
    market = open_market(spark, data_dir, settings)
    return rank_movers(
        market.latest_facts("close_price", "daily_return", "volume"),
        market.listings,
        count,
    )


def rank_return_sums(facts: DataFrame, count: int) -> DataFrame:
    """Return the top `count` stocks by sum of daily returns, without compounding."""
    return_sums = facts.groupBy("ticker").agg(
        coalesce(F.sum("daily_return"), lit(0.0)).alias("return_sum"),
        F.count("*").alias("fact_count"),
    )
    return top(return_sums, count, [desc("return_sum"), "ticker"]).select(
        "place", *return_sums.columns
    )


def top_performers_30d(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    since: Since = "30D",
    until: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the stocks with the highest sum of daily returns, by default over the last 30 days."""
    market = open_market(spark, data_dir, settings)
    return rank_return_sums(
        market.facts("daily_return", since=since, until=until), count
    )


def aggregate_market_by_day(facts: DataFrame, *indicators: str) -> DataFrame:
    """Compute unweighted means and total volume per trade date, retaining the `indicators` columns."""
    return facts.groupBy("trade_date").agg(
        F.count("*").alias("stocks_traded"),
        avg(col("close_price").cast("double")).alias("avg_price"),
        F.sum("volume").alias("total_volume"),
        *_market_average_columns(),
        *(F.max(name).alias(name) for name in indicators),
    )


def market_trends(
    spark: SparkSession,
    data_dir: str,
    since: Since = "10Y",
    until: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return daily market aggregates joined with the policy rate, USD rate and inflation."""
    market = open_market(spark, data_dir, settings)
    facts = market.facts(
        "close_price",
        "volume",
        "daily_return",
        "volatility_30d",
        since=since,
        until=until,
    )
    return with_daily_context(
        aggregate_market_by_day(facts), market.context(*HEADLINE_INDICATORS)
    )


def summarize_indicators(
    daily_indicators: DataFrame, period_starts: Mapping[str, date]
) -> DataFrame:
    """Compute the latest, mean, max and min of each indicator column per period. Input is keyed by `trade_date`."""
    indicator_values = daily_indicators.unpivot(
        "trade_date", None, "indicator", "value"
    ).select("*", explode_periods(period_starts))
    return (
        indicator_values.filter(col("trade_date") >= col("start_date"))
        .groupBy("period_label", "indicator")
        .agg(
            latest_value("value").alias("current_value"),
            avg(col("value").cast("double")).alias("avg_value"),
            F.max("value").alias("high_value"),
            F.min("value").alias("low_value"),
        )
    )


def macro_period_stats(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[str] = ("3Y", "5Y", "10Y", "MAX"),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize the policy rate, USD rate and inflation per lookback period, counting each trading day once."""
    market = open_market(spark, data_dir, settings)
    period_starts = {label: settings.start_of(label) for label in periods}
    trading_days = (
        market.facts(since=min(period_starts.values())).select("trade_date").distinct()
    )
    return summarize_indicators(
        with_daily_context(trading_days, market.context(*HEADLINE_INDICATORS)),
        period_starts,
    )
