"""Depth and duration of stock drawdowns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lead, struct, when

from tapehouse.functions.prices import latest_value, percent_change
from tapehouse.market import Tickers, open_market
from tapehouse.models.dimensions import with_listing
from tapehouse.operators.ranking import with_global_row_number
from tapehouse.operators.timeseries import ticker_window, cumulative_ticker_window
from tapehouse.runtime import checkpoint_to_shared_dir
from tapehouse.settings import DEFAULTS, Settings, Since


def with_drawdown(facts: DataFrame) -> DataFrame:
    """Add each ticker's running peak close and the percent drawdown from that peak."""
    facts_with_peak = facts.withColumn(
        "peak_price", F.max("close_price").over(cumulative_ticker_window())
    )
    return facts_with_peak.withColumn(
        "drawdown_pct", percent_change(col("close_price"), col("peak_price"))
    )


def drawdown_series(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    since: Since = "10Y",
    until: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each stock's daily drawdown from its running peak. Peaks before the period are ignored."""
    market = open_market(spark, data_dir, settings)
    return with_drawdown(
        market.facts("close_price", since=since, until=until, tickers=tickers)
    )


def summarize_drawdowns(facts: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, the date it was first reached, and the mean drawdown."""
    max_drawdown = F.min(struct("drawdown_pct", "trade_date"))
    return (
        with_drawdown(facts)
        .groupBy("ticker")
        .agg(
            max_drawdown["drawdown_pct"].alias("max_drawdown_pct"),
            max_drawdown["trade_date"].alias("max_drawdown_date"),
            avg("drawdown_pct").alias("avg_drawdown_pct"),
        )
    )


def max_drawdowns(
    spark: SparkSession,
    data_dir: str,
    since: Since | None = None,
    until: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each stock's maximum and mean drawdown. The `place` column ranks stocks, deepest drawdown first."""
    market = open_market(spark, data_dir, settings)
    summary = checkpoint_to_shared_dir(
        summarize_drawdowns(market.facts("close_price", since=since, until=until))
    )
    ranked = with_global_row_number(summary, ["max_drawdown_pct", "ticker"], "place")
    return with_listing(ranked, market.listings, "sector").select(
        "ticker", "sector", *ranked.columns[1:]
    )


def find_drawdown_episodes(facts: DataFrame) -> DataFrame:
    """Return one row per run of consecutive closes below the running peak, keyed by ticker and peak date."""
    is_in_drawdown = col("close_price") < col("peak_price")
    drawdowns = with_drawdown(facts).withColumns(
        {
            "peak_date": F.max(when(~is_in_drawdown, col("trade_date"))).over(
                cumulative_ticker_window()
            ),
            "next_date": lead("trade_date").over(ticker_window()),
        }
    )
    trough = F.min(struct("close_price", "trade_date"))
    return (
        drawdowns.filter(is_in_drawdown)
        .groupBy("ticker", "peak_date", "peak_price")
        .agg(
            trough["trade_date"].alias("trough_date"),
            trough["close_price"].alias("trough_price"),
            percent_change(trough["close_price"], col("peak_price")).alias("depth_pct"),
            count("*").alias("facts_under"),
            latest_value("next_date").alias("recovery_date"),
        )
    )


def drawdown_episodes(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each stock's drawdown episodes with peak, trough, depth, duration and recovery date, if any."""
    return find_drawdown_episodes(
        open_market(spark, data_dir, settings).facts("close_price", tickers=tickers)
    )
