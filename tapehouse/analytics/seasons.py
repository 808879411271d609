"""Returns by calendar year and month, and each stock's best and worst rolling periods."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, date_sub, lag, trunc, when, year

from tapehouse.functions.prices import (
    earliest_value,
    latest_value,
    percent_change,
    rounded_percent_change,
)
from tapehouse.market import Tickers, open_market
from tapehouse.models.dimensions import with_listing
from tapehouse.operators.ranking import top_and_bottom_n
from tapehouse.operators.timeseries import ticker_window
from tapehouse.runtime import estimate_num_partitions
from tapehouse.schemas import PERCENT_TYPE
from tapehouse.settings import DEFAULTS, Settings

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def _year() -> Column:
    return year("trade_date").alias("year")


def summarize_years(facts: DataFrame) -> DataFrame:
    """Compute the first-to-last-close return, mean volatility and total volume per ticker and calendar year."""
    return facts.groupBy("ticker", _year()).agg(
        rounded_percent_change(latest_value(), earliest_value()).alias(
            "yearly_return_pct"
        ),
        (avg("volatility_30d") * 100).cast(PERCENT_TYPE).alias("avg_volatility_pct"),
        F.sum("volume").alias("total_volume"),
    )


def yearly_comparison(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each stock's performance across calendar years, one row per year, including partial years."""
    market = open_market(spark, data_dir, settings)
    yearly = summarize_years(
        market.facts("close_price", "volatility_30d", "volume", tickers=tickers)
    )
    return with_listing(yearly, market.listings, "sector").select(
        "ticker", "year", "sector", *yearly.columns[2:]
    )


def compare_adjusted_returns(facts: DataFrame) -> DataFrame:
    """Compute the yearly change in close and adjusted close, using rows with a positive adjusted close."""
    return (
        facts.filter(col("adj_close") > 0)
        .groupBy("ticker", _year())
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            percent_change(latest_value(), earliest_value()).alias("price_return_pct"),
            percent_change(
                latest_value("adj_close"), earliest_value("adj_close")
            ).alias("adjusted_return_pct"),
        )
    )


def adjusted_yearly_returns(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare yearly price returns with returns adjusted for splits and dividends."""
    market = open_market(spark, data_dir, settings)
    return compare_adjusted_returns(
        market.facts("close_price", "adj_close", tickers=tickers)
    )


def get_monthly_closes(facts: DataFrame) -> DataFrame:
    """Return the first and last close per ticker and calendar month."""
    return facts.groupBy(
        "ticker", trunc("trade_date", "month").alias("month_start")
    ).agg(earliest_value().alias("first_close"), latest_value().alias("last_close"))


def compute_monthly_returns(facts: DataFrame) -> DataFrame:
    """Compute each ticker's rounded return within each calendar month."""
    return get_monthly_closes(facts).select(
        "ticker",
        year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        rounded_percent_change(col("last_close"), col("first_close")).alias(
            "return_pct"
        ),
    )


def pivot_by_month(returns: DataFrame) -> DataFrame:
    """Pivot monthly returns to one column per calendar month, with nulls for missing months."""
    month_cols = (
        F.max(when(col("month") == month, col("return_pct"))).alias(f"{name}_pct")
        for month, name in enumerate(MONTHS, start=1)
    )
    return returns.groupBy("ticker", "year").agg(*month_cols)


def monthly_return_heatmap(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report monthly returns with one row per stock and year."""
    facts = open_market(spark, data_dir, settings).facts("close_price", tickers=tickers)
    return pivot_by_month(compute_monthly_returns(facts))


def summarize_months(returns: DataFrame) -> DataFrame:
    """Compute the mean return and win rate per ticker and month of the year."""
    return returns.groupBy("ticker", "month").agg(
        F.count("*").alias("year_count"),
        (F.sum("return_pct").cast("double") / F.count("*")).alias("avg_return_pct"),
        (count_if(col("return_pct") > 0) * 100 / F.count("*")).alias("win_rate_pct"),
    )


def monthly_seasonality(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each stock's mean return and win rate by month of the year."""
    facts = open_market(spark, data_dir, settings).facts("close_price", tickers=tickers)
    return summarize_months(compute_monthly_returns(facts))


def rank_rolling_returns(facts: DataFrame, length: int, count: int) -> DataFrame:
    """Rank each ticker's highest and lowest returns over `length` trading days. Periods may overlap.

    `start_date` is only a label, `length` calendar days before `end_date`; it is not the date of `start_price`.
    Partitions are sized by row count, not bytes, because closes take far more space in the sorts than in the shuffle.
    """
    repartitioned = facts.repartition(estimate_num_partitions(facts), "ticker")
    periods = repartitioned.select(
        "ticker",
        date_sub("trade_date", length).alias("start_date"),
        col("trade_date").alias("end_date"),
        lag("close_price", length).over(ticker_window()).alias("start_price"),
        col("close_price").alias("end_price"),
    ).withColumn(
        "return_pct", rounded_percent_change(col("end_price"), col("start_price"))
    )
    ranked = top_and_bottom_n(periods, "return_pct", count, "end_date", per=["ticker"])
    return ranked.select("ticker", "side", "place", *periods.columns[1:])


def best_worst_periods(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    length: int = 30,
    count: int = 5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the rolling periods with the highest and lowest returns in each stock's history."""
    facts = open_market(spark, data_dir, settings).facts("close_price", tickers=tickers)
    return rank_rolling_returns(facts, length, count)
