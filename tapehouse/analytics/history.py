"""Per-stock history: time series for charts and summary statistics by period."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    last,
    lead,
    lit,
    max_by,
    min_by,
    month,
    try_divide,
    when,
    year,
)

from tapehouse.functions.dates import explode_periods
from tapehouse.functions.prices import earliest_value, latest_value, percent_change
from tapehouse.market import Tickers, open_market
from tapehouse.models.dimensions import with_listing
from tapehouse.models.economy import get_indicators_as_of, with_daily_context
from tapehouse.operators.timeseries import (
    ticker_window,
    is_first_row_of_year,
    cumulative_ticker_window,
    with_trailing_sums,
)
from tapehouse.schemas import BAR_KEY, OHLC
from tapehouse.settings import DEFAULTS, STANDARD_PERIODS, Settings, Since

RECENT_ROWS = 60


def build_chart_rows(facts: DataFrame, recent_rows: int) -> DataFrame:
    """Convert returns and volatility to percent, and flag up days and each ticker's last `recent_rows` rows."""
    return facts.select(
        *BAR_KEY,
        *OHLC,
        "volume",
        (col("daily_return") * 100).alias("daily_return_pct"),
        (col("volatility_30d") * 100).alias("volatility_pct"),
        (col("annualized_volatility") * 100).alias("annualized_volatility_pct"),
        "selic_rate",
        "usd_brl",
        coalesce(col("close_price") >= col("open_price"), lit(False)).alias(
            "is_up_day"
        ),
        lead("trade_date", recent_rows)
        .over(ticker_window())
        .isNull()
        .alias("is_recent"),
    )


def stock_history(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    since: Since = "1Y",
    until: date | None = None,
    recent_rows: int = RECENT_ROWS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return daily prices, volume, returns, volatility and macro indicators for price and volume charts."""
    columns = (
        *OHLC,
        "volume",
        "daily_return",
        "volatility_30d",
        "annualized_volatility",
        "selic_rate",
        "usd_brl",
    )
    facts = open_market(spark, data_dir, settings).facts(
        *columns, since=since, until=until, tickers=tickers
    )
    return build_chart_rows(facts, recent_rows)


def historical_volatility(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    since: Since = "10Y",
    until: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each stock's 30-day and annualized volatility in percent by day, with year and month for grouping."""
    facts = open_market(spark, data_dir, settings).facts(
        "volatility_30d",
        "annualized_volatility",
        "close_price",
        "volume",
        since=since,
        until=until,
        tickers=tickers,
    )
    return facts.select(
        *BAR_KEY,
        year("trade_date").alias("year"),
        month("trade_date").alias("month"),
        (col("volatility_30d") * 100).alias("volatility_30d_pct"),
        (col("annualized_volatility") * 100).alias("annualized_volatility_pct"),
        "close_price",
        "volume",
    )


def with_trend(facts: DataFrame, window_days: int = 30) -> DataFrame:
    """Add the moving average of the close and the year-to-date return, both over trading days only."""
    close = col("close_price")
    sum_columns = {"_days": lit(1), "_closes": close.cast("double")}
    prepared_facts = facts.withColumns(sum_columns).withColumn(
        "_opener", when(is_first_row_of_year(), close)
    )
    trend_columns = {
        f"ma_{window_days}d": col(f"_closes_{window_days}")
        / col(f"_days_{window_days}"),
        "ytd_return_pct": percent_change(
            close, last("_opener", ignorenulls=True).over(cumulative_ticker_window())
        ),
    }
    return (
        with_trailing_sums(prepared_facts, sum_columns, [window_days])
        .withColumns(trend_columns)
        .select(*facts.columns, *trend_columns)
    )


def stock_performance_view(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return daily facts enriched with sector, 30-day moving average and year-to-date return."""
    market = open_market(spark, data_dir, settings)
    columns = ("close_price", "daily_return", "volume", "selic_rate", "usd_brl")
    enriched_facts = with_listing(
        with_trend(market.facts(*columns, tickers=tickers)), market.listings, "sector"
    )
    return enriched_facts.select(
        *BAR_KEY, "sector", *columns, "ma_30d", "ytd_return_pct"
    )


def summarize_periods(facts: DataFrame, period_starts: Mapping[str, date]) -> DataFrame:
    """Compute price and volume statistics per ticker over periods that share an end date.

    The periods are nested, so each fact is aggregated once, in the bucket of the shortest period containing it.
    Only these few partial aggregates per ticker are replicated for the longer periods.
    """
    trade_date = col("trade_date")
    start_dates = sorted(set(period_starts.values()), reverse=True)
    bucket_start = coalesce(
        *(when(trade_date >= start, start) for start in start_dates)
    )
    partial_aggregates = facts.groupBy("ticker", bucket_start.alias("stretch")).agg(
        earliest_value().alias("first_close"),
        latest_value().alias("last_close"),
        F.max("close_price").alias("high_close"),
        F.min("close_price").alias("low_close"),
        F.sum(col("volume").cast("double")).alias("volume"),
        count("volume").alias("volume_days"),
    )
    first_close = min_by("first_close", "stretch")
    last_close = max_by("last_close", "stretch")
    return (
        partial_aggregates.select("*", explode_periods(period_starts))
        .filter(col("stretch") >= col("start_date"))
        .groupBy("ticker", "period_label", "start_date")
        .agg(
            first_close.alias("first_close"),
            last_close.alias("last_close"),
            F.max("high_close").alias("high_close"),
            F.min("low_close").alias("low_close"),
            percent_change(last_close, first_close).alias("period_return_pct"),
            try_divide(F.sum("volume"), F.sum("volume_days")).alias("avg_volume"),
        )
    )


def period_price_stats(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    periods: Sequence[str] = STANDARD_PERIODS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each stock's return, highest and lowest close, and mean volume for each lookback period."""
    period_starts = {label: settings.start_of(label) for label in periods}
    market = open_market(spark, data_dir, settings)
    facts = market.facts(
        "close_price", "volume", since=min(period_starts.values()), tickers=tickers
    )
    return summarize_periods(facts, period_starts)


def compute_cumulative_returns(facts: DataFrame) -> DataFrame:
    """Compute the percent change of each close from the ticker's first close in `facts`."""
    first_close = first("close_price").over(cumulative_ticker_window())
    return facts.select(
        *BAR_KEY,
        "close_price",
        (col("daily_return") * 100).alias("daily_return_pct"),
        percent_change(col("close_price"), first_close).alias("cumulative_return_pct"),
    )


def cumulative_returns(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    since: Since = "10Y",
    until: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each stock's cumulative buy-and-hold return by day, from the start of the period."""
    market = open_market(spark, data_dir, settings)
    return compute_cumulative_returns(
        market.facts(
            "close_price", "daily_return", since=since, until=until, tickers=tickers
        )
    )


def rebase_prices(facts: DataFrame) -> DataFrame:
    """Rebase each ticker's closes so that its first close in `facts` is 100."""
    close = col("close_price").cast("double")
    return facts.select(
        *BAR_KEY,
        first("trade_date").over(cumulative_ticker_window()).alias("base_date"),
        "close_price",
        (close / first(close).over(cumulative_ticker_window()) * 100).alias(
            "normalized_price"
        ),
    )


def base100_comparison(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    since: Since = "5Y",
    until: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebase each stock to 100 at the start of the period, to compare different price levels on one chart."""
    market = open_market(spark, data_dir, settings)
    return rebase_prices(
        market.facts("close_price", since=since, until=until, tickers=tickers)
    )


def facts_with_macro_as_of(
    spark: SparkSession,
    data_dir: str,
    tickers: Tickers = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """As-of join facts to the latest known policy rate, USD rate and inflation, including the age of the values.

    The fact table joins indicators on the exact date, so they are null on days with no published observation.
    """
    market = open_market(spark, data_dir, settings)
    facts = market.facts("close_price", tickers=tickers)
    indicators = get_indicators_as_of(market.observations, settings)
    return with_daily_context(facts, indicators).select(
        *facts.columns, *indicators.drop("trade_date").columns
    )
