"""Returns and volatility per bar. All lags and window sizes are in bars, not calendar days."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    try_divide,
    when,
    year,
    zeroifnull,
)

from tapehouse.functions.prices import annualized_volatility, simple_return
from tapehouse.functions.statistics import stddev_from_sums
from tapehouse.models.staging import clean_bars
from tapehouse.operators.ranking import percent_rank
from tapehouse.operators.timeseries import (
    ticker_window,
    is_first_row_of_year,
    cumulative_ticker_window,
    with_trailing_sums,
)
from tapehouse.runtime import checkpoint_to_shared_dir
from tapehouse.schemas import BAR_KEY, RAW_STOCKS, RETURN_COLUMNS, VOLATILITY_COLUMNS
from tapehouse.settings import DEFAULTS, Settings
from tapehouse.sources.warehouse import open_tables

# Lag in bars to each return's base price, and window size in daily returns for each rolling measure.
RETURN_LAGS = {
    "daily_return": 1,
    "weekly_return": 5,
    "monthly_return": 21,
    "yearly_return": 252,
}
VOLATILITY_WINDOWS = {"volatility_7d": 7, "volatility_30d": 30, "volatility_90d": 90}
MEAN_WINDOWS = {"avg_return_7d": 7, "avg_return_30d": 30}

# Maximum number of preceding bars each measure depends on.
LOOKBACK_ROWS = {
    **RETURN_LAGS,
    **VOLATILITY_WINDOWS,
    **MEAN_WINDOWS,
    "annualized_volatility": VOLATILITY_WINDOWS["volatility_30d"],
    "ytd_return": 365,
}


def required_lookback_rows(start: date, measures: Iterable[str]) -> int:
    """Return how many bars per ticker before `start` are needed to compute the measures from that date on."""
    lookbacks = LOOKBACK_ROWS | {
        "ytd_return": (start - start.replace(month=1, day=1)).days
    }
    return max((lookbacks[name] for name in measures), default=0)


def with_measures(
    bars: DataFrame, *measures: str, price: str = "close_price"
) -> DataFrame:
    """Add the given measures (any keys of `LOOKBACK_ROWS`) using one shuffle by ticker and one sort.

    Pass `price="adj_close"` for measures that are adjusted for splits and dividends.
    """
    if not measures:
        return bars
    close = col(price)
    daily_return = col("daily_return")
    helper_cols = {
        "_previous": lag(close).over(ticker_window()),
        "_year_opener": when(is_first_row_of_year(), close),
    }
    df = bars.withColumns(helper_cols).withColumn(
        "daily_return", simple_return(close, col("_previous"))
    )
    # The other returns are added last to keep rows narrow during the earlier window passes.
    base_prices = {
        name: _base_price(name, close)
        for name in measures
        if name in RETURN_COLUMNS and name != "daily_return"
    }
    rolling_measures = [name for name in measures if name not in RETURN_COLUMNS]
    if rolling_measures:
        filled_return = zeroifnull(daily_return)
        terms = {
            "_count": daily_return.isNotNull().cast("double"),
            "_total": filled_return,
            "_squares": filled_return * filled_return,
        }
        df = with_trailing_sums(
            df.withColumns(terms),
            terms,
            {LOOKBACK_ROWS[name] for name in rolling_measures},
        )
    measure_cols = {name: simple_return(close, col(name)) for name in base_prices} | {
        name: _rolling_measure(name) for name in rolling_measures
    }
    return (
        df.withColumns(base_prices)
        .withColumns(measure_cols)
        .selectExpr(*bars.columns, *measures)
    )


def _base_price(name: str, close: Column) -> Column:
    if name == "ytd_return":
        return last("_year_opener", ignorenulls=True).over(cumulative_ticker_window())
    return lag(close, RETURN_LAGS[name]).over(ticker_window())


def _rolling_measure(name: str) -> Column:
    count, total, sum_squares = (
        col(f"{term}_{LOOKBACK_ROWS[name]}")
        for term in ("_count", "_total", "_squares")
    )
    if name in MEAN_WINDOWS:
        return try_divide(total, count)
    stddev = stddev_from_sums(count, total, sum_squares)
    return annualized_volatility(stddev) if name == "annualized_volatility" else stddev


def select_tail_bars(bars: DataFrame) -> DataFrame:
    """Keep the bars later builds need per ticker: the last 252, the first of its latest year, and its earliest."""
    max_lookback = max(
        lookback for name, lookback in LOOKBACK_ROWS.items() if name != "ytd_return"
    )
    last_date = F.max("trade_date").over(Window.partitionBy("ticker"))
    is_recent, is_first = (
        lead("trade_date", offset).over(ticker_window()).isNull()
        for offset in (max_lookback, -1)
    )
    should_keep = (
        is_recent
        | is_first
        | (is_first_row_of_year() & (year("trade_date") == year(last_date)))
    )
    return bars.withColumn("_lasts", should_keep).filter("_lasts").drop("_lasts")


def with_volatility_percentile(
    df: DataFrame, stock_count: int | None = None
) -> DataFrame:
    """Rank each bar's 30-day volatility among all stocks that day. A ticker's first bar has no rank."""
    flagged = df.withColumn("_has_return", isnotnull("daily_return"))
    ranked = percent_rank(
        flagged,
        "volatility_30d",
        ["trade_date", "_has_return"],
        "_share",
        "ticker",
        stock_count,
    )
    percentile = when(col("_has_return"), col("_share"))
    return ranked.withColumn("volatility_percentile", percentile).drop(
        "_has_return", "_share"
    )


def build_returns_model(bars: DataFrame, price: str = "close_price") -> DataFrame:
    """Compute the daily, weekly, monthly, yearly and year-to-date returns of every bar."""
    return with_measures(bars.select(*BAR_KEY, price), *RETURN_COLUMNS, price=price)


def compute_rolling_measures(bars: DataFrame) -> DataFrame:
    """Compute rolling volatility and mean returns, excluding each ticker's first bar, which has no return."""
    measures = ("daily_return", *VOLATILITY_COLUMNS, *MEAN_WINDOWS)
    return (
        with_measures(bars, *measures)
        .select(*BAR_KEY, *measures)
        .filter(col("daily_return").isNotNull())
    )


def build_volatility_model(bars: DataFrame) -> DataFrame:
    """Return a lazily evaluated view of `compute_rolling_measures` with the daily volatility percentile."""
    return with_volatility_percentile(compute_rolling_measures(bars))


def volatility_row_counts(bars: DataFrame) -> DataFrame:
    """Count the volatility model's total `rows` and `undated` rows per ticker without evaluating its windows."""
    counts = {"rows": F.count("*"), "undated": count_if(isnull("trade_date"))}
    return bars.groupBy("ticker").agg(
        *(greatest(count - 1, lit(0)).alias(name) for name, count in counts.items())
    )


def stock_returns(
    spark: SparkSession,
    data_dir: str,
    price: str = "close_price",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute daily, weekly, monthly, yearly and year-to-date returns of every bar, as fractions."""
    return build_returns_model(
        clean_bars(open_tables(spark, data_dir).read(RAW_STOCKS), settings), price
    )


def stock_volatility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each bar's volatility over 7, 30 and 90 returns, and its percentile among all stocks that day."""
    bars = clean_bars(open_tables(spark, data_dir).read(RAW_STOCKS), settings)
    return with_volatility_percentile(
        checkpoint_to_shared_dir(compute_rolling_measures(bars))
    )
