"""Window functions and lookups over per-ticker time series.

The raw table has one bar per ticker and date, so window partition size is bounded by the number of dates.
Data grows by adding tickers, and skew is limited to differences in the length of their histories.
"""

from collections.abc import Collection
from datetime import date
from itertools import product, starmap

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    date_add,
    desc,
    isnull,
    last,
    lit,
    year,
)

from tapehouse.operators.ranking import top
from tapehouse.settings import DateRange

_BLOCK_ROWS = 10


def ticker_window() -> WindowSpec:
    """Return a per-ticker window ordered by date. All windows built on it share one shuffle and one sort."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def cumulative_ticker_window() -> WindowSpec:
    """Return a per-ticker window over the current row and all preceding rows."""
    return ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def is_first_row_of_year() -> Column:
    """Return whether the row is the ticker's first in its calendar year."""
    return ~year(F.lag("trade_date").over(ticker_window())).eqNullSafe(
        year("trade_date")
    )


def with_trailing_sums(
    df: DataFrame, value_cols: Collection[str], window_lengths: Collection[int]
) -> DataFrame:
    """Add `<column>_<length>`, the rolling sum over the last `length` rows, for each column and window length.

    Spark recomputes a sliding frame for every row. Only short blocks are summed that way here, and longer
    frames are assembled from a few lagged block sums, which is several times faster. Unlike a difference of
    cumulative sums, this retains no rounding error from an outlier that has left the frame. Values must not be null.
    """
    window_sql = "PARTITION BY ticker ORDER BY trade_date"
    head_sizes = {length: (length - 1) % _BLOCK_ROWS + 1 for length in window_lengths}

    def build_block_sum(column: str, size: int) -> str:
        return f"sum({column}) OVER ({window_sql} ROWS {size - 1} PRECEDING) AS {column}_block_{size}"

    def build_frame_sum(column: str, length: int) -> str:
        lags = range(head_sizes[length], length, _BLOCK_ROWS)
        lagged_sums = "".join(
            f" + lag({column}_block_{_BLOCK_ROWS}, {lag}, 0) OVER ({window_sql})"
            for lag in lags
        )
        return f"{column}_block_{head_sizes[length]}{lagged_sums} AS {column}_{length}"

    blocks_df = df.selectExpr(
        "*",
        *starmap(
            build_block_sum, product(value_cols, {_BLOCK_ROWS, *head_sizes.values()})
        ),
    )
    return blocks_df.selectExpr(
        *df.columns, *starmap(build_frame_sum, product(value_cols, window_lengths))
    )


def build_date_spine(
    spark: SparkSession, date_range: DateRange, output_col: str
) -> DataFrame:
    """Return one row per calendar day in `date_range`, with the date in `output_col`."""
    offsets = spark.range((date_range.end - date_range.start).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(date_range.start), col("id").cast("int")).alias(output_col)
    )


def with_lookback_rows(bars: DataFrame, start: date, depth: int) -> DataFrame:
    """Return the bars on or after `start`, plus each ticker's last `depth` earlier closes, regardless of age.

    A window over the close that looks back `depth` rows gives the same values as it would on the full history.
    """
    recent_bars = bars.filter(col("trade_date") >= start)
    if depth == 0:
        return recent_bars
    earlier_closes = bars.filter(col("trade_date") < start).select(
        "ticker", "trade_date", "close_price"
    )
    lookback_closes = top(
        earlier_closes, depth, [desc("trade_date")], per=["ticker"]
    ).drop("place")
    return recent_bars.unionByName(lookback_closes, allowMissingColumns=True)


def with_previous_close(
    sessions: DataFrame, bars: DataFrame, output_col: str
) -> DataFrame:
    """As-of join: add the close of the ticker's latest bar dated strictly before each row's trade date.

    Both inputs are unioned into one series per ticker, so `sessions` should have one row per ticker and date.
    """
    closes = bars.select("ticker", "trade_date", col("close_price").alias("_close"))
    combined_df = sessions.unionByName(closes.dropna(), allowMissingColumns=True)
    # Session rows have a null close and sort before the same day's bar, which keeps that bar out of their frame.
    previous_close = last("_close", ignorenulls=True).over(
        cumulative_ticker_window().orderBy("trade_date", asc_nulls_first("_close"))
    )
    return (
        combined_df.withColumn(output_col, previous_close)
        .filter(isnull("_close"))
        .drop("_close")
    )
