"""Read only the lookback history that a micro-batch needs."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, percentile_approx

from tapehouse.operators.keys import broadcast_if_small
from tapehouse.runtime import checkpoint_to_shared_dir
from tapehouse.settings import DateRange
from tapehouse.sources.table import StoredTable

# Buffer for holidays, in addition to two calendar days per bar.
LOOKBACK_BUFFER_DAYS = 10


def read_lookback_history(
    batch_df: DataFrame,
    table: StoredTable,
    lookback_rows: int,
    date_range: DateRange,
    clean_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read each ticker's history from its earliest date in `batch_df` onward, plus `lookback_rows` preceding rows.

    `clean_fn` is applied to the stored rows first. The last few weeks are enough for tickers that trade daily
    and arrive on time. Older partitions are read only for tickers with insufficient recent history:
    late-arriving, thinly traded or new ones. The result may include extra rows.
    """
    start_dates_df = checkpoint_to_shared_dir(
        batch_df.groupBy("ticker").agg(F.min("trade_date").alias("_start"))
    )
    ticker_count, median_offset = start_dates_df.agg(
        count("*"), percentile_approx(datediff("_start", lit(date_range.start)), 0.5)
    ).first()
    cutoff_offset = (
        min(median_offset or 0, (date_range.end - date_range.start).days)
        - 2 * lookback_rows
        - LOOKBACK_BUFFER_DAYS
    )
    cutoff_date = date_range.start + timedelta(days=max(cutoff_offset, 0))

    def read_ticker_history(
        tickers_df: DataFrame, start_date: date | None, end_date: date | None
    ) -> DataFrame:
        return clean_fn(table.read(start_date, end_date)).join(
            broadcast_if_small(tickers_df, ticker_count), "ticker"
        )

    recent_df = read_ticker_history(start_dates_df, cutoff_date, None)
    complete_df = (
        recent_df.filter(col("trade_date") < col("_start"))
        .groupBy("ticker")
        .count()
        .filter(f"count >= {lookback_rows}")
    )
    incomplete_df = checkpoint_to_shared_dir(
        start_dates_df.join(complete_df, "ticker", "left_anti")
    )
    history_df = (
        recent_df
        if incomplete_df.isEmpty()
        else recent_df.unionByName(
            read_ticker_history(incomplete_df, None, cutoff_date - timedelta(days=1))
        )
    )
    return history_df.drop("_start")
