"""Incrementally update daily returns and 30-day volatility as raw bars are loaded, in any date order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lag, lit, row_number, when

from tapehouse.models.measures import LOOKBACK_ROWS, with_measures
from tapehouse.models.staging import clean_bars
from tapehouse.operators.timeseries import ticker_window, cumulative_ticker_window
from tapehouse.schemas import BAR_KEY, PRICE_TYPE, RAW_STOCKS, TableSpec
from tapehouse.settings import DEFAULTS, Settings
from tapehouse.sources.files import InputFolder
from tapehouse.sources.table import WriteResult
from tapehouse.sources.warehouse import Warehouse, sandbox
from tapehouse.streaming.history import read_lookback_history
from tapehouse.streaming.runner import REPLAY_BATCHES, StreamJob

MEASURES = ("daily_return", "volatility_30d")
MAX_LOOKBACK_ROWS = max(LOOKBACK_ROWS[name] for name in MEASURES)

LIVE_RETURNS = TableSpec(
    "live_returns",
    {
        "ticker": "string",
        "trade_date": "date",
        "close_price": PRICE_TYPE,
        **dict.fromkeys(MEASURES, "double"),
    },
    key=BAR_KEY,
    date_column="trade_date",
)


def recompute_returns(history_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Return the rows to upsert after merging `bars_df` with its tickers' history.

    The result contains the new bars and any existing bars whose lookback window includes a new bar. Incoming
    bars that are already stored are dropped as duplicates, so reprocessing a batch produces no updates.
    """
    incoming_df = bars_df.select(*BAR_KEY, "close_price", lit(True).alias("is_new"))
    dedup_window = ticker_window().orderBy("trade_date", "is_new")
    merged_df = (
        history_df.select(*BAR_KEY, "close_price", lit(False).alias("is_new"))
        .union(incoming_df)
        .withColumn(
            "is_repeat", equal_null("trade_date", lag("trade_date").over(dedup_window))
        )
        .filter(~col("is_repeat"))
        .withColumn("bar_no", row_number().over(ticker_window()))
    )
    bars_since_new = col("bar_no") - F.max(when(col("is_new"), col("bar_no"))).over(
        cumulative_ticker_window()
    )
    measures_df = with_measures(merged_df, *MEASURES).withColumn(
        "bars_since_new", bars_since_new
    )
    return measures_df.filter(col("bars_since_new") <= MAX_LOOKBACK_ROWS).select(
        *LIVE_RETURNS.columns
    )


def _update_returns(
    warehouse: Warehouse, raw_stocks: DataFrame, settings: Settings
) -> WriteResult:
    bars_df = clean_bars(raw_stocks, settings)
    table = warehouse.table(LIVE_RETURNS)
    return table.upsert(
        recompute_returns(
            read_lookback_history(bars_df, table, MAX_LOOKBACK_ROWS, settings.history),
            bars_df,
        )
    )


INCREMENTAL_RETURNS = StreamJob("returns-upkeep", RAW_STOCKS, "bar_id", _update_returns)


def stream_returns_maintenance(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = REPLAY_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replay the raw bars into a sandbox in load order and return the final returns table."""
    inputs = InputFolder(spark, data_dir)
    warehouse = sandbox(inputs)
    archive_df = inputs.read(RAW_STOCKS).select(
        "bar_id", *BAR_KEY, "high_price", "low_price", "close_price"
    )
    INCREMENTAL_RETURNS.replay(warehouse, archive_df, num_batches, settings)
    return warehouse.read(LIVE_RETURNS)
