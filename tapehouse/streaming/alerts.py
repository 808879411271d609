"""Alerts for anomalous incoming bars, raised before they reach downstream models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from tapehouse.functions.prices import is_suspicious, more_than_doubled
from tapehouse.ingest.bars import accepted_bars
from tapehouse.models.staging import clean_bars
from tapehouse.operators.keys import broadcast_if_small
from tapehouse.operators.timeseries import with_previous_close
from tapehouse.runtime import cached
from tapehouse.schemas import BAR_KEY, LANDED_BARS, PRICE_TYPE, RAW_STOCKS, TableSpec
from tapehouse.settings import DEFAULTS, Settings
from tapehouse.sources.files import InputFolder
from tapehouse.sources.table import WriteResult
from tapehouse.sources.warehouse import Warehouse, sandbox
from tapehouse.streaming.history import read_lookback_history
from tapehouse.streaming.runner import REPLAY_BATCHES, StreamJob

ALERTS = TableSpec(
    "price_alerts",
    {
        "delivery_id": "bigint",
        "ticker": "string",
        "trade_date": "date",
        "close_price": PRICE_TYPE,
        "stored_close": PRICE_TYPE,
        "is_suspicious": "boolean",
        "is_extreme": "boolean",
    },
    key=("delivery_id",),
)


def aggregate_delivery_sessions(deliveries_df: DataFrame) -> DataFrame:
    """Aggregate deliveries to one row per ticker and date, with the values needed to evaluate alerts."""
    close = col("close_price")
    any_suspicious = bool_or(is_suspicious(close, col("open_price")))
    return deliveries_df.groupBy(*BAR_KEY).agg(
        F.max(close).alias("highest_close"), any_suspicious.alias("any_suspicious")
    )


def find_alerting_sessions(sessions_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the sessions with at least one alert, each with its previous stored close."""
    has_alert = col("any_suspicious") | more_than_doubled(
        col("highest_close"), col("stored_close")
    )
    return (
        with_previous_close(sessions_df, history_df, "stored_close")
        .filter(has_alert)
        .select(*BAR_KEY, "stored_close")
    )


def find_alerts(deliveries_df: DataFrame, alert_sessions_df: DataFrame) -> DataFrame:
    """Return one row per delivery whose close is far from its open or more than twice its session's `stored_close`."""
    close = col("close_price")
    flagged_df = deliveries_df.join(alert_sessions_df, list(BAR_KEY)).withColumns(
        {
            "is_suspicious": is_suspicious(close, col("open_price")),
            "is_extreme": more_than_doubled(close, col("stored_close")),
        }
    )
    return (
        flagged_df.filter(col("is_suspicious") | col("is_extreme"))
        .select(*ALERTS.columns)
        .distinct()
    )


def _write_alerts(
    warehouse: Warehouse, landed: DataFrame, settings: Settings
) -> WriteResult:
    """Detect and insert new alerts for a micro-batch.

    Alerts are rare, so history is checked per session and only flagged sessions are joined back to the deliveries.
    """
    deliveries_df = accepted_bars(landed)
    with cached(aggregate_delivery_sessions(deliveries_df)) as sessions_df:
        clean_fn = partial(clean_bars, settings=settings)
        history_df = read_lookback_history(
            sessions_df, warehouse.table(RAW_STOCKS), 1, settings.history, clean_fn
        )
        with cached(
            find_alerting_sessions(sessions_df, history_df)
        ) as alert_sessions_df:
            alerts_df = find_alerts(
                deliveries_df,
                broadcast_if_small(alert_sessions_df, alert_sessions_df.count()),
            )
            return warehouse.table(ALERTS).insert_absent(alerts_df)


PRICE_ALERTS = StreamJob("price-alerts", LANDED_BARS, "delivery_id", _write_alerts)


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = REPLAY_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replay the landed bars against the stored history in a sandbox and return the resulting alerts."""
    inputs = InputFolder(spark, data_dir)
    warehouse = sandbox(inputs, RAW_STOCKS)
    PRICE_ALERTS.replay(warehouse, inputs.read(LANDED_BARS), num_batches, settings)
    return warehouse.read(ALERTS)
