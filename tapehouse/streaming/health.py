"""Hourly delivery counts for detecting stalls and data quality problems in the vendor feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, datediff, when

from tapehouse.functions.dates import utc_date, truncate_to_utc_hour
from tapehouse.ingest.bars import inspect_bars
from tapehouse.schemas import LANDED_BARS, TableSpec
from tapehouse.settings import DEFAULTS, Settings
from tapehouse.sources.files import InputFolder
from tapehouse.sources.table import WriteResult
from tapehouse.sources.warehouse import Warehouse, sandbox
from tapehouse.streaming.runner import REPLAY_BATCHES, StreamJob

OUTCOMES = ("rejected", "current_bars", "old_bars", "future_bars")

DELIVERY_LOG = TableSpec(
    "delivery_log",
    {
        "delivery_id": "bigint",
        "fetch_date": "date",
        "hour_start": "timestamp",
        "outcome": "string",
    },
    key=("fetch_date", "delivery_id"),
    date_column="fetch_date",
)
HOURLY_HEALTH = TableSpec(
    "feed_health",
    {
        "hour_start": "timestamp",
        "deliveries": "bigint",
        **dict.fromkeys(OUTCOMES, "bigint"),
    },
    key=("hour_start",),
)


def _fetch_hour_columns() -> list[Column]:
    fetched_at = col("fetched_at")
    return [
        utc_date(fetched_at).alias("fetch_date"),
        truncate_to_utc_hour(fetched_at).alias("hour_start"),
    ]


def classify_deliveries(landed: DataFrame, lookback_days: int) -> DataFrame:
    """Return each delivery's UTC hour and outcome. A bar is old if it predates the daily extraction's lookback."""
    age_days = datediff(utc_date(col("fetched_at")), "trade_date")
    outcome = (
        when(col("reason").isNotNull(), "rejected")
        .when(age_days < 0, "future_bars")
        .when(age_days > lookback_days, "old_bars")
        .otherwise("current_bars")
    )
    return inspect_bars(landed).select(
        "delivery_id", *_fetch_hour_columns(), outcome.alias("outcome")
    )


def count_by_hour(deliveries_df: DataFrame) -> DataFrame:
    return deliveries_df.groupBy("hour_start").agg(
        count("*").alias("deliveries"),
        *(count_if(col("outcome") == name).alias(name) for name in OUTCOMES)
    )


def _update_counts(
    warehouse: Warehouse, landed: DataFrame, settings: Settings
) -> WriteResult:
    """Log new deliveries, then recompute the counts for the affected hours from the log.

    Recomputing instead of incrementing keeps the update idempotent.
    """
    deliveries_df = classify_deliveries(landed, settings.lookback_days)
    delivery_log = warehouse.table(DELIVERY_LOG)
    delivery_log.insert_absent(deliveries_df.distinct())
    affected_df = delivery_log.matching(
        landed.select(*_fetch_hour_columns()).distinct()
    )
    return warehouse.table(HOURLY_HEALTH).upsert(count_by_hour(affected_df))


FEED_HEALTH = StreamJob("feed-health", LANDED_BARS, "delivery_id", _update_counts)


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = REPLAY_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replay the landed bars through the health monitor in a sandbox and return the hourly counts."""
    inputs = InputFolder(spark, data_dir)
    warehouse = sandbox(inputs)
    FEED_HEALTH.replay(warehouse, inputs.read(LANDED_BARS), num_batches, settings)
    return warehouse.read(HOURLY_HEALTH)
