"""Streaming ingestion of both feeds. Reuses the batch loaders, keeping the first row to arrive for each key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapehouse.ingest import bars, series
from tapehouse.ingest.result import LoadResult
from tapehouse.schemas import (
    BAR_COLUMNS,
    LANDED_BARS,
    LANDED_SERIES,
    OBSERVATION_KEY,
    RAW_INDICATORS,
    RAW_STOCKS,
)
from tapehouse.settings import DEFAULTS, Settings
from tapehouse.sources.files import InputFolder
from tapehouse.sources.warehouse import Warehouse, sandbox
from tapehouse.streaming.runner import REPLAY_BATCHES, StreamJob


def _load_bars(
    warehouse: Warehouse, landed: DataFrame, settings: Settings
) -> LoadResult:
    return bars.load_bars(
        warehouse, landed, settings.run_time, first_by=bars.BY_ARRIVAL
    )


def _load_series(
    warehouse: Warehouse, landed: DataFrame, settings: Settings
) -> LoadResult:
    return series.load_series(
        warehouse, landed, settings.run_time, first_by=series.BY_ARRIVAL
    )


BAR_INGEST = StreamJob("bar-ingest", LANDED_BARS, "delivery_id", _load_bars)
SERIES_INGEST = StreamJob("series-ingest", LANDED_SERIES, "response_id", _load_series)


def stream_bar_ingest(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = REPLAY_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replay the landed bars into a sandbox copy of the raw stock table and return the inserted rows."""
    inputs = InputFolder(spark, data_dir)
    warehouse = sandbox(inputs, RAW_STOCKS)
    previous_max_id = warehouse.table(RAW_STOCKS).last_serial()
    BAR_INGEST.replay(
        warehouse, inputs.read(LANDED_BARS, verify=True), num_batches, settings
    )
    return (
        warehouse.read(RAW_STOCKS)
        .filter(col("bar_id") > previous_max_id)
        .select(*BAR_COLUMNS, "delivery_id")
    )


def stream_series_ingest(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = REPLAY_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replay the central bank's responses into an empty sandbox and return the loaded observations."""
    inputs = InputFolder(spark, data_dir)
    warehouse = sandbox(inputs)
    SERIES_INGEST.replay(
        warehouse, inputs.read(LANDED_SERIES, verify=True), num_batches, settings
    )
    return warehouse.read(RAW_INDICATORS).select(
        *OBSERVATION_KEY, "indicator_value", "response_id"
    )
