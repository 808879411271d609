"""Backfill the USD/BRL series with vendor quotes on dates that have no central bank data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapehouse.functions.dates import utc_date
from tapehouse.ingest.bars import VENDOR
from tapehouse.operators.keys import first_per_key
from tapehouse.schemas import LANDED_FX, RAW_INDICATORS, VALUE_TYPE
from tapehouse.settings import DEFAULTS, DateRange, Settings
from tapehouse.sources.files import InputFolder, conform_to_schema
from tapehouse.sources.table import WriteResult
from tapehouse.sources.warehouse import Warehouse, sandbox

FALLBACK_LABELS = {
    "indicator_name": "USD_BRL",
    "unit": "BRL/USD",
    "frequency": "daily",
    "source_name": VENDOR,
}


def get_daily_usd_rates(quotes: DataFrame, dates: DateRange) -> DataFrame:
    """Return the earliest valid quote for each date, breaking timestamp ties by the lowest rate."""
    rates = conform_to_schema(quotes, LANDED_FX).select(
        "bar_time",
        utc_date(col("bar_time")).alias("ref_date"),
        col("close_price").try_cast(VALUE_TYPE).alias("indicator_value"),
    )
    valid_rates = rates.filter(
        col("ref_date").between(*dates) & (col("indicator_value") > 0)
    )
    return first_per_key(
        valid_rates, ["ref_date"], ["bar_time", "indicator_value"]
    ).drop("bar_time")


def load_usd_fallback(
    warehouse: Warehouse,
    quotes: DataFrame,
    loaded_at: datetime,
    dates: DateRange,
    series_code: str,
) -> WriteResult:
    """Insert vendor rates for dates that have no row for `series_code`.

    The rows use the central bank's series code so all downstream models read them; `source_name` identifies them.
    """
    metadata = {
        **FALLBACK_LABELS,
        "indicator_code": series_code,
        "loaded_at": loaded_at,
    }
    rows = get_daily_usd_rates(quotes, dates).withColumns(
        {name: lit(value) for name, value in metadata.items()}
    )
    return warehouse.table(RAW_INDICATORS).insert_absent(rows)


def fx_fallback_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill USD/BRL in a sandbox and return the full series, with vendor rows flagged by `is_fallback`."""
    inputs = InputFolder(spark, data_dir)
    warehouse = sandbox(inputs, RAW_INDICATORS)
    series_code = settings.series_code("usd_brl")
    inserted = load_usd_fallback(
        warehouse,
        inputs.read(LANDED_FX),
        settings.run_time,
        settings.history,
        series_code,
    )
    series = (
        warehouse.table(RAW_INDICATORS)
        .read(*settings.history)
        .filter(col("indicator_code") == series_code)
    )
    flagged = series.join(
        inserted.rows.select("ref_date", lit(True).alias("is_fallback")),
        "ref_date",
        "left",
    )
    return flagged.select("ref_date", "indicator_value", "is_fallback").fillna(
        {"is_fallback": False}
    )
