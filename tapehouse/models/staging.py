"""Staging layer: drop invalid raw rows and replace impossible values with nulls."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from tapehouse.functions.prices import is_suspicious, percent_change, positive_or_null
from tapehouse.operators.keys import first_per_key
from tapehouse.schemas import RAW_INDICATORS, RAW_STOCKS, TableSpec
from tapehouse.settings import DEFAULTS, Settings
from tapehouse.sources.warehouse import open_tables

# Close prices above this threshold are treated as data errors.
MAX_CLOSE = 1_000_000


def loaded_before(cutoff: datetime) -> Column:
    """Check whether a raw row was loaded before `cutoff`. Rows with a null `loaded_at` always pass."""
    return col("loaded_at").isNull() | (col("loaded_at") < cutoff)


def is_visible_as_of(table: TableSpec, cutoff: datetime) -> Column:
    """Check whether a raw row is visible to a build at `cutoff`: already loaded and dated before that UTC day."""
    return loaded_before(cutoff) & (
        col(table.date_column) < cutoff.astimezone(UTC).date()
    )


def deduplicate_raw_rows(df: DataFrame, table: TableSpec) -> DataFrame:
    """Keep the row with the lowest id per key. Loads never write duplicates, but external files may have them."""
    return first_per_key(df, table.key, [table.serial_column])


def is_valid_bar(settings: Settings = DEFAULTS) -> Column:
    """Check that a raw row is within the history range, its close is plausible and its high is not below its low."""
    high = col("high_price")
    low = col("low_price")
    close = col("close_price")
    return (
        col("trade_date").between(*settings.history)
        & (close > 0)
        & (close <= MAX_CLOSE)
        & coalesce(high >= low, lit(True))
    )


def clean_bars(raw_stocks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return valid bars, with non-positive open, high and low prices set to null and negative volumes to zero."""
    return raw_stocks.filter(is_valid_bar(settings)).select(
        "ticker",
        "trade_date",
        *(
            positive_or_null(col(name)).alias(name)
            for name in ("open_price", "high_price", "low_price")
        ),
        "close_price",
        when(col("volume") < 0, 0).otherwise(col("volume")).alias("volume"),
        "adj_close",
    )


def with_intraday_moves(bars: DataFrame) -> DataFrame:
    """Add the intraday range and flag bars that closed suspiciously far from their open."""
    high = col("high_price")
    low = col("low_price")
    return bars.withColumns(
        {
            "is_suspicious": is_suspicious(col("close_price"), col("open_price")),
            "intraday_range": high - low,
            "intraday_range_pct": percent_change(high, low),
        }
    )


def clean_observations(
    raw_indicators: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return non-null observations within the history range, with standard names for the core series."""
    standard_names = map_from_arrays(
        lit([series.code for series in settings.core_series]),
        lit([series.name for series in settings.core_series]),
    )
    name = coalesce(
        try_element_at(standard_names, "indicator_code"),
        "indicator_name",
        lit("Unknown"),
    )
    is_valid = (
        col("ref_date").between(*settings.history) & col("indicator_value").isNotNull()
    )
    return raw_indicators.filter(is_valid).select(
        "indicator_code",
        "ref_date",
        name.alias("indicator_name"),
        "indicator_value",
        "unit",
        "frequency",
    )


def stage_stock_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read and clean the raw bars, adding the intraday range and a flag for suspicious moves."""
    return with_intraday_moves(
        clean_bars(open_tables(spark, data_dir).read(RAW_STOCKS), settings)
    )


def stage_indicators(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read and clean the raw observations, applying standard series names."""
    return clean_observations(
        open_tables(spark, data_dir).read(RAW_INDICATORS), settings
    )
