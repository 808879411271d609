"""As-of stock prices at quarter and year boundaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    quarter,
    sequence,
    year,
)

from tapehouse.market import DeduplicatedMarket
from tapehouse.models.calendar import build_date_dimension, with_period_boundary_flags
from tapehouse.operators.timeseries import ticker_window
from tapehouse.settings import DEFAULTS, DateRange, Settings
from tapehouse.sources.warehouse import open_tables

PERIOD_BOUNDARY_FLAGS = (
    "is_quarter_start",
    "is_quarter_end",
    "is_year_start",
    "is_year_end",
)


def _quarter_index(date_column: Column) -> Column:
    return year(date_column) * 4 + quarter(date_column)


def get_quarter_boundary_prices(
    facts: DataFrame, holidays: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return each ticker's as-of close on the first and last day of every quarter since its first trade date.

    Each close is valid until the ticker's next trade date and is joined only to the boundaries of the quarters
    that its validity interval overlaps.
    """
    trade_date = col("trade_date")
    valid_to = col("last_day")
    boundary_date = col("calendar_date")
    boundaries = with_period_boundary_flags(
        build_date_dimension(holidays, date_range)
    ).filter("is_quarter_start OR is_quarter_end")
    boundaries_by_quarter = boundaries.select(
        boundary_date,
        *PERIOD_BOUNDARY_FLAGS,
        _quarter_index(boundary_date).alias("quarter_no")
    )
    price_intervals = facts.withColumn(
        "last_day",
        coalesce(
            date_sub(lead(trade_date).over(ticker_window()), 1), lit(date_range.end)
        ),
    )
    prices_by_quarter = price_intervals.withColumn(
        "quarter_no",
        explode(sequence(_quarter_index(trade_date), _quarter_index(valid_to))),
    )
    return (
        prices_by_quarter.join(broadcast(boundaries_by_quarter), "quarter_no")
        .filter(boundary_date.between(trade_date, valid_to))
        .select(
            "ticker",
            boundary_date,
            *PERIOD_BOUNDARY_FLAGS,
            trade_date.alias("price_date"),
            "close_price"
        )
        .withColumn("age_days", datediff(boundary_date, "price_date"))
    )


def period_edge_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each stock's as-of price and its age at every quarter boundary, including stocks no longer traded."""
    market = DeduplicatedMarket(open_tables(spark, data_dir), settings)
    return get_quarter_boundary_prices(
        market.facts("close_price"), market.holidays, settings.history
    )
