"""Price rounding, returns and percentage changes."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    max_by,
    min_by,
    rint,
    signum,
    try_divide,
    when,
)

from tapehouse.schemas import PERCENT_TYPE, PRICE_TYPE

TRADING_DAYS_PER_YEAR = 252
TICKS_PER_UNIT = 10_000
# Quotes at or above this limit overflow PRICE_TYPE after rounding.
PRICE_LIMIT = 99_999_999.99995


def quote_to_ticks(quote: Column) -> Column:
    """Convert a floating-point quote to ticks of 0.0001, rounding half to even; null if NaN or out of range.

    Equivalent to `bround`, but avoids its slow string conversion. The quote is compared with the midpoint
    of the two adjacent ticks, and only an exact match counts as a tie.
    """
    midpoint = floor(quote * TICKS_PER_UNIT) + 0.5
    rounding_offset = signum(quote - midpoint / TICKS_PER_UNIT) / 4
    return when(
        F.abs(quote) < PRICE_LIMIT, rint(midpoint + rounding_offset).cast("bigint")
    )


def ticks_to_price(ticks: Column) -> Column:
    """Convert ticks of 0.0001 to a `PRICE_TYPE` decimal."""
    return (ticks.cast("decimal(12,0)") * lit(Decimal(1) / TICKS_PER_UNIT)).cast(
        PRICE_TYPE
    )


def price_to_ticks(price: Column) -> Column:
    """Convert a price to a whole number of 0.0001 ticks, which is exactly representable as a double."""
    return rint(price.cast("double") * TICKS_PER_UNIT)


def simple_return(price: Column, base: Column) -> Column:
    """Return the fractional change from `base` to `price`, or null unless `base` is positive.

    Only the division introduces rounding, so equal ratios give identical returns and ties are preserved.
    """
    return when(base > 0, price_to_ticks(price - base) / price_to_ticks(base))


def percent_change(price: Column, base: Column) -> Column:
    """Return the unrounded percentage change from `base` to `price`."""
    return simple_return(price, base) * 100


def rounded_percent_change(price: Column, base: Column) -> Column:
    """Compute the percentage change in decimal arithmetic, rounded half away from zero to 2 places."""
    return try_divide((price - base) * 100, base).cast(PERCENT_TYPE)


def positive_or_null(value: Column) -> Column:
    return when(value > 0, value)


def is_suspicious(close: Column, open_: Column) -> Column:
    """Check whether a bar's close differs from its open by more than 50%; false unless the open is positive."""
    return coalesce((open_ > 0) & (F.abs(close - open_) * 2 > open_), lit(False))


def more_than_doubled(close: Column, previous_close: Column) -> Column:
    """Check whether the return exceeds 100% using an exact comparison; false if the previous close is null."""
    return coalesce(close > previous_close * 2, lit(False))


def annualized_return(daily_mean: Column) -> Column:
    return daily_mean * TRADING_DAYS_PER_YEAR


def annualized_volatility(daily_stddev: Column) -> Column:
    return daily_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)


def earliest_value(column: str = "close_price") -> Column:
    """Aggregate to the value on the group's first trade date. Unlike a window, this allows map-side aggregation."""
    return min_by(column, "trade_date")


def latest_value(column: str = "close_price") -> Column:
    """Aggregate to the value on the group's last trade date."""
    return max_by(column, "trade_date")
