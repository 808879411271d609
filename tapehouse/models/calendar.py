"""The trading calendar and the date dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_format,
    dayname,
    dayofmonth,
    dayofweek,
    dayofyear,
    extract,
    last_day,
    lit,
    monthname,
    quarter,
    replace,
    trunc,
    weekofyear,
    year,
)

from tapehouse.functions.dates import date_id, is_weekend, month_day
from tapehouse.operators.timeseries import build_date_spine
from tapehouse.settings import DateRange


def _holiday_lookup(holidays: DataFrame) -> DataFrame:
    """Build a holiday lookup keyed by the integer mmdd. The four-digit key bounds the size of the broadcast."""
    valid_holidays = holidays.filter(col("month_day").rlike(r"\A\d\d-\d\d\z"))
    join_key = replace("month_day", lit("-")).try_cast("int")
    return broadcast(
        valid_holidays.select(join_key.alias("_month_day"), "holiday_name")
    )


def filter_trading_days(
    df: DataFrame, holidays: DataFrame, date_col: str = "trade_date"
) -> DataFrame:
    """Drop rows dated on a weekend or holiday."""
    is_holiday = month_day(col(date_col)) == col("_month_day")
    return df.filter(~is_weekend(col(date_col))).join(
        _holiday_lookup(holidays), is_holiday, "left_anti"
    )


def build_date_dimension(holidays: DataFrame, date_range: DateRange) -> DataFrame:
    """Build the date dimension, one row per calendar day. `day_of_week` is 0 on Sunday; weeks follow ISO 8601."""
    day = col("calendar_date")
    date_spine = build_date_spine(holidays.sparkSession, date_range, "calendar_date")
    is_holiday = col("_month_day").isNotNull()
    return date_spine.join(
        _holiday_lookup(holidays), month_day(day) == col("_month_day"), "left"
    ).select(
        date_id(day).alias("date_id"),
        day,
        year(day).alias("year"),
        extract(lit("yearofweek"), day).alias("iso_year"),
        quarter(day).alias("quarter"),
        date_format(day, "'Q'Q").alias("quarter_name"),
        trunc(day, "quarter").alias("quarter_start_date"),
        F.month(day).alias("month"),
        date_format(day, "MMMM").alias("month_name"),
        monthname(day).alias("month_name_short"),
        trunc(day, "month").alias("month_start_date"),
        weekofyear(day).alias("week_of_year"),
        (dayofweek(day) - 1).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        dayname(day).alias("day_name_short"),
        dayofmonth(day).alias("day_of_month"),
        dayofyear(day).alias("day_of_year"),
        is_weekend(day).alias("is_weekend"),
        (dayofmonth(day) == 1).alias("is_month_start"),
        (day == last_day(day)).alias("is_month_end"),
        "holiday_name",
        is_holiday.alias("is_holiday"),
        (~is_weekend(day) & ~is_holiday).alias("is_trading_day"),
    )


def with_period_boundary_flags(dim_date: DataFrame) -> DataFrame:
    """Add flags for the first and last day of each quarter and year."""
    month = col("month")
    is_month_start = col("is_month_start")
    is_month_end = col("is_month_end")
    return dim_date.withColumns(
        {
            "is_quarter_start": is_month_start & (month % 3 == 1),
            "is_quarter_end": is_month_end & (month % 3 == 0),
            "is_year_start": is_month_start & (month == 1),
            "is_year_end": is_month_end & (month == 12),
        }
    )
