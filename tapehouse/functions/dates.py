"""Date expressions that are independent of the session time zone."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    datediff,
    dayofmonth,
    floor,
    inline,
    lit,
    month,
    struct,
    timestamp_seconds,
    unix_seconds,
    weekday,
    year,
)

from tapehouse.settings import utc_midnight

DAYS_PER_YEAR = 365.25


def utc_date(instant: Column) -> Column:
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def truncate_to_utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(instant) / 3_600) * 3_600)


def is_on_utc_date(instant: Column, day: date) -> Column:
    """Check whether a timestamp falls on a UTC date, using a range filter to allow predicate pushdown."""
    return (instant >= utc_midnight(day)) & (
        instant < utc_midnight(day + timedelta(days=1))
    )


def date_id(day: Column) -> Column:
    """Return the date as a yyyymmdd integer."""
    return year(day) * 10_000 + month_day(day)


def month_day(day: Column) -> Column:
    """Return the month and day as an mmdd integer."""
    return month(day) * 100 + dayofmonth(day)


def is_weekend(day: Column) -> Column:
    return weekday(day) >= 5


def years_between(start_date: Column, end_date: Column) -> Column:
    return datediff(end_date, start_date) / DAYS_PER_YEAR


def explode_periods(start_dates: Mapping[str, date]) -> Column:
    """Return a generator expression with one (`period_label`, `start_date`) row per lookback period."""
    periods = (
        struct(lit(label).alias("period_label"), lit(start_date).alias("start_date"))
        for label, start_date in start_dates.items()
    )
    return inline(array(*periods))
