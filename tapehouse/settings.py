"""Settings shared by all jobs: the business date, date ranges and core series."""

import logging
import os
import re
from calendar import monthrange
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time, timedelta
from typing import NamedTuple

log = logging.getLogger(__name__)

BUSINESS_DATE_ENV_VAR = "TAPEHOUSE_AS_OF"
STANDARD_PERIODS = ("1M", "3M", "6M", "1Y", "2Y", "3Y", "5Y", "10Y", "MAX")

# Start of a reporting period: a date, or a lookback from the business date such as '30D', '6M', '5Y' or 'MAX'.
Since = date | str


class DateRange(NamedTuple):
    """An inclusive date range from `start` to `end`."""

    start: date
    end: date


class CoreSeries(NamedTuple):
    """A central-bank series with a standard name and its own column in the daily indicator model."""

    code: str
    name: str
    column: str
    is_monthly: bool


# Central-bank codes of the macroeconomic series used to enrich price data.
CORE_SERIES = (
    CoreSeries("432", "SELIC", "selic_rate", is_monthly=False),
    CoreSeries("433", "IPCA", "ipca", is_monthly=True),
    CoreSeries("1", "USD_BRL", "usd_brl", is_monthly=False),
    CoreSeries("4389", "CDI", "cdi", is_monthly=False),
    CoreSeries("24363", "Unemployment", "unemployment", is_monthly=True),
    CoreSeries("189", "IGP_M", "igp_m", is_monthly=True),
    CoreSeries("4380", "SELIC_Target", "selic_target", is_monthly=False),
)


class _LazyDateDefault:
    """Descriptor for a date field whose default is resolved on each access, so it never goes stale."""

    def __get__(self, settings: object, _owner: type) -> date | None:
        if settings is None:
            return None
        if explicit_date := vars(settings)["as_of"]:
            return explicit_date
        env_value = os.environ.get(BUSINESS_DATE_ENV_VAR)
        return date.fromisoformat(env_value) if env_value else datetime.now(UTC).date()

    def __set__(self, settings: object, day: date | None) -> None:
        vars(settings)["as_of"] = day


@dataclass(frozen=True)
class Settings:
    """Configuration for a job run.

    `as_of` is the business date, which a job treats as "today". Set it explicitly to make a run reproducible.
    It defaults to the ISO date in the TAPEHOUSE_AS_OF environment variable, or else to the current UTC date.
    """

    as_of: date = _LazyDateDefault()
    history_start: date = date(2015, 1, 1)
    calendar_end: date = date(2030, 12, 31)
    first_run: date = date(2024, 1, 1)
    run_at: time = time(10, 0)
    lookback_days: int = 5
    core_series: tuple[CoreSeries, ...] = CORE_SERIES

    @property
    def history(self) -> DateRange:
        """The date range covered by the models."""
        return DateRange(self.history_start, self.as_of)

    @property
    def calendar(self) -> DateRange:
        """The range of the date dimension, which always covers `history`."""
        return DateRange(self.history_start, max(self.calendar_end, self.as_of))

    @property
    def lookback(self) -> DateRange:
        """The date range that a daily extraction requests from its sources."""
        return DateRange(self.as_of - timedelta(days=self.lookback_days), self.as_of)

    @property
    def run_time(self) -> datetime:
        """The run timestamp for the business date; `run_at` is a UTC time of day."""
        return datetime.combine(self.as_of, self.run_at, UTC)

    def at(self, run_time: datetime) -> "Settings":
        """Return a copy of these settings for a run at `run_time`."""
        if run_time.tzinfo is None:
            raise ValueError("The run time needs a time zone")
        run_time_utc = run_time.astimezone(UTC)
        return replace(self, as_of=run_time_utc.date(), run_at=run_time_utc.time())

    def series_code(self, column: str) -> str:
        """Return the code of the core series that populates `column`."""
        return {series.column: series.code for series in self.core_series}[column]

    def start_of(self, since: Since) -> date:
        """Return the start date of a period ending on the business date. Unknown labels default to one year."""
        if isinstance(since, date):
            return since
        period_match = re.fullmatch(r"(\d+)([DMY])", "50Y" if since == "MAX" else since)
        if period_match is None:
            log.warning("Unknown period %r, using one year", since)
            return months_before(self.as_of, 12)
        length = int(period_match[1])
        unit = period_match[2]
        if unit == "D":
            return self.as_of - timedelta(days=length)
        return months_before(self.as_of, length * 12 if unit == "Y" else length)


DEFAULTS = Settings()


def months_before(day: date, months: int) -> date:
    """Subtract `months` from `day`, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def utc_midnight(day: date) -> datetime:
    """Return the start of `day` as a UTC datetime."""
    return datetime.combine(day, time.min, UTC)
