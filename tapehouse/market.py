"""The data access layer that reports read from, independent of the underlying storage."""

from collections.abc import Sequence
from copy import copy
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapehouse.models.economy import economic_context, with_daily_context
from tapehouse.models.facts import compute_session_measures
from tapehouse.models.measures import LOOKBACK_ROWS, required_lookback_rows
from tapehouse.models.staging import (
    clean_bars,
    clean_observations,
    deduplicate_raw_rows,
)
from tapehouse.operators.timeseries import with_lookback_rows
from tapehouse.schemas import (
    BAR_KEY,
    ECONOMY_COLUMNS,
    FACT_DAILY_MARKET,
    MARKET_HOLIDAYS,
    RAW_INDICATORS,
    RAW_STOCKS,
    STOCK_METADATA,
    TableSpec,
)
from tapehouse.settings import DEFAULTS, Settings, Since
from tapehouse.sources.files import InputFolder
from tapehouse.sources.warehouse import Warehouse, open_tables

Tickers = Sequence[str] | None


class Market:
    """Market data backed by the raw tables. Facts are computed on demand, for the requested columns only."""

    def __init__(self, tables: Warehouse | InputFolder, settings: Settings = DEFAULTS):
        self.tables = tables
        self.settings = settings

    def raw(self, table: TableSpec) -> DataFrame:
        return self.tables.read(table)

    @cached_property
    def bars(self) -> DataFrame:
        return clean_bars(self.raw(RAW_STOCKS), self.settings)

    @cached_property
    def observations(self) -> DataFrame:
        return clean_observations(self.raw(RAW_INDICATORS), self.settings)

    @cached_property
    def holidays(self) -> DataFrame:
        return self.tables.read(MARKET_HOLIDAYS)

    @cached_property
    def listings(self) -> DataFrame:
        return self.tables.read(STOCK_METADATA)

    def served_from(self, bars: DataFrame) -> "Market":
        """Return a copy of this market using equivalent `bars` that are cheaper to read, e.g. cached in memory."""
        market = copy(self)
        market.bars = bars
        return market

    def context(self, *columns: str, since: date | None = None) -> DataFrame:
        """Return the economic fact columns, one row per date. Cheaper than `facts` for date-level reports."""
        if since is None:
            return economic_context(self.observations, *columns, settings=self.settings)
        monthly_codes = [
            series.code for series in self.settings.core_series if series.is_monthly
        ]
        filtered = self.observations.filter(
            (col("ref_date") >= since) | col("indicator_code").isin(monthly_codes)
        )
        return economic_context(filtered, *columns, settings=self.settings).filter(
            col("trade_date") >= since
        )

    def facts(
        self,
        *columns: str,
        since: Since | None = None,
        until: date | None = None,
        tickers: Tickers = None,
    ) -> DataFrame:
        """Return `ticker`, `trade_date` and the requested price, measure and economic columns.

        The date range ends on `until` or the business date, whichever is earlier.
        """
        start = None if since is None else self.settings.start_of(since)
        facts = self._facts(columns, start)
        if until is not None:
            facts = facts.filter(col("trade_date") <= until)
        if tickers is not None:
            facts = facts.filter(col("ticker").isin(list(tickers)))
        return facts.select(*BAR_KEY, *columns)

    def latest_facts(self, *columns: str) -> DataFrame:
        """Return the facts for the latest trading day."""
        return self.facts(*columns, since=self.latest_date)

    @cached_property
    def latest_date(self) -> date:
        """The latest fact date, or the business date if there are no facts.

        Collected before the report runs so that filters on it are pushed down to the file scan. The last
        month is checked first, which lets the scan skip older data using file statistics.
        """
        for since in ("1M", None):
            if max_date := self.facts(since=since).agg(F.max("trade_date")).first()[0]:
                return max_date
        return self.settings.as_of

    def _facts(self, columns: Sequence[str], start: date | None) -> DataFrame:
        measures = [name for name in columns if name in LOOKBACK_ROWS]
        bars = (
            with_lookback_rows(
                self.bars, start, required_lookback_rows(start, measures)
            )
            if start
            else self.bars
        )
        facts = compute_session_measures(bars, self.holidays, *measures, since=start)
        economy_cols = [name for name in columns if name in ECONOMY_COLUMNS]
        return (
            with_daily_context(facts, self.context(*economy_cols, since=start))
            if economy_cols
            else facts
        )


class DeduplicatedMarket(Market):
    """Market data backed by raw tables that may have duplicate keys. Keeps the first stored row for each key."""

    def raw(self, table: TableSpec) -> DataFrame:
        return deduplicate_raw_rows(super().raw(table), table)


class MaterializedMarket(Market):
    """Market data that reads facts from the warehouse's materialized fact table instead of computing them."""

    def _facts(self, columns: Sequence[str], start: date | None) -> DataFrame:
        return self.tables.table(FACT_DAILY_MARKET).read(start, self.settings.as_of)


def open_market(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> Market:
    """Open the market data in `data_dir`, using the materialized fact table if it exists."""
    tables = open_tables(spark, data_dir)
    has_fact_table = (
        isinstance(tables, Warehouse) and tables.table(FACT_DAILY_MARKET).exists()
    )
    return (
        MaterializedMarket(tables, settings)
        if has_fact_table
        else Market(tables, settings)
    )
