"""End-to-end pipelines from landed data to tested marts: the daily run and the historical backfill.

Every step either inserts missing rows or atomically overwrites a table, so both jobs are idempotent. Rerunning
an interrupted job resumes it, and rerunning a completed job leaves the data unchanged.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tapehouse.functions.dates import is_on_utc_date
from tapehouse.ingest.bars import load_bars
from tapehouse.ingest.result import LoadResult
from tapehouse.ingest.series import load_series
from tapehouse.market import Market
from tapehouse.operators.keys import broadcast_if_small
from tapehouse.plans.builds import (
    FACT_INPUTS,
    STAR_INPUTS,
    rebuild_facts,
    rebuild_marts,
    run_data_tests,
    write_date_dimension,
    write_indicator_dimension,
)
from tapehouse.plans.incremental import append_facts
from tapehouse.quality.gates import (
    FULL_HISTORY_THRESHOLDS,
    Minimums,
    assess_backfill,
    assess_daily_loads,
)
from tapehouse.quality.validation import summarize_raw_table
from tapehouse.quality.verdicts import FAIL, PASS
from tapehouse.runtime import cached, run_in_parallel
from tapehouse.schemas import (
    BAR_KEY,
    DIM_STOCK,
    FACT_DAILY_MARKET,
    LANDED_BARS,
    LANDED_SERIES,
    RAW_INDICATORS,
    RAW_STOCKS,
    RAW_TABLES,
    RETURN_COLUMNS,
    SERIES_CATALOG,
    STOCK_METADATA,
)
from tapehouse.settings import DEFAULTS, DateRange, Settings
from tapehouse.sources.files import InputFolder, empty_dataframe
from tapehouse.sources.table import WriteResult
from tapehouse.sources.warehouse import Warehouse, sandbox

log = logging.getLogger(__name__)

FEEDS = {"stocks": (LANDED_BARS, load_bars), "indicators": (LANDED_SERIES, load_series)}

EARLIEST_BACKFILL = date(2000, 1, 1)
TRIAL_THRESHOLDS = Minimums(
    stock_rows=1_000, indicator_rows=1_000, tickers=3, indicators=5
)


@dataclass(frozen=True)
class RunReport:
    """Outcome of a pipeline run. If the quality gate failed, the loaded data is kept and no model is updated."""

    loads: dict[str, LoadResult]
    gate: str
    facts: WriteResult
    failed_tests: list[str] = field(default_factory=list)

    @property
    def succeeded(self) -> bool:
        return self.gate != FAIL and not self.failed_tests


def run_daily(
    warehouse: Warehouse,
    landing: InputFolder,
    run_time: datetime,
    lookback_days: int = DEFAULTS.lookback_days,
    settings: Settings = DEFAULTS,
) -> RunReport:
    """Load the feeds, apply the quality gate, update the marts incrementally and run the data tests.

    Only records fetched on the run's UTC date and dated within the lookback window are loaded.
    """
    settings = replace(settings.at(run_time), lookback_days=lookback_days)
    load_results = _load_feeds(
        warehouse,
        landing,
        FEEDS,
        settings.lookback,
        run_time,
        fetched_on=settings.as_of,
    )

    run_date_range = DateRange(settings.as_of, settings.as_of)
    raw_stocks = warehouse.read(RAW_STOCKS)
    raw_indicators = warehouse.read(RAW_INDICATORS)
    gate_result = assess_daily_loads(
        raw_stocks, raw_indicators, run_date_range, settings.run_at
    ).first()
    log.info("Load gate: %s", gate_result.asDict())
    if gate_result.status == FAIL:
        return _failed_run_report(warehouse, load_results)

    market = Market(warehouse, settings)
    facts_result, *_ = run_in_parallel(
        warehouse.spark,
        lambda: append_facts(warehouse, market),
        lambda: write_date_dimension(warehouse, market),
        lambda: write_indicator_dimension(warehouse, market),
    )
    return RunReport(
        load_results,
        gate_result.status,
        facts_result,
        run_data_tests(warehouse, settings),
    )


def run_backfill(
    warehouse: Warehouse,
    landing: InputFolder,
    date_range: DateRange,
    feeds: Collection[str] = tuple(FEEDS),
    minimums: Minimums = FULL_HISTORY_THRESHOLDS,
    settings: Settings = DEFAULTS,
) -> RunReport:
    """Load landed data for `date_range`, apply the quality gate, seed stock metadata, then rebuild and test marts."""
    load_results = _load_feeds(
        warehouse,
        landing,
        feeds,
        validate_date_range(date_range, settings.as_of),
        settings.run_time,
    )

    summaries = (summarize_raw_table(warehouse.read(spec), spec) for spec in RAW_TABLES)
    with cached(reduce(DataFrame.union, summaries)) as summary:
        row_counts = _log_totals(summary)
        failed_checks = _find_threshold_failures(summary, minimums)
    for check in failed_checks:
        log.error(
            "Backfill gate: %d %s, expected at least %d",
            check.observed,
            check.check_name,
            check.minimum,
        )
    if failed_checks:
        return _failed_run_report(warehouse, load_results)

    if landing.find(STOCK_METADATA):
        warehouse.table(STOCK_METADATA).replace(landing.read(STOCK_METADATA))
    facts_result = rebuild_marts(warehouse, settings, row_counts[RAW_STOCKS.name])
    return RunReport(
        load_results, PASS, facts_result, run_data_tests(warehouse, settings)
    )


def validate_date_range(date_range: DateRange, today: date) -> DateRange:
    """Reject a range that is reversed or starts before `EARLIEST_BACKFILL`, and clamp its end to `today`."""
    if date_range.start > date_range.end:
        raise ValueError(
            f"The range starts on {date_range.start}, after its end on {date_range.end}"
        )
    if date_range.start < EARLIEST_BACKFILL:
        raise ValueError(
            f"The range starts on {date_range.start}, before {EARLIEST_BACKFILL}"
        )
    if date_range.end > today:
        log.warning("The range ends in the future; loading through %s", today)
    return DateRange(date_range.start, min(date_range.end, today))


def _load_feeds(
    warehouse: Warehouse,
    landing: InputFolder,
    feeds: Collection[str],
    date_range: DateRange,
    loaded_at: datetime,
    fetched_on: date | None = None,
) -> dict[str, LoadResult]:
    if not feeds or not set(feeds) <= set(FEEDS):
        raise ValueError(f"Choose feeds among {', '.join(FEEDS)}")

    def load_feed(feed: str) -> LoadResult:
        spec, loader = FEEDS[feed]
        landed_df = landing.read(spec, verify=True)
        if fetched_on:
            landed_df = landed_df.filter(is_on_utc_date(col("fetched_at"), fetched_on))
        return loader(warehouse, landed_df, loaded_at, date_range)

    results = run_in_parallel(
        warehouse.spark, *(partial(load_feed, feed) for feed in feeds)
    )
    return dict(zip(feeds, results, strict=True))


def _log_totals(summary: DataFrame) -> dict[str, int]:
    """Log the totals for each raw table and return the row counts by table name."""
    totals = summary.filter("is_total").drop("is_total", "entity").collect()
    for total in totals:
        log.info("After the load: %s", total.asDict())
    return {total.table_name: total.row_count for total in totals}


def _find_threshold_failures(summary: DataFrame, minimums: Minimums) -> list[Row]:
    """Return the failed checks, using the per-ticker and per-series summary to avoid rescanning the raw tables."""
    entities = summary.filter(~col("is_total"))
    stocks, series = (
        entities.filter(col("table_name") == spec.name).withColumnRenamed(
            "entity", spec.key[0]
        )
        for spec in (RAW_STOCKS, RAW_INDICATORS)
    )
    return (
        assess_backfill(stocks, series, minimums, counted_in="row_count")
        .filter(~col("passed"))
        .collect()
    )


def _failed_run_report(
    warehouse: Warehouse, load_results: dict[str, LoadResult]
) -> RunReport:
    return RunReport(
        load_results,
        FAIL,
        WriteResult(empty_dataframe(warehouse.spark, FACT_DAILY_MARKET)),
    )


def daily_market_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a sandbox from the raw tables, run the daily job for the business date, and return the appended facts."""
    inputs = InputFolder(spark, data_dir)
    warehouse = sandbox(inputs, *STAR_INPUTS)
    rebuild_facts(warehouse, Market(warehouse, settings))
    report = run_daily(
        warehouse, inputs, settings.run_time, settings.lookback_days, settings
    )
    return report.facts.rows.select(
        *BAR_KEY,
        "close_price",
        "volume",
        *RETURN_COLUMNS,
        "volatility_30d",
        "volatility_90d",
        "volatility_percentile",
        "selic_rate",
        "inflation_rate",
        "usd_brl",
        "selic_category",
    )


def historical_backfill_run(
    spark: SparkSession,
    data_dir: str,
    minimums: Minimums = TRIAL_THRESHOLDS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the full history of both feeds in a sandbox, and return the new facts with their sectors."""
    inputs = InputFolder(spark, data_dir)
    warehouse = sandbox(inputs, *FACT_INPUTS, SERIES_CATALOG)
    report = run_backfill(
        warehouse, inputs, settings.history, minimums=minimums, settings=settings
    )
    sectors = warehouse.read(DIM_STOCK).select("stock_id", "sector")
    return report.facts.rows.join(
        broadcast_if_small(sectors, sectors.count()), "stock_id"
    ).select(
        *BAR_KEY,
        "stock_id",
        "sector",
        "close_price",
        "volume",
        "daily_return",
        "monthly_return",
        "yearly_return",
        "ytd_return",
        "volatility_30d",
        "selic_rate",
        "inflation_rate",
        "usd_brl",
        "selic_category",
    )
