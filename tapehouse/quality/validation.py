"""Validation, load summary, freshness and anomaly reports for the stored tables."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    greatest,
    lag,
    lit,
    when,
)

from tapehouse.functions.dates import utc_date
from tapehouse.functions.prices import is_suspicious, more_than_doubled, simple_return
from tapehouse.market import MaterializedMarket, open_market
from tapehouse.models.calendar import filter_trading_days
from tapehouse.operators.timeseries import ticker_window, build_date_spine
from tapehouse.quality.data_tests import constraint_tests, evaluate_tests
from tapehouse.quality.verdicts import FAIL, PASS, require_no_failure
from tapehouse.schemas import (
    BAR_KEY,
    FACT_DAILY_MARKET,
    RAW_INDICATORS,
    RAW_STOCKS,
    RAW_TABLES,
    SERIES_CATALOG,
    STOCK_METADATA,
    TableSpec,
)
from tapehouse.settings import DEFAULTS, DateRange, Settings
from tapehouse.sources.warehouse import Warehouse, open_tables

NOT_FOUND = "NOT FOUND"

# Checks that fail a table. Extreme returns are counted too, but are non-blocking because stock splits cause them.
BLOCKING_CHECKS = ("null_values", "invalid_prices", "invalid_ranges")


def _validate_table(
    rows: DataFrame, table_name: str, entity_column: str, day: str, **checks: Column
) -> DataFrame:
    """Return a one-row validation summary for a table. Counts are null for checks that don't apply."""
    violation_counts = (
        (count_if(checks[name]) if name in checks else lit(None).cast("bigint")).alias(
            name
        )
        for name in (*BLOCKING_CHECKS, "extreme_returns")
    )
    summary = rows.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("total_rows"),
        count_distinct(entity_column).alias("entities"),
        F.min(day).alias("earliest_date"),
        F.max(day).alias("latest_date"),
        *violation_counts,
    )
    return summary.withColumn(
        "status", when(greatest(*BLOCKING_CHECKS) > 0, FAIL).otherwise(PASS)
    )


def validate_layers(
    raw_stocks: DataFrame, raw_indicators: DataFrame, facts: DataFrame | None
) -> DataFrame:
    """Return violation counts and a status per table. Missing `facts` is reported as 'NOT FOUND', not as a failure."""
    close = col("close_price")
    close_checks = {"null_values": close.isNull(), "invalid_prices": close <= 0}
    is_inverted = col("high_price") < col("low_price")
    is_null_value = col("indicator_value").isNull()
    stocks = _validate_table(
        raw_stocks,
        RAW_STOCKS.name,
        *RAW_STOCKS.key,
        **close_checks,
        invalid_ranges=is_inverted,
    )
    indicators = _validate_table(
        raw_indicators,
        RAW_INDICATORS.name,
        *RAW_INDICATORS.key,
        null_values=is_null_value,
    )
    if facts is None:
        not_found_columns = (
            lit(FACT_DAILY_MARKET.name).alias("table_name"),
            lit(NOT_FOUND).alias("status"),
        )
        fact = raw_stocks.sparkSession.range(1).select(*not_found_columns)
    else:
        is_extreme = F.abs("daily_return") > 1
        fact = _validate_table(
            facts,
            FACT_DAILY_MARKET.name,
            *BAR_KEY,
            **close_checks,
            extreme_returns=is_extreme,
        )
    return stocks.union(indicators).unionByName(fact, allowMissingColumns=True)


def layer_validation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate both raw tables and the facts, whether stored in a warehouse or derived from input files.

    With `strict`, raises `CheckFailed` if any table fails.
    """
    market = open_market(spark, data_dir, settings)
    is_unbuilt = isinstance(market.tables, Warehouse) and not isinstance(
        market, MaterializedMarket
    )
    facts = None if is_unbuilt else market.facts("close_price", "daily_return")
    report = validate_layers(
        market.tables.read(RAW_STOCKS), market.tables.read(RAW_INDICATORS), facts
    )
    return require_no_failure(report) if strict else report


def summarize_raw_table(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the row count and date range per ticker or series, plus a total row with entity '*'."""
    entity_column, date_column = spec.key
    per_entity = rows.groupBy(col(entity_column).alias("entity")).agg(
        count("*").alias("row_count"),
        lit(1).cast("bigint").alias("entity_count"),
        F.min(date_column).alias("earliest_date"),
        F.max(date_column).alias("latest_date"),
    )
    total = per_entity.agg(
        lit("*"),
        coalesce(F.sum("row_count"), lit(0)),
        count("*"),
        F.min("earliest_date"),
        F.max("latest_date"),
    )
    name = lit(spec.name).alias("table_name")
    return per_entity.select(name, lit(False).alias("is_total"), "*").union(
        total.select(name, lit(True), "*")
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw tables per ticker, per series and in total, including invalid rows."""
    tables = open_tables(spark, data_dir)
    return reduce(
        DataFrame.union,
        (summarize_raw_table(tables.read(spec), spec) for spec in RAW_TABLES),
    )


def assess_freshness(
    raw_stocks: DataFrame, dates: DateRange, min_tickers: int
) -> DataFrame:
    """Count the tickers with a bar on each calendar day, and how many were loaded by the next day."""
    day = col("trade_date")
    is_on_time = utc_date(col("loaded_at")) <= date_add(day, 1)
    ticker_days = (
        raw_stocks.filter(day.between(*dates))
        .groupBy(*BAR_KEY)
        .agg(bool_or(is_on_time).alias("on_time"))
    )
    counts = ticker_days.groupBy(day).agg(
        count("*").alias("tickers"), count_if("on_time").alias("on_time_tickers")
    )
    on_time_count = col("on_time_tickers")
    status = (
        when(on_time_count == 0, "EMPTY")
        .when(on_time_count < min_tickers, "LOW")
        .otherwise("FRESH")
    )
    date_spine = build_date_spine(raw_stocks.sparkSession, dates, "trade_date")
    return (
        date_spine.join(counts, "trade_date", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def freshness_by_day(
    spark: SparkSession,
    data_dir: str,
    min_tickers: int = 15,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report whether enough bars arrived on time each day, from the first run to the day before the business date."""
    dates = DateRange(settings.first_run, settings.as_of - timedelta(days=1))
    return assess_freshness(
        open_tables(spark, data_dir).read(RAW_STOCKS), dates, min_tickers
    )


def find_anomalies(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return trading-day bars that closed over 50% away from their open or at more than twice the previous close."""
    close = col("close_price")
    previous_close = col("previous_close")
    flagged = bars.select(
        *BAR_KEY,
        "open_price",
        close,
        lag(close).over(ticker_window()).alias("previous_close"),
    ).withColumns(
        {
            "daily_return": simple_return(close, previous_close),
            "is_suspicious": is_suspicious(close, col("open_price")),
            "is_extreme": more_than_doubled(close, previous_close),
        }
    )
    return filter_trading_days(
        flagged.filter(col("is_suspicious") | col("is_extreme")), holidays
    )


def price_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report price anomalies for manual review. The likely cause is a bad tick or an unadjusted split."""
    market = open_market(spark, data_dir, settings)
    return find_anomalies(market.bars, market.holidays)


def raw_constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the raw tables' keys, price constraints and referential integrity with the configured stocks and series."""
    tables = open_tables(spark, data_dir)
    specs = (*RAW_TABLES, STOCK_METADATA, SERIES_CATALOG)
    return evaluate_tests(
        constraint_tests(), {spec.name: tables.read(spec) for spec in specs}
    )
