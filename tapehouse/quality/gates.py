"""Data quality gates that run between the load and the build to keep bad loads out of the models."""

from dataclasses import dataclass
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tapehouse.functions.dates import utc_date
from tapehouse.operators.timeseries import build_date_spine
from tapehouse.quality.verdicts import FAIL, PASS, WARN
from tapehouse.schemas import RAW_INDICATORS, RAW_STOCKS
from tapehouse.settings import DEFAULTS, DateRange, Settings, utc_midnight
from tapehouse.sources.warehouse import open_tables


@dataclass(frozen=True)
class Minimums:
    """Minimum counts the raw tables must reach for a backfill to be considered complete."""

    stock_rows: int = 50_000
    indicator_rows: int = 20_000
    tickers: int = 15
    indicators: int = 5


FULL_HISTORY_THRESHOLDS = Minimums()


def assess_daily_loads(
    raw_stocks: DataFrame, raw_indicators: DataFrame, dates: DateRange, run_at: time
) -> DataFrame:
    """Return a status for each daily run, based on the rows loaded in the 24 hours up to `run_at` (UTC).

    A run fails if it has no bars or a non-positive close, and warns on a null close. Indicators are counted
    but don't affect the status, since a day without them is normal.
    """
    first_run, last_run = (datetime.combine(day, run_at, UTC) for day in dates)
    loaded_at = col("loaded_at")
    # This offset aligns each run's 24-hour window with the UTC day of its run date.
    offset = (
        utc_midnight(dates.start + timedelta(days=1))
        - first_run
        - timedelta(microseconds=1)
    )

    def aggregate_by_run(df: DataFrame, **metrics: Column) -> DataFrame:
        loaded_rows = df.filter(
            (loaded_at > first_run - timedelta(days=1)) & (loaded_at <= last_run)
        )
        by_run = loaded_rows.groupBy(utc_date(loaded_at + offset).alias("run_date"))
        return by_run.agg(*(metric.alias(name) for name, metric in metrics.items()))

    close = col("close_price")
    violation_counts = {
        "null_prices": count_if(close.isNull()),
        "invalid_prices": count_if(close <= 0),
    }
    stock_counts = aggregate_by_run(
        raw_stocks, stock_rows=count("*"), **violation_counts
    )
    indicator_counts = aggregate_by_run(
        raw_indicators,
        indicator_rows=count("*"),
        null_values=count_if(col("indicator_value").isNull()),
    )
    date_spine = build_date_spine(raw_stocks.sparkSession, dates, "run_date")
    run_counts = (
        date_spine.join(stock_counts, "run_date", "left")
        .join(indicator_counts, "run_date", "left")
        .fillna(0)
    )
    status = (
        when((col("stock_rows") == 0) | (col("invalid_prices") > 0), FAIL)
        .when(col("null_prices") > 0, WARN)
        .otherwise(PASS)
    )
    return run_counts.withColumn("status", status)


def raw_load_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each daily load to date passed the checks required to build the models."""
    tables = open_tables(spark, data_dir)
    run_dates = DateRange(settings.first_run, settings.as_of)
    return assess_daily_loads(
        tables.read(RAW_STOCKS), tables.read(RAW_INDICATORS), run_dates, settings.run_at
    )


def assess_backfill(
    raw_stocks: DataFrame,
    raw_indicators: DataFrame,
    minimums: Minimums,
    counted_in: str | None = None,
) -> DataFrame:
    """Return one row per threshold with its observed value, its result and the overall gate result.

    For tables pre-aggregated by ticker and series, `counted_in` names the row count column.
    """

    def compute_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
        checks = (
            struct(
                lit(name).alias("check_name"),
                metric.alias("observed"),
                lit(getattr(minimums, name)).cast("bigint").alias("minimum"),
            )
            for name, metric in metrics.items()
        )
        return df.agg(array(*checks).alias("checks")).select(inline("checks"))

    row_count = zeroifnull(F.sum(counted_in)) if counted_in else count("*")
    stocks = compute_metrics(
        raw_stocks, stock_rows=row_count, tickers=count_distinct("ticker")
    )
    series = compute_metrics(
        raw_indicators,
        indicator_rows=row_count,
        indicators=count_distinct("indicator_code"),
    )
    checks = stocks.union(series).withColumn(
        "passed", col("observed") >= col("minimum")
    )
    return checks.withColumn(
        "gate_passed", bool_and("passed").over(Window.partitionBy())
    )


def backfill_gate(
    spark: SparkSession, data_dir: str, minimums: Minimums = FULL_HISTORY_THRESHOLDS
) -> DataFrame:
    """Check that the raw tables have enough rows, tickers and series. Failures are reported, not raised."""
    tables = open_tables(spark, data_dir)
    return assess_backfill(
        tables.read(RAW_STOCKS), tables.read(RAW_INDICATORS), minimums
    )
