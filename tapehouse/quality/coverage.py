"""Data coverage reports and gap detection for the price history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from tapehouse.functions.dates import years_between
from tapehouse.market import open_market
from tapehouse.models.calendar import build_date_dimension
from tapehouse.models.economy import with_daily_context
from tapehouse.models.staging import is_valid_bar
from tapehouse.operators.timeseries import ticker_window
from tapehouse.schemas import RAW_STOCKS
from tapehouse.settings import DEFAULTS, Settings


def summarize_coverage(facts: DataFrame) -> DataFrame:
    """Return fact, stock and day counts and the date range per calendar year, plus a total row labeled 'all'.

    The two distinct counts come from two small pre-aggregates, by date and by ticker and year.
    """
    year = F.year("trade_date").cast("string").alias("year_label")
    daily_counts = facts.groupBy("trade_date").count()
    agg_exprs = (
        coalesce(F.sum("count"), lit(0)).alias("fact_count"),
        count("*").alias("day_count"),
        F.min("trade_date").alias("min_date"),
        F.max("trade_date").alias("max_date"),
    )
    date_stats = (
        daily_counts.groupBy(year)
        .agg(*agg_exprs)
        .union(daily_counts.agg(lit("all"), *agg_exprs))
    )
    ticker_years = facts.groupBy("ticker").agg(
        collect_set(F.year("trade_date")).alias("years")
    )
    year_labels = explode(
        array_append(col("years").cast("array<string>"), "all")
    ).alias("year_label")
    stock_counts = ticker_years.select(year_labels).groupBy("year_label").count()
    return date_stats.join(stock_counts, "year_label", "left").select(
        "year_label",
        "fact_count",
        coalesce("count", lit(0)).alias("stock_count"),
        "day_count",
        "min_date",
        "max_date",
        years_between(col("min_date"), col("max_date")).alias("years_of_data"),
    )


def fact_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report fact table coverage per year and overall."""
    return summarize_coverage(open_market(spark, data_dir, settings).facts())


def _build_trading_day_flags(holidays: DataFrame, settings: Settings) -> DataFrame:
    dim_date = build_date_dimension(holidays, settings.history).withColumnRenamed(
        "calendar_date", "trade_date"
    )
    return dim_date.select("trade_date", "day_name", "holiday_name", "is_trading_day")


def summarize_ticker_coverage(
    raw_stocks: DataFrame, holidays: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each ticker's raw rows and how many qualify as valid bars and as facts, in a single scan."""
    is_valid = is_valid_bar(settings)
    fact_date = when(is_valid & col("is_trading_day"), col("trade_date"))
    return (
        with_daily_context(raw_stocks, _build_trading_day_flags(holidays, settings))
        .groupBy("ticker")
        .agg(
            count("*").alias("raw_rows"),
            F.min("trade_date").alias("raw_first_date"),
            F.max("trade_date").alias("raw_last_date"),
            count_if(is_valid).alias("bar_count"),
            count(fact_date).alias("fact_count"),
            F.min(fact_date).alias("first_date"),
            F.max(fact_date).alias("last_date"),
            years_between(F.min(fact_date), F.max(fact_date)).alias("years_of_data"),
        )
    )


def coverage_by_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each stored ticker's raw history and how much of it reaches the fact table."""
    market = open_market(spark, data_dir, settings)
    return summarize_ticker_coverage(
        market.tables.read(RAW_STOCKS), market.holidays, settings
    )


def find_gaps(facts: DataFrame) -> DataFrame:
    """Find ranges of missing market days (dates with any fact) between a ticker's consecutive facts.

    The number of market days is bounded by the calendar. They are numbered once and gaps are detected as
    jumps in that sequence, which avoids joining each ticker to its missing days.
    """
    date_window = Window.orderBy("trade_date")
    market_days = (
        facts.select("trade_date")
        .distinct()
        .withColumns(
            {
                "day_no": row_number().over(date_window),
                "day_before": lag("trade_date").over(date_window),
                "day_after": lead("trade_date").over(date_window),
            }
        )
    )
    gaps = with_daily_context(facts, market_days).select(
        "ticker",
        lag("day_after").over(ticker_window()).alias("gap_start"),
        col("day_before").alias("gap_end"),
        (col("day_no") - lag("day_no").over(ticker_window()) - 1)
        .cast("bigint")
        .alias("missing_days"),
    )
    return gaps.filter(col("missing_days") > 0)


def missing_session_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report backfill candidates: date ranges in which the market traded but a listed stock has no facts."""
    return find_gaps(open_market(spark, data_dir, settings).facts())


def compare_with_calendar(
    bars: DataFrame, holidays: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find trading days without bars and non-trading days with bars, between the first and last bar dates."""
    bar_counts = bars.groupBy("trade_date").agg(count("*").alias("bar_count"))
    has_bars = col("bar_count") > 0
    bar_date = when(has_bars, col("trade_date"))
    global_window = Window.partitionBy()
    in_span = col("trade_date").between(
        F.min(bar_date).over(global_window), F.max(bar_date).over(global_window)
    )
    days = with_daily_context(
        _build_trading_day_flags(holidays, settings), bar_counts
    ).fillna({"bar_count": 0})
    mismatches = days.withColumn("in_span", in_span).filter(
        col("in_span") & (has_bars != col("is_trading_day"))
    )
    finding = (
        when(has_bars, "traded_while_closed")
        .otherwise("silent_while_open")
        .alias("finding")
    )
    return mismatches.select(
        "trade_date", "day_name", "holiday_name", "bar_count", finding
    )


def calendar_exceptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report days when trading disagrees with the date dimension: movable holidays and sessions it excludes."""
    market = open_market(spark, data_dir, settings)
    return compare_with_calendar(market.bars, market.holidays, settings)
