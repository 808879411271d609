"""Sector analytics: recent performance, history and rotation.

The facts can be heavily skewed towards one sector. All sector metrics therefore use aggregates that support
partial aggregation, and sector-level windows only run on aggregated rows.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lag,
    lit,
    percentile_approx,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from tapehouse.analytics.seasons import get_monthly_closes
from tapehouse.functions.prices import percent_change
from tapehouse.market import open_market
from tapehouse.models.dimensions import with_listing
from tapehouse.operators.timeseries import ticker_window
from tapehouse.settings import DEFAULTS, Settings, Since

# Date truncation unit for each reporting frequency. Weeks start on Monday.
FREQUENCY_UNITS = {
    "daily": None,
    "weekly": "week",
    "monthly": "month",
    "yearly": "year",
}

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def summarize_sectors(facts: DataFrame) -> DataFrame:
    """Compute mean monthly return and volatility per sector, their ratio, and their cross-sector means."""
    sector_stats = facts.groupBy("sector").agg(
        (avg("monthly_return") * 100).alias("avg_return_pct"),
        (avg("volatility_30d") * 100).alias("avg_volatility_pct"),
        count_distinct("ticker").alias("stock_count"),
    )
    global_window = Window.partitionBy()
    return sector_stats.withColumns(
        {
            "return_vol_ratio": try_divide("avg_return_pct", "avg_volatility_pct"),
            "all_sectors_return_pct": avg("avg_return_pct").over(global_window),
            "all_sectors_volatility_pct": avg("avg_volatility_pct").over(global_window),
        }
    )


def sector_performance(
    spark: SparkSession,
    data_dir: str,
    since: Since = "30D",
    until: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report recent return and risk per sector, with the cross-sector means that define the risk chart's quadrants."""
    market = open_market(spark, data_dir, settings)
    facts = market.facts("monthly_return", "volatility_30d", since=since, until=until)
    return summarize_sectors(with_listing(facts, market.listings, "sector"))


def _period_start(date_col: Column, frequency: str) -> Column:
    unit = FREQUENCY_UNITS[frequency]
    return trunc(date_col, unit) if unit else date_col


def aggregate_sectors_by_period(
    facts: DataFrame, frequencies: Sequence[str]
) -> DataFrame:
    """Aggregate sector means, volume and exact stock counts per period at each frequency.

    Each ticker is counted only on its first row in a period. This makes the distinct counts additive like the
    other measures, so the facts are aggregated once, by day, and every frequency rolls up from that small result.
    """
    trade_date = col("trade_date")
    measures = {
        "daily_return": "avg_daily_return_pct",
        "volatility_30d": "avg_volatility_pct",
    }

    def is_first_in_period(frequency: str) -> Column:
        return ~_period_start(col("previous_date"), frequency).eqNullSafe(
            _period_start(trade_date, frequency)
        )

    def build_period_struct(frequency: str) -> Column:
        return struct(
            lit(frequency).alias("frequency"),
            _period_start(trade_date, frequency).alias("period_start"),
            count_if(is_first_in_period(frequency)).alias("newcomers"),
        )

    daily_totals = (
        facts.withColumn("previous_date", lag(trade_date).over(ticker_window()))
        .groupBy("sector", "trade_date")
        .agg(
            array(*map(build_period_struct, frequencies)).alias("periods"),
            *(F.sum(name).alias(name) for name in (*measures, "volume")),
            *(count(name).alias(f"{name}_count") for name in measures),
        )
    )
    means = (
        (try_divide(F.sum(name), F.sum(f"{name}_count")) * 100).alias(alias)
        for name, alias in measures.items()
    )
    return (
        daily_totals.select("*", inline("periods"))
        .groupBy("frequency", "period_start", "sector")
        .agg(
            *means,
            F.sum("volume").alias("total_volume"),
            F.sum("newcomers").alias("stock_count"),
        )
    )


def sector_history(
    spark: SparkSession,
    data_dir: str,
    frequencies: Sequence[str] = tuple(FREQUENCY_UNITS),
    since: Since = "10Y",
    until: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each sector's return, volatility, volume and stock count by day, week, month and year."""
    market = open_market(spark, data_dir, settings)
    facts = market.facts(
        "daily_return", "volatility_30d", "volume", since=since, until=until
    )
    return aggregate_sectors_by_period(
        with_listing(facts, market.listings, "sector"), frequencies
    )


def rank_sectors_by_month(facts: DataFrame, listings: DataFrame) -> DataFrame:
    """Rank sectors by mean stock return in each month, and compare with the previous month's rank."""
    sector_returns = (
        with_listing(get_monthly_closes(facts), listings, "sector")
        .groupBy("month_start", "sector")
        .agg(
            avg(percent_change(col("last_close"), col("first_close"))).alias(
                "return_pct"
            ),
            count("*").alias("stock_count"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("month_start").orderBy(desc("return_pct"), "sector")
    )
    sector_window = Window.partitionBy("sector").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(sector_window) == add_months(
        "month_start", -1
    )
    return (
        sector_returns.withColumn("place", rank)
        .withColumn(
            "previous_place",
            when(is_consecutive_month, lag("place").over(sector_window)),
        )
        .withColumn("places_gained", col("previous_place") - col("place"))
    )


def sector_rotation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report monthly sector rankings and rank changes to track sector rotation."""
    market = open_market(spark, data_dir, settings)
    return rank_sectors_by_month(market.facts("close_price"), market.listings)


def sketch_return_quantiles(
    facts: DataFrame, quantiles: Mapping[str, float], accuracy: int
) -> DataFrame:
    """Approximate daily return quantiles per sector and year, using mergeable sketches to avoid a sort.

    Each estimate is an observed return with a relative rank error of at most `1 / accuracy`.
    """
    estimates = percentile_approx("daily_return", list(quantiles.values()), accuracy)
    return (
        facts.filter(col("daily_return").isNotNull())
        .groupBy("sector", year("trade_date").alias("year"))
        .agg(
            count("*").alias("return_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_return_quantiles(
    spark: SparkSession,
    data_dir: str,
    accuracy: int = 10_000,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the approximate median and tail quantiles of daily returns per sector and year."""
    market = open_market(spark, data_dir, settings)
    facts = with_listing(market.facts("daily_return"), market.listings, "sector")
    return sketch_return_quantiles(facts, RETURN_QUANTILES, accuracy)
