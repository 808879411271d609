"""Adjusted-close reports: split and dividend detection, total-return indices, and real and USD returns.

All of these reports deduplicate raw rows by key, keeping the row that was stored first.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    product,
    struct,
    trunc,
    try_divide,
    when,
)

from tapehouse.functions.prices import percent_change, simple_return, price_to_ticks
from tapehouse.market import DeduplicatedMarket
from tapehouse.models.dimensions import with_listing
from tapehouse.models.economy import get_usd_rates, with_daily_context
from tapehouse.operators.timeseries import ticker_window, build_date_spine
from tapehouse.schemas import BAR_KEY, RAW_INDICATORS
from tapehouse.settings import DEFAULTS, DateRange, Settings
from tapehouse.sources.warehouse import open_tables

# Adjustment ratio changes at or below the first threshold are noise; those at or above the second are splits.
NOISE_RATIO_THRESHOLD = 1.01
SPLIT_RATIO_THRESHOLD = 1.2

WHOLE_MARKET = "*"


def _adjustment_ratio(bar: Column, base_bar: Column) -> Column:
    """Divide the adjustment factor (adjusted close / close) of `bar` by that of `base_bar`.

    Only the final division rounds, so exact ties are preserved.
    """
    numerator, denominator = (
        price_to_ticks(a["adj_close"]) * price_to_ticks(b["close_price"])
        for a, b in ((bar, base_bar), (base_bar, bar))
    )
    return numerator / denominator


def _symmetric_adjustment_ratio(bar: Column, other_bar: Column) -> Column:
    return greatest(
        _adjustment_ratio(bar, other_bar), _adjustment_ratio(other_bar, bar)
    )


def find_adjustments(bars: DataFrame) -> DataFrame:
    """Detect jumps in the adjustment factor (adjusted close / close) and classify them by `event_kind`.

    A bar that differs from both adjacent bars by more than they differ from each other is a bad tick. Other
    jumps are measured against the last valid bar and require a subsequent bar for confirmation.
    """
    priced_bars = bars.filter(col("adj_close") > 0).withColumn(
        "bar", struct("trade_date", "close_price", "adj_close")
    )
    bar, prev_bar, next_bar, base_bar = map(col, ("bar", "before", "after", "base"))
    adjacent_bars = {
        "before": lag(bar).over(ticker_window()),
        "after": lead(bar).over(ticker_window()),
    }
    tolerance = greatest(
        _symmetric_adjustment_ratio(prev_bar, next_bar), lit(NOISE_RATIO_THRESHOLD)
    )
    is_bad_tick = (
        (_symmetric_adjustment_ratio(bar, prev_bar) > tolerance)
        & (_symmetric_adjustment_ratio(bar, next_bar) > tolerance)
    ).eqNullSafe(True)
    preceding_window = ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    last_valid_bar = last(when(~col("is_bad"), bar), ignorenulls=True).over(
        preceding_window
    )
    bars_with_base = (
        priced_bars.withColumns(adjacent_bars)
        .withColumn("is_bad", is_bad_tick)
        .withColumn("base", last_valid_bar)
    )

    is_increase = _adjustment_ratio(bar, base_bar) > 1
    event_kind = (
        when(col("is_bad"), "bad_tick")
        .when(next_bar.isNull(), "unconfirmed")
        .when(
            _symmetric_adjustment_ratio(bar, base_bar) >= SPLIT_RATIO_THRESHOLD,
            when(is_increase, "split").otherwise("reverse_split"),
        )
        .otherwise(when(is_increase, "dividend").otherwise("unexplained"))
    )
    return bars_with_base.filter(
        col("is_bad")
        | (_symmetric_adjustment_ratio(bar, base_bar) > NOISE_RATIO_THRESHOLD)
    ).select(
        *BAR_KEY,
        event_kind.alias("event_kind"),
        base_bar["trade_date"].alias("base_date"),
        "close_price",
        "adj_close",
        _adjustment_ratio(bar, base_bar).alias("jump"),
    )


def split_detection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer splits and dividends from adjusted closes, distinguishing them from bad ticks."""
    return find_adjustments(
        DeduplicatedMarket(open_tables(spark, data_dir), settings).bars
    )


def build_chained_indices(facts: DataFrame, listings: DataFrame) -> DataFrame:
    """Compound mean daily adjusted returns into base-100 indices for each sector and the whole market."""
    ticker_return = simple_return(
        col("adj_close"), lag("adj_close").over(ticker_window())
    )
    returns = with_listing(
        facts.filter(col("adj_close") > 0).withColumn("own", ticker_return),
        listings,
        "sector",
    )
    sector_totals = returns.groupBy("sector", "trade_date").agg(
        count("own").alias("count"), F.sum("own").alias("total")
    )
    exploded_totals = sector_totals.withColumn("is_market", explode(lit([False, True])))
    index_name = (
        when(col("is_market"), WHOLE_MARKET).otherwise(col("sector")).alias("sector")
    )
    index_returns = exploded_totals.groupBy("is_market", index_name, "trade_date").agg(
        F.sum("count").alias("return_count"),
        coalesce(try_divide(F.sum("total"), F.sum("count")), lit(0.0)).alias(
            "index_return"
        ),
    )
    cumulative_window = Window.partitionBy("is_market", "sector").orderBy("trade_date")
    return index_returns.withColumn(
        "index_level", 100 * product(1 + col("index_return")).over(cumulative_window)
    )


def total_return_indices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return equal-weighted sector and market indices, adjusted for splits and dividends."""
    market = DeduplicatedMarket(open_tables(spark, data_dir), settings)
    return build_chained_indices(market.facts("adj_close"), market.listings)


def forward_fill_usd_rates(quotes: DataFrame, date_range: DateRange) -> DataFrame:
    """Forward-fill positive USD/BRL quotes over `date_range`, with one row per day and no staleness limit."""
    daily_rates = build_date_spine(quotes.sparkSession, date_range, "trade_date").join(
        quotes.filter("usd_brl > 0"), "trade_date", "full"
    )
    return daily_rates.withColumn(
        "usd_brl", last("usd_brl", ignorenulls=True).over(Window.orderBy("trade_date"))
    )


def compute_real_and_usd_returns(
    facts: DataFrame, usd_rates: DataFrame, inflation: DataFrame
) -> DataFrame:
    """Compute nominal, USD and real returns per ticker between the last adjusted closes of consecutive months."""
    monthly_groups = facts.filter(col("adj_close") > 0).groupBy(
        "ticker", trunc("trade_date", "month").alias("month_start")
    )
    month_ends = monthly_groups.agg(
        F.max("trade_date").alias("trade_date"),
        max_by("adj_close", "trade_date").alias("adj_close"),
    )
    prev_month_end = lag(struct("month_start", "adj_close", "usd_brl")).over(
        ticker_window()
    )
    month_pairs = with_daily_context(month_ends, usd_rates).withColumn(
        "before", prev_month_end
    )
    consecutive_months = month_pairs.filter(
        add_months("before.month_start", 1) == col("month_start")
    )

    return_pct = percent_change(col("adj_close"), col("before.adj_close"))
    price_level = (100 + col("inflation_pct")).cast("double")
    return consecutive_months.join(broadcast(inflation), "month_start", "left").select(
        "ticker",
        "month_start",
        return_pct.alias("return_pct"),
        ((100 + return_pct) * col("before.usd_brl") / col("usd_brl") - 100).alias(
            "usd_return_pct"
        ),
        "inflation_pct",
        when(price_level > 0, 100 * ((100 + return_pct) / price_level - 1)).alias(
            "real_return_pct"
        ),
    )


def real_and_dollar_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each stock's monthly inflation-adjusted and USD-denominated returns."""
    market = DeduplicatedMarket(open_tables(spark, data_dir), settings)
    usd_rates = forward_fill_usd_rates(
        get_usd_rates(market.raw(RAW_INDICATORS), settings), settings.history
    )
    ipca_observations = market.observations.filter(
        col("indicator_code") == settings.series_code("ipca")
    )
    inflation = ipca_observations.select(
        col("ref_date").alias("month_start"),
        col("indicator_value").alias("inflation_pct"),
    )
    return compute_real_and_usd_returns(market.facts("adj_close"), usd_rates, inflation)
