"""Stock and sector performance during named crisis and recovery periods. Periods may overlap."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    struct,
    trunc,
    try_element_at,
)

from tapehouse.functions.prices import (
    earliest_value,
    latest_value,
    percent_change,
    rounded_percent_change,
)
from tapehouse.market import Market, open_market
from tapehouse.models.dimensions import with_listing
from tapehouse.operators.keys import broadcast_if_small
from tapehouse.operators.ranking import top_and_bottom_n
from tapehouse.schemas import MARKET_PERIODS
from tapehouse.settings import DEFAULTS, DateRange, Settings


def range_join_periods(
    facts: DataFrame, periods: DataFrame, history: DateRange
) -> DataFrame:
    """Range-join facts to periods, returning each fact once per period that contains its date.

    Periods are exploded to one row per day, turning the range join into an equi-join on the date. The covered
    months, whose number is bounded by the calendar, are collected first so the scan can prune all other months.
    """
    clipped_start = greatest("start_date", lit(history.start))
    clipped_end = least("end_date", lit(history.end))
    valid_periods = periods.filter(
        (col("start_date") <= col("end_date")) & (clipped_start <= clipped_end)
    )
    period_days = valid_periods.withColumn(
        "trade_date", explode(sequence(clipped_start, clipped_end))
    )
    trade_date = col("trade_date")
    month_stats = sorted(
        period_days.groupBy(trunc(trade_date, "month"))
        .agg(F.min(trade_date), F.max(trade_date), F.count("*"))
        .collect()
    )

    merged_ranges = []
    for _, start, end, _ in month_stats:
        is_contiguous = merged_ranges and (start - merged_ranges[-1].end).days == 1
        merged_ranges.append(
            DateRange(merged_ranges.pop().start if is_contiguous else start, end)
        )
    is_covered = reduce(
        or_,
        (trade_date.between(*date_range) for date_range in merged_ranges),
        lit(False),
    )
    return facts.filter(is_covered).join(
        broadcast_if_small(period_days, sum(count for *_, count in month_stats)),
        "trade_date",
    )


def _load_period_facts(market: Market) -> DataFrame:
    return range_join_periods(
        market.facts("close_price"),
        market.tables.read(MARKET_PERIODS),
        market.settings.history,
    )


def compute_period_returns(period_facts: DataFrame) -> DataFrame:
    """Compute the percent change from the first close to the last, lowest and highest, per period and ticker."""
    return period_facts.groupBy("period_name", "ticker", "start_date", "end_date").agg(
        rounded_percent_change(latest_value(), earliest_value()).alias(
            "period_return_pct"
        ),
        rounded_percent_change(F.min("close_price"), earliest_value()).alias(
            "max_drawdown_pct"
        ),
        rounded_percent_change(F.max("close_price"), earliest_value()).alias(
            "max_gain_pct"
        ),
    )


def crisis_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each stock's final, worst and best buy-and-hold return from the start of each period."""
    market = open_market(spark, data_dir, settings)
    returns = compute_period_returns(_load_period_facts(market))
    returns_with_sector = with_listing(returns, market.listings, "sector")
    return returns_with_sector.select(
        "period_name", "ticker", "sector", *returns.columns[2:]
    )


def rank_period_returns(returns: DataFrame, count: int) -> DataFrame:
    """Return each period's top and bottom `count` tickers by return, with averages across all its tickers."""
    period_averages = returns.groupBy("period_name").agg(
        avg(col("period_return_pct").cast("double")).alias("avg_return_pct"),
        avg(col("max_drawdown_pct").cast("double")).alias("avg_drawdown_pct"),
    )
    ranked = top_and_bottom_n(
        returns, "period_return_pct", count, "ticker", per=["period_name"]
    )
    return ranked.select(
        "period_name", "side", "place", "ticker", "period_return_pct"
    ).join(period_averages, "period_name")


def crisis_leaders(
    spark: SparkSession, data_dir: str, count: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the best- and worst-performing stocks in each named period."""
    return rank_period_returns(
        compute_period_returns(
            _load_period_facts(open_market(spark, data_dir, settings))
        ),
        count,
    )


def build_sector_grid(returns: DataFrame) -> DataFrame:
    """Compute the mean return for every combination of sector and period in `returns`; empty cells have count 0.

    Each sector's cells are collected into a map keyed by period name, then looked up against the list of all
    periods. Both collections are bounded by the number of configured periods, regardless of market size.
    """
    cell_stats = struct(
        F.count("*").alias("stock_count"),
        avg(col("period_return_pct").cast("double")).alias("avg_return_pct"),
    )
    cells = returns.groupBy("sector", "period_name").agg(cell_stats.alias("cell"))
    cells_by_period = map_from_entries(collect_list(struct("period_name", "cell")))
    sector_cells = cells.groupBy("sector").agg(cells_by_period.alias("cells"))
    all_periods = array_distinct(
        flatten(collect_list(map_keys("cells")).over(Window.partitionBy()))
    )
    grid = sector_cells.withColumn("periods", all_periods).withColumn(
        "period_name", explode("periods")
    )
    populated_grid = grid.withColumn("cell", try_element_at("cells", "period_name"))
    return populated_grid.select("sector", "period_name", "cell.*").fillna(
        {"stock_count": 0}
    )


def crisis_sector_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a dense grid of mean stock returns by sector and named period, for use in a heat map."""
    market = open_market(spark, data_dir, settings)
    return build_sector_grid(
        with_listing(
            compute_period_returns(_load_period_facts(market)),
            market.listings,
            "sector",
        )
    )


def compute_period_max_drawdowns(period_facts: DataFrame) -> DataFrame:
    """Compute the maximum drawdown per period and ticker, with both peak and trough inside the period."""
    cumulative_window = (
        Window.partitionBy("period_name", "ticker")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    facts_with_peak = period_facts.withColumn(
        "peak_price", F.max("close_price").over(cumulative_window)
    )
    drawdown = struct(
        percent_change(col("close_price"), col("peak_price")).alias("drawdown_pct"),
        col("trade_date").alias("trough_date"),
        "peak_price",
        col("close_price").alias("trough_price"),
    )
    max_drawdowns = facts_with_peak.groupBy("period_name", "ticker").agg(
        F.min(drawdown).alias("fall")
    )
    return max_drawdowns.select("period_name", "ticker", "fall.*")


def crisis_peak_drawdowns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each stock's maximum drawdown per named period, measured from the peak so prior gains don't mask it."""
    return compute_period_max_drawdowns(
        _load_period_facts(open_market(spark, data_dir, settings))
    )
