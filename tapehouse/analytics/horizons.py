"""Trailing multi-year returns as of the market's latest trading day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    inline,
    lit,
    map_from_arrays,
    max_by,
    struct,
    when,
)

from tapehouse.functions.prices import rounded_percent_change
from tapehouse.market import open_market
from tapehouse.models.dimensions import with_listing
from tapehouse.operators.ranking import top_and_bottom_n
from tapehouse.settings import DEFAULTS, Settings, months_before

HORIZON_YEARS = (1, 3, 5, 10)


def get_prices_at_horizons(
    facts: DataFrame, latest_date: date, horizons: Sequence[int]
) -> DataFrame:
    """Return one row per ticker with a `probes` array of its last close on or before each horizon's target date.

    All as-of lookups run as conditional aggregates in a single scan, with no join or sort.
    """

    def get_price_as_of(years: int) -> Column:
        target_date = months_before(latest_date, 12 * years)
        eligible_date = when(col("trade_date") <= target_date, col("trade_date"))
        return struct(
            lit(years).alias("horizon_years"),
            lit(target_date).alias("target_date"),
            F.max(eligible_date).alias("found_date"),
            max_by("close_price", eligible_date).alias("close_price"),
        )

    return facts.groupBy("ticker").agg(
        array(*map(get_price_as_of, horizons)).alias("probes")
    )


def compute_horizon_returns(
    facts: DataFrame,
    latest_date: date,
    horizons: Sequence[int],
    include_delisted: bool = False,
) -> DataFrame:
    """Return each ticker's last close and a `return_<n>y` column per horizon, null if its history is too short.

    Tickers that didn't trade on `latest_date` are excluded unless `include_delisted` is set.
    """
    horizon_prices = col("probes")
    latest_price = horizon_prices[0]
    prices = get_prices_at_horizons(facts, latest_date, [0, *horizons])
    if not include_delisted:
        prices = prices.filter(latest_price["found_date"] == latest_date)
    return_columns = (
        rounded_percent_change(
            latest_price["close_price"], horizon_prices[index]["close_price"]
        ).alias(f"return_{years}y")
        for index, years in enumerate(horizons, start=1)
    )
    return prices.select(
        "ticker", latest_price["close_price"].alias("current_price"), *return_columns
    )


def multi_year_returns(
    spark: SparkSession,
    data_dir: str,
    horizons: Sequence[int] = HORIZON_YEARS,
    include_delisted: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute trailing percent returns, by default over 1, 3, 5 and 10 years for stocks traded on the latest day."""
    market = open_market(spark, data_dir, settings)
    returns = compute_horizon_returns(
        market.facts("close_price"), market.latest_date, horizons, include_delisted
    )
    return with_listing(returns, market.listings, "sector").select(
        "ticker", "sector", *returns.columns[1:]
    )


def multi_year_leaders(
    spark: SparkSession,
    data_dir: str,
    horizons: Sequence[int] = HORIZON_YEARS,
    count: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the best- and worst-performing stocks for each horizon."""
    market = open_market(spark, data_dir, settings)
    returns = compute_horizon_returns(
        market.facts("close_price"), market.latest_date, horizons
    )
    returns_by_horizon = map_from_arrays(
        lit(list(horizons)), array(*(f"return_{years}y" for years in horizons))
    )
    unpivoted_returns = returns.select(
        "ticker", explode(returns_by_horizon).alias("horizon_years", "return_pct")
    )
    ranked = top_and_bottom_n(
        unpivoted_returns,
        "return_pct",
        count,
        "ticker",
        per=["horizon_years"],
        sides=("top", "bottom"),
    )
    return ranked.select("horizon_years", "side", "place", "ticker", "return_pct")


def horizon_price_probe(
    spark: SparkSession,
    data_dir: str,
    horizons: Sequence[int] = HORIZON_YEARS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the close used for each horizon and its staleness, to help diagnose unexpected or missing returns."""
    market = open_market(spark, data_dir, settings)
    prices = get_prices_at_horizons(
        market.facts("close_price"), market.latest_date, [0, *horizons]
    )
    horizon_prices = prices.select("ticker", inline("probes"))
    return horizon_prices.withColumn(
        "days_short", datediff("target_date", "found_date")
    )
