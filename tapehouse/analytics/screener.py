"""The stock list and a screener that filters stocks on their latest metrics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from tapehouse.market import open_market
from tapehouse.models.dimensions import with_listing
from tapehouse.settings import DEFAULTS, Settings


@dataclass(frozen=True)
class Screen:
    """Optional stock filters. An active filter excludes stocks whose value for that column is null."""

    sectors: Sequence[str] = ()
    cap_categories: Sequence[str] = ()
    min_monthly_return_pct: float | None = None
    max_volatility_pct: float | None = None

    def condition(self) -> Column:
        predicate = lit(True)
        if self.sectors:
            predicate &= col("sector").isin(*self.sectors)
        if self.cap_categories:
            predicate &= col("market_cap_category").isin(*self.cap_categories)
        if self.min_monthly_return_pct is not None:
            predicate &= col("monthly_return") >= self.min_monthly_return_pct / 100
        if self.max_volatility_pct is not None:
            predicate &= col("volatility_30d") <= self.max_volatility_pct / 100
        return predicate


SAVED_SCREENS = {
    "default": Screen(),
    "custom": Screen(
        sectors=("Lending", "Fuels", "Shops"),
        cap_categories=("Large Cap", "Mid Cap"),
        min_monthly_return_pct=-5,
        max_volatility_pct=5,
    ),
}


def apply_screens(
    facts: DataFrame,
    listings: DataFrame,
    screens: Mapping[str, Screen],
    *extra_cols: str,
) -> DataFrame:
    """Return one row per screen and matching fact, in a single pass. `extra_cols` adds listing columns."""
    matches = array_compact(
        array(*(when(screen.condition(), name) for name, screen in screens.items()))
    )
    return with_listing(
        facts, listings, *extra_cols, "sector", "market_cap_category"
    ).select(
        explode(matches).alias("screen"),
        "ticker",
        *extra_cols,
        "sector",
        "market_cap_category",
        "close_price",
        (col("daily_return") * 100).alias("daily_return_pct"),
        (col("monthly_return") * 100).alias("monthly_return_pct"),
        (col("volatility_30d") * 100).alias("volatility_pct"),
        "volume",
    )


def stock_screener(
    spark: SparkSession,
    data_dir: str,
    screens: Mapping[str, Screen] = SAVED_SCREENS,
    settings: Settings = DEFAULTS,
    *,
    with_names: bool = False,
) -> DataFrame:
    """List the stocks that match each screen on the latest trading day, optionally with company names."""
    market = open_market(spark, data_dir, settings)
    facts = market.latest_facts(
        "close_price", "daily_return", "monthly_return", "volatility_30d", "volume"
    )
    return apply_screens(
        facts, market.listings, screens, *(["company_name"] if with_names else [])
    )


def stock_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every traded stock with its name, sector and market-cap category, sorted by ticker for a pick list."""
    market = open_market(spark, data_dir, settings)
    tickers = market.bars.select("ticker").distinct()
    stocks = with_listing(
        tickers,
        market.listings,
        "company_name",
        "sector",
        "subsector",
        "market_cap_category",
    )
    return stocks.orderBy("ticker")
