"""Publish the dashboard reports for an inclusive date range from a single snapshot of the facts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from tapehouse.analytics.drawdowns import with_drawdown
from tapehouse.analytics.history import (
    RECENT_ROWS,
    compute_cumulative_returns,
    build_chart_rows,
    rebase_prices,
)
from tapehouse.analytics.overview import HEADLINE_INDICATORS, aggregate_market_by_day
from tapehouse.analytics.screener import Screen, apply_screens
from tapehouse.analytics.sectors import FREQUENCY_UNITS, aggregate_sectors_by_period
from tapehouse.analytics.sensitivity import (
    MIN_PAIRS,
    ROLLING_WINDOW,
    compute_rolling_correlations,
)
from tapehouse.market import DeduplicatedMarket, Market
from tapehouse.models.dimensions import with_listing
from tapehouse.models.economy import with_daily_context
from tapehouse.operators.keys import broadcast_if_small
from tapehouse.runtime import cached, run_in_parallel
from tapehouse.schemas import BAR_KEY, OHLC, TableSpec
from tapehouse.settings import DEFAULTS, DateRange, Settings
from tapehouse.sources.files import InputFolder
from tapehouse.sources.warehouse import Warehouse, open_tables, sandbox

_MEASURES = (
    "daily_return",
    "monthly_return",
    "volatility_30d",
    "annualized_volatility",
)
# Reports much smaller than the fact table, rebalanced on write to avoid many small files.
_SUMMARIES = ("sector_history", "market_trends", "stock_screener")


def build_period_facts(market: Market, date_range: DateRange) -> DataFrame:
    """Return the facts the reports need for `date_range`. Returns and volatility also use earlier bars."""
    if date_range.start > date_range.end:
        raise ValueError(
            f"The range starts on {date_range.start}, after its end on {date_range.end}"
        )
    columns = (*OHLC, "volume", *_MEASURES, *HEADLINE_INDICATORS)
    return market.facts(*columns, since=date_range.start, until=date_range.end)


def build_period_reports(facts: DataFrame, listings: DataFrame) -> dict[str, DataFrame]:
    """Build seven reports over `facts`, plus the stock screener for the latest date, keyed by name.

    Base prices, running peaks and correlations start from each ticker's first row in `facts`.
    """
    latest_facts = facts.filter(
        col("trade_date") == facts.agg(F.max("trade_date")).first()[0]
    )
    return {
        "stock_history": build_chart_rows(facts, RECENT_ROWS),
        "cumulative_returns": compute_cumulative_returns(facts),
        "base100_comparison": rebase_prices(facts),
        "drawdown_series": with_drawdown(facts.select(*BAR_KEY, "close_price")),
        "rolling_macro_correlations": compute_rolling_correlations(
            facts, ROLLING_WINDOW, MIN_PAIRS
        ),
        "sector_history": aggregate_sectors_by_period(
            with_listing(facts, listings, "sector"), tuple(FREQUENCY_UNITS)
        ),
        "market_trends": aggregate_market_by_day(facts, *HEADLINE_INDICATORS),
        "stock_screener": apply_screens(
            latest_facts, listings, {"default": Screen()}, "company_name"
        ),
    }


def publish_reports(
    warehouse: Warehouse, market: Market, date_range: DateRange
) -> dict[str, DataFrame]:
    """Overwrite `report_<name>` for each report from `build_period_reports`, and return the stored reports.

    The cached facts stay partitioned by ticker, so reports at the fact grain are computed and written with no shuffle.
    """

    def publish(name: str, df: DataFrame) -> DataFrame:
        table = warehouse.table(TableSpec(f"report_{name}", dict(df.dtypes)))
        return table.replace(df, rebalance=name in _SUMMARIES).rows

    with cached(build_period_facts(market, date_range)) as facts:
        reports = build_period_reports(facts, _broadcast_listings_if_small(market))
        stored_reports = run_in_parallel(
            warehouse.spark, *(partial(publish, *report) for report in reports.items())
        )
    return dict(zip(reports, stored_reports, strict=True))


def _broadcast_listings_if_small(market: Market) -> DataFrame:
    return broadcast_if_small(market.listings, market.listings.count())


def period_report_run(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2021, 1, 15),
    end: date = date(2025, 11, 14),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish a date range's reports in a sandbox and join their main metrics into one row per stock and day."""
    market = DeduplicatedMarket(open_tables(spark, data_dir), settings)
    reports = publish_reports(
        sandbox(InputFolder(spark, data_dir)), market, DateRange(start, end)
    )
    columns_by_report = {
        "cumulative_returns": ["cumulative_return_pct"],
        "base100_comparison": ["normalized_price"],
        "drawdown_series": ["drawdown_pct"],
        "rolling_macro_correlations": ["corr_selic", "corr_usd"],
    }
    df = with_listing(
        reports["stock_history"],
        _broadcast_listings_if_small(market),
        "company_name",
        "sector",
    ).select(
        *BAR_KEY,
        "company_name",
        "sector",
        "close_price",
        "daily_return_pct",
        "volatility_pct",
        "is_recent",
    )
    for name, columns in columns_by_report.items():
        df = df.join(reports[name].select(*BAR_KEY, *columns), list(BAR_KEY))

    mean_return = col("avg_daily_return_pct")
    df = with_daily_context(
        df,
        reports["market_trends"].select(
            "trade_date", mean_return.alias("market_return_pct")
        ),
    )
    sector_months = reports["sector_history"].filter("frequency = 'monthly'")
    sector_means = broadcast_if_small(
        sector_months.select("sector", "period_start", mean_return),
        sector_months.count(),
    )
    with_month_df = df.withColumn("period_start", trunc("trade_date", "month"))
    return with_month_df.join(sector_means, ["sector", "period_start"]).select(
        *BAR_KEY, *df.drop(*BAR_KEY).columns, mean_return.alias("sector_month_mean_pct")
    )
